"""Recovers the turns of a conversation from a plain transcript and renders them in one chat format.

Transcripts mark speakers in many ways ("User:", "### Assistant", "Q:") or leave marks out.
A hidden Markov model reads the lines: its states are the speakers, each beginning
a turn or going on with it, and a line shows a speaker mark, its decoration, its length and its ending.
The model is counted from labelled transcripts, and the Viterbi algorithm finds the most
probable states of all lines together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.text_batches import TextSlice
from creditlens.llm.text_columns import per_text

BEGINS = "+"
"""Ends the name of a state in which a turn begins: ``user+`` is followed by ``user``."""

TURNS = "turns array<struct<role: string, text: string>>, log_p double"

_MARK = re.compile(r"^([^\w\s]{0,4})\s?([^\W\d_]{1,12})\s?(\d{0,3}[:>\])*]{1,4})(?:\s|$)")


def line_signs(line: str) -> tuple[str, str, str, str]:
    """What the model sees of a line: speaker mark, decoration, length class and ending."""
    mark = _MARK.match(line)
    name = mark[2].lower() if mark else ""
    decoration = f"{mark[1]}.{mark[3]}" if mark else line[:1] if line[:1] in "#*<[>-" else ""
    end = line.rstrip()[-1:]
    return name, decoration, str(min(len(line).bit_length(), 10)), end if end in "?!.:" else ""


@dataclass
class SpeakerModel:
    """Log probabilities of starts, of changes between states, and of each sign of a line in each state."""

    states: list[str]
    start: np.ndarray
    change: np.ndarray
    signs: dict[tuple[int, str], np.ndarray]
    unseen: np.ndarray  # for each kind of sign and state

    def viterbi(self, lines: Sequence[str]) -> tuple[list[int], float]:
        """The most probable states of ``lines``, and the log probability with them. Ties go to the first state."""
        best, back = self.start, []
        for number, line in enumerate(lines):
            if number:
                paths = best[:, None] + self.change
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0)
            seen = [self.signs.get(sign, self.unseen[sign[0]]) for sign in enumerate(line_signs(line))]
            best = best + np.sum(seen, axis=0)
        at = [int(best.argmax())]
        for choice in reversed(back):
            at.append(int(choice[at[-1]]))
        return at[::-1], float(best.max())

    def marks(self, name: str, role: str) -> bool:
        """Whether labelled turns of ``role`` begin with this name, and do so more often than their other lines."""
        if role + BEGINS not in self.states or (0, name) not in self.signs:
            return False
        log_p, begins = self.signs[0, name], self.states.index(role + BEGINS)
        inside = log_p[self.states.index(role)] if role in self.states else -np.inf
        return bool(log_p[begins] > max(self.unseen[0][begins] + 1e-9, inside))

    def without_mark(self, line: str, role: str) -> str:
        """The first line of a turn after its speaker mark; a word that only looks like one stays."""
        mark = _MARK.match(line)
        return line[mark.end() :].lstrip() if mark and self.marks(mark[2].lower(), role) else line

    def turns(self, text: str) -> tuple[list[dict[str, str]], float]:
        """The turns of a transcript; blank lines between them are dropped."""
        if not text.strip():
            return [], 0.0
        lines = text.split("\n")
        path, log_p = self.viterbi(lines)
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, path):
            name = self.states[state]
            role = name.removesuffix(BEGINS)
            if name.endswith(BEGINS) or not turns or turns[-1][0] != role:
                turns.append((role, [self.without_mark(line, role)]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns], log_p


def train_speaker_model(labelled: DataFrame, smoothing: float = 0.1) -> SpeakerModel:
    """Count a model from transcripts (``text``) with the state of each line (``states``).

    Rows where either is null, or whose lines and states differ in number, are ignored.
    All transcripts are counted, in Spark; the driver gets one row for each distinct sign and state.
    """
    rows = labelled.where(F.size(F.split("text", "\n", -1)) == F.size("states")).select("text", "states")

    @F.arrow_udf("array<string>")
    def signs_of(texts):
        import pyarrow as pa

        lines = ([f"{kind}{sign}" for line in text.split("\n") for kind, sign in enumerate(line_signs(line))] for text in texts.to_pylist())
        return pa.array(list(lines), pa.list_(pa.string()))

    kinds = len(line_signs(""))
    signs = rows.select("states", F.posexplode(signs_of("text")).alias("place", "sign"))
    state = F.get("states", F.floor(F.col("place") / kinds).cast("int"))
    shown = signs.groupBy(state.alias("state"), "sign").count().collect()
    before = F.concat(F.array(F.lit("")), F.slice("states", 1, F.size("states") - 1))
    pairs = rows.select(F.explode(F.arrays_zip(before.alias("a"), F.col("states").alias("b"))).alias("pair"))
    changes = pairs.groupBy("pair.a", "pair.b").count().collect()
    states = sorted({row.b for row in changes} | {row.a for row in changes} - {""})
    if not states:
        raise ValueError("no labelled transcript to learn from")
    number = {state: k for k, state in enumerate(states)}

    change = np.full((len(states) + 1, len(states)), smoothing)
    for a, b, count in changes:
        change[number.get(a, -1), number[b]] += count
    change = np.log(change / change.sum(axis=1, keepdims=True))
    counts: dict[tuple[int, str], np.ndarray] = {}
    for of, sign, count in shown:
        counts.setdefault((int(sign[0]), sign[1:]), np.zeros(len(states)))[number[of]] += count
    total = np.zeros((kinds, len(states)))
    distinct = np.ones(kinds)  # one more for all signs never seen
    for (kind, _), count in counts.items():
        total[kind] += count
        distinct[kind] += 1
    total += smoothing * distinct[:, None]
    signs_p = {key: np.log((count + smoothing) / total[key[0]]) for key, count in counts.items()}
    return SpeakerModel(states, change[-1], change[:-1], signs_p, np.log(smoothing / total))


def transcript_parser(model: SpeakerModel) -> Callable[[Column | str], Column]:
    """A column function from a transcript to its ``turns`` (role, text) and their log probability.

    A null or blank transcript has no turns.
    """

    def start() -> Callable[[TextSlice], Sequence]:
        return lambda part: list(zip(*(model.turns(text.decode()) for text in part.texts())))

    return per_text(start, TURNS)


def render_chat(turns: Column) -> Column:
    """Turns in one canonical form: each begins with its role in ``<|...|>`` and ends with ``<|end|>``.

    ``<|`` within a text becomes ``<||``, so no text can begin or end a turn.
    """

    def render(turn: Column) -> Column:
        text = F.replace(turn["text"], F.lit("<|"), F.lit("<||"))
        return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), text, F.lit("<|end|>\n"))

    parts = F.transform(turns, render)
    return F.array_join(parts, "")


def format_transcripts(transcripts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each row of ``transcripts`` (``conv_id``, ``text``) with its ``turns``, their number and the canonical ``chat``."""
    parse = transcript_parser(train_speaker_model(labelled))
    parsed = transcripts.select("conv_id", parse("text").alias("parsed"))
    return parsed.select(
        "conv_id", F.size("parsed.turns").alias("n_turns"), "parsed.turns", render_chat(F.col("parsed.turns")).alias("chat"), "parsed.log_p"
    )
