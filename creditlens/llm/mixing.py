"""Mixes the sources of a corpus to token targets by entropy balancing.

Each document gets a rate: how often the mix takes it on average. Among all rates that meet the token
targets, entropy balancing takes those that change the corpus least. They have the form
``exp(tilt)``, where the tilt is a sum of one number for each group that the document is in, and no rate
exceeds a limit. Entropy is counted by tokens, so a document's length does not change its rate.

Newton steps on the convex dual problem find the tilts. Documents that are in the same groups share one
row there, so a step is a small aggregation however many documents there are. The rates are then
rounded into whole copies. All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.reports import count_below
from creditlens.session import materialize
from creditlens.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
LIMIT = 3
"""How often the mix takes a document at most."""

SOURCE_WEIGHTS = (5, 2, 1)
"""Weights of the sources in the order of their names, repeating."""

LOTS = 1024
"""Random lots that documents of about the same size are dealt into before rounding."""


def word_count(text: Column | str) -> Column:
    """The number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Share out all tokens by weight: ``sources`` (``tokens``, ``weight``) with its ``target``.

    No target exceeds ``limit`` times the tokens of its source. What a source can't take goes
    to the others by weight, until none is above its limit.
    """
    total, level, capped = sources.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0], 0.0, -1
    full = F.lit(float(limit)) * F.col("tokens")
    while True:
        above = F.col("weight") * level > full
        count, taken, weight = sources.agg(
            F.count_if(above),
            F.coalesce(F.sum(F.when(above, full)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)),
        ).first()
        if count == capped or not weight:
            return sources.withColumn("target", F.least(full, F.col("weight") * F.lit(float(level))))
        level, capped = (total - taken) / weight, count


def balanced_rates(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    limit: float = LIMIT,
    tolerance: float = 1e-9,
    steps: int = 100,
) -> DataFrame:
    """The ``rate`` of each cell that meets all token targets and changes the corpus least.

    ``cells`` has ``tokens`` and a column for each grouping named in ``targets``. The table of a
    grouping gives the ``target`` of each of its groups; no group is null. Several groupings, such as
    source and language, are balanced in turn until all targets are met within ``tolerance`` of
    all tokens. Targets that can't be met together are met as nearly as ``steps`` steps get.
    A target of 0 gives a rate near 0. An empty table gives none.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    state = cells.withColumn("tilt", F.lit(0.0))
    rate = F.least(F.exp("tilt"), F.lit(float(limit)))
    for _ in range(steps):
        missed = 0.0
        for group, wanted in targets.items():
            now = F.sum(F.col("tokens") * rate)
            # Only rates below the limit change with the tilt.
            slope = F.sum(F.when(F.exp("tilt") < limit, F.col("tokens") * rate))
            miss = F.col("target") - F.col("now")
            slope_or_now = F.when(F.col("slope") > 0, F.col("slope")).otherwise(F.col("now"))
            step = F.coalesce(F.try_divide(miss, slope_or_now), F.lit(0.0))
            moves = state.groupBy(group).agg(now.alias("now"), slope.alias("slope")).join(wanted, group)
            moves = moves.select(group, F.greatest(F.least(step, F.lit(1.0)), F.lit(-1.0)).alias("step"), miss.alias("miss"))
            state = state.drop("miss").join(moves, group)
            state = materialize(state.withColumn("tilt", F.col("tilt") + F.col("step")).drop("step"), "tilts")
            missed = max(missed, state.agg(F.max(F.abs("miss"))).first()[0] or 0.0)
        if missed <= tolerance * total:
            break
    return state.withColumn("rate", rate).drop("tilt", "miss")


def whole_copies(docs: DataFrame, group: str, limit: int = LIMIT) -> DataFrame:
    """Round each ``rate`` into ``copies`` so that every group's tokens stay near their sum of rates.

    Documents (``doc_id``, ``size``, ``rate``, the same for a whole group) get the whole part of their
    rate, and some of them one copy more. In each class of sizes, whole random lots get that copy,
    as many as come nearest to what is due. The rest is passed on to the next smaller
    class, so what stays over at the end is small, unless one document is larger than all others
    together. The lot follows from ``doc_id``, so
    reruns agree and repeated rows get the same copies. Works for a group of any size: at
    most 1,024 sums of a class are together in a task.
    """
    docs = (
        docs.withColumn("whole", F.least(F.floor("rate"), F.lit(limit - 1)))
        .withColumn("class", F.length(F.bin("size")))
        .withColumn("lot", F.pmod(F.xxhash64("doc_id"), F.lit(LOTS)).cast("int"))
    )
    lots = docs.where("size > 0").groupBy(group, "class", "lot")
    lots = lots.agg(F.sum("size").alias("size"), F.max(F.col("rate") - F.col("whole")).alias("part"))
    upto = F.sum("size").over(Window.partitionBy(group, "class").orderBy("lot"))
    classes = lots.withColumn("upto", upto.cast("double")).groupBy(group, "class").agg(
        (F.sum("size") * F.max("part")).alias("due"), F.collect_list(F.struct("upto", "lot")).alias("sums")
    )
    classes = classes.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct("class", "due", "sums")), asc=False).alias("classes")
    )

    def share_out(done: Column, one: Column) -> Column:
        due = done["over"] + one["due"]
        choices = F.concat(F.array(F.struct(F.lit(0.0).alias("upto"), F.lit(-1).alias("lot"))), one["sums"])
        best = F.array_min(
            F.transform(choices, lambda x: F.struct(F.abs(x["upto"] - due).alias("miss"), x["upto"], x["lot"]))
        )
        last = F.array(F.struct(one["class"].alias("class"), best["lot"].alias("last")))
        return F.struct((due - best["upto"]).alias("over"), F.concat(done["lasts"], last).alias("lasts"))

    start = F.struct(
        F.lit(0.0).alias("over"), F.array().cast("array<struct<class:int,last:int>>").alias("lasts")
    )
    lasts = materialize(classes.select(group, F.inline(F.aggregate("classes", start, share_out)["lasts"])), "lasts")
    more = (F.col("lot") <= F.coalesce("last", F.lit(-1))).cast("long")
    return docs.join(lasts, [group, "class"], "left").withColumn("copies", F.col("whole") + more).drop(
        "whole", "class", "lot", "last"
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """How many words a mix takes from each document (``doc_id``, ``source``, ``text``).

    The sources, in the order of their names and the missing one last, have the ``weights``, repeating, and
    share as many words as all documents hold. No document is taken more than ``limit``
    times. Returns ``doc_id``, ``size`` in words, the ``source_size`` and ``target`` of its
    source, ``taken`` (words with repeats) and ``copies``. Null and empty texts have size 0, repeated rows
    count each, and other columns are ignored. An empty table gives no rows.
    """
    # A struct, so that documents without a source share one group.
    sizes = materialize(docs.select("doc_id", F.struct("source").alias("source"), word_count("text").alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
    sources = sources.withColumn("place", F.struct(F.isnull("source.source"), F.col("source.source")))
    weight = F.get(F.array(*[F.lit(w) for w in weights]), (F.col("below") % len(weights)).cast("int"))
    sources = count_below(sources, "place").select("source", "tokens", weight.alias("weight"))
    sources = materialize(capped_targets(materialize(sources, "sources"), limit), "targets")
    rates = balanced_rates(sources.select("source", "tokens"), {"source": sources.select("source", "target")}, limit)
    # Written, so that Spark knows how small it is and need not deal the documents out by source.
    plan = materialize(sources.join(rates.select("source", "rate"), "source"), "plan")
    mixed = whole_copies(sizes.join(plan, "source"), "source", limit)
    return mixed.select(
        "doc_id", "size", F.col("tokens").alias("source_size"), "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """The mix of all documents of a dataset folder."""
    return mix_sources(read_table(spark, table_dir, "documents"))
