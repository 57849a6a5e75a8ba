"""Scaling, weighting and rescaling wallet features into a 0..1000 credit score.

Scores are relative to a population: every feature is min-max scaled over all
wallets of the population, the weighted terms are summed into a raw score, and
the raw score is rescaled so the population's lowest wallet gets 0 and its
highest exactly 1000 (or everyone 500 when all raw scores are equal).

Population statistics are global aggregates (partial per task, one tiny final
merge). They are attached back to the wallet rows by a broadcast join on the
population key: one row per population, so the broadcast side has a proven
size. ``by`` names the population key columns (for example a scorecard id or a
cut-off date); the default is a single population.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.config import (
    DEFAULT_CARD,
    SCORE_NEUTRAL,
    SCORE_TOP,
    Scorecard,
    Term,
)
from creditlens.functions import nan_to_null

WALLET = "userWallet"
_POP = "_population"


def _value(df: DataFrame, feature: str) -> Column:
    """A feature as a double (instants as epoch seconds)."""
    c = F.col(feature)
    if dict(df.dtypes).get(feature, "") .startswith("timestamp"):
        return F.unix_micros(c) / F.lit(1_000_000.0)
    return c.cast("double")


def feature_bounds(df: DataFrame, features: Iterable[str], by: Sequence[str] = ()) -> DataFrame:
    """Population minima and maxima (``min_<f>``, ``max_<f>``) as doubles, NaN ignored."""
    exprs = []
    for f in dict.fromkeys(features):
        v = nan_to_null(_value(df, f))
        exprs += [F.min(v).alias(f"min_{f}"), F.max(v).alias(f"max_{f}")]
    return df.groupBy(*by).agg(*exprs)


def with_bounds(df: DataFrame, bounds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give every row its population's bounds.

    ``bounds`` holds one row per population. Populations are enumerated by the
    caller (scorecards of a table, a list of cut-off dates), so the bounds
    table is small by construction and is broadcast: a shuffle join on a
    handful of population keys would send each whole population to one task.
    """
    if by:
        return df.join(F.broadcast(bounds), list(by))
    # One population: a one-row broadcast side, which Spark attaches to every
    # row in the same stage (a nested-loop join against a single row).
    return df.withColumn(_POP, F.lit(0)).join(
        F.broadcast(bounds.withColumn(_POP, F.lit(0))), _POP
    ).drop(_POP)


def scale_benefit(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo) when hi > 0 and hi > lo; otherwise 0."""
    return F.when((hi > 0) & (hi > lo), (x - lo) / (hi - lo)).otherwise(F.lit(0.0))


def scale_penalty(x: Column, lo: Column, hi: Column) -> Column:
    """1 - the benefit scaling when hi > 0 and hi > lo; otherwise 1."""
    return F.when((hi > 0) & (hi > lo), F.lit(1.0) - (x - lo) / (hi - lo)).otherwise(F.lit(1.0))


def scale_flag(x: Column) -> Column:
    """1 - x, whatever the population."""
    return F.lit(1.0) - x


def scaled_term(df: DataFrame, term: Term) -> Column:
    """The 0..1 value of one term; 0 when the feature column does not exist.

    Needs the ``min_``/``max_`` bound columns of the term's feature on ``df``.
    """
    if term.feature not in df.columns:
        return F.lit(0.0)
    x = _value(df, term.feature)
    lo, hi = F.col(f"min_{term.feature}"), F.col(f"max_{term.feature}")
    if term.scaling == "benefit":
        return scale_benefit(x, lo, hi)
    if term.scaling == "penalty":
        return scale_penalty(x, lo, hi)
    return scale_flag(x)


def _known(df: DataFrame, card: Scorecard) -> list[str]:
    return [f for f in card.features if f in df.columns]


def with_feature_bounds(
    features: DataFrame, cards: Sequence[Scorecard], by: Sequence[str] = ()
) -> DataFrame:
    """Features plus the bounds of every feature any of ``cards`` weighs."""
    used = [f for card in cards for f in _known(features, card)]
    return with_bounds(features, feature_bounds(features, used, by), by)


def weighted_sum(df: DataFrame, card: Scorecard) -> Column:
    """Sum of weight x scaled value, added left to right in term order."""
    terms = [scaled_term(df, t) * F.lit(float(t.weight)) for t in card.terms]
    if not terms:
        return F.lit(0.0)
    return reduce(lambda a, b: a + b, terms)


def scaled_features(
    features: DataFrame, card: Scorecard = DEFAULT_CARD, by: Sequence[str] = ()
) -> DataFrame:
    """``userWallet`` plus one ``scaled_<feature>`` column per term, each in [0, 1]."""
    b = with_feature_bounds(features, [card], by)
    return b.select(
        *by, WALLET, *[scaled_term(b, t).alias(f"scaled_{t.feature}") for t in card.terms]
    )


def raw_score(features: DataFrame, card: Scorecard = DEFAULT_CARD, by: Sequence[str] = ()) -> DataFrame:
    """The features plus ``raw_score``, the weighted sum of the scaled terms."""
    b = with_feature_bounds(features, [card], by)
    return b.select(*features.columns, weighted_sum(b, card).alias("raw_score"))


def rescale(
    df: DataFrame,
    col: str = "raw_score",
    out: str = "credit_score",
    by: Sequence[str] = (),
    top: float = SCORE_TOP,
    neutral: float = SCORE_NEUTRAL,
) -> DataFrame:
    """Map ``col`` linearly so the population minimum is 0 and maximum ``top``.

    Every row gets ``neutral`` when the population's values are all equal.
    Divides before multiplying so the best row gets exactly ``top``.
    """
    bounds = feature_bounds(df, [col], by)
    b = with_bounds(df, bounds, by)
    lo, hi = F.col(f"min_{col}"), F.col(f"max_{col}")
    score = F.when(hi == lo, F.lit(float(neutral))).otherwise(
        ((F.col(col) - lo) / (hi - lo)) * F.lit(float(top))
    )
    return b.select(*df.columns, score.alias(out))


def score(
    features: DataFrame,
    card: Scorecard = DEFAULT_CARD,
    by: Sequence[str] = (),
    keep_raw: bool = False,
) -> DataFrame:
    """The features plus ``credit_score`` (unrounded) under ``card``.

    Score only whole populations: filter wallets after scoring, never before.
    """
    scored = rescale(raw_score(features, card, by), by=by)
    return scored if keep_raw else scored.drop("raw_score")


def score_table(scored: DataFrame) -> DataFrame:
    """Wallet to score: the two columns a score table delivers."""
    return scored.select(WALLET, "credit_score")


def contributions(
    features: DataFrame, card: Scorecard = DEFAULT_CARD, by: Sequence[str] = ()
) -> DataFrame:
    """One row per wallet and term: position, feature, scaled value, weight, contribution.

    A wallet's contributions, added in position order, equal its raw score.
    """
    b = with_feature_bounds(features, [card], by)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(t.feature).alias("feature"),
                scaled_term(b, t).alias("scaled_value"),
                F.lit(float(t.weight)).alias("weight"),
            )
            for i, t in enumerate(card.terms, start=1)
        ]
    )
    return (
        b.select(*by, WALLET, F.inline(rows))
        .withColumn("contribution", F.col("scaled_value") * F.col("weight"))
    )


def score_cards(
    features: DataFrame, cards: Sequence[Scorecard], by: Sequence[str] = ()
) -> DataFrame:
    """Score every wallet under each card: ``card_id, userWallet, raw_score, credit_score``.

    One pass computes all cards' raw scores side by side (feature bounds are
    shared), then the rows are unpivoted to one per card and wallet and
    rescaled within each card. Weights are used as given, never renormalised,
    and a term whose feature the table lacks contributes 0.
    """
    if not cards:
        raise ValueError("no scorecards given")
    b = with_feature_bounds(features, cards, by)
    raws = F.array(
        *[
            F.struct(F.lit(c.card_id).alias("card_id"), weighted_sum(b, c).alias("raw_score"))
            for c in cards
        ]
    )
    long = b.select(*by, WALLET, F.inline(raws)).select(*by, "card_id", WALLET, "raw_score")
    return rescale(long, by=(*by, "card_id"))
