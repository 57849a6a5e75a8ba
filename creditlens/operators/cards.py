"""Scorecards stored as a table: scoring with them, checking them, and variants of one card.

A scorecard table has one row per term: ``card_id``, ``position``, ``feature``,
``scaling``, ``weight``. It stays in Spark whatever its size: each card becomes
one row that holds its terms in order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.config import DEFAULT_CARD, SCALINGS, SCORABLE_FEATURES, Scorecard, Term
from creditlens.operators import scoring

WALLET = "userWallet"


def card_terms(table: DataFrame) -> DataFrame:
    """One row per card: ``card_id`` and its ``terms`` in position order.

    A scaling that is not benefit, penalty or flag fails the job (see
    ``scorecard_checks``).
    """
    scaling = F.when(F.col("scaling").isin(*SCALINGS), F.col("scaling")).otherwise(
        F.raise_error(F.concat(F.lit("unknown scaling in scorecard "), F.col("card_id")))
    )
    term = F.struct("position", "feature", scaling.alias("scaling"), F.col("weight").cast("double").alias("weight"))
    return table.groupBy("card_id").agg(F.array_sort(F.collect_list(term)).alias("terms"))


def score_card_table(features: DataFrame, table: DataFrame) -> DataFrame:
    """Score every wallet under each card: ``card_id, userWallet, raw_score, credit_score``.

    Each wallet's features are scaled once, in every way a term can ask for,
    into an array. A term then picks its value by its place there. The result
    has a row for every wallet and card, so the two tables are joined without
    a key. A term whose feature the table lacks contributes 0.
    """
    names = [f for f in SCORABLE_FEATURES if f in features.columns]
    choices = [Term(f, s, 1.0) for f in names for s in SCALINGS]
    bounded = scoring.with_bounds(features, scoring.feature_bounds(features, names))
    wallets = bounded.select(
        WALLET, F.array(*[scoring.scaled_term(bounded, t) for t in choices]).alias("_scaled")
    )

    places = F.array(*[F.lit(f"{t.feature} {t.scaling}") for t in choices])

    def placed(term: Column) -> Column:
        place = F.array_position(places, F.concat_ws(" ", term["feature"], term["scaling"]))
        return F.struct(place.cast("int").alias("place"), term["weight"].alias("weight"))

    def add(total: Column, term: Column) -> Column:
        value = F.when(term["place"] > 0, F.get("_scaled", term["place"] - 1)).otherwise(F.lit(0.0))
        return total + value * term["weight"]

    cards = card_terms(table).select("card_id", F.transform("terms", placed).alias("_terms"))
    raw = wallets.crossJoin(cards).select("card_id", WALLET, F.aggregate("_terms", F.lit(0.0), add).alias("raw_score"))
    return scoring.rescale(raw, by=("card_id",))


def ablation_cards(card: Scorecard = DEFAULT_CARD) -> list[Scorecard]:
    """One copy of ``card`` per term with that term's weight set to zero.

    Each copy's ``card_id`` is the dropped term's feature name.
    """
    out = []
    for i, t in enumerate(card.terms):
        terms = tuple(replace(u, weight=0.0) if j == i else u for j, u in enumerate(card.terms))
        out.append(Scorecard(terms=terms, card_id=t.feature))
    return out


def scorecard_checks(table: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row per card: terms, weight sum, unknown features, bad scalings, position gaps.

    Names are compared exactly. ``positions_ok`` holds when the positions are
    exactly 1..terms, each once.
    """
    known = F.array(*[F.lit(f) for f in SCORABLE_FEATURES])
    scalings = F.array(*[F.lit(s) for s in SCALINGS])
    unknown = F.when(~F.array_contains(known, F.col("feature")), F.col("feature"))
    agg = table.groupBy("card_id").agg(
        F.count("*").alias("terms"),
        F.sum(F.col("weight").cast("double")).alias("weight_sum"),
        F.array_sort(F.collect_set(unknown)).alias("unknown_features"),
        F.count_if(~F.coalesce(F.array_contains(scalings, F.col("scaling")), F.lit(False))).alias("bad_scaling"),
        F.count_distinct("position").alias("_distinct_positions"),
        F.min("position").alias("_min_position"),
        F.max("position").alias("_max_position"),
    )
    positions_ok = (
        (F.col("_distinct_positions") == F.col("terms"))
        & (F.col("_min_position") == 1)
        & (F.col("_max_position") == F.col("terms"))
    )
    return agg.select(
        "card_id",
        F.col("terms").cast("bigint"),
        "weight_sum",
        (F.abs(F.col("weight_sum") - F.lit(1.0)) <= F.lit(tolerance)).alias("sums_to_one"),
        F.coalesce(F.col("unknown_features"), F.array().cast("array<string>")).alias("unknown_features"),
        F.col("bad_scaling").cast("bigint"),
        F.coalesce(positions_ok, F.lit(False)).alias("positions_ok"),
    )
