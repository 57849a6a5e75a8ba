"""Whether credit scores foretell liquidation, and how likely it is at each score."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.reports import count_below
from creditlens.operators.slices import filled_forward, in_slices

DIGITS = 6
"""Scores that agree in so many decimals count as equal."""


def rounded_score() -> Column:
    """The score as risk measures compare it."""
    return F.round("credit_score", DIGITS)


def separation(outcomes: DataFrame, by: str) -> DataFrame:
    """How well scores tell the wallets ``liquidated_later`` from the others, for each group ``by``.

    ``auc`` is the share of all pairs of one wallet of each kind in which the one liquidated has the
    lower score; equal scores count one half. It comes from counts by score, not from pairs, and
    is null if either kind is missing.
    """
    fell = F.col("liquidated_later")
    scores = outcomes.groupBy(by, (-rounded_score()).alias("low")).agg(
        F.count_if(fell).alias("fell"), F.count_if(~fell).alias("stood")
    )
    better = count_below(scores, "low", [by], weight="stood")
    won = F.sum(F.col("fell") * (F.col("below") + F.col("stood") / 2))
    return better.groupBy(by).agg(
        F.sum(F.col("fell") + F.col("stood")).alias("wallets"),
        F.sum("fell").alias("liquidated_later"),
        F.try_divide(won, F.sum("fell").cast("double") * F.sum("stood")).alias("auc"),
    )


def risk_curve(outcomes: DataFrame) -> DataFrame:
    """The curve from ``score`` to ``risk`` that never rises and fits the outcomes best.

    Between two scores the risk of the lower one holds, and below all of them that of the lowest.
    """
    rows = outcomes.groupBy(rounded_score().alias("score")).agg(
        F.avg(F.col("liquidated_later").cast("double")).alias("label"), F.count("*").cast("double").alias("weight")
    )
    if rows.isEmpty():
        return rows.select("score", F.col("label").alias("risk"))
    model = IsotonicRegression(isotonic=False, featuresCol="score", weightCol="weight").fit(rows)
    points = [(float(x), float(y)) for x, y in zip(model.boundaries, model.predictions)]
    return outcomes.sparkSession.createDataFrame(points, "score double, risk double")


def scored_risk(scored: DataFrame, curve: DataFrame) -> DataFrame:
    """``userWallet``, ``credit_score`` and its ``liquidation_risk`` by ``curve``."""
    lowest = curve.agg(F.min_by("risk", "score").alias("lowest"))
    wallets = scored.select("userWallet", "credit_score", rounded_score().alias("score"), F.lit(None).cast("double").alias("risk"))
    points = curve.select(F.lit(None).cast("string").alias("userWallet"), F.lit(None).cast("double").alias("credit_score"), "score", "risk")
    rows = wallets.union(points).withColumn("all", F.lit(0)).withColumn("asks", F.col("userWallet").isNotNull())
    groups, order = ["all"], ["score", "asks", "userWallet"]
    filled = filled_forward(in_slices(rows, groups, order, "risks"), groups, order, "risk")
    return filled.where("asks").join(F.broadcast(lowest)).select(  # one row of lowest
        "userWallet", "credit_score", F.coalesce("risk", "lowest").alias("liquidation_risk")
    )
