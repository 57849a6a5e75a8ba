"""Reports over scored wallets: bands, histogram, leaderboards, cohorts, ranks.

Ranking never uses an unpartitioned window (that would move every wallet into
one task). Top-k lists plan as ``TakeOrderedAndProject`` (a per-task top-k and
one small merge); exact positions use ``count_below``, a distributed prefix sum
over distinct score values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.config import (
    BAND_COUNT,
    BAND_LABELS,
    BAND_WIDTH,
    COHORT_HIGH,
    COHORT_LOW,
    INSIGHT_COLUMNS,
    RATIO_CAP,
    SCORE_TOP,
)
from creditlens.functions import format_score

WALLET = "userWallet"


def score_band(score: Column, include_upper: bool = False) -> Column:
    """Band 1..10 of a score: band b covers [100(b-1), 100b).

    A score of exactly 1000 has no band unless ``include_upper`` closes band 10.
    Scores outside 0..1000 (or NaN) have no band.
    """
    b = F.floor(score / F.lit(BAND_WIDTH)).cast("int") + F.lit(1)
    in_range = (score >= 0) & (score < F.lit(BAND_WIDTH * BAND_COUNT)) & ~F.isnan(score)
    band = F.when(in_range, b)
    if include_upper:
        band = F.when(score == F.lit(SCORE_TOP), F.lit(BAND_COUNT)).otherwise(band)
    return band


def band_label(band: Column) -> Column:
    """The report label of a band number (``0-100``, ``101-200``, ...)."""
    labels = F.array(*[F.lit(x) for x in BAND_LABELS])
    return F.when(band.between(1, BAND_COUNT), F.element_at(labels, band))


def with_band(scored: DataFrame, include_upper: bool = False, bands: DataFrame | None = None) -> DataFrame:
    """Scores plus ``band`` and ``score_range``.

    Labels come from ``bands`` (``band``, ``score_range``) when given, else
    from the built-in labels.
    """
    band = score_band(F.col("credit_score"), include_upper)
    banded = scored.withColumn("band", band)
    if bands is None:
        return banded.withColumn("score_range", band_label(F.col("band")))
    labels = bands.select(F.col("band").cast("int").alias("band"), "score_range")
    return banded.join(labels, "band", "left").select(*scored.columns, "band", "score_range")


def score_distribution(
    scored: DataFrame, bands: DataFrame, include_upper: bool = False
) -> DataFrame:
    """Wallets per band, in band order, keeping empty bands (count 0).

    ``bands`` is the ten-row band table (``band``, ``score_range``). Counting
    is a map-side partial aggregate; only ten counts per task are shuffled.
    """
    counts = (
        with_band(scored, include_upper)
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count("*").alias("wallet_count"))
    )
    # The counts hold at most one row per band number (1..10), so they are the
    # side with a proven size; the band table itself is joined as it is.
    return (
        bands.select("band", "score_range")
        .join(F.broadcast(counts), "band", "left")
        .select(
            F.col("band").cast("int").alias("band"),
            "score_range",
            F.coalesce(F.col("wallet_count"), F.lit(0)).cast("bigint").alias("wallet_count"),
        )
        .orderBy("band")
    )


def insight_columns(scored: DataFrame) -> DataFrame:
    """The columns shown next to a score in reports: wallet, score and the features that explain it."""
    return scored.select(*INSIGHT_COLUMNS)


def _finite_scores(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("credit_score").isNotNull() & ~F.isnan("credit_score"))


def top_wallets(scored: DataFrame, n: int = 5, columns: Sequence[str] = INSIGHT_COLUMNS) -> DataFrame:
    """The ``n`` highest scores (ties by wallet ascending), NaN excluded."""
    return (
        _finite_scores(scored)
        .orderBy(F.desc("credit_score"), F.asc(WALLET))
        .limit(n)
        .select(*columns)
    )


def bottom_wallets(scored: DataFrame, n: int = 5, columns: Sequence[str] = INSIGHT_COLUMNS) -> DataFrame:
    """The ``n`` lowest scores (ties by wallet ascending), NaN excluded."""
    return (
        _finite_scores(scored)
        .orderBy(F.asc("credit_score"), F.asc(WALLET))
        .limit(n)
        .select(*columns)
    )


def leaderboard(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best wallets with rank 1..n and a two-decimal display score."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    top = top_wallets(scored, n, (WALLET, "credit_score"))
    # At most n rows remain, so numbering them in one task is bounded work.
    numbered = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("credit_score"), F.asc(WALLET))).cast("int"),
    )
    return numbered.select(
        "rank", WALLET, "credit_score", format_score(F.col("credit_score")).alias("score_text")
    ).orderBy("rank")


def exact_median(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact median of ``value`` per group (nulls and NaN ignored): the middle
    value, or the mean of the two middle values for an even count.

    Values collapse to (group, value, multiplicity); a distributed prefix count
    (``count_below``) locates the one or two middle ranks, so no task ever
    holds a whole group's values.
    """
    groups = list(group_cols)
    v = F.col(value).cast("double")
    counted = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*groups, v.alias("_v"))
        .agg(F.count("*").alias("_w"))
    )
    sizes = counted.groupBy(*groups).agg(F.sum("_w").alias("_size"))
    ranked = count_below(counted, "_v", groups, weight="_w")
    keys = groups or ["_all"]
    if not groups:
        ranked, sizes = ranked.withColumn("_all", F.lit(0)), sizes.withColumn("_all", F.lit(0))
    located = ranked.join(sizes, keys)
    lo_rank = F.floor((F.col("_size") + 1) / 2)
    hi_rank = F.floor(F.col("_size") / 2) + 1

    def covers(k: Column) -> Column:
        return (F.col("below") < k) & (k <= F.col("below") + F.col("_w"))

    return located.groupBy(*groups).agg(
        ((F.max(F.when(covers(lo_rank), F.col("_v"))) + F.max(F.when(covers(hi_rank), F.col("_v")))) / 2).alias(
            "median"
        )
    )


# Features whose medians the cohort profile reports.
COHORT_MEDIANS = (
    "total_deposit_usd",
    "repay_count",
    "net_flow_usd",
    "activity_duration_days",
    "avg_daily_transactions",
    "borrow_count",
)


def cohort_profile(
    scored: DataFrame, low: float = COHORT_LOW, high: float = COHORT_HIGH
) -> DataFrame:
    """Low (< low), middle and high (>= high) scorers: size, shares and exact median features."""
    cohort = (
        F.when(F.col("credit_score") < low, "low")
        .when(F.col("credit_score") >= high, "high")
        .otherwise("middle")
    )
    tagged = scored.withColumn("cohort", cohort)
    profile = tagged.groupBy("cohort").agg(
        F.count("*").alias("wallets"),
        F.avg((F.col("liquidation_flag") == 1).cast("double")).alias("liquidated_share"),
        F.avg((F.col("borrow_to_repay_ratio") == RATIO_CAP).cast("double")).alias("capped_ratio_share"),
    )
    # All features are ranked in one pass, as rows of (cohort, feature, value).
    values = F.array(
        *[F.struct(F.lit(m).alias("feature"), F.col(m).cast("double").alias("value")) for m in COHORT_MEDIANS]
    )
    medians = exact_median(tagged.select("cohort", F.inline(values)), "value", ["cohort", "feature"])
    wide = medians.groupBy("cohort").agg(
        *[F.max(F.when(F.col("feature") == m, F.col("median"))).alias(f"median_{m}") for m in COHORT_MEDIANS]
    )
    return profile.join(F.broadcast(wide), "cohort", "left")


def count_below(
    df: DataFrame, value: str, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Add ``below``: rows of the same group whose ``value`` is strictly smaller.

    With ``weight``, rows count with that weight instead of 1. Ties share the
    count. Runs distributed without an unpartitioned window:

    1. rows collapse to distinct (group, value) pairs with multiplicities, so
       a value shared by a third of all rows is one row here;
    2. the pairs are range-partitioned on (group, value), giving balanced,
       ordered slices; each slice keeps its partition number;
    3. a window per (slice, group) gives the running count inside the slice;
    4. per-slice totals (one row per slice and group, a small table) give each
       slice's offset, which is added back.
    """
    groups = list(group_cols)
    n = F.sum(weight) if weight else F.count("*")
    distinct = df.groupBy(*groups, value).agg(n.alias("_n")).withColumnRenamed(value, "_value")
    sliced = distinct.repartitionByRange(*groups, "_value").withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice", *groups).orderBy("_value").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = sliced.withColumn("_local_below", F.coalesce(F.sum("_n").over(in_slice), F.lit(0)))
    totals = sliced.groupBy("_slice", *groups).agg(F.sum("_n").alias("_total"))
    before_slice = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (slice, group). Spark broadcasts the table while it is small; groups can be many.
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before_slice), F.lit(0))).drop(
        "_total"
    )
    below = local.join(offsets, ["_slice", *groups]).select(
        *groups,
        F.col("_value").alias(value),
        (F.col("_offset") + F.col("_local_below")).cast("bigint").alias("below"),
    )
    return df.join(below, [*groups, value])


def percentile_rank(scored: DataFrame) -> DataFrame:
    """Each wallet's score, ``below`` (strictly lower scores) and ``percent_rank``."""
    n = scored.count()
    ranked = count_below(scored.select(WALLET, "credit_score"), "credit_score")
    denom = F.lit(float(max(n - 1, 1)))
    return ranked.select(
        WALLET,
        "credit_score",
        "below",
        (F.when(F.lit(n) <= 1, F.lit(0.0)).otherwise(F.col("below") / denom)).alias("percent_rank"),
    )


def ranks(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``rank`` = 1 + wallets of the same group with a strictly higher score."""
    negated = scored.withColumn("_neg", -F.col("credit_score"))
    return count_below(negated, "_neg", group_cols).withColumn("rank", F.col("below") + 1).drop("_neg", "below")


def score_quantiles(scored: DataFrame, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles, each an actual score, rank error about n/accuracy."""
    qs = scored.select(
        F.percentile_approx("credit_score", list(probabilities), accuracy).alias("_q")
    )
    return qs.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("_q").alias("score"))
        )
    )
