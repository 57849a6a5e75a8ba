"""Bands, histogram, ranking, formatting and quantiles on small built inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from creditlens.operators import reports


def _scores(spark, values):
    return spark.createDataFrame(
        [(f"w{i:04d}", float(v)) for i, v in enumerate(values)], "userWallet string, credit_score double"
    )


def test_band_edges(spark):
    df = _scores(spark, [0, 99.999, 100, 899.99, 900, 999.999, 1000])
    got = {r.credit_score: (r.band, r.score_range) for r in reports.with_band(df).collect()}
    assert got[0.0] == (1, "0-100")
    assert got[100.0] == (2, "101-200")
    assert got[999.999] == (10, "901-1000")
    assert got[1000.0] == (None, None)
    inc = {r.credit_score: r.band for r in reports.with_band(df, include_upper=True).collect()}
    assert inc[1000.0] == 10


def test_distribution_keeps_empty_bands(spark):
    bands = spark.createDataFrame(
        [(b, f"{0 if b == 1 else (b - 1) * 100 + 1}-{b * 100}") for b in range(1, 11)], "band int, score_range string"
    )
    df = _scores(spark, [5, 5, 150, 1000])
    rows = reports.score_distribution(df, bands).collect()
    assert [r.band for r in rows] == list(range(1, 11))
    assert [r.wallet_count for r in rows] == [2, 1, 0, 0, 0, 0, 0, 0, 0, 0]
    inc = reports.score_distribution(df, bands, include_upper=True).collect()
    assert sum(r.wallet_count for r in inc) == 4


def test_leaderboard_ties_and_text(spark):
    df = _scores(spark, [2.675, 1000, 0.125, 2.675, float("nan")])
    rows = reports.leaderboard(df, 10).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4]
    assert [r.userWallet for r in rows] == ["w0001", "w0000", "w0003", "w0002"]
    assert [r.score_text for r in rows] == ["1000.00", "2.67", "2.67", "0.12"]


def test_count_below_matches_brute_force(spark):
    rnd = random.Random(7)
    # Many ties and one value held by a third of the rows.
    values = [rnd.choice([1.0, 2.0, 3.5, 7.0]) for _ in range(300)] + [5.0] * 150 + [rnd.random() for _ in range(50)]
    df = _scores(spark, values).repartition(5)
    got = {r.userWallet: r.below for r in reports.count_below(df, "credit_score").collect()}
    for i, v in enumerate(values):
        assert got[f"w{i:04d}"] == sum(1 for u in values if u < v)


def test_ranks_per_group(spark):
    rows = [(g, f"w{i}", float(v)) for g in ("a", "b") for i, v in enumerate([3, 1, 3, 2] if g == "a" else [1, 1, 9])]
    df = spark.createDataFrame(rows, "card_id string, userWallet string, credit_score double")
    got = {(r.card_id, r.userWallet): r["rank"] for r in reports.ranks(df, ["card_id"]).collect()}
    assert got[("a", "w0")] == 1 and got[("a", "w2")] == 1 and got[("a", "w3")] == 3 and got[("a", "w1")] == 4
    assert got[("b", "w2")] == 1 and got[("b", "w0")] == 2


def test_percentile_rank(spark):
    df = _scores(spark, [10, 20, 20, 30])
    got = {r.credit_score: r.percent_rank for r in reports.percentile_rank(df).collect()}
    assert got == {10.0: 0.0, 20.0: 1 / 3, 30.0: 1.0}
    one = reports.percentile_rank(_scores(spark, [42])).collect()
    assert one[0].percent_rank == 0.0


def test_quantiles_within_rank_error(spark):
    values = [float(i) for i in range(1000)]
    rows = reports.score_quantiles(_scores(spark, values), [0.01, 0.5, 0.99]).collect()
    ranked = sorted(values)
    for r in rows:
        rank = ranked.index(r.score) + 1
        assert abs(rank - r.p * len(values)) <= 0.01 * len(values)


def test_cohort_profile_medians(spark):
    rows = [
        ("a", 100.0, 0, 10.0, 4.0, 1),
        ("b", 200.0, 1, 1.0, 6.0, 1),
        ("c", 800.0, 0, 0.5, 1.0, 1),
    ]
    df = spark.createDataFrame(
        rows,
        "userWallet string, credit_score double, liquidation_flag int, borrow_to_repay_ratio double, "
        "total_deposit_usd double, repay_count bigint",
    )
    for c in ("net_flow_usd", "activity_duration_days", "avg_daily_transactions", "borrow_count"):
        df = df.withColumn(c, F.lit(1.0))
    got = {r.cohort: r for r in reports.cohort_profile(df).collect()}
    assert set(got) == {"low", "high"}
    assert got["low"].wallets == 2 and got["low"].liquidated_share == 0.5
    assert got["low"].capped_ratio_share == 0.5
    assert got["low"].median_total_deposit_usd == 5.0


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.choice([1, 2, 2, 5, 9]))) for _ in range(201)] + [("b", float(v)) for v in (4, 1, 3, 10)]
    rows += [("c", 7.0), ("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double").repartition(3)
    got = {r.g: r.median for r in reports.exact_median(df, "x", ["g"]).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g and v is not None and v == v)
        n = len(vals)
        want = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[g] == want
    whole = reports.exact_median(df.where("g = 'b'"), "x").collect()[0].median
    assert whole == 3.5
