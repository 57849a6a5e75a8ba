"""A hand-worked ledger, operator edge cases and degenerate populations.

Every record here is made up for the test; expected values are worked out by
hand from the scoring rules.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from creditlens.functions import (
    at_least,
    at_most,
    elapsed_days,
    finite_or_zero,
    format_score,
    guarded_ratio,
)
from creditlens.operators import features as feat
from creditlens.operators import reports, scoring
from creditlens.operators.prepare import StrictPreparationError, prepare

RAW = (
    "_id string, userWallet string, txHash string, logId string, timestamp double, "
    "action string, actionData string, createdAt string, updatedAt string"
)
T0 = 1617235200  # 2021-04-01 00:00 UTC

# (wallet, hash, offset seconds, action, amount, price); None = key absent.
LEDGER = [
    ("0xa", "t01", 0, "deposit", 1000, 1),
    ("0xa", "t02", 86400, "borrow", 200, 1),
    ("0xa", "t03", 432000, "repay", 100, 1),
    ("0xa", "t04", 864000, "repay", 100, 1),
    ("0xb", "t05", 0, "deposit", 250, 2),
    ("0xb", "t05", 0, "borrow", 300, 1),
    ("0xb", "t06", 172800, "borrow", 100, 1),
    ("0xb", "t07", 259200, "repay", 20, 1),
    ("0xb", "t08", 431999, "liquidationcall", None, None),
    ("0xc", "t09", 0, "deposit", 100, 1),
    ("0xc", "t10", 3600, "transfer", 7, 1),
    ("0xd", "t11", 82800, "borrow", 50, 1),
    ("0xd", "t12", 176400, "redeemunderlying", 250, 1),
    ("0xe", "t13", 0, None, None, None),
    (None, "t14", 0, "deposit", 9999, 1),
]


def _payload(amount, price):
    p = {"assetSymbol": "USDC"}
    if amount is not None:
        p["amount"] = str(amount)
    if price is not None:
        p["assetPriceUSD"] = str(price)
    return json.dumps(p) if amount is not None or price is not None else "{}"


def ledger(spark, rows=LEDGER):
    data = [
        (
            json.dumps({"$oid": f"{i:024d}"}),
            w,
            h,
            f"{h}_{i}",
            float(T0 + off),
            a,
            _payload(amt, price),
            json.dumps({"$date": "2021-04-01T00:00:00.123Z"}),
            None,
        )
        for i, (w, h, off, a, amt, price) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(data, RAW)


def test_golden_features(spark):
    got = {r.userWallet: r for r in feat.wallet_features(prepare(ledger(spark))).collect()}
    want = {
        "0xa": (4, (1, 1, 2, 0, 0), (1000, 200, 200, 0, 0), 10, 0.4, 1000, 1, 0),
        "0xb": (4, (1, 2, 1, 0, 1), (500, 400, 20, 0, 0), 4, 1, 500, 10, 1),
        "0xc": (2, (1, 0, 0, 0, 0), (100, 0, 0, 0, 0), 1, 2, 100, 0, 0),
        "0xd": (2, (0, 1, 0, 1, 0), (0, 50, 0, 250, 0), 1, 2, -250, 1, 0),
        "0xe": (1, (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), 1, 1, 0, 0, 0),
    }
    assert set(got) == set(want)
    counts = ("deposit_count", "borrow_count", "repay_count", "redeem_count", "liquidation_count")
    usd = ("total_deposit_usd", "total_borrow_usd", "total_repay_usd", "total_redeem_usd", "total_liquidation_usd")
    for w, (tx, c, u, days, rate, net, ratio, flag) in want.items():
        r = got[w]
        assert r.total_transactions == tx
        assert tuple(r[k] for k in counts) == c
        assert tuple(r[k] for k in usd) == tuple(float(x) for x in u)
        assert (r.activity_duration_days, r.avg_daily_transactions, r.net_flow_usd) == (days, rate, net)
        assert (r.borrow_to_repay_ratio, r.liquidation_flag) == (ratio, flag)


def test_golden_scores_bands_and_leaderboard(spark):
    features = feat.wallet_features(prepare(ledger(spark))).cache()
    scored = scoring.score(features, keep_raw=True).cache()
    got = {r.userWallet: (r.raw_score, r.credit_score) for r in scored.collect()}
    want = {
        "0xa": (0.915, 1000.0),
        "0xb": (0.367083, 157.051282),
        "0xc": (0.367, 156.923077),
        "0xd": (0.265, 0.0),
        "0xe": (0.29875, 51.923077),
    }
    for w, (raw, score) in want.items():
        assert abs(got[w][0] - raw) < 1e-6 and abs(got[w][1] - score) < 1e-6, w
    assert got["0xa"][1] == 1000.0
    scaled = {r.userWallet: r for r in scoring.scaled_features(features).collect()}
    assert abs(scaled["0xb"].scaled_activity_duration_days - 1 / 3) < 1e-12
    assert scaled["0xc"].scaled_net_flow_usd == pytest.approx(0.28)
    labels = {r.userWallet: r.score_range for r in reports.with_band(scored).collect()}
    assert labels == {"0xa": None, "0xb": "101-200", "0xc": "101-200", "0xd": "0-100", "0xe": "0-100"}
    bands = spark.createDataFrame([(b, str(b)) for b in range(1, 11)], "band int, score_range string")
    assert [r.wallet_count for r in reports.score_distribution(scored, bands).collect()] == [2, 2] + [0] * 8
    inclusive = reports.score_distribution(scored, bands, include_upper=True).collect()
    assert inclusive[-1].wallet_count == 1
    assert [r.userWallet for r in reports.leaderboard(scored).collect()] == ["0xa", "0xb", "0xc", "0xe", "0xd"]


def test_record_edge_cases(spark):
    rows = [
        ("a", {"$oid": "x1"}, 1617235200.5, {"amount": "5"}, {"$date": "2021-04-01T02:00:00.123+02:00"}),
        ("b", {}, None, {"amount": " 1e3 ", "assetSymbol": None}, "2021-04-01T00:00:00Z"),
        ("c", None, None, {"amount": "30100000000000000000000000", "assetSymbol": ""}, {}),
        ("d", None, None, "oops", {"$date": "junk"}),
        ("e", None, None, [1, 2], None),
        ("f", None, None, {}, None),
        ("g", None, None, {"amount": 5}, None),
    ]
    data = [
        (None if oid is None else json.dumps(oid), "0xw", "h", log, ts, "deposit",
         json.dumps(p), None if d is None else json.dumps(d), None)
        for log, oid, ts, p, d in rows
    ]
    got = {r.logId: r for r in prepare(spark.createDataFrame(data, RAW)).collect()}
    assert got["a"]._id == "x1" and got["b"]._id is None and got["c"]._id is None
    assert got["a"].timestamp.timestamp() == 1617235200.5
    assert got["a"].createdAt.timestamp() == pytest.approx(1617235200.123)
    assert got["b"].createdAt is None and got["c"].createdAt is None and got["d"].createdAt is None
    assert [got[k].amount for k in "abcdefg"] == [5.0, 1000.0, 3.01e25, 0.0, 0.0, 0.0, 5.0]
    assert got["b"].assetSymbol is None and got["c"].assetSymbol == ""
    assert {got[k].assetSymbol for k in "adef"} == {"UNKNOWN"}
    bad = ledger(spark).limit(1).withColumn("actionData", F.lit('{"amount": "abc"}'))
    with pytest.raises(StrictPreparationError):
        prepare(bad, strict=True)


def test_column_function_edges(spark):
    spans = spark.createDataFrame([(s,) for s in (0, 86399, 172799, 172800)], "s long")
    t = F.timestamp_seconds(F.lit(T0))
    days = spans.select(at_least(elapsed_days(t, F.timestamp_seconds(F.lit(T0) + F.col("s"))), 1).alias("d"))
    assert [r.d for r in days.collect()] == [1, 1, 1, 2]
    pairs = spark.createDataFrame(
        [(0.0, 0.0), (5.0, 0.0), (0.0, 5.0), (5.0, 10.0), (500.0, 1.0), (float("inf"), 1.0)], "b double, r double"
    )
    ratio = at_most(finite_or_zero(guarded_ratio(F.col("b"), F.col("r"))), 10.0)
    assert [r[0] for r in pairs.select(ratio).collect()] == [0.0, 1.0, 0.0, 0.5, 10.0, 0.0]
    texts = spark.createDataFrame([(0.125,), (2.675,), (1000.0,)], "x double").select(format_score(F.col("x")))
    assert [r[0] for r in texts.collect()] == ["0.12", "2.67", "1000.00"]


def test_degenerate_populations(spark):
    def scores(rows):
        return {r.userWallet: r.credit_score for r in scoring.score(feat.wallet_features(prepare(ledger(spark, rows)))).collect()}

    lone = [("0xa", f"t{i}", i * 86400, a, 10, 1) for i, a in enumerate(["deposit", "borrow", "repay", "redeemunderlying"])]
    assert scores(lone) == {"0xa": 500.0}
    flat = [(w, h, 0, a, amt, p) for (w, h, _, a, amt, p) in LEDGER]
    assert all(math.isfinite(s) for s in scores(flat).values())
    tie = [
        ("0xa", "h1", 0, "borrow", 0, 1), ("0xa", "h2", 0, "repay", 0, 1), ("0xa", "h3", 0, "liquidationcall", None, None),
        ("0xb", "h4", 0, "deposit", 0, 1), ("0xb", "h5", 172800, "redeemunderlying", 0, 1),
    ]
    assert scores(tie) == {"0xa": 500.0, "0xb": 500.0}
    negative = [("0xa", "h1", 0, "redeemunderlying", 10, 1), ("0xb", "h2", 0, "redeemunderlying", 50, 1)]
    scaled = scoring.scaled_features(feat.wallet_features(prepare(ledger(spark, negative)))).collect()
    assert {r.scaled_net_flow_usd for r in scaled} == {0.0}
    all_liquidated = [("0xa", "h1", 0, "liquidationcall", None, None), ("0xb", "h2", 0, "liquidationcall", None, None)]
    assert all(math.isfinite(s) for s in scores(all_liquidated).values())
    no_redeem = [r for i, r in enumerate(LEDGER, start=1) if i != 13]
    f = {r.userWallet: r for r in feat.wallet_features(prepare(ledger(spark, no_redeem))).collect()}
    assert f["0xd"].total_redeem_usd == 0.0
