"""Properties of the scoring chain on generated logs, and the shape of its plans."""

from __future__ import annotations

import contextlib
import io
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlens.operators import features as feat
from creditlens.operators import reports, scoring
from creditlens.operators.prepare import prepare

RAW = (
    "_id string, userWallet string, txHash string, logId string, timestamp double, "
    "action string, actionData string, createdAt string, updatedAt string"
)
ACTIONS = ["deposit", "borrow", "repay", "redeemunderlying", "liquidationcall", "swap", None, "Deposit"]

# Generated records: small wallets, shared hashes, whole-number amounts and prices
# (so every sum is exact whatever the order), some null wallets, times and actions.
record = st.fixed_dictionaries(
    {
        "userWallet": st.one_of(st.none(), st.sampled_from(["0xa", "0xb", "0xc", "0xd", "0xA"])),
        "txHash": st.one_of(st.none(), st.sampled_from([f"0x{i}" for i in range(6)])),
        "timestamp": st.one_of(st.none(), st.integers(1617235200, 1630000000).map(float)),
        "action": st.sampled_from(ACTIONS),
        "amount": st.integers(0, 1000),
        "price": st.integers(0, 5),
    }
)


def _frame(spark, recs):
    rows = [
        (
            json.dumps({"$oid": f"{i:024x}"}),
            r["userWallet"],
            r["txHash"],
            f"log{i}",
            r["timestamp"],
            r["action"],
            json.dumps({"amount": str(r["amount"]), "assetPriceUSD": str(r["price"]), "assetSymbol": "DAI"}),
            None,
            None,
        )
        for i, r in enumerate(recs)
    ]
    return spark.createDataFrame(rows, RAW)


def _scored(raw):
    return scoring.score(feat.wallet_features(prepare(raw)), keep_raw=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_scoring_properties(spark, recs):
    raw = _frame(spark, recs)
    scored = _scored(raw).cache()
    rows = scored.collect()
    wallets = {r["userWallet"] for r in recs if r["userWallet"] is not None}
    # One row per non-null wallet.
    assert sorted(r.userWallet for r in rows) == sorted(wallets)
    if not rows:
        return
    scores = [r.credit_score for r in rows]
    # Scores span exactly 0..1000, or are all 500.
    assert (min(scores) == 0.0 and max(scores) == 1000.0) or set(scores) == {500.0}
    # Row order and partitioning do not change any score.
    shuffled = {r.userWallet: r.credit_score for r in _scored(raw.orderBy(F.rand(5)).repartition(3)).collect()}
    assert shuffled == {r.userWallet: r.credit_score for r in rows}
    # The histogram plus the wallets at exactly 1000 counts every wallet.
    bands = spark.createDataFrame([(b, str(b)) for b in range(1, 11)], "band int, score_range string")
    hist = sum(r.wallet_count for r in reports.score_distribution(scored, bands).collect())
    assert hist + sum(1 for s in scores if s == 1000.0) == len(rows)
    # Contributions add up to the raw score.
    contrib = {}
    for c in scoring.contributions(feat.wallet_features(prepare(raw))).collect():
        contrib[c.userWallet] = contrib.get(c.userWallet, 0.0) + c.contribution
    for r in rows:
        assert abs(contrib[r.userWallet] - r.raw_score) < 1e-12


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_feature_plan_is_one_aggregation_without_python_or_joins(spark, odd_dir):
    from creditlens.sources import read_wallet_transactions

    plan = _plan(feat.wallet_features(prepare(read_wallet_transactions(spark, odd_dir))))
    assert "Join" not in plan
    assert "Python" not in plan and "Pandas" not in plan
    assert "Window" not in plan
    assert "PushedFilters: [IsNotNull(userWallet)]" in plan


def test_ranking_plan_has_no_unpartitioned_window(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("userWallet"), (F.col("id") % 7).cast("double").alias("credit_score"))
    plan = _plan(reports.percentile_rank(df))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "_slice" in line or "card_id" in line
    assert "Python" not in plan
