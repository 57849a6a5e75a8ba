"""The Spark jobs against the plain-Python model, on the odd table and on sf0.01."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from creditlens.operators import features as feat
from creditlens.operators import scoring
from creditlens.operators.prepare import prepare
from creditlens.sources import read_wallet_transactions
from tests import brute


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def _raw_rows(table_dir):
    return pq.read_table(f"{table_dir}/wallet_transactions.parquet").to_pylist()


@pytest.fixture(params=["odd", "sf0.01"])
def table_dir(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_prepared_values_match_model(spark, table_dir):
    got = {
        (r.logId, i): r
        for i, r in enumerate(
            prepare(read_wallet_transactions(spark, table_dir)).orderBy("logId", "amount").collect()
        )
    }
    by_log = {}
    for r in got.values():
        by_log.setdefault(r.logId, []).append(r)
    for raw in _raw_rows(table_dir):
        want = brute.prepare(raw)
        cands = by_log[raw["logId"]]
        assert any(
            _close(c.amount, want["amount"])
            and _close(c.assetPriceUSD, want["price"])
            and c.assetSymbol == brute.payload_symbol(raw["actionData"])
            for c in cands
        ), (raw["logId"], raw["actionData"])


def test_features_match_model(spark, table_dir):
    want = brute.features([brute.prepare(r) for r in _raw_rows(table_dir)])
    got = feat.wallet_features(prepare(read_wallet_transactions(spark, table_dir))).collect()
    assert {r.userWallet for r in got} == set(want)
    for r in got:
        w = want[r.userWallet]
        assert r.total_transactions == w["total_transactions"]
        for c in brute.COUNT:
            assert r[c] == w[c], (r.userWallet, c)
        for c in brute.USD + ("net_flow_usd", "borrow_to_repay_ratio", "avg_daily_transactions"):
            assert _close(r[c], w[c], rel=1e-9), (r.userWallet, c, r[c], w[c])
        assert r.activity_duration_days == w["activity_duration_days"]
        assert r.liquidation_flag == w["liquidation_flag"]
        if w["first"] is None:
            assert r.first_transaction_date is None
        else:
            assert abs(r.first_transaction_date.timestamp() - w["first"]) < 1e-6


def test_scores_match_model(spark, table_dir):
    want_f = brute.features([brute.prepare(r) for r in _raw_rows(table_dir)])
    want = brute.scores(want_f)
    features = feat.wallet_features(prepare(read_wallet_transactions(spark, table_dir))).cache()
    got = {r.userWallet: r.credit_score for r in scoring.score(features).collect()}
    assert set(got) == set(want)
    for w, s in got.items():
        assert abs(s - want[w]) < 1e-6, (w, s, want[w])
    assert max(got.values()) == 1000.0
    assert min(got.values()) == 0.0


def test_cohort_profile_matches_model(spark, table_dir):
    import statistics

    from creditlens.operators import reports

    want_f = brute.features([brute.prepare(r) for r in _raw_rows(table_dir)])
    want_s = brute.scores(want_f)
    features = feat.wallet_features(prepare(read_wallet_transactions(spark, table_dir))).cache()
    got = {r.cohort: r for r in reports.cohort_profile(scoring.score(features)).collect()}
    cohorts = {}
    for w, s in want_s.items():
        c = "low" if s < 300 else ("high" if s >= 700 else "middle")
        cohorts.setdefault(c, []).append(want_f[w])
    assert set(got) == set(cohorts)
    for c, fs in cohorts.items():
        assert got[c].wallets == len(fs)
        assert math.isclose(got[c].liquidated_share, sum(f["liquidation_flag"] for f in fs) / len(fs))
        for m in ("total_deposit_usd", "repay_count", "activity_duration_days", "borrow_count"):
            assert _close(got[c][f"median_{m}"], float(statistics.median(f[m] for f in fs)), rel=1e-9)
