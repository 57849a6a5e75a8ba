"""Scorecards, validation reports, asset views and export ingestion."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditlens.config import DEFAULT_CARD, Scorecard, Term
from creditlens.operators import assets, cards, checks, scoring
from creditlens.operators import features as feat
from creditlens.operators.prepare import StrictPreparationError, prepare, violations
from creditlens.plans import core
from creditlens.sources import read_scorecards, read_wallet_transactions
from tests import brute


def _features(spark, table_dir):
    return feat.wallet_features(prepare(read_wallet_transactions(spark, table_dir))).cache()


def test_cards_load_in_position_order(spark, odd_dir):
    loaded = {c.card_id: c.terms for c in cards.card_terms(read_scorecards(spark, odd_dir)).collect()}
    assert tuple(Term(t.feature, t.scaling, t.weight) for t in loaded["default"]) == DEFAULT_CARD.terms
    assert loaded["with_flashloans"][-1].feature == "total_flashloan_usd"


def test_card_table_of_many_terms_scores_like_single_cards(spark, odd_dir):
    f = _features(spark, odd_dir)
    terms = DEFAULT_CARD.terms + (Term("total_flashloan_usd", "benefit", 0.05),)
    schema = "card_id string, position int, feature string, scaling string, weight double"
    rows = [(f"card{k}", i, t.feature, t.scaling, t.weight * k) for k in (1, 2) for i, t in enumerate(terms, 1)]
    # One card of 12,000 terms: a tiny part of each weight, many times over.
    rows += [("long", i, t.feature, t.scaling, t.weight / 1500) for i, t in enumerate(DEFAULT_CARD.terms * 1500, 1)]
    got = {(r.card_id, r.userWallet): r for r in cards.score_card_table(f, spark.createDataFrame(rows, schema)).collect()}
    expected = scoring.score_cards(f, [DEFAULT_CARD]).collect()
    assert len(got) == 3 * len(expected)
    for r in expected:
        assert got["card1", r.userWallet].raw_score == r.raw_score
        for card in ("card1", "card2", "long"):
            assert abs(got[card, r.userWallet].credit_score - r.credit_score) < 1e-6


def test_card_with_unknown_scaling_fails(spark, odd_dir):
    schema = "card_id string, position int, feature string, scaling string, weight double"
    table = spark.createDataFrame([("bad", 1, "repay_count", "bonus", 1.0)], schema)
    with pytest.raises(Exception, match="unknown scaling in scorecard bad"):
        cards.score_card_table(_features(spark, odd_dir), table).collect()


def test_custom_weights_match_model_and_scale_law(spark, odd_dir):
    f = _features(spark, odd_dir)
    doubled = Scorecard(terms=tuple(Term(t.feature, t.scaling, t.weight * 2) for t in DEFAULT_CARD.terms), card_id="x2")
    extra = Scorecard(terms=DEFAULT_CARD.terms + (Term("total_flashloan_usd", "benefit", 0.05),), card_id="extra")
    got = scoring.score_cards(f, [DEFAULT_CARD, doubled, extra]).collect()
    by = {(r.card_id, r.userWallet): r.credit_score for r in got}
    model = brute.scores(brute.features([brute.prepare(r) for r in pq.read_table(f"{odd_dir}/wallet_transactions.parquet").to_pylist()]))
    for w, s in model.items():
        assert abs(by[("default", w)] - s) < 1e-6
        assert abs(by[("x2", w)] - s) < 1e-6
        assert abs(by[("extra", w)] - s) < 1e-6


def test_scorecard_checks(spark):
    rows = [
        ("ok", 1, "repay_count", "benefit", 0.5), ("ok", 2, "borrow_count", "penalty", 0.5),
        ("bad", 1, "Repay_count", "benefit", 0.5), ("bad", 3, "x", "bonus", 0.2), ("bad", 3, "y", "flag", 0.2),
    ]
    df = spark.createDataFrame(rows, "card_id string, position int, feature string, scaling string, weight double")
    got = {r.card_id: r for r in cards.scorecard_checks(df).collect()}
    assert got["ok"].sums_to_one and got["ok"].positions_ok and got["ok"].unknown_features == []
    assert got["bad"].unknown_features == ["Repay_count", "x", "y"]
    assert got["bad"].bad_scaling == 1 and not got["bad"].positions_ok and not got["bad"].sums_to_one


def test_ablation_cards_zero_one_term_each():
    out = cards.ablation_cards(DEFAULT_CARD)
    assert [c.card_id for c in out] == list(DEFAULT_CARD.features)
    for i, c in enumerate(out):
        assert [t.weight for t in c.terms][i] == 0.0
        assert sum(t.weight for t in c.terms) == pytest.approx(1 - DEFAULT_CARD.terms[i].weight)


def test_dropped_row_summary_matches_model(spark, odd_dir):
    raw_rows = pq.read_table(f"{odd_dir}/wallet_transactions.parquet").to_pylist()
    got = {r.reason: r.rows for r in checks.dropped_row_summary(read_wallet_transactions(spark, odd_dir)).collect()}
    assert list(got) == list(checks.DROP_REASONS)
    assert got["null_wallet"] == sum(r["userWallet"] is None for r in raw_rows)
    assert got["payload_not_object"] == sum(brute.parse_object(r["actionData"]) is None for r in raw_rows)
    assert got["symbol_unknown"] == sum(brute.payload_symbol(r["actionData"]) == "UNKNOWN" and (brute.parse_object(r["actionData"]) is None or "assetSymbol" not in brute.parse_object(r["actionData"])) for r in raw_rows)
    ids = [r["logId"] for r in raw_rows]
    assert got["extra_copy"] == len(ids) - len(set(ids))


def test_duplicates_and_variants(spark, odd_dir):
    raw_rows = pq.read_table(f"{odd_dir}/wallet_transactions.parquet").to_pylist()
    dup = {r.logId: r for r in checks.duplicate_records(read_wallet_transactions(spark, odd_dir)).collect()}
    counts = {}
    for r in raw_rows:
        counts.setdefault(r["logId"], []).append(tuple(sorted(r.items())))
    want = {k: v for k, v in counts.items() if len(v) > 1}
    assert set(dup) == set(want)
    for k, v in want.items():
        assert dup[k].copies == len(v) and dup[k].identical == (len(set(v)) == 1)
    variants = {r.canonical_wallet: r for r in checks.wallet_address_variants(read_wallet_transactions(spark, odd_dir)).collect()}
    spell = {}
    for r in raw_rows:
        if r["userWallet"] is not None:
            spell.setdefault(r["userWallet"].strip().lower(), []).append(r["userWallet"])
    assert set(variants) == {k for k, v in spell.items() if len(set(v)) > 1}


def test_decimal_adjustment(spark):
    # Made-up rows: a listed symbol with spaces and lower case, an unlisted one, an unknown one.
    tx = spark.createDataFrame(
        [("w", "deposit", 2_000_000.0, " usdc ", 1.0), ("w", "deposit", 5.0, "GHST", 3.0), ("w", "borrow", 1e18, "UNKNOWN", 2.0)],
        "userWallet string, action string, amount double, assetSymbol string, assetPriceUSD double",
    ).withColumn("amountUSD", F.col("amount") * F.col("assetPriceUSD"))
    reserves = spark.createDataFrame([("USDC", 6), ("DAI", 18)], "asset_symbol string, decimals int")
    got = [r.amountUSD for r in assets.decimal_adjusted(tx, reserves).collect()]
    assert got == [2.0, 0.0, 0.0]
    per_asset = assets.wallet_asset_usd(tx, reserves).collect()
    assert [(r.asset_symbol, r.rows, r.deposit_usd) for r in per_asset] == [("USDC", 1, 2.0)]


def test_stable_exposure(spark):
    # Made-up rows: a stablecoin in lower case with spaces, a volatile asset, an
    # unlisted symbol, a reserve with no stable flag and a wallet that never borrows.
    tx = spark.createDataFrame(
        [
            ("a", "deposit", 3_000_000.0, " usdc ", 1.0),
            ("a", "borrow", 1_000_000.0, "USDC", 1.0),
            ("a", "borrow", 2e18, "WETH", 1.5),
            ("a", "deposit", 7.0, "GHST", 2.0),
            ("b", "deposit", 1e8, "WBTC", 2.0),
            ("b", "repay", 1e18, "MYST", 4.0),
            (None, "borrow", 1e6, "USDC", 1.0),
        ],
        "userWallet string, action string, amount double, assetSymbol string, assetPriceUSD double",
    )
    reserves = spark.createDataFrame(
        [("USDC", 6, True), ("WETH", 18, False), ("WBTC", 8, False), ("MYST", 18, None)],
        "asset_symbol string, decimals int, stable boolean",
    )
    got = {r.userWallet: r for r in assets.wallet_stable_exposure(assets.wallet_asset_usd(tx, reserves), reserves).collect()}
    assert set(got) == {"a", "b"}
    a, b = got["a"], got["b"]
    assert (a.stable_deposit_usd, a.volatile_deposit_usd) == (3.0, 0.0)
    assert (a.stable_borrow_usd, a.volatile_borrow_usd) == (1.0, 3.0)
    assert a.stable_borrow_share == 0.25
    assert (b.stable_deposit_usd, b.volatile_deposit_usd, b.stable_borrow_usd, b.volatile_borrow_usd) == (0.0, 2.0, 0.0, 0.0)
    assert b.stable_borrow_share is None


def test_strict_prepare(spark, odd_dir):
    raw = read_wallet_transactions(spark, odd_dir)
    found = violations(raw).count()
    if found:
        with pytest.raises(StrictPreparationError):
            prepare(raw, strict=True)
    clean = raw.join(violations(raw).select("logId"), "logId", "left_anti")
    assert prepare(clean, strict=True).count() == clean.count()


def test_leaderboard_job_on_data(spark, small_dir):
    rows = core.leaderboard(spark, small_dir).collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert rows[0].credit_score == 1000.0 and rows[0].score_text == "1000.00"
    assert all(a.credit_score >= b.credit_score for a, b in zip(rows, rows[1:]))


def test_score_moves_and_segments(spark):
    from datetime import datetime, timezone

    from creditlens.plans.analysis import score_moves, segment_profile

    c = [datetime(2021, m, 1, tzinfo=timezone.utc) for m in (5, 6, 7)]
    hist = spark.createDataFrame(
        [("a", c[0], 100.0), ("a", c[1], 250.0), ("a", c[2], 240.0), ("b", c[1], 0.0), ("b", c[2], 1000.0)],
        "userWallet string, cutoff timestamp, credit_score double",
    )
    got = {(r.userWallet, r.cutoff.month): (r.change, r.large_move) for r in score_moves(hist).collect()}
    assert got == {("a", 6): (150.0, True), ("a", 7): (-10.0, False), ("b", 7): (1000.0, True)}
    scored = spark.createDataFrame(
        [("w1", 1, 3, 1, 10.0), ("w2", 0, 2, 0, 20.0), ("w3", 0, 0, 4, 30.0), ("w4", 0, 0, 5, 50.0), ("w5", 0, 0, 0, 5.0)],
        "userWallet string, liquidation_flag int, borrow_count bigint, deposit_count bigint, credit_score double",
    )
    seg = {r.segment: r for r in segment_profile(scored).collect()}
    assert {k: v.wallets for k, v in seg.items()} == {"liquidated": 1, "borrower": 1, "depositor": 2, "other": 1}
    assert seg["depositor"].median_score == 40.0 and seg["depositor"].mean_score == 40.0
