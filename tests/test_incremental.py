"""Merges, upserts, streams and per-cut-off history against whole-table recomputation."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditlens.operators import features as feat
from creditlens.operators import merge, scoring
from creditlens.operators.prepare import prepare
from creditlens.plans.analysis import features_at_cutoffs, MONTH_STARTS
from creditlens.sources import read_wallet_transactions
from creditlens.streaming import daily_action_totals_stream, streaming_scores, wallet_features_stream
from creditlens.operators.checks import daily_action_totals

KEY_COLS = ("total_transactions", "deposit_count", "borrow_count", "repay_count", "redeem_count",
            "liquidation_count", "activity_duration_days", "liquidation_flag")
FLOAT_COLS = ("total_deposit_usd", "total_borrow_usd", "total_repay_usd", "total_redeem_usd",
              "total_liquidation_usd", "avg_daily_transactions", "net_flow_usd", "borrow_to_repay_ratio")


def assert_same_features(got, want, key=("userWallet",)):
    g = {tuple(r[k] for k in key): r for r in got.collect()}
    w = {tuple(r[k] for k in key): r for r in want.collect()}
    assert set(g) == set(w)
    for k, r in g.items():
        e = w[k]
        for c in KEY_COLS:
            assert r[c] == e[c], (k, c, r[c], e[c])
        for c in FLOAT_COLS:
            assert math.isclose(r[c], e[c], rel_tol=1e-9, abs_tol=1e-6), (k, c, r[c], e[c])
        assert r.first_transaction_date == e.first_transaction_date
        assert r.last_transaction_date == e.last_transaction_date


def _split_log(spark, table_dir, folder, parts=4):
    """Write the log as ``parts`` files in arrival order, for streaming."""
    raw = read_wallet_transactions(spark, table_dir)
    table = pq.read_table(f"{table_dir}/wallet_transactions.parquet")
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return raw


def test_records_without_a_place_are_applied_once(spark):
    schema = "source_file string, line_no long, userWallet string"
    batch = spark.createDataFrame([("a", 1, "w"), (None, 1, "w"), (None, None, "w"), ("a", 2, "w")], schema)
    assert merge.records_to_add(batch, batch, ("source_file", "line_no")).count() == 0
    assert merge.records_to_add(batch, batch.where("line_no = 1"), ("source_file", "line_no")).count() == 2
    assert merge.records_to_add(batch, batch.limit(0), ("source_file", "line_no")).count() == 4


def test_transaction_merge_rules(spark):
    cols = "_id string, userWallet string, txHash string, timestamp timestamp, action string, " \
           "createdAt timestamp, updatedAt timestamp, amount double, assetSymbol string, " \
           "assetPriceUSD double, amountUSD double, logId string"
    t = lambda s: F.to_timestamp(F.lit(s))
    existing = spark.createDataFrame(
        [("a", "w1", "h1", None, "deposit", None, None, 1.0, "X", 1.0, 1.0, "L1"),
         ("b", "w1", "h2", None, "deposit", None, None, 2.0, "X", 1.0, 2.0, "L2"),
         ("c", "w1", "h3", None, "deposit", None, None, 3.0, "X", 1.0, 3.0, "L3")], cols
    ).withColumn("updatedAt", F.when(F.col("logId") == "L1", t("2021-05-01 00:00:00"))
                 .when(F.col("logId") == "L2", t("2021-05-01 00:00:00")))
    batch = spark.createDataFrame(
        [(1, "a2", "w1", "h1", None, "repay", None, None, 9.0, "X", 1.0, 9.0, "L1"),
         (2, "b2", "w1", "h2", None, "repay", None, None, 9.0, "X", 1.0, 9.0, "L2"),
         (3, "d1", "w2", "h4", None, "repay", None, None, 9.0, "X", 1.0, 9.0, "L4"),
         (4, "d2", "w2", "h4", None, "repay", None, None, 9.0, "X", 1.0, 9.0, "L4"),
         (5, "e", "w2", "h5", None, "repay", None, None, 9.0, "X", 1.0, 9.0, None)],
        "line_no bigint, " + cols,
    ).withColumn("updatedAt", F.when(F.col("line_no") == 1, t("2021-06-01 00:00:00"))
                 .when(F.col("line_no") == 2, t("2021-05-01 00:00:00")))
    merged = merge.merge_transactions(existing, batch)
    got = {r.logId: r._id for r in merged.collect()}
    # L1: later batch wins; L2: equal keeps existing; L3 untouched; L4: highest line_no; null logId dropped.
    assert got == {"L1": "a2", "L2": "b", "L3": "c", "L4": "d2"}
    again = {r.logId: r._id for r in merge.merge_transactions(merged, batch).collect()}
    assert again == got


def _assert_same_scores(got, want):
    scores = [{r.userWallet: r.credit_score for r in df.collect()} for df in (got, want)]
    assert scores[0].keys() == scores[1].keys()
    assert all(math.isclose(scores[0][w], scores[1][w], rel_tol=1e-9, abs_tol=1e-6) for w in scores[0])


def _assert_same_days(got, want):
    days = [{(r.day, r.action): r for r in df.collect()} for df in (got, want)]
    assert days[0].keys() == days[1].keys()
    for key, row in days[0].items():
        assert (row.rows, row.wallets) == (days[1][key].rows, days[1][key].wallets)
        assert math.isclose(row.usd_total, days[1][key].usd_total, rel_tol=1e-9, abs_tol=1e-6)


STREAMS = {
    "features": (wallet_features_stream, feat.wallet_features, assert_same_features),
    "scores": (streaming_scores, lambda tx: scoring.score(feat.wallet_features(tx)), _assert_same_scores),
    "days": (daily_action_totals_stream, daily_action_totals, _assert_same_days),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_and_equals_the_batch_job(spark, odd_dir, scratch, name):
    stream, batch_job, assert_same = STREAMS[name]
    src, root = f"{scratch}/log", f"{scratch}/stream"
    tx = prepare(_split_log(spark, odd_dir, src, parts=4))
    run = lambda: stream(spark, odd_dir, root=root, source=src, files_per_batch=2)
    # The first run sees only part of the log; the second resumes with the rest.
    os.rename(f"{src}/part-003.parquet", f"{scratch}/held.parquet")
    run()
    os.rename(f"{scratch}/held.parquet", f"{src}/part-003.parquet")
    want = batch_job(tx).cache()
    assert_same(run(), want)
    # A third run with nothing new changes nothing.
    assert_same(run(), want)
    # Nor does a batch that was written, but not yet noted as done when the run stopped.
    noted = f"{root}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(noted) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{noted}/{name}")
    assert_same(run(), want)


def test_features_at_cutoffs_equal_filtered_features(spark, odd_dir):
    tx = prepare(read_wallet_transactions(spark, odd_dir)).cache()
    got = features_at_cutoffs(tx, MONTH_STARTS).cache()
    for cut in MONTH_STARTS[:2] + MONTH_STARTS[-1:]:
        want = feat.wallet_features(tx.where(F.col("timestamp") < F.lit(cut)))
        mine = got.where(F.col("cutoff") == F.lit(cut)).drop("cutoff")
        assert_same_features(mine, want)
