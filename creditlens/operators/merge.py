"""Merging new records into existing tables.

* ``merge_transactions``: upsert typed records into a transaction table keyed
  by ``logId`` (the later ``updatedAt`` wins; ties keep the existing row).
* ``upsert_wallet_features``: renew the rows of a wallet feature table whose
  wallets have new records, so that it equals the feature table of all records.
* ``records_to_add``: leaves out records that an earlier batch brought, so that
  a batch can be applied again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.config import PREPARED_COLUMNS
from creditlens.operators.features import drop_null_keys, wallet_features

WALLET = "userWallet"


def latest_per_record(batch: DataFrame, order: Sequence[str] = ("updatedAt", "line_no")) -> DataFrame:
    """One row per non-null logId: the one with the greatest ``order`` values.

    Null sorts lowest. Each task keeps one row per record before the shuffle.
    """
    cols = [c for c in batch.columns]
    chosen = batch.where(F.col("logId").isNotNull()).groupBy("logId").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_r")
    )
    return chosen.select(*[F.col("_r")[c].alias(c) for c in cols])


def merge_transactions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``existing`` keyed by ``logId``.

    Several batch rows with one logId count as one (latest ``updatedAt``, then
    highest ``line_no``). A logId in both keeps the batch version only if its
    ``updatedAt`` is strictly later; equal or null keeps the existing row.
    Merging the same batch again changes nothing.
    """
    cols = list(PREPARED_COLUMNS)
    b = latest_per_record(batch).select(*cols)
    e = existing.where(F.col("logId").isNotNull()).select(*cols)
    # A missing row on either side is detected by a marker column, not by null values.
    joined = e.withColumn("_in_e", F.lit(True)).alias("e").join(
        b.withColumn("_in_b", F.lit(True)).alias("b"), "logId", "full_outer"
    )
    later = F.col("b.updatedAt") > F.col("e.updatedAt")
    take_batch = F.col("e._in_e").isNull() | (F.col("b._in_b").isNotNull() & F.coalesce(later, F.lit(False)))
    return joined.select(
        *[
            (F.col("logId") if c == "logId" else F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"e.{c}"))).alias(c)
            for c in cols
        ]
    )


def records_to_add(batch: DataFrame, applied: DataFrame, record_key: Sequence[str]) -> DataFrame:
    """The records of ``batch`` whose ``record_key`` (nulls are equal) is not in ``applied``."""
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in record_key]
    return batch.alias("b").join(applied.select(*record_key).distinct().alias("a"), same, "left_anti")


def upsert_wallet_features(features: DataFrame, earlier: DataFrame, added: DataFrame) -> DataFrame:
    """The feature table after the records ``added`` follow the records ``earlier``.

    ``features`` is the table of ``earlier``, or one that already holds some of the new
    records: wallets with new records are derived from all of their records, never added
    to. So an upsert that stopped half-way can be repeated. Other wallets keep their rows.
    """
    columns = [WALLET, "txHash", "timestamp", "action", "amountUSD"]
    touched = drop_null_keys(added).select(WALLET).distinct()
    records = earlier.select(*columns).join(touched, WALLET, "left_semi").unionByName(added.select(*columns))
    return features.join(touched, WALLET, "left_anti").unionByName(wallet_features(records))
