"""Validation reports over the raw log and export batches.

These jobs never change the data: they count and list what scoring ignores,
defaults, or would count twice, so that users can see what scores leave out.
Every report is a grouped aggregate (partial per task, merged after one
shuffle); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import utc_day

from creditlens.config import ACTION_NAMES
from creditlens.functions import (
    canonical_wallet,
    epoch_time,
    json_map,
    payload_has,
    strict_number,
    wrapped_date,
)
from creditlens.sources.json_export import is_blank, is_record

WALLET = "userWallet"
_DAY_SECONDS = 86_400


def duplicate_records(raw: DataFrame) -> DataFrame:
    """logIds found on more than one row: number of copies and whether all are identical.

    First counts rows per logId (only ids travel through the shuffle), then
    compares the full rows of the repeated ids only.
    """
    repeated = (
        raw.groupBy("logId").agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    )
    whole_row = F.struct(*[F.col(c) for c in raw.columns])
    variants = (
        raw.join(repeated.select("logId"), "logId", "left_semi")
        .groupBy("logId")
        .agg(F.count_distinct(whole_row).alias("_variants"))
    )
    return repeated.join(variants, "logId").select(
        "logId",
        F.col("copies").cast("bigint"),
        (F.col("_variants") == 1).alias("identical"),
    )


def late_arrivals(raw: DataFrame, max_lag_seconds: float = _DAY_SECONDS) -> DataFrame:
    """Records ingested more than ``max_lag_seconds`` after their event time, one per logId."""
    created = wrapped_date("createdAt")
    event = epoch_time(F.col("timestamp"))
    lag = (F.unix_micros(created) - F.unix_micros(event)) / F.lit(1_000_000.0)
    return (
        raw.select("logId", WALLET, event.alias("event_time"), created.alias("created_at"), lag.alias("lag_seconds"))
        .where(F.col("lag_seconds") > F.lit(float(max_lag_seconds)))
        .dropDuplicates(["logId"])
    )


def wallet_address_variants(raw: DataFrame) -> DataFrame:
    """Canonical addresses (trimmed, lower case) written in more than one raw spelling."""
    return (
        raw.where(F.col(WALLET).isNotNull())
        .groupBy(canonical_wallet(F.col(WALLET)).alias("canonical_wallet"))
        .agg(F.count_distinct(WALLET).alias("spellings"), F.count("*").alias("rows"))
        .where(F.col("spellings") > 1)
        .select("canonical_wallet", F.col("spellings").cast("bigint"), F.col("rows").cast("bigint"))
    )


def _defaulted_number(payload: Column, key: str) -> Column:
    """True when reading ``key`` falls back to the default rather than a number."""
    return F.coalesce(strict_number(payload[key]).isNull(), F.lit(True))


# The reasons reported by ``dropped_row_summary``, in report order.
DROP_REASONS = (
    "null_wallet",
    "null_action",
    "unknown_action",
    "null_timestamp",
    "payload_not_object",
    "amount_defaulted",
    "price_defaulted",
    "symbol_unknown",
    "bad_created_at",
    "extra_copy",
)


def dropped_row_summary(raw: DataFrame) -> DataFrame:
    """Rows that scoring ignores or fills with defaults, per reason (all reasons listed).

    One aggregate counts every reason; ``extra_copy`` (rows beyond the first of
    each logId) is the row count minus the distinct logIds, which Spark plans
    as a partial aggregation by logId. A row may count under several reasons.
    """
    p = F.col("_payload")
    parsed = raw.select(
        "logId", WALLET, "action", "timestamp", "createdAt", json_map("actionData").alias("_payload")
    )
    has_symbol = F.coalesce(payload_has(p, "assetSymbol"), F.lit(False))
    flags = {
        "null_wallet": F.col(WALLET).isNull(),
        "null_action": F.col("action").isNull(),
        "unknown_action": F.col("action").isNotNull() & ~F.col("action").isin(*ACTION_NAMES),
        "null_timestamp": F.col("timestamp").isNull(),
        "payload_not_object": p.isNull(),
        "amount_defaulted": _defaulted_number(p, "amount"),
        "price_defaulted": _defaulted_number(p, "assetPriceUSD"),
        "symbol_unknown": ~has_symbol,
        "bad_created_at": wrapped_date("createdAt").isNull(),
    }
    # Rows beyond the first of each logId: all rows minus the distinct logIds.
    extra_copy = F.count("*") - F.count_distinct("logId")
    wide = parsed.agg(*[F.count_if(c).alias(k) for k, c in flags.items()], extra_copy.alias("extra_copy"))
    stack = ", ".join(f"'{k}', cast({k} as bigint)" for k in DROP_REASONS)
    return wide.select(F.expr(f"stack({len(DROP_REASONS)}, {stack}) as (reason, rows)"))


def export_file_report(lines: DataFrame) -> DataFrame:
    """Per export file: lines, blank, undecodable and decodable records, line range, clean."""
    line = F.col("line")
    blank = is_blank(line)
    record = ~blank & is_record(line)
    agg = lines.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & ~record).alias("undecodable"),
        F.count_if(record).alias("records"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    return agg.select(
        "source_file",
        *[F.col(c).cast("bigint") for c in ("lines", "blank", "undecodable", "records", "first_line_no", "last_line_no")],
        (F.col("undecodable") == 0).alias("clean"),
    )


def daily_action_totals(tx: DataFrame) -> DataFrame:
    """Rows, distinct wallets and USD per UTC event day and raw action text."""
    return (
        tx.where(F.col("timestamp").isNotNull() & F.col("action").isNotNull())
        .withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("day", "action")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(WALLET).alias("wallets"),
            F.coalesce(F.sum(F.when(~F.isnan("amountUSD"), F.col("amountUSD"))), F.lit(0.0)).alias("usd_total"),
        )
        .select("day", "action", F.col("rows").cast("bigint"), F.col("wallets").cast("bigint"), "usd_total")
    )


