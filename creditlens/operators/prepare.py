"""Raw records to typed transactions.

``prepare`` is a pure projection (no shuffle): it unwraps the record id, turns
epoch seconds and wrapped ISO dates into instants, and reads amount, symbol and
price from the payload with the defaults of a lenient reader. ``violations``
lists what a strict reader would reject, and ``prepare(strict=True)`` refuses
input that has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import (
    epoch_time,
    field_text,
    iso_instant,
    json_fields,
    json_map,
    object_id,
    payload_has,
    payload_number,
    strict_number,
    usd_value,
    wrapped_date,
)

# The payload keys preparation reads.
PAYLOAD_KEYS = ("amount", "assetSymbol", "assetPriceUSD")


class StrictPreparationError(ValueError):
    """Raised when strict preparation finds records it must reject."""


def prepare(raw: DataFrame, strict: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, flattened transaction rows, one per input row.

    Columns: ``_id, userWallet, txHash, timestamp, action, createdAt, updatedAt,
    amount, assetSymbol, assetPriceUSD, amountUSD, logId`` plus ``carry``.
    With ``strict=True`` the input is checked first and a
    ``StrictPreparationError`` is raised if any record has a violation.
    """
    if strict:
        found = violations(raw).limit(20).collect()
        if found:
            sample = ", ".join(f"{r.logId}:{r.reason}" for r in found)
            raise StrictPreparationError(f"records rejected by strict preparation: {sample}")
    # Parse the payload once; the second projection reads the parsed map.
    parsed = raw.select(
        *carry,
        F.col("_id"),
        F.col("userWallet"),
        F.col("txHash"),
        F.col("timestamp"),
        F.col("action"),
        F.col("createdAt"),
        F.col("updatedAt"),
        F.col("logId"),
        F.col("actionData"),
        json_fields("actionData", PAYLOAD_KEYS).alias("_payload"),
    )
    amount = payload_number(F.col("_payload"), "amount")
    price = payload_number(F.col("_payload"), "assetPriceUSD")
    return parsed.select(
        object_id("_id").alias("_id"),
        "userWallet",
        "txHash",
        epoch_time(F.col("timestamp")).alias("timestamp"),
        "action",
        wrapped_date("createdAt").alias("createdAt"),
        wrapped_date("updatedAt").alias("updatedAt"),
        amount.alias("amount"),
        field_text(F.col("_payload"), "actionData", "assetSymbol").alias("assetSymbol"),
        price.alias("assetPriceUSD"),
        usd_value(amount, price).alias("amountUSD"),
        "logId",
        *carry,
    )


def _present_but_bad(parsed_map: str, key: str, check) -> F.Column:
    has = F.coalesce(payload_has(F.col(parsed_map), key), F.lit(False))
    return has & check(F.col(parsed_map)[key]).isNull()


def violations(raw: DataFrame) -> DataFrame:
    """One row per distinct (logId, reason) a strict reader would reject.

    Reasons: ``missing_oid``, ``bad_created_at``, ``bad_updated_at``,
    ``bad_amount``, ``bad_price``. Absent keys, null fields, non-object
    payloads and bare date strings take defaults and are not violations.
    """
    parsed = raw.select(
        "logId",
        json_map("_id").alias("_oid"),
        json_map("createdAt").alias("_created"),
        json_map("updatedAt").alias("_updated"),
        json_map("actionData").alias("_payload"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(~F.coalesce(payload_has(F.col("_oid"), "$oid"), F.lit(False)), F.lit("missing_oid")),
            F.when(_present_but_bad("_created", "$date", iso_instant), F.lit("bad_created_at")),
            F.when(_present_but_bad("_updated", "$date", iso_instant), F.lit("bad_updated_at")),
            F.when(_present_but_bad("_payload", "amount", strict_number), F.lit("bad_amount")),
            F.when(_present_but_bad("_payload", "assetPriceUSD", strict_number), F.lit("bad_price")),
        )
    )
    return (
        parsed.select("logId", reasons.alias("_reasons"))
        .where(F.size("_reasons") > 0)
        .select("logId", F.explode("_reasons").alias("reason"))
        .distinct()
    )
