"""Column-level functions: JSON unwrapping, numeric guards and display text.

Every function takes and returns ``pyspark.sql.Column`` values built from
Spark's own expressions, so they run inside whole-stage code generation.
"""

from creditlens.functions.json import (
    field_text,
    has_key,
    iso_instant,
    json_fields,
    json_map,
    object_id,
    payload_has,
    payload_number,
    payload_text,
    strict_number,
    wrapped_date,
)
from creditlens.functions.numeric import (
    at_least,
    at_most,
    daily_rate,
    elapsed_days,
    epoch_time,
    finite_or_zero,
    guarded_ratio,
    nan_to_null,
    net_flow,
    occurred,
    usd_value,
    utc_day,
)
from creditlens.functions.text import canonical_wallet, format_score, trimmed_upper

__all__ = [
    "at_least",
    "at_most",
    "canonical_wallet",
    "daily_rate",
    "elapsed_days",
    "epoch_time",
    "finite_or_zero",
    "field_text",
    "format_score",
    "guarded_ratio",
    "has_key",
    "iso_instant",
    "json_fields",
    "json_map",
    "nan_to_null",
    "net_flow",
    "object_id",
    "occurred",
    "payload_has",
    "payload_number",
    "payload_text",
    "strict_number",
    "trimmed_upper",
    "usd_value",
    "utc_day",
    "wrapped_date",
]
