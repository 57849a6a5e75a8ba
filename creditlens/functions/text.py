"""Text helpers: display formatting and address canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_score(score: Column) -> Column:
    """A score with exactly two decimals and no thousands separator.

    ``format_number`` rounds half to even on the double's exact binary value,
    so 0.125 gives 0.12 and 2.675 gives 2.67.
    """
    return F.call_function("format_number", score, F.lit("0.00"))


def canonical_wallet(wallet: Column) -> Column:
    """A wallet address trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(wallet, r"^\s+|\s+$", ""))


def trimmed_upper(symbol: Column) -> Column:
    """An asset symbol trimmed and upper-cased, for matching against reserves."""
    return F.upper(F.trim(symbol))
