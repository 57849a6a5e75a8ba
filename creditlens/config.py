"""Schemas, the recognised action vocabulary and the scorecard model.

Everything here is immutable configuration. Operators compile it into Spark
Column expressions; nothing in this module touches data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Columns of the raw transaction log as exported from the document store.
# The four nested fields are kept as JSON text and parsed by the operators.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("userWallet", T.StringType()),
        T.StructField("txHash", T.StringType()),
        T.StructField("logId", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("action", T.StringType()),
        T.StructField("actionData", T.StringType()),
        T.StructField("createdAt", T.StringType()),
        T.StructField("updatedAt", T.StringType()),
    ]
)

# Typed, flattened transaction rows (the output of `prepare`).
PREPARED_COLUMNS = (
    "_id",
    "userWallet",
    "txHash",
    "timestamp",
    "action",
    "createdAt",
    "updatedAt",
    "amount",
    "assetSymbol",
    "assetPriceUSD",
    "amountUSD",
    "logId",
)

# The five recognised actions, matched exactly and case-sensitively, with the
# feature columns each one feeds: (action, count column, USD total column).
ACTIONS = (
    ("deposit", "deposit_count", "total_deposit_usd"),
    ("borrow", "borrow_count", "total_borrow_usd"),
    ("repay", "repay_count", "total_repay_usd"),
    ("redeemunderlying", "redeem_count", "total_redeem_usd"),
    ("liquidationcall", "liquidation_count", "total_liquidation_usd"),
)
ACTION_NAMES = tuple(a for a, _, _ in ACTIONS)
COUNT_COLUMNS = tuple(c for _, c, _ in ACTIONS)
USD_COLUMNS = tuple(u for _, _, u in ACTIONS)

# Symbol used when a payload carries no assetSymbol key.
UNKNOWN_SYMBOL = "UNKNOWN"

# The wallet feature table, in column order.
FEATURE_COLUMNS = (
    ("userWallet", "string"),
    ("total_transactions", "bigint"),
    ("first_transaction_date", "timestamp"),
    ("last_transaction_date", "timestamp"),
    ("deposit_count", "bigint"),
    ("borrow_count", "bigint"),
    ("repay_count", "bigint"),
    ("redeem_count", "bigint"),
    ("liquidation_count", "bigint"),
    ("total_deposit_usd", "double"),
    ("total_borrow_usd", "double"),
    ("total_repay_usd", "double"),
    ("total_redeem_usd", "double"),
    ("total_liquidation_usd", "double"),
    ("activity_duration_days", "bigint"),
    ("avg_daily_transactions", "double"),
    ("net_flow_usd", "double"),
    ("borrow_to_repay_ratio", "double"),
    ("liquidation_flag", "int"),
)
FEATURE_NAMES = tuple(n for n, _ in FEATURE_COLUMNS)
# Features a scorecard term may weigh: every feature column but the key.
SCORABLE_FEATURES = tuple(n for n, t in FEATURE_COLUMNS if n != "userWallet")
NUMERIC_FEATURES = tuple(
    n for n, t in FEATURE_COLUMNS if t in ("bigint", "double", "int")
)

# Ratio cap applied to borrow_to_repay_ratio.
RATIO_CAP = 10.0
# Score scale: the best wallet scores SCORE_TOP, a constant population SCORE_NEUTRAL.
SCORE_TOP = 1000.0
SCORE_NEUTRAL = 500.0

SCALINGS = ("benefit", "penalty", "flag")


@dataclass(frozen=True)
class Term:
    """One scorecard term: a feature, how it is scaled to 0..1, and its weight."""

    feature: str
    scaling: str
    weight: float

    def __post_init__(self) -> None:
        if self.scaling not in SCALINGS:
            raise ValueError(f"unknown scaling {self.scaling!r}; use one of {SCALINGS}")


@dataclass(frozen=True)
class Scorecard:
    """An ordered list of weighted terms. Terms are summed in this order."""

    terms: tuple[Term, ...]
    card_id: str = "default"

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(t.feature for t in self.terms)

    def with_weights(self, **weights: float) -> "Scorecard":
        """A copy with some weights replaced, keyed by feature name."""
        unknown = set(weights) - set(self.features)
        if unknown:
            raise KeyError(f"no term for {sorted(unknown)}")
        return replace(
            self,
            terms=tuple(
                replace(t, weight=float(weights.get(t.feature, t.weight)))
                for t in self.terms
            ),
        )

    def without(self, feature: str) -> "Scorecard":
        """A copy with one term's weight set to zero (the term stays in place)."""
        return self.with_weights(**{feature: 0.0})


# The standard scorecard: (feature, scaling, weight) in summation order.
DEFAULT_CARD = Scorecard(
    terms=(
        Term("total_deposit_usd", "benefit", 0.25),
        Term("repay_count", "benefit", 0.20),
        Term("net_flow_usd", "benefit", 0.15),
        Term("activity_duration_days", "benefit", 0.10),
        Term("avg_daily_transactions", "benefit", 0.05),
        Term("borrow_count", "penalty", 0.05),
        Term("borrow_to_repay_ratio", "penalty", 0.10),
        Term("liquidation_flag", "flag", 0.10),
    )
)

# The card that weighs stablecoin and other assets apart, over ``asset_exposure_features``.
ASSET_EXPOSURE_CARD = Scorecard(
    terms=(
        Term("stable_deposit_usd", "benefit", 0.15),
        Term("volatile_deposit_usd", "benefit", 0.10),
        Term("repay_count", "benefit", 0.20),
        Term("net_flow_usd", "benefit", 0.15),
        Term("activity_duration_days", "benefit", 0.10),
        Term("avg_daily_transactions", "benefit", 0.05),
        Term("borrow_count", "penalty", 0.05),
        Term("stable_ratio", "penalty", 0.04),
        Term("volatile_ratio", "penalty", 0.06),
        Term("liquidation_flag", "flag", 0.10),
    ),
    card_id="asset_exposure",
)

# Report columns shown next to a score in the top and bottom lists.
INSIGHT_COLUMNS = (
    "userWallet",
    "credit_score",
    "total_deposit_usd",
    "repay_count",
    "liquidation_flag",
    "borrow_to_repay_ratio",
)

# Cohort edges for the cohort profile: low below LOW, high at or above HIGH.
COHORT_LOW = 300.0
COHORT_HIGH = 700.0

# Score bands: ten left-closed 100-point bands with their report labels.
BAND_WIDTH = 100.0
BAND_COUNT = 10
BAND_LABELS = (
    "0-100",
    "101-200",
    "201-300",
    "301-400",
    "401-500",
    "501-600",
    "601-700",
    "701-800",
    "801-900",
    "901-1000",
)
