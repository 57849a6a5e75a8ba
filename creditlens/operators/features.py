"""Typed transactions to one behavioural feature row per wallet.

The standalone aggregates (``action_counts``, ``transaction_counts``,
``activity_span``, ``usd_by_action``, ``usd_pivot``) and the fused
``wallet_features`` share the same Column definitions, so they cannot drift.

``wallet_features`` runs as a single ``groupBy().agg()``: Spark plans the one
exact distinct count as a two-level aggregation (first by wallet and hash, then
by wallet), which spreads a hot wallet's rows over many tasks before the final
per-wallet merge, and every other aggregate is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.config import ACTION_NAMES, ACTIONS, COUNT_COLUMNS, FEATURE_NAMES, RATIO_CAP, USD_COLUMNS
from creditlens.functions import (
    at_least,
    at_most,
    daily_rate,
    elapsed_days,
    finite_or_zero,
    guarded_ratio,
    nan_to_null,
    net_flow,
    occurred,
)

WALLET = "userWallet"


def drop_null_keys(df: DataFrame, keys: Sequence[str] = (WALLET,)) -> DataFrame:
    """Rows whose key columns are all non-null (grouping ignores null wallets)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def is_action(name: str, col: str = "action") -> Column:
    """Exact, case-sensitive action match; null never matches."""
    return F.col(col) == F.lit(name)


def _count_exprs() -> list[Column]:
    return [F.count_if(is_action(a)).alias(c) for a, c, _ in ACTIONS]


def _usd_exprs() -> list[Column]:
    return [
        F.sum(F.when(is_action(a), nan_to_null(F.col("amountUSD")))).alias(u) for a, _, u in ACTIONS
    ]


def _activity_exprs() -> list[Column]:
    return [
        F.count_distinct("txHash").alias("total_transactions"),
        F.min("timestamp").alias("first_transaction_date"),
        F.max("timestamp").alias("last_transaction_date"),
    ]


def action_counts(tx: DataFrame) -> DataFrame:
    """Rows per wallet for each recognised action (other actions count nowhere)."""
    return drop_null_keys(tx).groupBy(WALLET).agg(*_count_exprs())


def transaction_counts(tx: DataFrame) -> DataFrame:
    """Exact number of distinct non-null transaction hashes per wallet."""
    return drop_null_keys(tx).groupBy(WALLET).agg(F.count_distinct("txHash").alias("total_transactions"))


def activity_span(tx: DataFrame) -> DataFrame:
    """First and last event time per wallet, over all actions."""
    return (
        drop_null_keys(tx)
        .groupBy(WALLET)
        .agg(
            F.min("timestamp").alias("first_transaction_date"),
            F.max("timestamp").alias("last_transaction_date"),
        )
    )


def usd_by_action(tx: DataFrame) -> DataFrame:
    """USD total per wallet and raw action text (NaN skipped); null actions dropped."""
    return (
        drop_null_keys(tx, (WALLET, "action"))
        .groupBy(WALLET, "action")
        .agg(F.coalesce(F.sum(nan_to_null(F.col("amountUSD"))), F.lit(0.0)).alias("total_usd"))
    )


def discovered_actions(tx: DataFrame) -> list[str]:
    """The distinct non-null action values of keyed rows, sorted (one small job).

    As in Spark's own pivot, ``spark.sql.pivotMaxValues`` limits the columns.
    """
    most = int(tx.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    found = drop_null_keys(tx, (WALLET, "action")).select("action").distinct().limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"more than {most} actions: raise spark.sql.pivotMaxValues or use usd_by_action")
    return sorted(r.action for r in found)


def _unique_names(values: Sequence[str]) -> list[str]:
    """Column names for ``values``, suffixed where they clash ignoring case.

    Recognised action spellings keep their plain name; variants get the suffix.
    """
    seen: set[str] = set()
    names: dict[str, str] = {}
    for v in sorted(values, key=lambda v: (v not in ACTION_NAMES, v)):
        name, k = v, 2
        while name.lower() in seen:
            name, k = f"{v}_{k}", k + 1
        seen.add(name.lower())
        names[v] = name
    return [names[v] for v in values]


def usd_pivot(tx: DataFrame, actions: Sequence[str] | None = ACTION_NAMES) -> DataFrame:
    """USD totals per wallet, one column per action, 0 where a wallet has none.

    With the recognised actions (the default) the columns are named
    ``total_<action>_usd`` as in the feature table. ``actions=None`` discovers
    the action values in the data (one extra job) and names each column by
    the raw action text (suffixed ``_2``, ``_3``... where two values differ
    only in case). Rows with a null wallet or action are left out; a wallet
    appears when it has at least one row with a non-null action.
    """
    keyed = drop_null_keys(tx, (WALLET, "action"))
    if actions is None:
        values = discovered_actions(tx)
        names = _unique_names(values)
    else:
        values = list(actions)
        feature_names = dict(zip(ACTION_NAMES, USD_COLUMNS))
        names = [feature_names.get(v, v) for v in values]
    usd = nan_to_null(F.col("amountUSD"))
    totals = [
        F.coalesce(F.sum(F.when(F.col("action") == F.lit(v), usd)), F.lit(0.0)).alias(n)
        for v, n in zip(values, names)
    ]
    return keyed.groupBy(WALLET).agg(*totals)


def activity_with_totals(tx: DataFrame) -> DataFrame:
    """Each wallet's activity row with its per-action USD totals, 0 where absent.

    Both come from one pass over the log, so nothing is joined.
    """
    return aggregate_wallets(tx).fillna(0.0, subset=list(USD_COLUMNS))


def aggregate_wallets(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The fused per-wallet aggregate: activity, counts and USD totals in one pass."""
    return (
        drop_null_keys(tx)
        .groupBy(*by, WALLET)
        .agg(*_activity_exprs(), *_count_exprs(), *_usd_exprs())
    )


def wallet_partials(tx: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()) -> DataFrame:
    """Additive per-wallet aggregates of a slice of the log (no distinct count), and those of ``also``.

    Partials of disjoint slices combine with ``combine_partials`` into the
    partials of their union; this is what streaming and per-period jobs use.
    """
    return (
        drop_null_keys(tx)
        .groupBy(*by, WALLET)
        .agg(
            F.min("timestamp").alias("first_transaction_date"),
            F.max("timestamp").alias("last_transaction_date"),
            *_count_exprs(),
            *_usd_exprs(),
            *also,
        )
    )


def combine_partials(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial rows of the same wallet: counts and sums add, dates take min and max."""
    return parts.groupBy(*by, WALLET).agg(
        F.min("first_transaction_date").alias("first_transaction_date"),
        F.max("last_transaction_date").alias("last_transaction_date"),
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
        *[F.sum(u).alias(u) for u in USD_COLUMNS],
    )


def derive_features(agg: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregated wallet rows to the 19-column feature table (plus ``by`` keys first)."""
    usd = {u: F.coalesce(F.col(u), F.lit(0.0)) for _, _, u in ACTIONS}
    days = at_least(elapsed_days(F.col("first_transaction_date"), F.col("last_transaction_date")), 1)
    ratio = at_most(
        finite_or_zero(guarded_ratio(usd["total_borrow_usd"], usd["total_repay_usd"])), RATIO_CAP
    )
    total = F.coalesce(F.col("total_transactions"), F.lit(0)).cast("bigint")
    return agg.select(
        *by,
        WALLET,
        total.alias("total_transactions"),
        "first_transaction_date",
        "last_transaction_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for _, c, _ in ACTIONS],
        *[usd[u].alias(u) for _, _, u in ACTIONS],
        days.cast("bigint").alias("activity_duration_days"),
        daily_rate(total, days).alias("avg_daily_transactions"),
        net_flow(usd["total_deposit_usd"], usd["total_redeem_usd"]).alias("net_flow_usd"),
        ratio.alias("borrow_to_repay_ratio"),
        occurred(F.coalesce(F.col("liquidation_count"), F.lit(0))).alias("liquidation_flag"),
    ).select(*by, *FEATURE_NAMES)


def cumulative_features(tx: DataFrame, periods: int) -> DataFrame:
    """Wallet features of all rows up to each period, keyed by ``(upto, userWallet)``.

    ``_period`` numbers each row's period from 0 to ``periods - 1``. Rows are
    aggregated once per (wallet, period) and only these partials are fanned out
    to the later periods, so the raw log is never copied. Distinct hashes count
    from the period of their first row.
    """
    fan_out = F.explode(F.sequence(F.col("_period"), F.lit(periods - 1))).alias("upto")
    parts = wallet_partials(tx, by=("_period",))
    combined = combine_partials(parts.select(fan_out, *parts.columns), by=("upto",))
    first_seen = (
        drop_null_keys(tx, (WALLET, "txHash"))
        .groupBy(WALLET, "txHash")
        .agg(F.min("_period").alias("_period"))
        .groupBy(WALLET, "_period")
        .agg(F.count("*").alias("_hashes"))
    )
    hashes = (
        first_seen.select(fan_out, WALLET, "_hashes")
        .groupBy("upto", WALLET)
        .agg(F.sum("_hashes").alias("total_transactions"))
    )
    return derive_features(combined.join(hashes, ["upto", WALLET], "left"), by=("upto",))


def wallet_features(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Typed transactions to the 19-column wallet feature table (one row per wallet).

    With ``by``, one feature table per value of the ``by`` columns (for
    example a cut-off date), each wallet keyed by ``(*by, userWallet)``.
    """
    return derive_features(aggregate_wallets(tx, by), by)
