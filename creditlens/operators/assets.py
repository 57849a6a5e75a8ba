"""Asset-level views: token-decimal adjustment, per-asset totals, liquidation legs, prices.

Exported amounts are token base units. Converting them to whole tokens needs
each asset's decimals from the reserve table (one row per listed asset). Spark
broadcasts that table while its size allows and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.config import ACTION_NAMES, RATIO_CAP
from creditlens.functions import (
    at_most,
    epoch_time,
    finite_or_zero,
    guarded_ratio,
    json_map,
    nan_to_null,
    net_flow,
    payload_has,
    strict_number,
    trimmed_upper,
    utc_day,
)
from creditlens.operators.features import drop_null_keys, is_action
from creditlens.operators.slices import filled_forward, in_slices

WALLET = "userWallet"


def reserve_keys(reserves: DataFrame) -> DataFrame:
    """``_reserve_key`` (upper-cased, trimmed symbol), ``asset_symbol`` and ``decimals``.

    One row per key, so joining it never multiplies log rows even if two
    listed symbols differ only in case or spaces.
    """
    return reserves.groupBy(trimmed_upper(F.col("asset_symbol")).alias("_reserve_key")).agg(
        F.min("asset_symbol").alias("asset_symbol"),
        F.min(F.col("decimals").cast("int")).alias("decimals"),
    )


def with_reserve(tx: DataFrame, reserves: DataFrame, symbol: str = "assetSymbol", how: str = "left") -> DataFrame:
    """Attach ``asset_symbol`` and ``decimals`` of the reserve matching ``symbol``.

    Symbols match after trimming spaces, case ignored. ``how="left"`` keeps
    unmatched rows with null reserve columns; ``"inner"`` drops them.
    """
    keys = reserve_keys(reserves)
    return (
        tx.withColumn("_reserve_key", trimmed_upper(F.col(symbol)))
        .join(keys, "_reserve_key", how)
        .drop("_reserve_key")
    )


def whole_token_usd(amount: Column, decimals: Column, price: Column) -> Column:
    """amount / 10^decimals x price; null when any factor is null."""
    return amount / F.pow(F.lit(10.0), decimals.cast("double")) * price


def decimal_adjusted(tx: DataFrame, reserves: DataFrame) -> DataFrame:
    """Prepared rows with ``amountUSD`` recomputed in whole-token USD.

    Rows whose symbol matches no reserve get ``amountUSD`` 0; every other
    column is unchanged, so they still count in activity and action counts.
    """
    joined = with_reserve(tx, reserves)
    usd = F.coalesce(
        whole_token_usd(F.col("amount"), F.col("decimals"), F.col("assetPriceUSD")), F.lit(0.0)
    )
    return joined.withColumn("amountUSD", usd).drop("asset_symbol", "decimals").select(*tx.columns)


def wallet_asset_usd(tx: DataFrame, reserves: DataFrame) -> DataFrame:
    """Per wallet and listed asset: rows and whole-token USD per lending action."""
    joined = with_reserve(drop_null_keys(tx), reserves, how="inner")
    usd = whole_token_usd(F.col("amount"), F.col("decimals"), F.col("assetPriceUSD"))

    def total(action: str) -> Column:
        return F.coalesce(F.sum(F.when(is_action(action), nan_to_null(usd))), F.lit(0.0))

    return joined.groupBy(WALLET, "asset_symbol").agg(
        F.count("*").alias("rows"),
        total("deposit").alias("deposit_usd"),
        total("borrow").alias("borrow_usd"),
        total("repay").alias("repay_usd"),
        total("redeemunderlying").alias("redeem_usd"),
    )


def stable_flags(reserves: DataFrame) -> DataFrame:
    """``asset_symbol`` (named as ``reserve_keys`` names it) and ``stable``.

    A key counts as a stablecoin only when one of its listed reserves says so.
    """
    return reserves.groupBy(trimmed_upper(F.col("asset_symbol")).alias("_reserve_key")).agg(
        F.min("asset_symbol").alias("asset_symbol"),
        F.coalesce(F.bool_or(F.col("stable")), F.lit(False)).alias("stable"),
    ).drop("_reserve_key")


def asset_exposure_features(features: DataFrame, per_asset: DataFrame, reserves: DataFrame) -> DataFrame:
    """The wallet features, with deposits and debts split into stablecoins and other listed assets.

    Adds each class's deposits and its ratio of borrowed to repaid USD (guarded and capped
    like ``borrow_to_repay_ratio``), and takes ``net_flow_usd`` from whole-token USD. A
    wallet without listed assets has 0 in all of them. ``per_asset`` is ``wallet_asset_usd`` output.
    """
    flows = ("deposit", "borrow", "repay", "redeem")
    classes = {"stable": F.col("stable"), "volatile": ~F.col("stable")}
    names = {f"_{kind}_{flow}": F.sum(F.when(of, F.col(f"{flow}_usd"))) for kind, of in classes.items() for flow in flows}
    totals = per_asset.join(stable_flags(reserves), "asset_symbol").groupBy(WALLET).agg(
        *[total.alias(name) for name, total in names.items()]
    )
    wallets = features.join(totals, WALLET, "left").fillna(0.0, subset=list(names))

    def ratio(kind: str) -> Column:
        owed = guarded_ratio(F.col(f"_{kind}_borrow"), F.col(f"_{kind}_repay"))
        return at_most(finite_or_zero(owed), RATIO_CAP)

    both = {flow: F.col(f"_stable_{flow}") + F.col(f"_volatile_{flow}") for flow in ("deposit", "redeem")}
    return wallets.withColumns(
        {
            "stable_deposit_usd": F.col("_stable_deposit"),
            "volatile_deposit_usd": F.col("_volatile_deposit"),
            "stable_ratio": ratio("stable"),
            "volatile_ratio": ratio("volatile"),
            "net_flow_usd": net_flow(both["deposit"], both["redeem"]),
        }
    ).drop(*names)


def wallet_stable_exposure(per_asset: DataFrame, reserves: DataFrame) -> DataFrame:
    """Per wallet: deposit and borrow USD in stablecoins and in other listed
    assets, and the stablecoin share of borrowing (null without borrowing).

    ``per_asset`` is ``wallet_asset_usd`` output, already one row per wallet
    and listed asset, so this last aggregate combines few rows per wallet.
    """
    flags = stable_flags(reserves)
    joined = per_asset.join(flags, "asset_symbol")

    def part(value: str, stable: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("stable") == F.lit(stable), F.col(value))), F.lit(0.0))

    totals = joined.groupBy(WALLET).agg(
        part("deposit_usd", True).alias("stable_deposit_usd"),
        part("deposit_usd", False).alias("volatile_deposit_usd"),
        part("borrow_usd", True).alias("stable_borrow_usd"),
        part("borrow_usd", False).alias("volatile_borrow_usd"),
    )
    borrowed = F.col("stable_borrow_usd") + F.col("volatile_borrow_usd")
    return totals.withColumn(
        "stable_borrow_share", F.when(borrowed > 0, F.col("stable_borrow_usd") / borrowed)
    )


def asset_action_totals(tx: DataFrame) -> DataFrame:
    """Rows, amount and USD per exported symbol and recognised action (null wallets kept)."""
    return (
        tx.where(F.col("action").isin(*ACTION_NAMES))
        .groupBy("assetSymbol", "action")
        .agg(
            F.count("*").alias("rows"),
            F.sum("amount").alias("amount_sum"),
            F.sum("amountUSD").alias("usd_sum"),
        )
    )


def _number_or_null(payload: Column, key: str) -> Column:
    return strict_number(payload[key])


def _text_or_null(payload: Column, key: str) -> Column:
    return F.when(F.coalesce(payload_has(payload, key), F.lit(False)), payload[key])


def liquidation_details(raw: DataFrame, reserves: DataFrame) -> DataFrame:
    """Liquidation records split into collateral and principal legs with whole-token USD.

    Reads the raw log (payload kept as JSON text): rows with action exactly
    ``liquidationcall`` whose payload is a JSON object. Numbers that are absent,
    null, empty or not numeric are null, not 0.
    """
    p = F.col("_payload")
    legs = (
        raw.where(is_action("liquidationcall"))
        .select("logId", WALLET, "timestamp", json_map("actionData").alias("_payload"))
        .where(p.isNotNull())
        .select(
            "logId",
            WALLET,
            epoch_time(F.col("timestamp")).alias("event_time"),
            _text_or_null(p, "liquidatorId").alias("liquidator"),
            _text_or_null(p, "collateralReserveSymbol").alias("collateral_symbol"),
            _text_or_null(p, "principalReserveSymbol").alias("principal_symbol"),
            _number_or_null(p, "collateralAmount").alias("collateral_amount"),
            _number_or_null(p, "principalAmount").alias("principal_amount"),
            _number_or_null(p, "collateralAssetPriceUSD").alias("collateral_price"),
            _number_or_null(p, "borrowAssetPriceUSD").alias("principal_price"),
        )
    )
    keys = reserve_keys(reserves)
    coll = keys.select(F.col("_reserve_key").alias("_ck"), F.col("decimals").alias("_cdec"))
    prin = keys.select(F.col("_reserve_key").alias("_pk"), F.col("decimals").alias("_pdec"))
    joined = (
        legs.withColumn("_ck", trimmed_upper(F.col("collateral_symbol")))
        .withColumn("_pk", trimmed_upper(F.col("principal_symbol")))
        .join(coll, "_ck", "left")
        .join(prin, "_pk", "left")
    )
    return joined.select(
        "logId",
        WALLET,
        "event_time",
        "liquidator",
        "collateral_symbol",
        "principal_symbol",
        "collateral_amount",
        "principal_amount",
        "collateral_price",
        "principal_price",
        whole_token_usd(F.col("collateral_amount"), F.col("_cdec"), F.col("collateral_price")).alias("collateral_usd"),
        whole_token_usd(F.col("principal_amount"), F.col("_pdec"), F.col("principal_price")).alias("principal_usd"),
    )


def price_observations(raw: DataFrame) -> DataFrame:
    """The positive USD prices that payloads report: ``day`` (UTC), ``asset_symbol``, ``price``, ``timestamp``, ``logId``."""
    p = F.col("_payload")
    return (
        raw.where(F.col("timestamp").isNotNull())
        .select("logId", "timestamp", json_map("actionData").alias("_payload"))
        .select(
            utc_day(epoch_time(F.col("timestamp"))).alias("day"),
            trimmed_upper(_text_or_null(p, "assetSymbol")).alias("asset_symbol"),
            _number_or_null(p, "assetPriceUSD").alias("price"),
            "timestamp",
            "logId",
        )
        .where((F.col("price") > 0) & ~F.isnan("price") & (F.length("asset_symbol") > 0))
    )


def daily_asset_prices(raw: DataFrame) -> DataFrame:
    """Observed positive USD prices per UTC event day and asset (symbol trimmed, upper-cased)."""
    return price_observations(raw).groupBy("day", "asset_symbol").agg(
        F.count("*").alias("observations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def last_known_prices(raw: DataFrame) -> DataFrame:
    """Each record valued at its own price or, without one, at the asset's latest price up to then.

    ``priced_at`` is the time of the record that the price comes from. Nothing is known of
    records without an asset or a time; ``amount_usd`` is 0 without a price.
    """
    p = F.col("_payload")
    records = raw.select("logId", "timestamp", json_map("actionData").alias("_payload")).select(
        "logId",
        "timestamp",
        F.nullif(trimmed_upper(_text_or_null(p, "assetSymbol")), F.lit("")).alias("asset_symbol"),
        _number_or_null(p, "assetPriceUSD").alias("price"),
        F.coalesce(_number_or_null(p, "amount"), F.lit(0.0)).alias("amount"),
    )
    priced = (F.col("price") > 0) & ~F.isnan("price")
    records = records.dropDuplicates(["logId"]).withColumn("source", F.when(priced, F.struct("price", "timestamp")))
    # A price counts for all records of its time, so those with one come first.
    records = records.withColumn("asks", F.col("source").isNull())
    known = F.col("asset_symbol").isNotNull() & F.col("timestamp").isNotNull()
    groups, order = ["asset_symbol"], ["timestamp", "asks", "logId"]
    filled = filled_forward(in_slices(records.where(known), groups, order, "prices"), groups, order, "source")
    every = filled.select(*records.columns).union(records.where(~known))
    return every.select(
        "logId",
        "asset_symbol",
        F.col("source.price").alias("price_usd"),
        F.when(F.col("source").isNotNull(), epoch_time(F.col("source.timestamp"))).alias("priced_at"),
        F.coalesce(F.col("amount") * F.col("source.price"), F.lit(0.0)).alias("amount_usd"),
    )
