"""How near to liquidation wallets run: their collateral and debt at the end of every day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import epoch_time, utc_day
from creditlens.operators.assets import price_observations, reserve_keys, whole_token_usd
from creditlens.operators.loans import COLLATERAL_ACTIONS, DEBT_ACTIONS, WALLET, balance_records, with_balance
from creditlens.session import materialize


def on_each_day(changes: DataFrame, groups: list[str], last_day: Column) -> DataFrame:
    """Repeat each group's row of a ``day`` on the days after it, up to the next row or to ``last_day``.

    ``changes`` has at most one row for each group and day, so a group is never larger than the days.
    """
    following = F.lead("day").over(Window.partitionBy(*groups).orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), last_day)
    return changes.withColumn("until", until).withColumn("day", F.explode(F.sequence("day", "until"))).drop("until")


def collateral_health(raw: DataFrame, reserves: DataFrame) -> DataFrame:
    """One row for each wallet and UTC day at whose end it owes a listed asset.

    Balances follow the rules of loan periods: exact, and never below 0. They are valued in whole
    tokens at each asset's latest price up to the end of the day, or at 0 while none is known.
    ``loan_to_value`` is null without collateral of any value.
    """
    latest = raw.agg(F.max("timestamp")).first()[0]
    last_day = utc_day(epoch_time(F.lit(latest).cast("double")))
    listed = reserve_keys(reserves).select(F.col("_reserve_key").alias("asset_symbol"), "decimals")
    sides = [balance_records(raw, actions).withColumn("owed", F.lit(owed)) for owed, actions in ((True, DEBT_ACTIONS), (False, COLLATERAL_ACTIONS))]
    records = sides[0].union(sides[1]).join(listed, "asset_symbol")
    groups, order = [WALLET, "asset_symbol", "owed"], F.struct("timestamp", "logId")
    at_end = with_balance(records, groups).groupBy(*groups, "decimals", utc_day(epoch_time(F.col("timestamp"))).alias("day"))
    at_end = materialize(at_end.agg(F.max_by("balance", order).alias("balance")), "end_of_day")
    borrowers = at_end.where("owed and balance > 0").select(WALLET).distinct()
    balances = on_each_day(at_end.join(borrowers, WALLET, "left_semi"), groups, last_day).where("balance > 0")

    closing = price_observations(raw).groupBy("asset_symbol", "day").agg(F.max_by("price", order).alias("price"))
    prices = on_each_day(closing, ["asset_symbol"], last_day)
    usd = whole_token_usd(F.col("balance").cast("double"), F.col("decimals"), F.coalesce("price", F.lit(0.0)))
    valued = balances.join(prices, ["asset_symbol", "day"], "left").withColumn("usd", usd)

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("usd"))), F.lit(0.0))

    wallets = valued.groupBy(WALLET, "day").agg(
        total(~F.col("owed")).alias("collateral_usd"), total(F.col("owed")).alias("debt_usd"), F.bool_or("owed").alias("owes")
    )
    ratio = F.try_divide("debt_usd", "collateral_usd")
    return wallets.where("owes").select(WALLET, "day", "collateral_usd", "debt_usd", ratio.alias("loan_to_value"))
