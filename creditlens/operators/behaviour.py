"""How wallets behave: machine-like timing, retention, survival until liquidation, activity and round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import epoch_time, json_map, payload_number, trimmed_upper, utc_day
from creditlens.operators.reports import exact_median
from creditlens.operators.slices import in_slices, with_earlier, within_slice

WALLET = "userWallet"
HOUR = 3600
DAY = 86400


def bot_signals(raw: DataFrame) -> DataFrame:
    """How regular the transactions of each wallet are.

    A transaction is one ``txHash`` of the wallet, at its earliest time. ``gap_variation`` is the
    standard deviation of the seconds between neighbouring transactions over their mean: 0 is clockwork.
    ``active_hours`` counts the hours of the day with a transaction, and ``busiest_hour`` the transactions
    of the busiest hour. Values that need a gap are null without one.
    """
    known = raw.where(F.col(WALLET).isNotNull() & F.col("txHash").isNotNull() & F.col("timestamp").isNotNull())
    seen = known.groupBy(WALLET, "txHash").agg(F.min("timestamp").alias("at")).select(WALLET, "at")
    sliced = in_slices(seen, [WALLET], ["at"], "transaction-times")

    hours = sliced.groupBy(WALLET, F.floor(F.col("at") / HOUR).alias("hour")).agg(F.count("*").alias("n"))
    of_day = F.expr("shiftleft(1, cast(pmod(hour, 24) as int))")
    activity = hours.groupBy(WALLET).agg(
        F.sum("n").alias("transactions"),
        F.bit_count(F.bit_or(of_day)).cast("long").alias("active_hours"),
        F.max("n").alias("busiest_hour"),
    )

    gaps = with_earlier(sliced, [WALLET], {"last": F.max("at")}, {"before": F.max("last")})
    previous = F.coalesce(F.lag("at").over(within_slice([WALLET], ["at"])), F.col("before"))
    gaps = gaps.select(WALLET, (F.col("at") - previous).alias("gap")).where("gap is not null")
    spread = gaps.groupBy(WALLET).agg(F.try_divide(F.stddev_pop("gap"), F.avg("gap")).alias("gap_variation"))
    medians = exact_median(gaps, "gap", [WALLET]).withColumnRenamed("median", "median_gap_seconds")
    return (
        activity.join(spread, WALLET, "left")
        .join(medians, WALLET, "left")
        .select(WALLET, "transactions", "median_gap_seconds", "gap_variation", "active_hours", "busiest_hour")
    )


def wallet_retention(raw: DataFrame) -> DataFrame:
    """For each month's new wallets, how many of them are active in that and every later month, up to the latest one."""
    month = F.trunc(utc_day(epoch_time(F.col("timestamp"))), "month")
    rows = raw.where(F.col(WALLET).isNotNull() & F.col("timestamp").isNotNull()).select(WALLET, month.alias("month"))
    # A wallet has at most one entry for each month, however many rows it has.
    wallets = rows.groupBy(WALLET).agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = wallets.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").count()
    latest = active.agg(F.max("month").alias("latest"))
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("count").alias("cohort_size"))
    every = F.explode(F.sequence("cohort_month", "latest", F.expr("interval 1 month"))).alias("month")
    grid = cohorts.join(F.broadcast(latest)).select("cohort_month", "cohort_size", every)  # one row of latest
    shares = grid.join(active, ["cohort_month", "month"], "left").withColumn("active_wallets", F.coalesce("count", F.lit(0)))
    return shares.select(
        "cohort_month",
        F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_since"),
        "cohort_size",
        F.col("active_wallets").cast("long"),
        (F.col("active_wallets") / F.col("cohort_size")).alias("retained_share"),
    )


def liquidation_survival(raw: DataFrame) -> DataFrame:
    """The share of borrowers not liquidated yet, by whole days since their first borrowing.

    Borrowers without a liquidation count as long as the log follows them, so each day compares
    those liquidated on it (``liquidated``) with all who were watched that long (``at_risk``).
    """
    rows = raw.where(F.col(WALLET).isNotNull() & F.col("timestamp").isNotNull())
    latest = rows.agg(F.max("timestamp").alias("latest"))
    borrow, liquidation = F.col("action") == "borrow", F.col("action") == "liquidationcall"
    started = rows.groupBy(WALLET).agg(F.min(F.when(borrow, F.col("timestamp"))).alias("start")).where("start is not null")
    fallen = rows.where(liquidation).select(WALLET, "timestamp").join(started, WALLET).where("timestamp >= start")
    fallen = fallen.groupBy(WALLET).agg(F.min("timestamp").alias("fell"))
    followed = started.join(fallen, WALLET, "left").join(F.broadcast(latest))  # one row of latest
    last = F.floor((F.coalesce("fell", "latest") - F.col("start")) / DAY).alias("day")
    ended = followed.groupBy(last).agg(F.count("*").alias("ended"), F.count("fell").alias("liquidated"))
    days = ended.agg(F.max("day").alias("highest")).where("highest is not null")
    days = days.select(F.explode(F.sequence(F.lit(0).cast("long"), "highest")).alias("day"))
    table = days.join(ended, "day", "left").na.fill(0, ["ended", "liquidated"])
    # One row for each day of the log, so a window over all of them stays small.
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    table = table.withColumn("at_risk", F.sum("ended").over(later))
    share = F.product(1 - F.col("liquidated") / F.col("at_risk")).over(Window.orderBy("day"))
    return table.select("day", "at_risk", "liquidated", share.alias("surviving_share"))


def rolling_active_wallets(daily: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct wallets of each day and of the spans of ``days`` that end with it.

    ``daily`` has a ``day`` and the sketch of its ``wallets``; days without one are filled in.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # Each sketch goes to all days whose spans hold it, and ages from 0 on.
    ages = daily.select("wallets", F.col("day").alias("seen"), F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("age"))
    ages = ages.select("wallets", "age", F.date_add("seen", F.col("age")).alias("day"))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("wallets")))).alias(f"active_{n}d") for n in days
    ]
    names = [f"active_{n}d" for n in days]
    return every.join(ages.groupBy("day").agg(*counts), "day", "left").na.fill(0, names)


def daily_wallet_sketches(raw: DataFrame, size: int = 12) -> DataFrame:
    """For each UTC date of the log a mergeable sketch of its ``wallets``, 2^``size`` registers large."""
    rows = raw.where(F.col(WALLET).isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(utc_day(epoch_time(F.col("timestamp"))).alias("day")).agg(
        F.hll_sketch_agg(WALLET, size).alias("wallets")
    )


# Pattern, opening action and closing action.
ROUND_TRIPS = (("borrow", "borrow", "repay"), ("deposit", "deposit", "redeemunderlying"))


def same_transaction_round_trips(raw: DataFrame) -> DataFrame:
    """Assets that a wallet takes or puts in and gives back or takes out later in the same transaction.

    The records of a transaction are in the order of the log index that ends ``logId``. Sums go from the first
    opening to the last closing.
    """
    payload = json_map("actionData").alias("payload")
    actions = [action for _, *pair in ROUND_TRIPS for action in pair]
    known = raw.where(F.col("action").isin(actions) & F.col(WALLET).isNotNull() & F.col("txHash").isNotNull())
    records = known.select("logId", WALLET, "txHash", "action", payload).select(
        "logId",
        "txHash",
        WALLET,
        "action",
        trimmed_upper(F.col("payload")["assetSymbol"]).alias("asset_symbol"),
        F.regexp_extract("logId", "_([0-9]+)$", 1).try_cast("long").alias("log_index"),
        payload_number(F.col("payload"), "amount").alias("amount"),
    )
    records = records.where("asset_symbol != '' and log_index is not null").dropDuplicates(["logId"])
    pattern, opens = F.lit(None).cast("string"), F.lit(False)
    for name, opening, closing in ROUND_TRIPS:
        pattern = F.when(F.col("action").isin(opening, closing), name).otherwise(pattern)
        opens |= F.col("action") == opening
    records = records.withColumn("pattern", pattern).withColumn("opens", opens)
    keys = ["txHash", WALLET, "asset_symbol", "pattern"]
    trip = Window.partitionBy(*keys)  # a block's size bounds the records of a transaction
    index = F.col("log_index")
    records = records.withColumn("first_index", F.min(F.when(F.col("opens"), index)).over(trip))
    records = records.withColumn("last_index", F.max(F.when(~F.col("opens"), index)).over(trip))
    inside = records.where("last_index > first_index and log_index between first_index and last_index")
    return inside.groupBy(*keys, "first_index", "last_index").agg(
        F.sum(F.when(F.col("opens"), F.col("amount"))).alias("opened_amount"),
        F.sum(F.when(~F.col("opens"), F.col("amount"))).alias("closed_amount"),
    )
