"""Wallets that belong together because they took part in the same transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import canonical_wallet, json_fields
from creditlens.operators.components import connected_components
from creditlens.session import materialize


def participants(raw: DataFrame) -> DataFrame:
    """Each address of the raw log with each transaction it took part in: ``wallet``, ``txHash`` (may be null).

    An address takes part as the wallet of a record or as the liquidator that its payload names.
    """
    liquidator = json_fields("actionData", ["liquidatorId"])["liquidatorId"]
    named = raw.select("txHash", F.explode(F.array("userWallet", liquidator)).alias("wallet"))
    return named.select(canonical_wallet(F.col("wallet")).alias("wallet"), "txHash").where("wallet != ''").distinct()


def linked_wallets(raw: DataFrame) -> DataFrame:
    """The group of each address: all that it can be reached from through shared transactions.

    ``group_id`` is the group's least address, ``group_size`` counts its addresses and
    ``group_transactions`` the transactions in which any of them took part. An address that shares
    none is a group of its own.

    Each transaction links its addresses to the least of them, so that a transaction of many
    addresses does not make all their pairs.
    """
    taken = materialize(participants(raw), "participants")
    least = taken.where("txHash is not null").groupBy("txHash").agg(F.min("wallet").alias("least"), F.max("wallet").alias("most"))
    least = materialize(least, "transactions")
    shared = taken.join(least.where("least < most"), "txHash")
    links = materialize(shared.select(F.col("wallet").alias("a"), F.col("least").alias("b")).where("a != b").distinct(), "links")
    groups = connected_components(links).withColumnsRenamed({"node": "wallet", "component": "group_id"})
    # All addresses of a transaction are in one group, so it counts once, with the least of them.
    wallets = taken.select("wallet").distinct().join(groups, "wallet", "left")
    wallets = wallets.join(least.groupBy(F.col("least").alias("wallet")).agg(F.count("*").alias("n")), "wallet", "left")
    wallets = materialize(wallets.select("wallet", F.coalesce("group_id", "wallet").alias("group_id"), "n"), "wallets")
    totals = wallets.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.coalesce(F.sum("n"), F.lit(0)).alias("group_transactions")
    )
    return wallets.select("wallet", "group_id").join(materialize(totals, "groups"), "group_id").select(
        "wallet", "group_id", "group_size", "group_transactions"
    )
