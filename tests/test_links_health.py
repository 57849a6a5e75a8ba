"""Linked wallets, daily collateral health and the liquidation forecast against row-by-row versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from creditlens.operators import forecast, health, links
from creditlens.plans import analysis
from creditlens.sources import read_asset_reserves, read_wallet_transactions
from tests.brute import number, parse_object
from tests.test_behaviour import FIELDS, SCHEMA, exact_amount, symbol_of, utc

RESERVES = "asset_symbol string, asset_address string, decimals int, stable boolean, listed_at timestamp"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def brute_links(rows):
    """Wallet -> (group, size, transactions), by merging the addresses of each transaction."""
    taking, group = defaultdict(set), {}
    for row in rows:
        for address in (row["userWallet"], (parse_object(row["actionData"]) or {}).get("liquidatorId")):
            if address is not None and str(address).strip():
                address = str(address).strip().lower()
                group.setdefault(address, {address})
                taking[row["txHash"]].add(address)
    taking.pop(None, None)
    for addresses in taking.values():
        merged = set().union(*(group[x] for x in addresses))
        group.update(dict.fromkeys(merged, merged))
    busy = Counter(min(group[min(addresses)]) for addresses in taking.values())
    return {x: (min(own), len(own), busy[min(own)]) for x, own in group.items()}


def check_links(raw, rows):
    found = links.linked_wallets(raw).collect()
    assert {row.wallet: tuple(row[1:]) for row in found} == brute_links(rows) and len({row.wallet for row in found}) == len(found)


def test_linked_wallets(spark, folder):
    raw = read_wallet_transactions(spark, folder).select(*FIELDS)
    check_links(raw, [row.asDict() for row in raw.collect()])


def test_a_chain_a_hub_and_odd_addresses(spark):
    # Made-up records: a chain of 40 wallets, a liquidator of 300 others, and addresses that name nobody.
    rows = [(f"c{k}{end}", f"W{k + end:02d}", f"t{k}", 1.0, "borrow", "{}") for k in range(40) for end in (0, 1)]
    rows += [(f"h{k}", f"h{k}", f"s{k}", 1.0, "x", json.dumps({"liquidatorId": " HUB "})) for k in range(300)]
    rows += [("a", None, "t1", 1.0, "x", "[1]"), ("b", " ", "t1", 1.0, "x", None), ("c", "lone", None, 1.0, "x", '{"liquidatorId": null}')]
    rows += [("d", "other", None, None, None, '{"liquidatorId": ""}'), ("e", "w05 ", "t99", None, None, None)]
    check_links(spark.createDataFrame(rows + rows[:9], SCHEMA), [dict(zip(FIELDS, row)) for row in rows])
    assert links.linked_wallets(spark.createDataFrame([], SCHEMA)).collect() == []


LEGS = {
    "borrow": [(True, 1, "amount", "assetSymbol")],
    "repay": [(True, -1, "amount", "assetSymbol")],
    "deposit": [(False, 1, "amount", "assetSymbol")],
    "redeemunderlying": [(False, -1, "amount", "assetSymbol")],
    "liquidationcall": [(True, -1, "principalAmount", "principalReserveSymbol"), (False, -1, "collateralAmount", "collateralReserveSymbol")],
}


def brute_health(rows, decimals):
    """(wallet, day) -> [collateral, debt], by replaying the log day by day."""
    records = {row["logId"]: row for row in rows if row["timestamp"] is not None}
    days = defaultdict(list)
    for row in sorted(records.values(), key=lambda row: (row["timestamp"], row["logId"])):
        days[utc(row["timestamp"]).date()].append(row)
    balances, prices, found = defaultdict(lambda: defaultdict(int)), {}, {}
    day = min(days, default=None)
    while days and day <= max(days):
        for row in days.get(day, []):
            payload = parse_object(row["actionData"]) or {}
            price = number(payload.get("assetPriceUSD")) or 0
            if price > 0 and symbol_of(payload):
                prices[symbol_of(payload)] = price
            for owed, sign, amount, symbol in LEGS.get(row["action"], []) if row["userWallet"] is not None else []:
                amount, symbol = exact_amount(payload.get(amount)), symbol_of(payload, symbol)
                if amount and symbol in decimals:
                    own = balances[row["userWallet"]]
                    own[owed, symbol] = max(own[owed, symbol] + sign * amount, 0)
        for wallet, own in balances.items():
            if any(x for (owed, _), x in own.items() if owed):
                usd = {side: sum(x / 10.0 ** decimals[s] * prices.get(s, 0) for (owed, s), x in own.items() if owed == side) for side in (False, True)}
                found[wallet, day] = [usd[False], usd[True]]
        day += timedelta(days=1)
    return found


def check_health(raw, rows, reserves):
    decimals = {row.asset_symbol.strip().upper(): row.decimals for row in reserves.collect()}
    expected, found = brute_health(rows, decimals), health.collateral_health(raw, reserves).collect()
    assert len(found) == len(expected)
    for row in found:
        collateral, debt = expected[row.userWallet, row.day]
        assert (row.collateral_usd, row.debt_usd) == (pytest.approx(collateral), pytest.approx(debt))
        assert row.loan_to_value == (pytest.approx(debt / collateral) if collateral else None)


def test_collateral_health(spark, folder):
    raw = read_wallet_transactions(spark, folder).select(*FIELDS)
    check_health(raw, [row.asDict() for row in raw.collect()], read_asset_reserves(spark, folder))


def test_health_of_surplus_unlisted_assets_and_quiet_days(spark):
    # Made-up records: more is repaid than owed, a leg is unusable, one asset is unlisted, and days pass without records.
    day, steps = 86400.0, []
    add = lambda at, wallet, action, **payload: steps.append((f"l{len(steps)}", wallet, "t", at * day, action, json.dumps(payload)))
    add(0.5, "a", "repay", amount=5, assetSymbol="dai")
    add(1.0, "a", "borrow", amount="7", assetSymbol="DAI")
    add(1.2, "a", "deposit", amount=30, assetSymbol="weth", assetPriceUSD="2.5")
    add(3.9, "b", "borrow", amount=9, assetSymbol="NONE", assetPriceUSD=1)
    add(4.0, "a", "liquidationcall", principalAmount=3, principalReserveSymbol="DAI", collateralAmount="x", collateralReserveSymbol="WETH")
    add(4.0, "c", "deposit", amount=9, assetSymbol="DAI", assetPriceUSD=1.01)
    add(6.0, "a", "liquidationcall", principalAmount=30, principalReserveSymbol="DAI", collateralAmount=40, collateralReserveSymbol="WETH")
    add(7.0, "a", "borrow", amount=1, assetSymbol="DAI")
    add(9.0, None, "borrow", amount=1, assetSymbol="DAI")
    listed = datetime(2020, 1, 1, tzinfo=timezone.utc)
    reserves = spark.createDataFrame([("DAI", "0x1", 1, True, listed), ("WETH", "0x2", 0, False, listed)], RESERVES)
    check_health(spark.createDataFrame(steps + steps[:4], SCHEMA), [dict(zip(FIELDS, row)) for row in steps], reserves)
    assert health.collateral_health(spark.createDataFrame([], SCHEMA), reserves).collect() == []


def test_forecast_tells_who_gets_liquidated(spark, small_dir):
    rows = analysis.liquidation_forecast(spark, small_dir).collect()
    backtest = {row.cutoff.month: row for row in analysis.score_backtest(spark, small_dir).collect()}[8]
    fell = [row.probability for row in rows if row.liquidated_later]
    stood = [row.probability for row in rows if not row.liquidated_later]
    assert (len(rows), len(fell)) == (backtest.wallets, backtest.liquidated_later)
    assert all(0 <= p <= 1 for p in fell + stood)
    assert sum((a > b) + (a == b) / 2 for a in fell for b in stood) / len(fell) / len(stood) > 0.75


def test_forecast_learns_nothing_from_later_rows(spark, small_dir, scratch):
    raw = read_wallet_transactions(spark, small_dir)
    cutoff = datetime(2021, 8, 1, tzinfo=timezone.utc).timestamp()
    raw.where(f"timestamp < {cutoff}").write.parquet(f"{scratch}/wallet_transactions.parquet")
    whole, cut = ({row.userWallet: row.probability for row in analysis.liquidation_forecast(spark, d).collect()} for d in (small_dir, scratch))
    assert whole.keys() == cut.keys() and all(cut[k] == pytest.approx(p, rel=1e-6) for k, p in whole.items())


def test_forecast_on_odd_rows_and_infinite_amounts(spark, odd_dir, small_dir):
    rows = analysis.liquidation_forecast(spark, odd_dir).collect()
    assert rows and all(0 <= row.probability <= 1 for row in rows)
    known = analysis.features_at_cutoffs(analysis.prepared_transactions(spark, small_dir), analysis.MONTH_STARTS[:1])
    known = known.selectExpr("*", "liquidation_count > 0 as liquidated_later")
    known = known.withColumn("total_deposit_usd", F.when(F.col("deposit_count") > 2, float("inf")).otherwise(F.col("total_deposit_usd")))
    assert all(0 <= row.probability <= 1 for row in forecast.liquidation_forecast(known, known).collect())


def test_forecast_from_one_outcome_or_no_rows(spark, small_dir):
    known = analysis.features_at_cutoffs(analysis.prepared_transactions(spark, small_dir), analysis.MONTH_STARTS[:1])
    known = known.selectExpr("*", "false as liquidated_later")
    assert {row.probability for row in forecast.liquidation_forecast(known, known).collect()} == {0.0}
    assert {row.probability for row in forecast.liquidation_forecast(known.limit(0), known).collect()} == {0.0}
