"""Loans, timing, retention, survival, round trips, prices and risk against row-by-row versions."""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

import pytest

from creditlens.operators import assets, behaviour, risk
from creditlens.plans import analysis
from creditlens.sources import read_wallet_transactions
from tests.brute import number, parse_object

FIELDS = ("logId", "userWallet", "txHash", "timestamp", "action", "actionData")
SCHEMA = "logId string, userWallet string, txHash string, timestamp double, action string, actionData string"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def log(request, spark, odd_dir, small_dir):
    """The raw log, and its rows as dictionaries."""
    folder = odd_dir if request.param == "odd" else small_dir
    raw = read_wallet_transactions(spark, folder).select(*FIELDS)
    return raw, [row.asDict() for row in raw.collect()], folder


def utc(seconds):
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=math.floor(seconds * 1e6))


def same_time(value, seconds):
    return (value is None) == (seconds is None) and (value is None or abs(value.timestamp() - seconds) < 1e-3)


def symbol_of(payload, key="assetSymbol"):
    value = (payload or {}).get(key)
    return str(value).strip(" ").upper() or None if value is not None else None


def exact_amount(value):
    try:
        found = Decimal(str(value).strip()) if value is not None and not isinstance(value, bool) else Decimal(0)
    except InvalidOperation:
        return None
    return int(found) if found.is_finite() and found == found.to_integral_value() and 1 <= found <= 10**30 else None


def brute_loans(rows):
    records = {row["logId"]: row for row in rows if row["userWallet"] is not None and row["timestamp"] is not None}
    debts, periods = defaultdict(int), defaultdict(list)
    for row in sorted(records.values(), key=lambda row: (row["timestamp"], row["logId"])):
        payload, action = parse_object(row["actionData"]) or {}, row["action"]
        if action not in ("borrow", "repay", "liquidationcall"):
            continue
        legs = ("principalAmount", "principalReserveSymbol") if action == "liquidationcall" else ("amount", "assetSymbol")
        amount, symbol = exact_amount(payload.get(legs[0])), symbol_of(payload, legs[1])
        if amount is None or symbol is None:
            continue
        key = row["userWallet"], symbol
        before, debts[key] = debts[key], max(debts[key] + (amount if action == "borrow" else -amount), 0)
        if not before and not debts[key]:
            continue
        if not before:
            periods[key].append([row["timestamp"], None, 0, 0, 0, 0, False])
        now = periods[key][-1]
        now[2] += action == "borrow"
        now[3] += amount * (action == "borrow")
        now[4], now[5], now[6] = max(now[4], debts[key]), debts[key], now[6] or action == "liquidationcall"
        if not debts[key]:
            now[1] = row["timestamp"]
    return {(*key, k): period for key, found in periods.items() for k, period in enumerate(found, 1)}


def test_bot_signals(log):
    raw, rows, _ = log
    times = defaultdict(dict)
    for row in rows:
        if None not in (row["userWallet"], row["txHash"], row["timestamp"]):
            own = times[row["userWallet"]]
            own[row["txHash"]] = min(row["timestamp"], own.get(row["txHash"], math.inf))
    found = {row.userWallet: row for row in behaviour.bot_signals(raw).collect()}
    assert set(found) == set(times)
    for wallet, own in times.items():
        row, at = found[wallet], sorted(own.values())
        gaps = [b - a for a, b in zip(at, at[1:])]
        mean = sum(gaps) / len(gaps) if gaps else 0
        assert row.transactions == len(at)
        assert row.median_gap_seconds == (pytest.approx(statistics.median(gaps)) if gaps else None)
        assert row.gap_variation == (pytest.approx(statistics.pstdev(gaps) / mean, abs=1e-9) if mean else None)
        assert row.active_hours == len({x // 3600 % 24 for x in at})
        assert row.busiest_hour == max(Counter(x // 3600 for x in at).values())


def test_wallet_retention(log):
    raw, rows, _ = log
    months = defaultdict(set)
    for row in rows:
        if row["userWallet"] is not None and row["timestamp"] is not None:
            day = utc(row["timestamp"])
            months[row["userWallet"]].add(day.year * 12 + day.month - 1)
    latest, cohorts = max(map(max, months.values())), Counter(map(min, months.values()))
    expected = {
        (date(c // 12, c % 12 + 1, 1), m - c): (size, sum(min(own) == c and m in own for own in months.values()))
        for c, size in cohorts.items()
        for m in range(c, latest + 1)
    }
    found = behaviour.wallet_retention(raw).collect()
    assert {(row[0], row[1]): (row[2], row[3]) for row in found} == expected and len(found) == len(expected)
    assert all(row.retained_share == row.active_wallets / row.cohort_size for row in found)


def test_liquidation_survival(log, spark):
    raw, rows, _ = log
    rows = [row for row in rows if row["userWallet"] is not None and row["timestamp"] is not None]
    latest, ends = max(row["timestamp"] for row in rows), []
    for wallet in {row["userWallet"] for row in rows if row["action"] == "borrow"}:
        own = [row for row in rows if row["userWallet"] == wallet]
        start = min(row["timestamp"] for row in own if row["action"] == "borrow")
        fell = [row["timestamp"] for row in own if row["action"] == "liquidationcall" and row["timestamp"] >= start]
        ends.append((int((min(fell, default=latest) - start) // 86400), bool(fell)))
    found, share = sorted(behaviour.liquidation_survival(raw).collect()), 1.0
    assert [row.day for row in found] == list(range(max(ends)[0] + 1))
    for row in found:
        at_risk, fallen = sum(day >= row.day for day, _ in ends), ends.count((row.day, True))
        share *= 1 - fallen / at_risk
        assert (row.at_risk, row.liquidated) == (at_risk, fallen) and row.surviving_share == pytest.approx(share)
    assert behaviour.liquidation_survival(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rolling_active_wallets(spark, log):
    _, rows, folder = log
    days = defaultdict(set)
    for row in rows:
        if row["userWallet"] is not None and row["timestamp"] is not None:
            days[utc(row["timestamp"]).date()].add(row["userWallet"])
    found = analysis.rolling_active_wallets(spark, folder).collect()
    assert len(found) == (max(days) - min(days)).days + 1
    for row in found:
        for n, estimate in zip((1, 7, 30), row[1:]):
            exact = len(set().union(*(days.get(row.day - timedelta(days=k), set()) for k in range(n))))
            assert abs(estimate - exact) <= max(2, exact / 10) and (exact or not estimate)


def test_same_transaction_round_trips(log):
    raw, rows, _ = log
    trips, expected = defaultdict(list), {}
    kinds = {"borrow": ("borrow", 1), "repay": ("borrow", 0), "deposit": ("deposit", 1), "redeemunderlying": ("deposit", 0)}
    for row in {row["logId"]: row for row in rows}.values():
        payload, index = parse_object(row["actionData"]), row["logId"].rpartition("_")[2]
        if row["action"] in kinds and None not in (row["userWallet"], row["txHash"]) and symbol_of(payload) and index.isdigit():
            pattern, opens = kinds[row["action"]]
            key = row["txHash"], row["userWallet"], symbol_of(payload), pattern
            trips[key].append((int(index), opens, number(payload.get("amount")) or 0.0))
    for key, records in trips.items():
        first = min((k for k, opens, _ in records if opens), default=math.inf)
        last = max((k for k, opens, _ in records if not opens), default=-1)
        if last > first:
            sums = [sum(x for k, opens, x in records if first <= k <= last and opens == kind) for kind in (1, 0)]
            expected[key] = [first, last, *map(pytest.approx, sums)]
    assert {tuple(row[:4]): list(row[4:]) for row in behaviour.same_transaction_round_trips(raw).collect()} == expected


def test_last_known_prices(log):
    raw, rows, _ = log
    records = list({row["logId"]: row for row in rows}.values())
    prices = defaultdict(list)
    for row in records:
        row["payload"] = parse_object(row["actionData"]) or {}
        row["symbol"], row["price"] = symbol_of(row["payload"]), number(row["payload"].get("assetPriceUSD")) or 0
        if row["price"] > 0 and row["symbol"] and row["timestamp"] is not None:
            prices[row["symbol"]].append((row["timestamp"], row["logId"], row["price"]))
    found = {row.logId: row for row in assets.last_known_prices(raw).collect()}
    assert set(found) == {row["logId"] for row in records}
    for row in records:
        price, at = row["price"], row["timestamp"]
        if price <= 0:
            known = [x for x in prices[row["symbol"]] if at is not None and x[0] <= at]
            at, _, price = max(known, default=(None, None, None))
        got = found[row["logId"]]
        assert (got.asset_symbol, got.price_usd) == (row["symbol"], price) and same_time(got.priced_at, at)
        assert got.amount_usd == pytest.approx((number(row["payload"].get("amount")) or 0) * (price or 0))


def test_backtest_and_risk(spark, log):
    folder = log[2]
    outcomes = analysis.later_liquidations(spark, folder).collect()
    falls = {(row["userWallet"], utc(row["timestamp"]).month) for row in log[1] if row["action"] == "liquidationcall" and row["timestamp"] is not None}
    assert all(row.liquidated_later == ((row.userWallet, row.cutoff.month) in falls) for row in outcomes)
    for row in analysis.score_backtest(spark, folder).collect():
        own = [x for x in outcomes if x.cutoff == row.cutoff]
        low = [round(x.credit_score, 6) for x in own if x.liquidated_later]
        high = [round(x.credit_score, 6) for x in own if not x.liquidated_later]
        won = sum((a < b) + (a == b) / 2 for a in low for b in high)
        assert (row.wallets, row.liquidated_later) == (len(own), len(low))
        assert row.auc == (pytest.approx(won / len(low) / len(high)) if low and high else None)

    blocks = []  # pool neighbouring scores whose shares are out of order
    for score in sorted({round(x.credit_score, 6) for x in outcomes}):
        same = [x.liquidated_later for x in outcomes if round(x.credit_score, 6) == score]
        blocks.append([score, sum(same), len(same)])
        while len(blocks) > 1 and blocks[-1][1] / blocks[-1][2] >= blocks[-2][1] / blocks[-2][2]:
            _, fell, n = blocks.pop()
            blocks[-1][1:] = blocks[-1][1] + fell, blocks[-1][2] + n
    for row in analysis.liquidation_risk(spark, folder).collect():
        _, fell, n = next((b for b in reversed(blocks) if b[0] <= round(row.credit_score, 6)), blocks[0])
        assert row.liquidation_risk == pytest.approx(fell / n, abs=1e-9)


def test_backtest_without_rows(spark):
    nothing = spark.createDataFrame([], "cutoff timestamp, userWallet string, credit_score double, liquidated_later boolean")
    assert risk.separation(nothing, "cutoff").collect() == []
    scored = spark.createDataFrame([("a", 500.0)], "userWallet string, credit_score double")
    assert [tuple(row) for row in risk.scored_risk(scored, risk.risk_curve(nothing)).collect()] == [("a", 500.0, None)]
