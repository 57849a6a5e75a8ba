"""A plain-Python model of the jobs, row by row, to test the Spark plans against.

It follows the stated semantics literally (json module, dicts, sorting) and
is only meant for small inputs.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone

ACTIONS = ("deposit", "borrow", "repay", "redeemunderlying", "liquidationcall")
COUNT = ("deposit_count", "borrow_count", "repay_count", "redeem_count", "liquidation_count")
USD = ("total_deposit_usd", "total_borrow_usd", "total_repay_usd", "total_redeem_usd", "total_liquidation_usd")
DEFAULT_CARD = (
    ("total_deposit_usd", "benefit", 0.25),
    ("repay_count", "benefit", 0.20),
    ("net_flow_usd", "benefit", 0.15),
    ("activity_duration_days", "benefit", 0.10),
    ("avg_daily_transactions", "benefit", 0.05),
    ("borrow_count", "penalty", 0.05),
    ("borrow_to_repay_ratio", "penalty", 0.10),
    ("liquidation_flag", "flag", 0.10),
)


def parse_object(text):
    """The JSON object in ``text`` as a dict, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def number(v):
    """A JSON value read as a number: numbers as is, strings trimmed and parsed."""
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def payload_amount(text, key="amount"):
    p = parse_object(text)
    if p is None or key not in p:
        return 0.0
    n = number(p[key])
    return 0.0 if n is None else n


def payload_symbol(text):
    p = parse_object(text)
    if p is None or "assetSymbol" not in p:
        return "UNKNOWN"
    v = p["assetSymbol"]
    return v if v is None or isinstance(v, str) else json.dumps(v)


def prepare(row: dict) -> dict:
    amount = payload_amount(row["actionData"], "amount")
    price = payload_amount(row["actionData"], "assetPriceUSD")
    ts = row["timestamp"]
    return {
        "userWallet": row["userWallet"],
        "txHash": row["txHash"],
        "action": row["action"],
        "logId": row["logId"],
        "ts": None if ts is None else float(ts),
        "amount": amount,
        "price": price,
        "usd": amount * price,
    }


def features(rows: list[dict]) -> dict[str, dict]:
    """Wallet -> feature dict, from prepared rows."""
    by = defaultdict(list)
    for r in rows:
        if r["userWallet"] is not None:
            by[r["userWallet"]].append(r)
    out = {}
    for w, rs in by.items():
        f = {"total_transactions": len({r["txHash"] for r in rs if r["txHash"] is not None})}
        times = [r["ts"] for r in rs if r["ts"] is not None]
        f["first"] = min(times) if times else None
        f["last"] = max(times) if times else None
        for a, c, u in zip(ACTIONS, COUNT, USD):
            mine = [r for r in rs if r["action"] == a]
            f[c] = len(mine)
            f[u] = sum(r["usd"] for r in mine if not math.isnan(r["usd"]))
        if times:
            micros = round(f["last"] * 1e6) - round(f["first"] * 1e6)
            days = max(micros // 86_400_000_000, 1)
        else:
            days = 1
        f["activity_duration_days"] = days
        f["avg_daily_transactions"] = f["total_transactions"] / days
        f["net_flow_usd"] = f["total_deposit_usd"] - f["total_redeem_usd"]
        b, r_ = f["total_borrow_usd"], f["total_repay_usd"]
        ratio = b / r_ if r_ > 0 else (1.0 if b > 0 else 0.0)
        if math.isnan(ratio) or math.isinf(ratio):
            ratio = 0.0
        f["borrow_to_repay_ratio"] = min(ratio, 10.0)
        f["liquidation_flag"] = 1 if f["liquidation_count"] > 0 else 0
        out[w] = f
    return out


def scores(feats: dict[str, dict], card=DEFAULT_CARD) -> dict[str, float]:
    """Wallet -> credit score under ``card`` over the whole population."""
    bounds = {}
    for name, _, _ in card:
        vals = [f[name] for f in feats.values() if name in f and not math.isnan(f[name])]
        bounds[name] = (min(vals), max(vals)) if vals else (None, None)
    raw = {}
    for w, f in feats.items():
        total = 0.0
        for name, scaling, weight in card:
            if name not in f:
                s = 0.0
            else:
                lo, hi = bounds[name]
                x = f[name]
                ok = hi is not None and hi > 0 and hi > lo
                if scaling == "benefit":
                    s = (x - lo) / (hi - lo) if ok else 0.0
                elif scaling == "penalty":
                    s = 1.0 - (x - lo) / (hi - lo) if ok else 1.0
                else:
                    s = 1.0 - x
            total += s * weight
        raw[w] = total
    lo, hi = min(raw.values()), max(raw.values())
    return {w: 500.0 if hi == lo else (v - lo) / (hi - lo) * 1000.0 for w, v in raw.items()}


def epoch(ts: float) -> datetime:
    return datetime.fromtimestamp(ts, tz=timezone.utc)
