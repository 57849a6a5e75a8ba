"""The JSON export source: a round trip through JSON files leaves every score unchanged."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from creditlens.functions.json import strict_number, wrapped_date
from creditlens.functions.text import canonical_wallet
from creditlens.operators.prepare import prepare
from creditlens.plans.core import score_json_export, score_transactions
from creditlens.sources import read_wallet_transactions

NESTED = ("_id", "actionData", "createdAt", "updatedAt")


def _as_value(text):
    """A JSON-text field as the JSON value it holds (text that does not parse stays a string)."""
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return text


def _write_export(rows, folder, json_lines=True):
    os.makedirs(folder, exist_ok=True)
    records = [{k: (_as_value(v) if k in NESTED else v) for k, v in r.items()} for r in rows]
    half = len(records) // 2
    for i, part in enumerate((records[:half], records[half:])):
        with open(f"{folder}/export-{i}.json", "w", encoding="utf-8") as fh:
            if json_lines:
                fh.writelines(json.dumps(r, ensure_ascii=False) + "\n" for r in part)
            else:
                json.dump(part, fh, ensure_ascii=False)


@pytest.mark.parametrize("json_lines", [True, False])
def test_json_round_trip_keeps_scores(spark, odd_dir, scratch, json_lines):
    rows = pq.read_table(f"{odd_dir}/wallet_transactions.parquet").to_pylist()
    _write_export(rows, f"{scratch}/export", json_lines)
    from_json = {r.userWallet: r.credit_score for r in score_json_export(spark, f"{scratch}/export", json_lines).collect()}
    from_table = {
        r.userWallet: r.credit_score for r in score_transactions(read_wallet_transactions(spark, odd_dir)).collect()
    }
    assert set(from_json) == set(from_table)
    for w, s in from_table.items():
        assert abs(from_json[w] - s) < 1e-9, w


def test_missing_and_undecodable_sources_fail(spark, scratch):
    with pytest.raises(AnalysisException):
        score_json_export(spark, f"{scratch}/nothing-here").collect()
    os.makedirs(f"{scratch}/bad", exist_ok=True)
    with open(f"{scratch}/bad/export.json", "w") as fh:
        # Made-up truncated record.
        fh.write('{"userWallet": "0xabc", "txHash": "0x1", "timestamp": 1617235200\n')
    with pytest.raises(Exception):
        score_json_export(spark, f"{scratch}/bad").collect()


RECORD = '{"userWallet": "0xab", "logId": "x_1", "createdAt": "2021-04-26T17:30:12Z", "actionData": %s}'


def test_dates_numbers_and_addresses_are_strict(spark):
    dates = ['"12:30"', '"2021"', "2021", '"not-a-date"', '"2021-04-26T17:30:12.631Z"', '"2021-04-26T17:30:12+02:00"']
    frame = spark.createDataFrame([('{"$date": %s}' % date,) for date in dates], "text string")
    assert [row[0] is None for row in frame.select(wrapped_date("text")).collect()] == [True] * 4 + [False] * 2
    numbers = spark.createDataFrame([(x,) for x in ("1d", "5f", "1e3", " 7 ", "n/a", None)], "text string")
    assert [row[0] for row in numbers.select(strict_number(numbers.text)).collect()] == [None, None, 1000, 7, None, None]
    wallet = spark.createDataFrame([("\t0xAB \n",)], "w string")
    assert wallet.select(canonical_wallet(wallet.w)).first()[0] == "0xab"


def test_hexadecimal_text_is_no_number(spark):
    texts = {"0x1p3": None, "0X10": None, " 12e1 ": 120.0, "-.5": -0.5}
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row.text: row.n for row in frame.select("text", strict_number(frame.text).alias("n")).collect()} == texts
