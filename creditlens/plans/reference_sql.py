"""Plain SQL statements of what some jobs compute, used to test them.

Each statement runs on DuckDB over the dataset tables registered as views
under their table names. They restate the jobs' results in the simplest way,
without regard to how they scale, and share one chain of common table
expressions for the scoring model.
"""

# Typed rows, features and scores of the default scorecard, as SQL. The USD
# value of a row is ``{usd}`` over the ``priced`` rows (amount, price, decimals).
_CHAIN_TEMPLATE = """
WITH typed AS (
    SELECT
        userWallet, txHash, action, logId,
        CAST(trunc(timestamp * 1000000) AS BIGINT) AS ts_micros,
        CASE WHEN json_valid(actionData) AND json_type(actionData) = 'OBJECT'
             THEN coalesce(TRY_CAST(trim(json_extract_string(actionData, '$.amount')) AS DOUBLE), 0.0)
             ELSE 0.0 END AS amount,
        CASE WHEN json_valid(actionData) AND json_type(actionData) = 'OBJECT'
             THEN coalesce(TRY_CAST(trim(json_extract_string(actionData, '$.assetPriceUSD')) AS DOUBLE), 0.0)
             ELSE 0.0 END AS price,
        CASE WHEN json_valid(actionData) AND json_type(actionData) = 'OBJECT'
             THEN CASE WHEN json_exists(actionData, '$.assetSymbol')
                       THEN json_extract_string(actionData, '$.assetSymbol') ELSE 'UNKNOWN' END
             ELSE 'UNKNOWN' END AS symbol,
        timestamp
    FROM {source}
),
priced AS (
    SELECT t.*, {usd} AS usd FROM typed t {join}
),
agg AS (
    SELECT
        userWallet,
        count(DISTINCT txHash) AS total_transactions,
        min(ts_micros) AS first_micros,
        max(ts_micros) AS last_micros,
        count(*) FILTER (WHERE action = 'deposit') AS deposit_count,
        count(*) FILTER (WHERE action = 'borrow') AS borrow_count,
        count(*) FILTER (WHERE action = 'repay') AS repay_count,
        count(*) FILTER (WHERE action = 'redeemunderlying') AS redeem_count,
        count(*) FILTER (WHERE action = 'liquidationcall') AS liquidation_count,
        coalesce(sum(usd) FILTER (WHERE action = 'deposit' AND NOT isnan(usd)), 0.0) AS total_deposit_usd,
        coalesce(sum(usd) FILTER (WHERE action = 'borrow' AND NOT isnan(usd)), 0.0) AS total_borrow_usd,
        coalesce(sum(usd) FILTER (WHERE action = 'repay' AND NOT isnan(usd)), 0.0) AS total_repay_usd,
        coalesce(sum(usd) FILTER (WHERE action = 'redeemunderlying' AND NOT isnan(usd)), 0.0) AS total_redeem_usd,
        coalesce(sum(usd) FILTER (WHERE action = 'liquidationcall' AND NOT isnan(usd)), 0.0) AS total_liquidation_usd
    FROM priced
    WHERE userWallet IS NOT NULL
    GROUP BY userWallet
),
features AS (
    SELECT
        userWallet, total_transactions, make_timestamp(first_micros) AS first_transaction_date,
        make_timestamp(last_micros) AS last_transaction_date, deposit_count, borrow_count, repay_count,
        redeem_count, liquidation_count, total_deposit_usd, total_borrow_usd, total_repay_usd, total_redeem_usd,
        total_liquidation_usd,
        greatest(coalesce(CAST(floor((last_micros - first_micros) / 86400000000.0) AS BIGINT), 1), 1)
            AS activity_duration_days,
        total_deposit_usd - total_redeem_usd AS net_flow_usd,
        CASE WHEN total_repay_usd > 0 THEN total_borrow_usd / total_repay_usd
             WHEN total_borrow_usd > 0 THEN 1.0 ELSE 0.0 END AS ratio0,
        CASE WHEN liquidation_count > 0 THEN 1 ELSE 0 END AS liquidation_flag
    FROM agg
),
features2 AS (
    SELECT *,
        CAST(total_transactions AS DOUBLE) / activity_duration_days AS avg_daily_transactions,
        least(CASE WHEN isnan(ratio0) OR isinf(ratio0) THEN 0.0 ELSE ratio0 END, 10.0) AS borrow_to_repay_ratio
    FROM features
),
bounds AS (
    SELECT
        min(total_deposit_usd) FILTER (WHERE NOT isnan(total_deposit_usd)) AS lo1,
        max(total_deposit_usd) FILTER (WHERE NOT isnan(total_deposit_usd)) AS hi1,
        CAST(min(repay_count) AS DOUBLE) AS lo2, CAST(max(repay_count) AS DOUBLE) AS hi2,
        min(net_flow_usd) FILTER (WHERE NOT isnan(net_flow_usd)) AS lo3,
        max(net_flow_usd) FILTER (WHERE NOT isnan(net_flow_usd)) AS hi3,
        CAST(min(activity_duration_days) AS DOUBLE) AS lo4, CAST(max(activity_duration_days) AS DOUBLE) AS hi4,
        min(avg_daily_transactions) AS lo5, max(avg_daily_transactions) AS hi5,
        CAST(min(borrow_count) AS DOUBLE) AS lo6, CAST(max(borrow_count) AS DOUBLE) AS hi6,
        min(borrow_to_repay_ratio) AS lo7, max(borrow_to_repay_ratio) AS hi7
    FROM features2
),
scaled AS (
    SELECT f.*,
        CASE WHEN hi1 > 0 AND hi1 > lo1 THEN (total_deposit_usd - lo1) / (hi1 - lo1) ELSE 0.0 END AS s1,
        CASE WHEN hi2 > 0 AND hi2 > lo2 THEN (repay_count - lo2) / (hi2 - lo2) ELSE 0.0 END AS s2,
        CASE WHEN hi3 > 0 AND hi3 > lo3 THEN (net_flow_usd - lo3) / (hi3 - lo3) ELSE 0.0 END AS s3,
        CASE WHEN hi4 > 0 AND hi4 > lo4 THEN (activity_duration_days - lo4) / (hi4 - lo4) ELSE 0.0 END AS s4,
        CASE WHEN hi5 > 0 AND hi5 > lo5 THEN (avg_daily_transactions - lo5) / (hi5 - lo5) ELSE 0.0 END AS s5,
        CASE WHEN hi6 > 0 AND hi6 > lo6 THEN 1.0 - (borrow_count - lo6) / (hi6 - lo6) ELSE 1.0 END AS s6,
        CASE WHEN hi7 > 0 AND hi7 > lo7 THEN 1.0 - (borrow_to_repay_ratio - lo7) / (hi7 - lo7) ELSE 1.0 END AS s7,
        1.0 - liquidation_flag AS s8
    FROM features2 f, bounds
),
raw AS (
    SELECT f.userWallet,
        CASE WHEN hi1 > 0 AND hi1 > lo1 THEN (total_deposit_usd - lo1) / (hi1 - lo1) ELSE 0.0 END * CAST(0.25 AS DOUBLE)
        + CASE WHEN hi2 > 0 AND hi2 > lo2 THEN (repay_count - lo2) / (hi2 - lo2) ELSE 0.0 END * CAST(0.20 AS DOUBLE)
        + CASE WHEN hi3 > 0 AND hi3 > lo3 THEN (net_flow_usd - lo3) / (hi3 - lo3) ELSE 0.0 END * CAST(0.15 AS DOUBLE)
        + CASE WHEN hi4 > 0 AND hi4 > lo4 THEN (activity_duration_days - lo4) / (hi4 - lo4) ELSE 0.0 END * CAST(0.10 AS DOUBLE)
        + CASE WHEN hi5 > 0 AND hi5 > lo5 THEN (avg_daily_transactions - lo5) / (hi5 - lo5) ELSE 0.0 END * CAST(0.05 AS DOUBLE)
        + CASE WHEN hi6 > 0 AND hi6 > lo6 THEN 1.0 - (borrow_count - lo6) / (hi6 - lo6) ELSE 1.0 END * CAST(0.05 AS DOUBLE)
        + CASE WHEN hi7 > 0 AND hi7 > lo7 THEN 1.0 - (borrow_to_repay_ratio - lo7) / (hi7 - lo7) ELSE 1.0 END * CAST(0.10 AS DOUBLE)
        + (1.0 - liquidation_flag) * CAST(0.10 AS DOUBLE)
        AS raw_score
    FROM features2 f, bounds
),
scores AS (
    SELECT userWallet,
        CASE WHEN max(raw_score) OVER () = min(raw_score) OVER () THEN 500.0
             ELSE (raw_score - min(raw_score) OVER ()) / (max(raw_score) OVER () - min(raw_score) OVER ()) * 1000.0
        END AS credit_score
    FROM raw
),
scored AS (
    SELECT f.*, s.credit_score FROM features2 f JOIN scores s USING (userWallet)
),
banded AS (
    SELECT userWallet, credit_score,
        CASE WHEN credit_score >= 0 AND credit_score < 1000 THEN CAST(floor(credit_score / 100) AS INTEGER) + 1 END
            AS band
    FROM scores
)
"""

_PLAIN = _CHAIN_TEMPLATE.replace("{usd}", "t.amount * t.price").replace("{join}", "")
_SCORING_CHAIN = _PLAIN.replace("{source}", "wallet_transactions")
# The log with every wallet spelling folded to its trimmed lower-case form.
_CANONICAL_CHAIN = _PLAIN.replace(
    "{source}", "(SELECT * REPLACE (lower(trim(userWallet)) AS userWallet) FROM wallet_transactions)"
)
# The log with one row per logId (copies of a record are identical).
_DEDUPLICATED_CHAIN = _PLAIN.replace("{source}", "(SELECT DISTINCT ON (logId) * FROM wallet_transactions)")
_DECIMAL_CHAIN = _CHAIN_TEMPLATE.replace(
    "{usd}", "coalesce(t.amount / pow(10.0, r.decimals) * t.price, 0.0)"
).replace(
    "{join}",
    "LEFT JOIN (SELECT upper(trim(asset_symbol)) AS k, min(decimals) AS decimals FROM asset_reserves GROUP BY 1) r"
    " ON upper(trim(t.symbol)) = r.k",
).replace("{source}", "wallet_transactions")

# Feature values by name, scored under every card of ``{terms}`` (card_id,
# position, feature, scaling, weight).
_CARD_TEMPLATE = _SCORING_CHAIN + """
, long AS (
    UNPIVOT (
        SELECT userWallet,
            CAST(total_transactions AS DOUBLE) AS total_transactions,
            CAST(deposit_count AS DOUBLE) AS deposit_count, CAST(borrow_count AS DOUBLE) AS borrow_count,
            CAST(repay_count AS DOUBLE) AS repay_count, CAST(redeem_count AS DOUBLE) AS redeem_count,
            CAST(liquidation_count AS DOUBLE) AS liquidation_count,
            total_deposit_usd, total_borrow_usd, total_repay_usd, total_redeem_usd, total_liquidation_usd,
            CAST(activity_duration_days AS DOUBLE) AS activity_duration_days,
            avg_daily_transactions, net_flow_usd, borrow_to_repay_ratio,
            CAST(liquidation_flag AS DOUBLE) AS liquidation_flag
        FROM features2
    ) ON COLUMNS(* EXCLUDE (userWallet)) INTO NAME feature VALUE x
),
fbounds AS (
    SELECT feature, min(x) FILTER (WHERE NOT isnan(x)) AS lo, max(x) FILTER (WHERE NOT isnan(x)) AS hi
    FROM long GROUP BY feature
),
terms AS (
    SELECT card_id, position, feature, scaling, CAST(weight AS DOUBLE) AS weight FROM {terms}
),
contrib AS (
    SELECT t.card_id, w.userWallet,
        t.weight * CASE
            WHEN l.x IS NULL THEN 0.0
            WHEN t.scaling = 'benefit' THEN CASE WHEN b.hi > 0 AND b.hi > b.lo THEN (l.x - b.lo) / (b.hi - b.lo) ELSE 0.0 END
            WHEN t.scaling = 'penalty' THEN CASE WHEN b.hi > 0 AND b.hi > b.lo THEN 1.0 - (l.x - b.lo) / (b.hi - b.lo) ELSE 1.0 END
            ELSE 1.0 - l.x END AS c
    FROM terms t CROSS JOIN (SELECT DISTINCT userWallet FROM features2) w
    LEFT JOIN long l ON l.userWallet = w.userWallet AND l.feature = t.feature
    LEFT JOIN fbounds b ON b.feature = t.feature
),
card_raw AS (
    SELECT card_id, userWallet, sum(c) AS raw_score FROM contrib GROUP BY card_id, userWallet
),
card_scores AS (
    SELECT card_id, userWallet, raw_score,
        CASE WHEN max(raw_score) OVER (PARTITION BY card_id) = min(raw_score) OVER (PARTITION BY card_id) THEN 500.0
             ELSE (raw_score - min(raw_score) OVER (PARTITION BY card_id))
                  / (max(raw_score) OVER (PARTITION BY card_id) - min(raw_score) OVER (PARTITION BY card_id)) * 1000.0
        END AS credit_score
    FROM card_raw
)
"""

# The log plus the decodable records of the export batch.
_WITH_BATCH = """(
    SELECT _id, userWallet, txHash, logId, timestamp, action, actionData FROM wallet_transactions
    UNION ALL
    SELECT CAST(line -> '_id' AS VARCHAR), line ->> 'userWallet', line ->> 'txHash', line ->> 'logId',
        TRY_CAST(line ->> 'timestamp' AS DOUBLE), line ->> 'action', CAST(line -> 'actionData' AS VARCHAR)
    FROM export_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)"""
_AFTER_BATCH_CHAIN = _PLAIN.replace("{source}", _WITH_BATCH)

# Month starts at which monthly_score_history scores the population, as epoch seconds.
_CUTOFFS = ("2021-05-01", "2021-06-01", "2021-07-01", "2021-08-01", "2021-09-01")


def _before(cutoff: str) -> str:
    source = (
        f"(SELECT * FROM wallet_transactions WHERE timestamp IS NOT NULL "
        f"AND timestamp < epoch(TIMESTAMP '{cutoff} 00:00:00'))"
    )
    chain = _PLAIN.replace("{source}", source)
    return f"SELECT TIMESTAMP '{cutoff} 00:00:00' AS cutoff, * FROM ({chain} SELECT userWallet, credit_score FROM scores)"


_MONTHLY = "\nUNION ALL\n".join(_before(c) for c in _CUTOFFS)

_PREPARED = (
    "_id", "userWallet", "txHash", "timestamp", "action", "createdAt", "updatedAt",
    "amount", "assetSymbol", "assetPriceUSD", "amountUSD", "logId",
)

_CARD_SCORES = _CARD_TEMPLATE.replace("{terms}", "scorecard_weights")
# The default card with one term's weight set to zero, once per term (card_id = that feature).
_ABLATION_TERMS = """(
    SELECT d.feature AS card_id, t.position, t.feature, t.scaling,
        CASE WHEN t.position = d.position THEN 0.0 ELSE CAST(t.weight AS DOUBLE) END AS weight
    FROM scorecard_weights t JOIN scorecard_weights d ON d.card_id = 'default'
    WHERE t.card_id = 'default'
    UNION ALL
    SELECT card_id, position, feature, scaling, weight FROM scorecard_weights WHERE card_id = 'default'
)"""
_ABLATION_SCORES = _CARD_TEMPLATE.replace("{terms}", _ABLATION_TERMS)

# The 19 feature columns in table order.
_FEATURE_COLUMNS = """userWallet, total_transactions, first_transaction_date, last_transaction_date,
    deposit_count, borrow_count, repay_count, redeem_count, liquidation_count,
    total_deposit_usd, total_borrow_usd, total_repay_usd, total_redeem_usd, total_liquidation_usd,
    activity_duration_days, avg_daily_transactions, net_flow_usd, borrow_to_repay_ratio, liquidation_flag"""

# A payload key read as a number, or null when absent, null, empty or not numeric.
def _number(key: str) -> str:
    return (
        "CASE WHEN json_valid(actionData) AND json_type(actionData) = 'OBJECT' "
        f"THEN TRY_CAST(trim(json_extract_string(actionData, '$.{key}')) AS DOUBLE) END"
    )


def _text(key: str) -> str:
    return (
        "CASE WHEN json_valid(actionData) AND json_type(actionData) = 'OBJECT' "
        f"THEN json_extract_string(actionData, '$.{key}') END"
    )


# A wrapped {"$date": ...} field as a UTC timestamp, null unless it is an object holding a parseable date.
def _date(col: str) -> str:
    return (
        f"CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
        f"THEN timezone('UTC', TRY_CAST(json_extract_string({col}, '$.\"$date\"') AS TIMESTAMPTZ)) END"
    )


def _typed(source: str, extra: str = "") -> str:
    """Typed rows of ``source`` (prepared_transactions' columns), ``extra`` columns first."""
    return f"""
        SELECT {extra}
            CASE WHEN json_valid(_id) AND json_type(_id) = 'OBJECT' THEN json_extract_string(_id, '$."$oid"') END AS _id,
            userWallet, txHash, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS timestamp, action,
            {_date('createdAt')} AS createdAt, {_date('updatedAt')} AS updatedAt,
            coalesce({_number('amount')}, 0.0) AS amount,
            CASE WHEN json_valid(actionData) AND json_type(actionData) = 'OBJECT'
                 THEN CASE WHEN json_exists(actionData, '$.assetSymbol')
                           THEN json_extract_string(actionData, '$.assetSymbol') ELSE 'UNKNOWN' END
                 ELSE 'UNKNOWN' END AS assetSymbol,
            coalesce({_number('assetPriceUSD')}, 0.0) AS assetPriceUSD,
            coalesce({_number('amount')}, 0.0) * coalesce({_number('assetPriceUSD')}, 0.0) AS amountUSD,
            logId
        FROM {source}
    """


# Decodable export records with every field of the log.
_BATCH_RECORDS = """(
    SELECT line_no, CAST(line -> '_id' AS VARCHAR) AS _id, line ->> 'userWallet' AS userWallet,
        line ->> 'txHash' AS txHash, line ->> 'logId' AS logId, TRY_CAST(line ->> 'timestamp' AS DOUBLE) AS timestamp,
        line ->> 'action' AS action, CAST(line -> 'actionData' AS VARCHAR) AS actionData,
        CAST(line -> 'createdAt' AS VARCHAR) AS createdAt, CAST(line -> 'updatedAt' AS VARCHAR) AS updatedAt
    FROM export_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)"""

_RESERVE_KEYS = "(SELECT upper(trim(asset_symbol)) AS k, min(decimals) AS decimals FROM asset_reserves GROUP BY 1)"

# Payload numbers of every row, read as preparation reads them.
_PAYLOAD = """
WITH p AS (
    SELECT logId,
        CASE WHEN json_valid(actionData) AND json_type(actionData) = 'OBJECT'
             THEN coalesce(TRY_CAST(trim(json_extract_string(actionData, '$.amount')) AS DOUBLE), 0.0)
             ELSE 0.0 END AS amount,
        CASE WHEN json_valid(actionData) AND json_type(actionData) = 'OBJECT'
             THEN coalesce(TRY_CAST(trim(json_extract_string(actionData, '$.assetPriceUSD')) AS DOUBLE), 0.0)
             ELSE 0.0 END AS assetPriceUSD
    FROM wallet_transactions
)
"""

# A line is a record when it parses, as a whole, as one JSON object.
_LINE_KINDS = """
WITH kinds AS (
    SELECT line_no, source_file, line,
        trim(line, E' \\t\\n\\r') = '' AS blank,
        CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS record
    FROM export_lines
)
"""

def _merge_sql() -> str:
    """The log's de-duplicated typed rows upserted with the export batch by logId."""
    existing = _typed("(SELECT DISTINCT ON (logId) * FROM wallet_transactions)")
    batch = _typed(_BATCH_RECORDS, "line_no,")
    take = "(e.logId IS NULL OR coalesce(b.updatedAt > e.updatedAt, false))"
    pick = ", ".join(f"CASE WHEN {take} THEN b.{c} ELSE e.{c} END AS {c}" for c in _PREPARED if c != "logId")
    return f"""
        WITH e AS ({existing}),
        b AS (
            SELECT * FROM ({batch}) WHERE logId IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY logId ORDER BY updatedAt DESC NULLS LAST, line_no DESC) = 1
        )
        SELECT {pick}, coalesce(e.logId, b.logId) AS logId
        FROM e FULL OUTER JOIN b ON e.logId = b.logId
    """


def _strict_violations() -> str:
    def has(col: str, key: str) -> str:
        return f"coalesce(json_valid({col}) AND json_type({col}) = 'OBJECT' AND json_exists({col}, '$.{key}'), false)"

    def bad_date(col: str) -> str:
        return (
            f"{has(col, chr(34) + '$date' + chr(34))} AND "
            f"TRY_CAST(json_extract_string({col}, '$.\"$date\"') AS TIMESTAMPTZ) IS NULL"
        )

    def bad_number(key: str) -> str:
        return f"{has('actionData', key)} AND TRY_CAST(trim(json_extract_string(actionData, '$.{key}')) AS DOUBLE) IS NULL"

    checks = [
        ("missing_oid", f"NOT {has('_id', chr(34) + '$oid' + chr(34))}"),
        ("bad_created_at", bad_date("createdAt")),
        ("bad_updated_at", bad_date("updatedAt")),
        ("bad_amount", bad_number("amount")),
        ("bad_price", bad_number("assetPriceUSD")),
    ]
    return "\nUNION\n".join(f"SELECT logId, '{r}' AS reason FROM wallet_transactions WHERE {c}" for r, c in checks)


ORACLE_SQL: dict[str, str] = {
    "strict_prepare_violations": _strict_violations(),
    "score_stability": f"""
        WITH h AS ({_MONTHLY}),
        m AS (
            SELECT userWallet, cutoff, credit_score,
                lag(cutoff) OVER (PARTITION BY userWallet ORDER BY cutoff) AS previous_cutoff,
                lag(credit_score) OVER (PARTITION BY userWallet ORDER BY cutoff) AS previous_score
            FROM h
        )
        SELECT userWallet, cutoff, previous_cutoff, credit_score, previous_score,
            credit_score - previous_score AS change, abs(credit_score - previous_score) >= 100 AS large_move
        FROM m WHERE previous_cutoff IS NOT NULL
    """,
    "prepared_transactions": _typed("wallet_transactions"),
    "payload_symbol": "SELECT logId, assetSymbol FROM (" + _typed("wallet_transactions") + ")",
    "audit_dates": f"SELECT logId, {_date('createdAt')} AS created_at, {_date('updatedAt')} AS updated_at "
    "FROM wallet_transactions",
    "late_arrivals": f"""
        SELECT DISTINCT ON (logId) logId, userWallet, event_time, created_at, lag_seconds FROM (
            SELECT logId, userWallet,
                make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS event_time,
                {_date('createdAt')} AS created_at,
                (epoch_us({_date('createdAt')}) - CAST(trunc(timestamp * 1000000) AS BIGINT)) / 1000000.0
                    AS lag_seconds
            FROM wallet_transactions
        ) WHERE lag_seconds > 86400
    """,
    "usd_by_action": _SCORING_CHAIN + """
        SELECT userWallet, action, coalesce(sum(usd) FILTER (WHERE NOT isnan(usd)), 0.0) AS total_usd
        FROM priced WHERE userWallet IS NOT NULL AND action IS NOT NULL GROUP BY userWallet, action
    """,
    "wallet_features_stream": _SCORING_CHAIN + f"SELECT {_FEATURE_COLUMNS} FROM features2",
    "streaming_scores": _SCORING_CHAIN + "SELECT userWallet, credit_score FROM scores",
    "score_contributions": _SCORING_CHAIN + """
        SELECT userWallet, position, feature, scaled_value, weight, scaled_value * weight AS contribution
        FROM (
            SELECT userWallet, 1 AS position, 'total_deposit_usd' AS feature, s1 AS scaled_value, 0.25 AS weight FROM scaled
            UNION ALL SELECT userWallet, 2, 'repay_count', s2, 0.20 FROM scaled
            UNION ALL SELECT userWallet, 3, 'net_flow_usd', s3, 0.15 FROM scaled
            UNION ALL SELECT userWallet, 4, 'activity_duration_days', s4, 0.10 FROM scaled
            UNION ALL SELECT userWallet, 5, 'avg_daily_transactions', s5, 0.05 FROM scaled
            UNION ALL SELECT userWallet, 6, 'borrow_count', s6, 0.05 FROM scaled
            UNION ALL SELECT userWallet, 7, 'borrow_to_repay_ratio', s7, 0.10 FROM scaled
            UNION ALL SELECT userWallet, 8, 'liquidation_flag', s8, 0.10 FROM scaled
        )
    """,
    "wallet_segments": _SCORING_CHAIN + """
        SELECT CASE WHEN liquidation_flag = 1 THEN 'liquidated' WHEN borrow_count > 0 THEN 'borrower'
                    WHEN deposit_count > 0 THEN 'depositor' ELSE 'other' END AS segment,
            count(*) AS wallets, min(credit_score) AS min_score, avg(credit_score) AS mean_score,
            median(credit_score) AS median_score, max(credit_score) AS max_score
        FROM scored GROUP BY 1
    """,
    "wallet_feature_table": _SCORING_CHAIN + f"SELECT {_FEATURE_COLUMNS} FROM features2",
    "scored_wallets": _SCORING_CHAIN + f"SELECT {_FEATURE_COLUMNS}, credit_score FROM scored",
    "decimal_adjusted_features": _DECIMAL_CHAIN + f"SELECT {_FEATURE_COLUMNS} FROM features2",
    "activity_span": _SCORING_CHAIN + "SELECT userWallet, first_transaction_date, last_transaction_date FROM features2",
    "activity_with_totals": _SCORING_CHAIN + """
        SELECT userWallet, total_transactions, first_transaction_date, last_transaction_date,
            deposit_count, borrow_count, repay_count, redeem_count, liquidation_count,
            total_deposit_usd, total_borrow_usd, total_repay_usd, total_redeem_usd, total_liquidation_usd
        FROM features2
    """,
    "epoch_time": """
        SELECT logId, timestamp, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS event_time
        FROM wallet_transactions
    """,
    "object_id": """
        SELECT logId,
            CASE WHEN json_valid(_id) AND json_type(_id) = 'OBJECT' THEN json_extract_string(_id, '$."$oid"') END AS oid
        FROM wallet_transactions
    """,
    "dropped_row_summary": _SCORING_CHAIN + f"""
        , flags AS (
            SELECT
                count(*) FILTER (WHERE userWallet IS NULL) AS null_wallet,
                count(*) FILTER (WHERE action IS NULL) AS null_action,
                count(*) FILTER (WHERE action IS NOT NULL AND action NOT IN
                    ('deposit', 'borrow', 'repay', 'redeemunderlying', 'liquidationcall')) AS unknown_action,
                count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
                count(*) FILTER (WHERE NOT coalesce(json_valid(actionData) AND json_type(actionData) = 'OBJECT', false))
                    AS payload_not_object,
                count(*) FILTER (WHERE {_number('amount')} IS NULL) AS amount_defaulted,
                count(*) FILTER (WHERE {_number('assetPriceUSD')} IS NULL) AS price_defaulted,
                count(*) FILTER (WHERE NOT coalesce(json_valid(actionData) AND json_type(actionData) = 'OBJECT'
                    AND json_exists(actionData, '$.assetSymbol'), false)) AS symbol_unknown,
                count(*) FILTER (WHERE NOT coalesce(json_valid(createdAt) AND json_type(createdAt) = 'OBJECT'
                    AND TRY_CAST(json_extract_string(createdAt, '$."$date"') AS TIMESTAMPTZ) IS NOT NULL, false))
                    AS bad_created_at,
                count(*) - count(DISTINCT logId) AS extra_copy
            FROM wallet_transactions
        )
        SELECT reason, rows FROM flags UNPIVOT (rows FOR reason IN (
            null_wallet, null_action, unknown_action, null_timestamp, payload_not_object,
            amount_defaulted, price_defaulted, symbol_unknown, bad_created_at, extra_copy))
    """,
    "daily_asset_prices": f"""
        WITH obs AS (
            SELECT DATE '1970-01-01' + CAST(floor(CAST(trunc(timestamp * 1000000) AS BIGINT) / 86400000000.0) AS INTEGER)
                    AS day,
                upper(trim({_text('assetSymbol')})) AS asset_symbol,
                {_number('assetPriceUSD')} AS price
            FROM wallet_transactions WHERE timestamp IS NOT NULL
        )
        SELECT day, asset_symbol, count(*) AS observations, min(price) AS min_price, max(price) AS max_price,
            avg(price) AS avg_price
        FROM obs WHERE price > 0 AND NOT isnan(price) AND length(asset_symbol) > 0
        GROUP BY day, asset_symbol
    """,
    "liquidation_details": f"""
        WITH legs AS (
            SELECT logId, userWallet,
                make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS event_time,
                {_text('liquidatorId')} AS liquidator,
                {_text('collateralReserveSymbol')} AS collateral_symbol,
                {_text('principalReserveSymbol')} AS principal_symbol,
                {_number('collateralAmount')} AS collateral_amount,
                {_number('principalAmount')} AS principal_amount,
                {_number('collateralAssetPriceUSD')} AS collateral_price,
                {_number('borrowAssetPriceUSD')} AS principal_price
            FROM wallet_transactions
            WHERE action = 'liquidationcall' AND json_valid(actionData) AND json_type(actionData) = 'OBJECT'
        )
        SELECT l.*,
            l.collateral_amount / pow(10.0, c.decimals) * l.collateral_price AS collateral_usd,
            l.principal_amount / pow(10.0, p.decimals) * l.principal_price AS principal_usd
        FROM legs l
        LEFT JOIN {_RESERVE_KEYS} c ON c.k = upper(trim(l.collateral_symbol))
        LEFT JOIN {_RESERVE_KEYS} p ON p.k = upper(trim(l.principal_symbol))
    """,
    "monthly_score_history": _MONTHLY,
    "canonical_wallet_scores": _CANONICAL_CHAIN + "SELECT userWallet AS canonical_wallet, credit_score FROM scores",
    "feature_ablation_scores": _ABLATION_SCORES + """
        SELECT a.card_id AS dropped_feature, a.userWallet, a.credit_score, f.credit_score - a.credit_score AS delta
        FROM card_scores a JOIN card_scores f ON f.card_id = 'default' AND f.userWallet = a.userWallet
        WHERE a.card_id <> 'default'
    """,
    "custom_weights": _CARD_SCORES + "SELECT card_id, userWallet, raw_score, credit_score FROM card_scores",
    "decimal_adjusted_scores": _DECIMAL_CHAIN + "SELECT userWallet, credit_score FROM scores",
    "asset_action_totals": _SCORING_CHAIN + """
        SELECT symbol AS assetSymbol, action, count(*) AS rows, sum(amount) AS amount_sum, sum(usd) AS usd_sum
        FROM priced
        WHERE action IN ('deposit', 'borrow', 'repay', 'redeemunderlying', 'liquidationcall')
        GROUP BY symbol, action
    """,
    "wallet_asset_usd": _DECIMAL_CHAIN + """
        , listed AS (
            SELECT t.*, r.reserve, t.amount / pow(10.0, r.decimals) * t.price AS whole_usd
            FROM typed t JOIN (
                SELECT upper(trim(asset_symbol)) AS k, min(asset_symbol) AS reserve, min(decimals) AS decimals
                FROM asset_reserves GROUP BY 1
            ) r ON upper(trim(t.symbol)) = r.k
            WHERE t.userWallet IS NOT NULL
        )
        SELECT userWallet, reserve AS asset_symbol, count(*) AS rows,
            coalesce(sum(whole_usd) FILTER (WHERE action = 'deposit'), 0.0) AS deposit_usd,
            coalesce(sum(whole_usd) FILTER (WHERE action = 'borrow'), 0.0) AS borrow_usd,
            coalesce(sum(whole_usd) FILTER (WHERE action = 'repay'), 0.0) AS repay_usd,
            coalesce(sum(whole_usd) FILTER (WHERE action = 'redeemunderlying'), 0.0) AS redeem_usd
        FROM listed GROUP BY userWallet, reserve
    """,
    "daily_action_totals_stream": _SCORING_CHAIN + """
        SELECT DATE '1970-01-01' + CAST(floor(ts_micros / 86400000000.0) AS INTEGER) AS day, action,
            count(*) AS rows, count(DISTINCT userWallet) AS wallets,
            coalesce(sum(usd) FILTER (WHERE NOT isnan(usd)), 0.0) AS usd_total
        FROM priced WHERE ts_micros IS NOT NULL AND action IS NOT NULL
        GROUP BY 1, action
    """,
    "daily_action_totals": _SCORING_CHAIN + """
        SELECT DATE '1970-01-01' + CAST(floor(ts_micros / 86400000000.0) AS INTEGER) AS day, action,
            count(*) AS rows, count(DISTINCT userWallet) AS wallets,
            coalesce(sum(usd) FILTER (WHERE NOT isnan(usd)), 0.0) AS usd_total
        FROM priced WHERE ts_micros IS NOT NULL AND action IS NOT NULL
        GROUP BY 1, action
    """,
    "payload_amount": _PAYLOAD + "SELECT logId, amount FROM p",
    "payload_price": _PAYLOAD + "SELECT logId, assetPriceUSD FROM p",
    "amount_usd": _PAYLOAD + "SELECT logId, amount * assetPriceUSD AS amountUSD FROM p",
    "activity_duration": _SCORING_CHAIN + "SELECT userWallet, activity_duration_days FROM features2",
    "daily_rate": _SCORING_CHAIN + "SELECT userWallet, avg_daily_transactions FROM features2",
    "net_flow": _SCORING_CHAIN + "SELECT userWallet, net_flow_usd FROM features2",
    "borrow_repay_ratio": _SCORING_CHAIN + "SELECT userWallet, borrow_to_repay_ratio FROM features2",
    "usd_pivot": _SCORING_CHAIN + """
        SELECT a.userWallet, total_deposit_usd, total_borrow_usd, total_repay_usd, total_redeem_usd,
            total_liquidation_usd
        FROM agg a WHERE a.userWallet IN (
            SELECT userWallet FROM wallet_transactions WHERE userWallet IS NOT NULL AND action IS NOT NULL)
    """,
    "scaled_features": _SCORING_CHAIN + """
        SELECT userWallet, s1 AS scaled_total_deposit_usd, s2 AS scaled_repay_count, s3 AS scaled_net_flow_usd,
            s4 AS scaled_activity_duration_days, s5 AS scaled_avg_daily_transactions, s6 AS scaled_borrow_count,
            s7 AS scaled_borrow_to_repay_ratio, s8 AS scaled_liquidation_flag
        FROM scaled
    """,
    "raw_score": _SCORING_CHAIN + "SELECT userWallet, raw_score FROM raw",
    "feature_bounds": _SCORING_CHAIN + """
        SELECT lo1, hi1, lo2, hi2, lo3, hi3, lo4, hi4, lo5, hi5, lo6, hi6, lo7, hi7,
            CAST(min(liquidation_flag) AS DOUBLE), CAST(max(liquidation_flag) AS DOUBLE),
            (SELECT min(raw_score) FROM raw), (SELECT max(raw_score) FROM raw)
        FROM features2, bounds
        GROUP BY lo1, hi1, lo2, hi2, lo3, hi3, lo4, hi4, lo5, hi5, lo6, hi6, lo7, hi7
    """,
    "score_band": _SCORING_CHAIN + """
        SELECT x.userWallet, x.credit_score, x.band, b.score_range
        FROM banded x LEFT JOIN score_bands b ON b.band = x.band
    """,
    "score_distribution_inclusive": _SCORING_CHAIN + """
        , inclusive AS (
            SELECT CASE WHEN credit_score = 1000 THEN 10 ELSE band END AS band FROM banded
        )
        SELECT b.band, b.score_range, count(x.band) AS wallet_count
        FROM score_bands b LEFT JOIN inclusive x ON x.band = b.band
        GROUP BY b.band, b.score_range ORDER BY b.band
    """,
    "top_wallets": _SCORING_CHAIN + """
        SELECT userWallet, credit_score, total_deposit_usd, repay_count, liquidation_flag, borrow_to_repay_ratio
        FROM scored WHERE NOT isnan(credit_score) ORDER BY credit_score DESC, userWallet LIMIT 5
    """,
    "bottom_wallets": _SCORING_CHAIN + """
        SELECT userWallet, credit_score, total_deposit_usd, repay_count, liquidation_flag, borrow_to_repay_ratio
        FROM scored WHERE NOT isnan(credit_score) ORDER BY credit_score ASC, userWallet LIMIT 5
    """,
    "cohort_profile": _SCORING_CHAIN + """
        SELECT CASE WHEN credit_score < 300 THEN 'low' WHEN credit_score >= 700 THEN 'high' ELSE 'middle' END
                AS cohort,
            count(*) AS wallets,
            avg(CASE WHEN liquidation_flag = 1 THEN 1.0 ELSE 0.0 END) AS liquidated_share,
            avg(CASE WHEN borrow_to_repay_ratio = 10.0 THEN 1.0 ELSE 0.0 END) AS capped_ratio_share,
            median(total_deposit_usd) AS median_total_deposit_usd,
            median(CAST(repay_count AS DOUBLE)) AS median_repay_count,
            median(net_flow_usd) AS median_net_flow_usd,
            median(CAST(activity_duration_days AS DOUBLE)) AS median_activity_duration_days,
            median(avg_daily_transactions) AS median_avg_daily_transactions,
            median(CAST(borrow_count AS DOUBLE)) AS median_borrow_count
        FROM scored GROUP BY 1
    """,
    "wallet_lookup": _SCORING_CHAIN + """
        , busiest AS (
            SELECT userWallet FROM wallet_transactions WHERE userWallet IS NOT NULL
            GROUP BY userWallet ORDER BY count(*) DESC, userWallet LIMIT 1
        )
        SELECT x.userWallet, x.credit_score, x.band, b.score_range,
            (SELECT count(*) FROM scores s WHERE s.credit_score > x.credit_score) + 1 AS rank,
            (SELECT count(*) FROM scores) AS wallets
        FROM banded x JOIN busiest USING (userWallet) LEFT JOIN score_bands b ON b.band = x.band
    """,
    "duplicate_records": """
        SELECT logId, count(*) AS copies,
            count(DISTINCT (_id, userWallet, network, protocol, txHash, logId, timestamp, blockNumber, action,
                actionData, __v, createdAt, updatedAt)) = 1 AS identical
        FROM wallet_transactions GROUP BY logId HAVING count(*) > 1
    """,
    "keyed_transactions": """
        SELECT logId, userWallet, action, txHash FROM wallet_transactions WHERE userWallet IS NOT NULL
    """,
    "distinct_transactions": """
        SELECT userWallet, count(DISTINCT txHash) AS total_transactions
        FROM wallet_transactions WHERE userWallet IS NOT NULL GROUP BY userWallet
    """,
    "action_counts": """
        SELECT userWallet,
            count(*) FILTER (WHERE action = 'deposit') AS deposit_count,
            count(*) FILTER (WHERE action = 'borrow') AS borrow_count,
            count(*) FILTER (WHERE action = 'repay') AS repay_count,
            count(*) FILTER (WHERE action = 'redeemunderlying') AS redeem_count,
            count(*) FILTER (WHERE action = 'liquidationcall') AS liquidation_count
        FROM wallet_transactions WHERE userWallet IS NOT NULL GROUP BY userWallet
    """,
    "liquidation_flag": """
        SELECT userWallet,
            CAST(CASE WHEN count(*) FILTER (WHERE action = 'liquidationcall') > 0 THEN 1 ELSE 0 END AS INTEGER)
            AS liquidation_flag
        FROM wallet_transactions WHERE userWallet IS NOT NULL GROUP BY userWallet
    """,
    "wallet_address_variants": """
        SELECT lower(trim(userWallet)) AS canonical_wallet,
            count(DISTINCT userWallet) AS spellings, count(*) AS rows
        FROM wallet_transactions WHERE userWallet IS NOT NULL
        GROUP BY 1 HAVING count(DISTINCT userWallet) > 1
    """,
    "export_line_errors": _LINE_KINDS + """
        SELECT line_no, source_file, line FROM kinds WHERE NOT blank AND NOT record
    """,
    "export_file_report": _LINE_KINDS + """
        SELECT source_file,
            count(*) AS lines,
            count(*) FILTER (WHERE blank) AS blank,
            count(*) FILTER (WHERE NOT blank AND NOT record) AS undecodable,
            count(*) FILTER (WHERE NOT blank AND record) AS records,
            min(line_no) AS first_line_no, max(line_no) AS last_line_no,
            count(*) FILTER (WHERE NOT blank AND NOT record) = 0 AS clean
        FROM kinds GROUP BY source_file
    """,
    "scorecard_checks": """
        SELECT card_id,
            count(*) AS terms,
            sum(CAST(weight AS DOUBLE)) AS weight_sum,
            abs(sum(CAST(weight AS DOUBLE)) - 1.0) <= 1e-9 AS sums_to_one,
            coalesce(list_sort(list_distinct(list(feature) FILTER (WHERE feature NOT IN (
                'total_transactions', 'first_transaction_date', 'last_transaction_date',
                'deposit_count', 'borrow_count', 'repay_count', 'redeem_count', 'liquidation_count',
                'total_deposit_usd', 'total_borrow_usd', 'total_repay_usd', 'total_redeem_usd',
                'total_liquidation_usd', 'activity_duration_days', 'avg_daily_transactions',
                'net_flow_usd', 'borrow_to_repay_ratio', 'liquidation_flag')))), []) AS unknown_features,
            count(*) FILTER (WHERE scaling NOT IN ('benefit', 'penalty', 'flag')) AS bad_scaling,
            count(DISTINCT position) = count(*) AND min(position) = 1 AND max(position) = count(*) AS positions_ok
        FROM scorecard_weights GROUP BY card_id
    """,
    "wallet_credit_scores": _SCORING_CHAIN + """
        SELECT userWallet, credit_score FROM scores
    """,
    "score_distribution": _SCORING_CHAIN + """
        SELECT b.band, b.score_range, count(x.band) AS wallet_count
        FROM score_bands b LEFT JOIN banded x ON x.band = b.band
        GROUP BY b.band, b.score_range ORDER BY b.band
    """,
    "leaderboard": _SCORING_CHAIN + """
        SELECT CAST(row_number() OVER (ORDER BY credit_score DESC, userWallet) AS INTEGER) AS rank,
            userWallet, credit_score, printf('%.2f', credit_score) AS score_text
        FROM scores WHERE NOT isnan(credit_score)
        ORDER BY credit_score DESC, userWallet LIMIT 10
    """,
}

# Scaled features of one kind under the default card: benefits are terms 1-5,
# penalties 6-7 and the flag term 8.
ORACLE_SQL["scale_benefit"] = _SCORING_CHAIN + """
    SELECT userWallet, s1 AS scaled_total_deposit_usd, s2 AS scaled_repay_count, s3 AS scaled_net_flow_usd,
        s4 AS scaled_activity_duration_days, s5 AS scaled_avg_daily_transactions
    FROM scaled
"""
ORACLE_SQL["scale_penalty"] = _SCORING_CHAIN + """
    SELECT userWallet, s6 AS scaled_borrow_count, s7 AS scaled_borrow_to_repay_ratio FROM scaled
"""
ORACLE_SQL["scale_flag"] = _SCORING_CHAIN + "SELECT userWallet, s8 AS scaled_liquidation_flag FROM scaled"
# Per-asset whole-token totals folded into stablecoin and other listed assets.
ORACLE_SQL["wallet_stable_exposure"] = f"""
    WITH a AS ({ORACLE_SQL["wallet_asset_usd"]}),
    f AS (
        SELECT min(asset_symbol) AS asset_symbol, coalesce(bool_or(stable), false) AS stable
        FROM asset_reserves GROUP BY upper(trim(asset_symbol))
    ),
    x AS (
        SELECT a.userWallet,
            coalesce(sum(a.deposit_usd) FILTER (WHERE f.stable), 0.0) AS stable_deposit_usd,
            coalesce(sum(a.deposit_usd) FILTER (WHERE NOT f.stable), 0.0) AS volatile_deposit_usd,
            coalesce(sum(a.borrow_usd) FILTER (WHERE f.stable), 0.0) AS stable_borrow_usd,
            coalesce(sum(a.borrow_usd) FILTER (WHERE NOT f.stable), 0.0) AS volatile_borrow_usd
        FROM a JOIN f USING (asset_symbol) GROUP BY a.userWallet
    )
    SELECT *, CASE WHEN stable_borrow_usd + volatile_borrow_usd > 0
        THEN stable_borrow_usd / (stable_borrow_usd + volatile_borrow_usd) END AS stable_borrow_share
    FROM x
"""


def _scaled(feature: str, weight: float, penalty: bool = False) -> str:
    """A weighted feature, scaled to 0..1 by its bounds over all wallets."""
    lo, hi = f"min({feature}) OVER ()", f"max({feature}) OVER ()"
    part = f"CASE WHEN {hi} > 0 AND {hi} > {lo} THEN CAST({feature} - {lo} AS DOUBLE) / ({hi} - {lo}) ELSE 0.0 END"
    return f"{weight} * ({'1.0 - ' if penalty else ''}{part})"


def _capped_ratio(kind: str) -> str:
    return f"""least(CASE WHEN {kind}_repay > 0 THEN {kind}_borrow / {kind}_repay
        WHEN {kind}_borrow > 0 THEN 1.0 ELSE 0.0 END, 10.0) AS {kind}_ratio"""


_BY_CLASS = ", ".join(
    f"coalesce(sum({flow}_usd) FILTER (WHERE {'' if kind == 'stable' else 'NOT '}f.stable), 0.0) AS {kind}_{flow}"
    for kind in ("stable", "volatile")
    for flow in ("deposit", "borrow", "repay", "redeem")
)
_EXPOSURE_TERMS = " + ".join(
    [
        _scaled("stable_deposit_usd", 0.15),
        _scaled("volatile_deposit_usd", 0.10),
        _scaled("repay_count", 0.20),
        _scaled("net_flow", 0.15),
        _scaled("activity_duration_days", 0.10),
        _scaled("avg_daily_transactions", 0.05),
        _scaled("borrow_count", 0.05, penalty=True),
        _scaled("stable_ratio", 0.04, penalty=True),
        _scaled("volatile_ratio", 0.06, penalty=True),
        "0.10 * (1.0 - liquidation_flag)",
    ]
)
# Every wallet, with its whole-token totals in stablecoins and in other listed assets.
ORACLE_SQL["asset_exposure_scores"] = f"""
    WITH a AS ({ORACLE_SQL["wallet_asset_usd"]}),
    w AS ({ORACLE_SQL["wallet_feature_table"]}),
    f AS (
        SELECT min(asset_symbol) AS asset_symbol, coalesce(bool_or(stable), false) AS stable
        FROM asset_reserves GROUP BY upper(trim(asset_symbol))
    ),
    sums AS (
        SELECT w.userWallet, {_BY_CLASS}
        FROM w LEFT JOIN a ON a.userWallet = w.userWallet LEFT JOIN f USING (asset_symbol) GROUP BY w.userWallet
    ),
    x AS (
        SELECT w.*, stable_deposit AS stable_deposit_usd, volatile_deposit AS volatile_deposit_usd,
            stable_deposit + volatile_deposit - stable_redeem - volatile_redeem AS net_flow,
            {_capped_ratio("stable")}, {_capped_ratio("volatile")}
        FROM w JOIN sums USING (userWallet)
    ),
    raw AS (SELECT *, {_EXPOSURE_TERMS} AS raw_score FROM x)
    SELECT userWallet, stable_deposit_usd, volatile_deposit_usd, stable_ratio, volatile_ratio,
        CASE WHEN max(raw_score) OVER () = min(raw_score) OVER () THEN 500.0
            ELSE (raw_score - min(raw_score) OVER ()) / (max(raw_score) OVER () - min(raw_score) OVER ()) * 1000.0
        END AS credit_score
    FROM raw
"""
# Jobs that return the same table as another job.
ORACLE_SQL["wallet_features"] = ORACLE_SQL["wallet_feature_table"]
ORACLE_SQL["credit_score"] = ORACLE_SQL["scored_wallets"]
ORACLE_SQL["score_table"] = ORACLE_SQL["wallet_credit_scores"]
# The report's returned rows are the ten-best leaderboard.
ORACLE_SQL["credit_report"] = ORACLE_SQL["leaderboard"]
