"""Jobs over a dataset folder: typed transactions, wallet features and scores.

Each job takes ``(spark, table_dir)``, where ``table_dir`` holds the Parquet
tables (``wallet_transactions.parquet`` and friends), and returns a DataFrame.
Jobs that deliver a table write it (to ``output_path`` or a fresh folder under
the shared work folder) and return it read back.

Scoring jobs first materialise the feature table: scores are relative to the
whole population, so the population bounds and the per-wallet values must see
bit-identical features, and a written table also cuts lineage so a lost
executor never re-runs the aggregation over the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.config import DEFAULT_CARD
from creditlens.functions import (
    epoch_time,
    field_text,
    json_fields,
    payload_number,
    usd_value,
    wrapped_date,
)
from creditlens.functions import object_id as object_id_of
from creditlens.operators import features as feat
from creditlens.operators import reports, scoring
from creditlens.operators.prepare import PAYLOAD_KEYS, prepare, violations
from creditlens.session import materialize, new_table_path, write_table
from creditlens.sources import (
    read_export_lines,
    read_json_transactions,
    read_score_bands,
    read_wallet_transactions,
    scan_lines,
)

WALLET = "userWallet"


# ---------------------------------------------------------------- preparation


def prepared_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed, flattened transaction rows, one per raw row."""
    return prepare(read_wallet_transactions(spark, table_dir))


def strict_prepare_violations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each (logId, reason) that makes strict preparation reject the log."""
    return violations(read_wallet_transactions(spark, table_dir))


def json_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Decodable records of the JSON-lines export in the declared scan schema."""
    return scan_lines(read_export_lines(spark, table_dir)).select(
        "line_no", "_id", WALLET, "txHash", "timestamp", "action", "actionData", "createdAt", "updatedAt"
    )


def object_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``$oid`` of each record's ``_id``."""
    raw = read_wallet_transactions(spark, table_dir)
    return raw.select("logId", object_id_of("_id").alias("oid"))


def epoch_times(spark: SparkSession, table_dir: str) -> DataFrame:
    """Epoch-second event times as instants."""
    raw = read_wallet_transactions(spark, table_dir)
    return raw.select("logId", "timestamp", epoch_time(F.col("timestamp")).alias("event_time"))


def audit_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The wrapped ``$date`` audit times as instants."""
    raw = read_wallet_transactions(spark, table_dir)
    return raw.select(
        "logId",
        wrapped_date("createdAt").alias("created_at"),
        wrapped_date("updatedAt").alias("updated_at"),
    )


def _payload(spark: SparkSession, table_dir: str) -> DataFrame:
    raw = read_wallet_transactions(spark, table_dir)
    return raw.select("logId", "actionData", json_fields("actionData", PAYLOAD_KEYS).alias("_payload"))


def payload_amount(spark: SparkSession, table_dir: str) -> DataFrame:
    """The payload amount as a double (0 by default)."""
    p = _payload(spark, table_dir)
    return p.select("logId", payload_number(F.col("_payload"), "amount").alias("amount"))


def payload_symbol(spark: SparkSession, table_dir: str) -> DataFrame:
    """The payload asset symbol as given (``UNKNOWN`` by default)."""
    p = _payload(spark, table_dir)
    return p.select("logId", field_text(F.col("_payload"), "actionData", "assetSymbol").alias("assetSymbol"))


def payload_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """The payload USD price as a double (0 by default)."""
    p = _payload(spark, table_dir)
    return p.select("logId", payload_number(F.col("_payload"), "assetPriceUSD").alias("assetPriceUSD"))


def amount_usd(spark: SparkSession, table_dir: str) -> DataFrame:
    """Amount x price per record, as exported (no decimals adjustment)."""
    p = _payload(spark, table_dir)
    value = usd_value(payload_number(F.col("_payload"), "amount"), payload_number(F.col("_payload"), "assetPriceUSD"))
    return p.select("logId", value.alias("amountUSD"))


def keyed_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records that name a wallet, as every wallet aggregate sees them."""
    raw = read_wallet_transactions(spark, table_dir)
    return feat.drop_null_keys(raw).select("logId", WALLET, "action", "txHash")


# ---------------------------------------------------------------- features


def _tx(spark: SparkSession, table_dir: str) -> DataFrame:
    return prepared_transactions(spark, table_dir)


def action_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per wallet for each recognised action."""
    return feat.action_counts(_tx(spark, table_dir))


def distinct_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct transaction hashes per wallet."""
    return feat.transaction_counts(_tx(spark, table_dir))


def activity_span(spark: SparkSession, table_dir: str) -> DataFrame:
    """First and last event time per wallet."""
    return feat.activity_span(_tx(spark, table_dir))


def usd_by_action(spark: SparkSession, table_dir: str) -> DataFrame:
    """USD totals per wallet and raw action text."""
    return feat.usd_by_action(_tx(spark, table_dir))


def usd_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five recognised actions' USD totals side by side per wallet."""
    return feat.usd_pivot(_tx(spark, table_dir))


def usd_pivot_discovered(spark: SparkSession, table_dir: str) -> DataFrame:
    """USD totals per wallet with one column per action value found in the data."""
    return feat.usd_pivot(_tx(spark, table_dir), actions=None)


def activity_with_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each wallet's activity row with its per-action USD totals attached (0 if none)."""
    return feat.activity_with_totals(_tx(spark, table_dir))


def wallet_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 19-column wallet feature table, computed lazily."""
    return feat.wallet_features(_tx(spark, table_dir))


def _feature_column(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    # Catalyst prunes every aggregate the selected column does not need.
    return wallet_features(spark, table_dir).select(WALLET, name)


def activity_duration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole elapsed days between each wallet's first and last event, at least one."""
    return _feature_column(spark, table_dir, "activity_duration_days")


def daily_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct transactions per elapsed day."""
    return _feature_column(spark, table_dir, "avg_daily_transactions")


def net_flow(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deposits minus redemptions in USD."""
    return _feature_column(spark, table_dir, "net_flow_usd")


def borrow_repay_ratio(spark: SparkSession, table_dir: str) -> DataFrame:
    """The guarded, capped borrowed-to-repaid ratio."""
    return _feature_column(spark, table_dir, "borrow_to_repay_ratio")


def liquidation_flag(spark: SparkSession, table_dir: str) -> DataFrame:
    """1 for wallets ever liquidated, else 0."""
    return _feature_column(spark, table_dir, "liquidation_flag")


def wallet_feature_table(spark: SparkSession, table_dir: str, output_path: str | None = None) -> DataFrame:
    """Compute the wallet feature table and write it; returns the written table."""
    path = output_path or new_table_path(spark, "wallet_features")
    return write_table(wallet_features(spark, table_dir), path)


def materialized_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feature table written to the shared work folder and read back."""
    return materialize(wallet_features(spark, table_dir), "wallet_features")


# ---------------------------------------------------------------- scoring


def scored_wallets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every wallet's feature row plus its unrounded 0..1000 credit score."""
    return scoring.score(materialized_features(spark, table_dir), DEFAULT_CARD)


def wallet_credit_scores(spark: SparkSession, table_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole job: raw log to the written wallet score table (``userWallet, credit_score``)."""
    path = output_path or new_table_path(spark, "wallet_scores")
    return write_table(scored_wallets(spark, table_dir).select(WALLET, "credit_score"), path)


def feature_bounds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population minimum and maximum of each default scorecard feature and of the raw score."""
    features = materialized_features(spark, table_dir)
    names = list(DEFAULT_CARD.features)
    # One global aggregate over the features with their raw score attached.
    return scoring.feature_bounds(scoring.raw_score(features, DEFAULT_CARD), [*names, "raw_score"])


def scaled_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each wallet's eight default features scaled to 0..1."""
    return scoring.scaled_features(materialized_features(spark, table_dir), DEFAULT_CARD)


def _scaled_by(spark: SparkSession, table_dir: str, scaling: str) -> DataFrame:
    terms = [t for t in DEFAULT_CARD.terms if t.scaling == scaling]
    return scaled_features(spark, table_dir).select(WALLET, *[f"scaled_{t.feature}" for t in terms])


def benefit_scaled_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The default card's benefit features min-max scaled over the population
    (0 when the population maximum is not positive or equals the minimum)."""
    return _scaled_by(spark, table_dir, "benefit")


def penalty_scaled_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The default card's penalty features: one minus the min-max value (1 when
    the population maximum is not positive or equals the minimum)."""
    return _scaled_by(spark, table_dir, "penalty")


def flag_scaled_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The default card's flag feature as its complement, one minus the flag."""
    return _scaled_by(spark, table_dir, "flag")


def raw_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each wallet's weighted raw score under the default scorecard."""
    return scoring.raw_score(materialized_features(spark, table_dir), DEFAULT_CARD).select(WALLET, "raw_score")


def score_contributions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per wallet and default term: scaled value, weight, contribution."""
    return scoring.contributions(materialized_features(spark, table_dir), DEFAULT_CARD).select(
        WALLET, "position", "feature", "scaled_value", "weight", "contribution"
    )


def score_transactions(raw: DataFrame, card=DEFAULT_CARD) -> DataFrame:
    """Raw records from any source with the scan columns to scored wallet features.

    The feature table is written to the work folder first (see module notes).
    """
    features = materialize(feat.wallet_features(prepare(raw)), "wallet_features")
    return scoring.score(features, card)


def score_json_export(spark: SparkSession, path: str, json_lines: bool = True) -> DataFrame:
    """Whole chain from exported JSON files to ``userWallet, credit_score``.

    A missing path or an undecodable file fails the read rather than giving a
    partial result.
    """
    raw = read_json_transactions(spark, path, json_lines=json_lines)
    return score_transactions(raw).select(WALLET, "credit_score")


# ---------------------------------------------------------------- reports


def _written_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The scored wallets as a written table, for reports that read them more than once."""
    return materialize(scored_wallets(spark, table_dir), "scored_wallets")


def score_band(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each wallet's score with its band and label."""
    scored = _written_scores(spark, table_dir).select(WALLET, "credit_score")
    return reports.with_band(scored, bands=read_score_bands(spark, table_dir))


def score_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wallets per score band, all ten bands, in order."""
    return reports.score_distribution(scored_wallets(spark, table_dir), read_score_bands(spark, table_dir))


def score_distribution_inclusive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wallets per band with the top band closed at 1000."""
    return reports.score_distribution(
        _written_scores(spark, table_dir), read_score_bands(spark, table_dir), include_upper=True
    )


def top_wallets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five highest-scoring wallets with the features that explain them."""
    return reports.top_wallets(scored_wallets(spark, table_dir))


def bottom_wallets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five lowest-scoring wallets with the features that explain them."""
    return reports.bottom_wallets(scored_wallets(spark, table_dir))


def leaderboard(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best wallets with a two-decimal display score."""
    return reports.leaderboard(scored_wallets(spark, table_dir), n)


def credit_report(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score all wallets and deliver the report: histogram, top five and bottom
    five written as tables under ``output_dir``; returns the ten-best leaderboard."""
    scored = _written_scores(spark, table_dir)
    out = (output_dir or new_table_path(spark, "credit_report")).rstrip("/")
    bands = read_score_bands(spark, table_dir)
    write_table(reports.score_distribution(scored, bands), f"{out}/score_distribution")
    write_table(reports.top_wallets(scored), f"{out}/top_wallets")
    write_table(reports.bottom_wallets(scored), f"{out}/bottom_wallets")
    return write_table(reports.leaderboard(scored, 10), f"{out}/leaderboard").orderBy("rank")


def cohort_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Low, middle and high scorers profiled."""
    return reports.cohort_profile(_written_scores(spark, table_dir))


def score_percentile_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each wallet's exact percentile position."""
    return reports.percentile_rank(_written_scores(spark, table_dir).select(WALLET, "credit_score"))


# Probabilities reported by the score quantile summary.
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_score_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate score percentiles with a bounded rank error."""
    return reports.score_quantiles(scored_wallets(spark, table_dir), QUANTILE_PROBABILITIES)


def approx_wallet_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """HyperLogLog estimate of each wallet's distinct transactions (2% relative error)."""
    tx = read_wallet_transactions(spark, table_dir)
    return (
        feat.drop_null_keys(tx)
        .groupBy(WALLET)
        .agg(F.approx_count_distinct("txHash", 0.02).cast("bigint").alias("est_transactions"))
    )


def wallet_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most active wallet's score, band and rank within the whole population."""
    raw = read_wallet_transactions(spark, table_dir)
    busiest = (
        feat.drop_null_keys(raw)
        .groupBy(WALLET)
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"), F.asc(WALLET))
        .limit(1)
        .collect()
    )
    address = busiest[0][WALLET] if busiest else None
    scored = reports.with_band(
        _written_scores(spark, table_dir).select(WALLET, "credit_score"), bands=read_score_bands(spark, table_dir)
    )
    target = scored.where(F.col(WALLET) == F.lit(address))
    # The looked-up wallet is one row: its score becomes a literal of the rank query.
    found = target.select("credit_score").collect()
    higher = F.count_if(F.col("credit_score") > F.lit(found[0].credit_score)) if found else F.lit(0)
    stats = scored.agg(higher.alias("_higher"), F.count("*").alias("wallets")).collect()[0]
    return target.select(
        WALLET,
        "credit_score",
        "band",
        "score_range",
        F.lit(stats["_higher"] + 1).cast("bigint").alias("rank"),
        F.lit(stats["wallets"]).cast("bigint").alias("wallets"),
    )


