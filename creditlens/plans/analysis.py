"""Jobs beyond the default score: other scorecards, asset views, history and checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.config import ASSET_EXPOSURE_CARD, DEFAULT_CARD
from creditlens.functions import epoch_time
from creditlens.operators import assets, behaviour, cards, checks, forecast, health, links, loans, reports, risk, scoring
from creditlens.operators import features as feat
from creditlens.operators.prepare import prepare
from creditlens.plans.core import materialized_features, prepared_transactions
from creditlens.session import materialize, new_table_path, write_table
from creditlens.sources import read_asset_reserves, read_export_lines, read_scorecards, read_wallet_transactions

WALLET = "userWallet"


# ---------------------------------------------------------------- scorecards


def custom_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every wallet scored under each card of the scorecard table."""
    return cards.score_card_table(materialized_features(spark, table_dir), read_scorecards(spark, table_dir))


def card_rank_shift(spark: SparkSession, table_dir: str, baseline: str = DEFAULT_CARD.card_id) -> DataFrame:
    """Rank of each wallet under every non-baseline card against its baseline rank."""
    table = read_scorecards(spark, table_dir)
    if table.where(F.col("card_id") == baseline).isEmpty():
        raise ValueError(f"scorecard table has no card {baseline!r}")
    scored = materialize(cards.score_card_table(materialized_features(spark, table_dir), table), "card_scores")
    ranked = reports.ranks(scored.select("card_id", WALLET, "credit_score"), ["card_id"])
    base = ranked.where(F.col("card_id") == baseline).select(WALLET, F.col("rank").alias("default_rank"))
    other = ranked.where(F.col("card_id") != baseline).select("card_id", WALLET, F.col("rank").alias("card_rank"))
    return other.join(base, WALLET).select(
        "card_id",
        WALLET,
        F.col("default_rank").cast("bigint"),
        F.col("card_rank").cast("bigint"),
        (F.col("default_rank") - F.col("card_rank")).cast("bigint").alias("shift"),
    )


def feature_ablation_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores with each default term's weight zeroed in turn, and the change from the full card."""
    features = materialized_features(spark, table_dir)
    card_list = [DEFAULT_CARD, *cards.ablation_cards(DEFAULT_CARD)]
    scored = materialize(scoring.score_cards(features, card_list), "ablation_scores")
    full = scored.where(F.col("card_id") == DEFAULT_CARD.card_id).select(
        WALLET, F.col("credit_score").alias("_full")
    )
    dropped = scored.where(F.col("card_id") != DEFAULT_CARD.card_id)
    return dropped.join(full, WALLET).select(
        F.col("card_id").alias("dropped_feature"),
        WALLET,
        "credit_score",
        (F.col("_full") - F.col("credit_score")).alias("delta"),
    )


def scorecard_checks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation of every card in the scorecard table."""
    return cards.scorecard_checks(read_scorecards(spark, table_dir))


# ---------------------------------------------------------------- history

# Month starts (UTC) at which the population is scored.
MONTH_STARTS = (
    datetime(2021, 5, 1, tzinfo=timezone.utc),
    datetime(2021, 6, 1, tzinfo=timezone.utc),
    datetime(2021, 7, 1, tzinfo=timezone.utc),
    datetime(2021, 8, 1, tzinfo=timezone.utc),
    datetime(2021, 9, 1, tzinfo=timezone.utc),
)


def features_at_cutoffs(tx: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Wallet features of the rows before each cut-off, keyed by ``(cutoff, userWallet)``."""
    cuts = sorted(cutoffs)
    n = len(cuts)
    cut_array = F.array(*[F.lit(c) for c in cuts])
    # period p: the number of cut-offs at or before the row; the row counts for cut-offs p..n-1.
    period = F.size(F.filter(cut_array, lambda c: c <= F.col("timestamp")))
    timed = tx.where(F.col("timestamp").isNotNull()).withColumn("_period", period).where(F.col("_period") < n)
    features = feat.cumulative_features(timed, n)
    return features.select(
        F.element_at(cut_array, F.col("upto") + 1).alias("cutoff"), *[c for c in features.columns if c != "upto"]
    )


def monthly_score_history(spark: SparkSession, table_dir: str, cutoffs: Sequence[datetime] = MONTH_STARTS) -> DataFrame:
    """Wallet scores as of each month start, each month its own population."""
    tx = prepared_transactions(spark, table_dir)
    features = materialize(features_at_cutoffs(tx, cutoffs), "features_at_cutoffs")
    return scoring.score(features, DEFAULT_CARD, by=("cutoff",)).select("cutoff", WALLET, "credit_score")


# ---------------------------------------------------------------- asset views


def _decimal_tx(spark: SparkSession, table_dir: str) -> DataFrame:
    return assets.decimal_adjusted(prepared_transactions(spark, table_dir), read_asset_reserves(spark, table_dir))


def decimal_adjusted_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wallet features with USD values in whole tokens (amount / 10^decimals x price)."""
    return feat.wallet_features(_decimal_tx(spark, table_dir))


def decimal_adjusted_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Default-card scores over the decimal-adjusted features."""
    features = materialize(decimal_adjusted_features(spark, table_dir), "decimal_features")
    return scoring.score(features, DEFAULT_CARD).select(WALLET, "credit_score")


def wallet_asset_usd(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per wallet and listed asset: rows and whole-token USD per lending action."""
    return assets.wallet_asset_usd(prepared_transactions(spark, table_dir), read_asset_reserves(spark, table_dir))


def wallet_stable_exposure(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each wallet's deposits and borrowing split into stablecoins and other listed assets."""
    reserves = read_asset_reserves(spark, table_dir)
    per_asset = assets.wallet_asset_usd(prepared_transactions(spark, table_dir), reserves)
    return assets.wallet_stable_exposure(per_asset, reserves)


def asset_exposure_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wallet scores that weigh stablecoin and other deposits and debts apart, in whole-token USD."""
    tx, reserves = prepared_transactions(spark, table_dir), read_asset_reserves(spark, table_dir)
    per_asset = assets.wallet_asset_usd(tx, reserves)
    features = assets.asset_exposure_features(feat.wallet_features(tx), per_asset, reserves)
    scored = scoring.score(materialize(features, "asset_exposure"), ASSET_EXPOSURE_CARD)
    exposure = ("stable_deposit_usd", "volatile_deposit_usd", "stable_ratio", "volatile_ratio")
    return scored.select(WALLET, *exposure, "credit_score")


def asset_action_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, amount and USD per exported symbol and recognised action."""
    return assets.asset_action_totals(prepared_transactions(spark, table_dir))


def liquidation_details(spark: SparkSession, table_dir: str) -> DataFrame:
    """Liquidations split into collateral and principal legs."""
    return assets.liquidation_details(read_wallet_transactions(spark, table_dir), read_asset_reserves(spark, table_dir))


def daily_asset_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Observed USD prices per asset and UTC event day."""
    return assets.daily_asset_prices(read_wallet_transactions(spark, table_dir))


def canonical_wallet_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores with all spellings of an address pooled under its trimmed lower-case form."""
    from creditlens.functions import canonical_wallet

    tx = prepare(read_wallet_transactions(spark, table_dir)).withColumn(WALLET, canonical_wallet(F.col(WALLET)))
    features = materialize(feat.wallet_features(tx), "canonical_features")
    scored = scoring.score(features, DEFAULT_CARD)
    return scored.select(F.col(WALLET).alias("canonical_wallet"), "credit_score")


# ---------------------------------------------------------------- checks


def duplicate_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """logIds exported more than once."""
    return checks.duplicate_records(read_wallet_transactions(spark, table_dir))


def late_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records ingested more than a day after their event time."""
    return checks.late_arrivals(read_wallet_transactions(spark, table_dir))


def wallet_address_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Addresses written several ways."""
    return checks.wallet_address_variants(read_wallet_transactions(spark, table_dir))


def dropped_row_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows that scoring ignores or defaults, per reason."""
    return checks.dropped_row_summary(read_wallet_transactions(spark, table_dir))


def export_file_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per export file: line counts by kind."""
    return checks.export_file_report(read_export_lines(spark, table_dir))


def export_line_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines of the export that are not decodable JSON objects."""
    from creditlens.sources import line_errors

    return line_errors(read_export_lines(spark, table_dir))


def daily_action_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Activity per UTC event day and action."""
    return checks.daily_action_totals(prepared_transactions(spark, table_dir))


def learned_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """A scorecard fitted to predict liquidation, as scorecard-table rows with its held-out AUC."""
    from creditlens.operators.learn import card_table, learn_scorecard

    card, auc = learn_scorecard(materialized_features(spark, table_dir))
    return card_table(card, spark, holdout_auc=auc)


# ---------------------------------------------------------------- score dynamics and segments

# A move of at least one band width between consecutive cut-offs counts as large.
LARGE_MOVE = 100.0


def score_moves(history: DataFrame, large_move: float = LARGE_MOVE) -> DataFrame:
    """Each wallet's score change between consecutive cut-offs of a score history.

    The window is partitioned by wallet, so each window holds one wallet's few
    cut-offs. A wallet's first cut-off has no previous score.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy(WALLET).orderBy("cutoff")
    return (
        history.withColumn("previous_cutoff", F.lag("cutoff").over(w))
        .withColumn("previous_score", F.lag("credit_score").over(w))
        .where(F.col("previous_cutoff").isNotNull())
        .select(
            WALLET,
            "cutoff",
            "previous_cutoff",
            "credit_score",
            "previous_score",
            (F.col("credit_score") - F.col("previous_score")).alias("change"),
            (F.abs(F.col("credit_score") - F.col("previous_score")) >= F.lit(large_move)).alias("large_move"),
        )
    )


def score_stability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score changes of every wallet between consecutive month starts."""
    history = materialize(monthly_score_history(spark, table_dir), "monthly_scores")
    return score_moves(history)


def segment_of(features: DataFrame) -> F.Column:
    """A wallet's behaviour segment, first match wins: liquidated, borrower, depositor, other."""
    return (
        F.when(F.col("liquidation_flag") == 1, "liquidated")
        .when(F.col("borrow_count") > 0, "borrower")
        .when(F.col("deposit_count") > 0, "depositor")
        .otherwise("other")
    )


def segment_profile(scored: DataFrame) -> DataFrame:
    """Per behaviour segment: wallets and the minimum, mean, exact median and maximum score."""
    tagged = scored.withColumn("segment", segment_of(scored))
    stats = tagged.groupBy("segment").agg(
        F.count("*").alias("wallets"),
        F.min("credit_score").alias("min_score"),
        F.avg("credit_score").alias("mean_score"),
        F.max("credit_score").alias("max_score"),
    )
    median = reports.exact_median(tagged, "credit_score", ["segment"]).withColumnRenamed("median", "median_score")
    return stats.join(F.broadcast(median), "segment", "left").select(
        "segment", "wallets", "min_score", "mean_score", "median_score", "max_score"
    )


def wallet_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score statistics of liquidated wallets, borrowers, depositors and the rest."""
    from creditlens.plans.core import scored_wallets

    return segment_profile(scored_wallets(spark, table_dir))


# ---------------------------------------------------------------- risk and behaviour


def with_outcomes(wallets: DataFrame, raw: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Add to each wallet of a ``cutoff`` whether it is ``liquidated_later``, before the next of ``cutoffs``."""
    at = epoch_time(F.col("timestamp"))
    rows = raw.where((F.col("action") == "liquidationcall") & F.col(WALLET).isNotNull())
    cuts = F.array(*[F.lit(c) for c in cutoffs])
    rows = rows.where((at >= F.lit(cutoffs[0])) & (at < F.lit(cutoffs[-1])))
    fallen = rows.select(F.array_max(F.filter(cuts, lambda c: c <= at)).alias("cutoff"), WALLET).distinct()
    joined = wallets.join(fallen.withColumn("fell", F.lit(True)), ["cutoff", WALLET], "left")
    return joined.select(*wallets.columns, F.coalesce("fell", F.lit(False)).alias("liquidated_later"))


def later_liquidations(spark: SparkSession, table_dir: str, cutoffs: Sequence[datetime] = MONTH_STARTS) -> DataFrame:
    """Each wallet scored at a cut-off but the last, and whether it is ``liquidated_later``, before the next one."""
    scored = monthly_score_history(spark, table_dir, cutoffs[:-1])
    return materialize(with_outcomes(scored, read_wallet_transactions(spark, table_dir), cutoffs), "outcomes")


def score_backtest(spark: SparkSession, table_dir: str, cutoffs: Sequence[datetime] = MONTH_STARTS) -> DataFrame:
    """For each cut-off, how well the scores of that time foretell the liquidations of the following month."""
    found = risk.separation(later_liquidations(spark, table_dir, cutoffs), "cutoff")
    every = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in cutoffs[:-1]])).alias("cutoff"))
    return every.join(found, "cutoff", "left").na.fill(0, ["wallets", "liquidated_later"])


def liquidation_risk(spark: SparkSession, table_dir: str, curve_path: str | None = None) -> DataFrame:
    """Every wallet's probability of liquidation within a month, by a curve fitted to past months.

    The curve from score to risk is written to ``curve_path``, or to a new folder.
    """
    curve = risk.risk_curve(later_liquidations(spark, table_dir))
    curve = write_table(curve, curve_path or new_table_path(spark, "risk_curve"))
    scored = materialize(scoring.score(materialized_features(spark, table_dir), DEFAULT_CARD), "scored")
    return risk.scored_risk(scored, curve)


def liquidation_forecast(spark: SparkSession, table_dir: str, cutoffs: Sequence[datetime] = MONTH_STARTS) -> DataFrame:
    """The forecast, at the last cut-off but one, of which wallets get liquidated before the last one.

    The model learns from the earlier cut-offs alone. ``liquidated_later`` is what happened.
    """
    *earlier, now, _ = cutoffs
    history = materialize(features_at_cutoffs(prepared_transactions(spark, table_dir), cutoffs[:-1]), "features_at_cutoffs")
    known = materialize(with_outcomes(history, read_wallet_transactions(spark, table_dir), cutoffs), "outcomes")
    past, current = known.where(F.col("cutoff").isin(earlier)), known.where(F.col("cutoff") == F.lit(now))
    return forecast.liquidation_forecast(past, current)


def loan_periods(spark: SparkSession, table_dir: str) -> DataFrame:
    """When each wallet owed each asset, how much, and whether it was liquidated meanwhile."""
    return loans.loan_periods(read_wallet_transactions(spark, table_dir))


def collateral_health(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each owing wallet's collateral and debt in USD at the end of every day."""
    return health.collateral_health(read_wallet_transactions(spark, table_dir), read_asset_reserves(spark, table_dir))


def linked_wallets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of wallets and liquidators that shared transactions, directly or through others."""
    return links.linked_wallets(read_wallet_transactions(spark, table_dir))


def bot_signals(spark: SparkSession, table_dir: str) -> DataFrame:
    """How machine-like the timing of each wallet is."""
    return behaviour.bot_signals(read_wallet_transactions(spark, table_dir))


def wallet_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many of each month's new wallets are still active in every later month."""
    return behaviour.wallet_retention(read_wallet_transactions(spark, table_dir))


def liquidation_survival(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long borrowers last before their first liquidation."""
    return behaviour.liquidation_survival(read_wallet_transactions(spark, table_dir))


def rolling_active_wallets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated active wallets of 1, 7 and 30 days up to each date, from one written sketch for each date."""
    daily = materialize(behaviour.daily_wallet_sketches(read_wallet_transactions(spark, table_dir)), "daily_wallets")
    return behaviour.rolling_active_wallets(daily)


def same_transaction_round_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """Funds that a wallet takes and gives back within one transaction."""
    return behaviour.same_transaction_round_trips(read_wallet_transactions(spark, table_dir))


def last_known_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record valued at its own price or the asset's last known one."""
    return assets.last_known_prices(read_wallet_transactions(spark, table_dir))
