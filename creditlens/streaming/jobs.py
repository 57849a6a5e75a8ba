"""Streaming jobs over the transaction log.

The log is read with Spark's file stream source, in file arrival order. All running
totals live in the state of the streaming query, under its checkpoint:

* there is no watermark: a row that arrives 40 days after its event time still updates
  its wallet or its event day;
* distinct counts are exact: a second branch of the stream holds each (key, value) pair
  when it is first seen (``dropDuplicates``), and the totals count these;
* a restart resumes from the checkpoint, so no row is lost or counted twice.

Each micro-batch appends the rows that it changed to a Parquet table, with the number of
the batch. The current table is the last row of each key. A batch that is repeated after
a stop appends equal rows once more, which changes nothing.

The state grows with the distinct pairs, since no row may be dropped for lateness. On a
cluster, use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``),
which keeps it on disk.

Jobs process all files present and then stop, which is also how a scheduled job runs;
pass ``trigger`` to run continuously.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.config import DEFAULT_CARD, FEATURE_COLUMNS
from creditlens.functions import nan_to_null, utc_day
from creditlens.operators import features as feat
from creditlens.operators import scoring
from creditlens.operators.prepare import prepare
from creditlens.session import materialize, new_table_path

WALLET = "userWallet"
LOG_TABLE = "wallet_transactions"
FILES_PER_BATCH = 1000
FEATURE_SCHEMA = ", ".join(f"`{name}` {kind}" for name, kind in FEATURE_COLUMNS)
DAILY_SCHEMA = "day date, action string, rows bigint, wallets bigint, usd_total double"


def read_log_stream(
    spark: SparkSession, table_dir: str, files_per_batch: int = FILES_PER_BATCH, path: str | None = None
) -> DataFrame:
    """The raw transaction log as a stream of Parquet files (schema taken from the table)."""
    source = (path or f"{table_dir.rstrip('/')}/{LOG_TABLE}.parquet").rstrip("/")
    table = spark.read.parquet(source)
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch)
    files = table.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(source.split("://")[-1]):
        # A table stored as one file: stream its folder, filtered to that file name.
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def with_first_seen(rows: DataFrame, pair: Sequence[str]) -> DataFrame:
    """The rows, and each non-null combination of ``pair`` once more when it is first seen.

    ``first_seen`` is true for the latter, whose other columns are null, and null for the rows.
    """
    pairs = feat.drop_null_keys(rows, pair).select(*pair).dropDuplicates(list(pair))
    return rows.withColumn("first_seen", F.lit(None).cast("boolean")).unionByName(
        pairs.withColumn("first_seen", F.lit(True)), allowMissingColumns=True
    )


def latest_rows(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row of each ``key`` that the last ``batch`` wrote."""
    values = [c for c in table.columns if c not in (*key, "batch")]
    return table.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("row")).select(*key, "row.*")


def keep_table(
    totals: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    root: str,
    schema: str,
    key: Sequence[str],
    mode: str = "update",
    trigger: dict | None = None,
) -> DataFrame:
    """Run the stream of ``totals`` and return the current table of ``finish(totals)``.

    With ``mode`` "update", ``finish`` gets the totals that a micro-batch changed, with
    "complete" all of them. ``root`` holds the checkpoint and the table.
    """
    spark, path = totals.sparkSession, f"{root}/table"
    spark.createDataFrame([], f"{schema}, batch bigint").write.mode("ignore").parquet(path)

    def append(changed: DataFrame, batch: int) -> None:
        finish(changed).withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(path)

    trigger = trigger or {"availableNow": True}
    writer = totals.writeStream.outputMode(mode).foreachBatch(append).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{root}/checkpoint").start()
    if trigger.get("availableNow"):
        query.awaitTermination()
    return latest_rows(spark.read.parquet(path), key)


def wallet_totals(log: DataFrame) -> DataFrame:
    """Running totals of each wallet, from the raw log as a stream."""
    rows = with_first_seen(prepare(log), (WALLET, "txHash"))
    return feat.wallet_partials(rows, also=(F.count("first_seen").alias("total_transactions"),))


def wallet_features_stream(
    spark: SparkSession,
    table_dir: str,
    root: str | None = None,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep the wallet feature table current from the log read as a stream.

    ``root`` holds the checkpoint and the table; re-running with the same ``root``
    resumes from saved progress. Returns the current table.
    """
    root = (root or new_table_path(spark, "wallet_features_stream")).rstrip("/")
    totals = wallet_totals(read_log_stream(spark, table_dir, files_per_batch, source))
    return keep_table(totals, feat.derive_features, root, FEATURE_SCHEMA, (WALLET,), trigger=trigger)


def streaming_scores(
    spark: SparkSession,
    table_dir: str,
    root: str | None = None,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep population-relative scores current: each micro-batch scores all wallets anew."""
    root = (root or new_table_path(spark, "streaming_scores")).rstrip("/")
    totals = wallet_totals(read_log_stream(spark, table_dir, files_per_batch, source))

    def scores(population: DataFrame) -> DataFrame:
        features = materialize(feat.derive_features(population), "streamed_features")
        return scoring.score_table(scoring.score(features, DEFAULT_CARD))

    schema = "userWallet string, credit_score double"
    return keep_table(totals, scores, root, schema, (WALLET,), mode="complete", trigger=trigger)


def daily_action_totals_stream(
    spark: SparkSession,
    table_dir: str,
    root: str | None = None,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep per-day, per-action totals current; late rows update their event day."""
    root = (root or new_table_path(spark, "daily_action_totals_stream")).rstrip("/")
    log = prepare(read_log_stream(spark, table_dir, files_per_batch, source))
    days = feat.drop_null_keys(log.withColumn("day", utc_day(F.col("timestamp"))), ("day", "action"))
    totals = with_first_seen(days, ("day", "action", WALLET)).groupBy("day", "action").agg(
        F.count_if(F.col("first_seen").isNull()).alias("rows"),
        F.count("first_seen").alias("wallets"),
        F.coalesce(F.sum(nan_to_null(F.col("amountUSD"))), F.lit(0.0)).alias("usd_total"),
    )
    return keep_table(totals, lambda changed: changed, root, DAILY_SCHEMA, ("day", "action"), trigger=trigger)
