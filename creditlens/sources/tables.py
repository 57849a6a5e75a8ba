"""Readers for the Parquet tables of a dataset folder, and the score sink.

A dataset folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Readers only declare which table to read; column pruning and filter pushdown
into the scan are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def read_wallet_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw transaction log, nested fields as JSON text."""
    return read_table(spark, table_dir, "wallet_transactions")


def read_export_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """A JSON-lines export batch: ``line_no``, ``source_file``, ``line``."""
    return read_table(spark, table_dir, "export_lines")


def read_scorecards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scorecard terms: ``card_id``, ``position``, ``feature``, ``scaling``, ``weight``."""
    return read_table(spark, table_dir, "scorecard_weights")


def read_score_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score bands: ``band``, ``lower``, ``upper``, ``score_range``."""
    return read_table(spark, table_dir, "score_bands")


def read_asset_reserves(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listed reserves: ``asset_symbol``, ``asset_address``, ``decimals``, ``stable``, ``listed_at``."""
    return read_table(spark, table_dir, "asset_reserves")


def write_score_table(scored: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Deliver wallet -> score as a Parquet table and return it read back."""
    scored.select("userWallet", "credit_score").write.mode(mode).parquet(path)
    return scored.sparkSession.read.parquet(path)
