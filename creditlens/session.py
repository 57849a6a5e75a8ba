"""Session helpers: a sensible local session, the shared work folder and
materialised intermediate tables.

Jobs that must cut lineage (so that a lost executor never forces a long
recomputation, and so that floating-point sums are evaluated exactly once)
write their intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``. Nothing is ever written to a machine-local temporary
folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "creditlens"


def local_session(app_name: str = "creditlens", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A single-machine session for development and tests (UI off, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="creditlens-")
        sc.setCheckpointDir(base)
        return (sc.getCheckpointDir() or base).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
    )


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for a table written by this run."""
    return f"{work_dir(spark)}/{_SUBDIR}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    Cuts lineage and fixes every value (including order-sensitive double sums)
    so that all later reads of the table see identical numbers.
    """
    return write_table(df, new_table_path(df.sparkSession, name))
