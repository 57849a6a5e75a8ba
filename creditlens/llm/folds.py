"""A fixed split of documents into those to learn from and those to evaluate on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_fold(docs: DataFrame, parts: int = 3, held_out: int = 1) -> DataFrame:
    """``docs`` with ``held_out``: whether the CRC-32 of ``doc_id`` falls in the part kept for evaluation."""
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % parts == held_out)
