"""Prepares a text corpus for training, from raw documents to packed token sequences.

Documents in none of the known languages go, one document of each group of near copies stays,
documents with benchmark passages go, secrets are masked, and what is left is packed. Each
stage's result is written to the session's shared work folder, so a lost executor
repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm.decontamination import drop_contaminated
from creditlens.llm.language_id import language_guesser
from creditlens.llm.packing import pack_documents
from creditlens.llm.secret_scan import example_findings, mask_secrets, secret_finder
from creditlens.llm.shingle_join import keep_one_of_each_group
from creditlens.llm.text_batches import use_small_batches
from creditlens.session import materialize
from creditlens.sources import read_table


def known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach."""
    use_small_batches(spark)
    return docs.where(language_guesser(docs)(docs["text"])["accepted"])


def without_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    use_small_batches(spark)
    return keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, table_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return mask_secrets(docs, secret_finder(example_findings(spark)))


def packed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The pieces of the documents in training sequences."""
    use_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near_copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, table_dir), name)
    return docs
