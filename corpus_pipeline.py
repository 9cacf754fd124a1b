"""Prepares a document corpus for training: quality rules, near-duplicates, source mix, token ids.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes each
result as Parquet in the session's shared folder and reads it back as the next stage's
input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesops.llm import mixing, pieces, quality, simhash
from salesops.session import new_run_id, output_root


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.passed(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned until every source has its share of words."""
    return mixing.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the piece ids of their text."""
    return pieces.encoded(docs, pieces.read_model(), keep=tuple(docs.columns))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; returns the last stage's stored result."""
    folder = f"{output_root(spark)}/corpus/{new_run_id()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
