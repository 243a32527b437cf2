"""Training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as Parquet under the shared checkpoint folder and reads it
again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.llm import contamination, packing, quality_ranking, secret_scan, simhash
from retcast.llm.inputs import DOCUMENT_COLUMNS, broadcast_if_small, read_table, stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the cut."""
    docs = quality_ranking.with_features(docs, DOCUMENT_COLUMNS)
    model = quality_ranking.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score_features(F.col(quality_ranking.FEATURES)) >= quality_ranking.CUT_SCORE).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Where an id is missing or repeated, ids can't tell documents apart; rows
    are numbered then, and each group keeps its first row.
    """
    unclear = docs.groupBy("doc_id").count().where(F.col("doc_id").isNull() | (F.col("count") > 1))
    if unclear.isEmpty():
        rows = docs.withColumn("row", F.col("doc_id"))
    else:
        rows = stage(docs.withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), shingle=4, max_bits=4)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select(DOCUMENT_COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = contamination.benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = stage(found.select("doc_id").distinct(), "leaked_documents")
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(DOCUMENT_COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets replaced and ``n_chars`` brought up to date."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2,048 tokens, one row per document piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
