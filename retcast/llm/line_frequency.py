"""Removal of lines that many documents of one host share.

Menus, notices and licence lines repeat over a host's documents.  Lines are
normalised and hashed, the distinct documents that carry each line are counted
per host, and lines above the limits are boilerplate.  A document that loses
most of its words with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retcast.llm.inputs import broadcast_if_small, stage, words_of

# A line is boilerplate if more than HOST_SHARE of its host's distinct texts have it.
# MIN_DOCUMENTS only excludes chance: more distinct texts than that must have it.
MIN_DOCUMENTS = 2
HOST_SHARE = 0.01
# A document is rejected if less than this share of its words is left.
MIN_LEFT = 0.3


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and repeated spaces."""
    return F.xxhash64(F.regexp_replace(F.array_join(words_of(F.lower(line)), " "), "[0-9]+", "0"))


def _lines(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """One row per line that has a word."""
    rows = docs.select(
        F.col(key).alias("key"), F.xxhash64(host).alias("host"), F.xxhash64(text).alias("text_hash"),
        F.posexplode(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.struct(
            line_hash(x).alias("line"), F.size(words_of(x)).alias("words")))).alias("at", "line"))
    return (rows.select("key", "host", "text_hash", "at", "line.line", "line.words")
            .where(F.col("words") > 0))


def frequent_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                   min_documents: int = MIN_DOCUMENTS, host_share: float = HOST_SHARE) -> DataFrame:
    """Boilerplate lines as ``(host, line, n_documents)``, host and line hashed.

    Exact copies of a text count as one document, for the line and for its
    host.  Documents without a host form one host of their own.
    """
    counted = (_lines(docs, key, text, host).groupBy("host", "line")
               .agg(F.count_distinct("text_hash").alias("n_documents"))
               .where(F.col("n_documents") > min_documents))
    texts = docs.select(F.xxhash64(host).alias("host"), F.xxhash64(text).alias("text_hash")).distinct()
    hosts = texts.groupBy("host").agg(F.count("*").alias("host_documents"))
    return (counted.join(hosts, "host")
            .where(F.col("n_documents") > host_share * F.col("host_documents"))
            .select("host", "line", "n_documents"))


def words_removed(docs: DataFrame, frequent: DataFrame, key: str = "doc_id", text: str = "text",
                  host: str = "source") -> DataFrame:
    """Per document with boilerplate: ``(key, text_hash, removed_words, removed_lines)``.

    ``removed_lines`` has the hashes of its boilerplate lines.  Repeated rows
    of one document count once.
    """
    found = _lines(docs, key, text, host).join(frequent.select("host", "line"), ["host", "line"])
    once = found.groupBy("key", "text_hash", "at").agg(F.first("line").alias("line"), F.first("words").alias("words"))
    return once.groupBy("key", "text_hash").agg(F.sum("words").alias("removed_words"),
                                                F.collect_set("line").alias("removed_lines"))


def line_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                  min_documents: int = MIN_DOCUMENTS, host_share: float = HOST_SHARE) -> DataFrame:
    """Documents that lose lines: ``(key, text_hash, removed_words, removed_lines)``.

    Documents that are absent from the result lose nothing.
    """
    frequent = stage(frequent_lines(docs, key, text, host, min_documents, host_share), "frequent_lines")
    return words_removed(docs, broadcast_if_small(frequent), key, text, host)


def clean_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                    min_left: float = MIN_LEFT) -> DataFrame:
    """``docs`` without boilerplate lines and without depleted documents."""
    verdicts = line_verdicts(docs, key, text, host)
    n_words = F.size(words_of(F.col(text)))
    rows = docs.withColumn("_hash", F.xxhash64(text)).alias("d").join(
        verdicts.alias("v"), F.col(f"d.{key}").eqNullSafe(F.col("v.key")) & (F.col("_hash") == F.col("v.text_hash")),
        "left")
    left = F.filter(F.split(F.col(f"d.{text}"), "\n"),
                    lambda x: ~F.array_contains(F.col("v.removed_lines"), line_hash(x)))
    kept = rows.where(F.coalesce(F.col("v.removed_words"), F.lit(0)) <= (1 - min_left) * n_words)
    return kept.select(*[
        F.when(F.col("v.removed_words").isNull(), F.col(f"d.{c}")).otherwise(F.array_join(left, "\n")).alias(c)
        if c == text else F.col(f"d.{c}") for c in docs.columns])
