"""Queries of the text operators: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.llm import (chat_format, contamination, line_frequency, packing, page_text, quality_ranking,
                         secret_scan, shards, simhash, surrogates, toxicity, vector_codes)
from retcast.llm.inputs import read_table
from retcast.llm.text_stats import form_counts

N_SHARDS = 16
# A text counts as toxic from this score on.
TOXIC_SCORE = 0.3


def text_crc32(text: Column) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 equal shards, and the shard each would have among 17."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        text_crc32(F.col("text")).alias("text_crc32"))
    placed = shards.assign_shards(docs, "doc_id", [1.0] * N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shards.rendezvous_shard(F.col("doc_id"), [1.0] * (N_SHARDS + 1)).alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents teaches nothing."""
    docs = quality_ranking.with_features(read_table(spark, data_dir, "documents"), ["doc_id"])
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    model = quality_ranking.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score_features(F.col(quality_ranking.FEATURES)).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_ranking.CUT_SCORE).cast("int")))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form counts of every document and whether it survives the loss of shared lines."""
    docs = read_table(spark, data_dir, "documents")
    lost = line_frequency.line_verdicts(docs).select(
        F.col("key").alias("doc_id"), "text_hash", "removed_words")
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), form_counts(F.col("text")).alias("c"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = F.coalesce(F.col("removed_words"), F.lit(0)) > (1 - line_frequency.MIN_LEFT) * F.col("n_words")
    return (counts.select("doc_id", "text_hash", "c.*").join(lost, ["doc_id", "text_hash"], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                    F.coalesce("removed_words", F.lit(0)).alias("removed_words")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted, spans in zip(*(batch.column(c) for c in ("conv_id", "formatted", "loss_spans"))):
                data = formatted.as_py().encode()
                read = chat_format.read_turns(data)
                learned = b"".join(chat_format.unescape(data[s["begin"]:s["end"]]) for s in spans.as_py())
                rows.append({
                    "conv_id": conv_id.as_py(), "n_turns": len(read),
                    "turns_sha256": hashlib.sha256(b"".join(r + b"\n" + t + b"\n" for r, t in read)).hexdigest(),
                    "loss_chars": len(learned.decode()), "loss_sha256": hashlib.sha256(learned).hexdigest(),
                    "formatted_chars": len(formatted.as_py())})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return chat_format.format_chats(turns).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, token ids as checksums."""
    return packing.pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with their place and number of edits."""
    return contamination.benchmark_passages(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in all documents, one row each."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", F.explode("secrets").alias("s")).select("doc_id", "s.value", "s.probability")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    The key is fixed so that results can be compared; real runs pass their own.
    """
    return surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), secret="comparison run")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents teaches nothing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    coded, codebooks = vector_codes.compress_vectors(vectors)
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))
