"""Toxicity of texts by a linear model on character n-grams.

A text is described by which n-grams it contains.  Each n-gram counts by its
naive Bayes log-count ratio: how much more often toxic texts contain it than
others do.  A logistic regression on these scaled features gives the chance
that a text is toxic.  Short n-grams see through inflected and altered words
and need no word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retcast.llm.inputs import stage

# Labelled documents that a model is fitted on, at most; all others are only scored.
MAX_LABELLED = 10_000
# n-grams that a model has, at most: those that tell the labels apart best.
MAX_NGRAMS = 2_000
# An n-gram is used if its log-count ratio is so many standard errors from zero.
MIN_DEVIATION = 2.0
LENGTHS = (3, 4, 5)
# Characters of a text that are looked at together.
WINDOW = 1_000_000
FILTER_BITS = 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_keys(text: str) -> Iterator[np.ndarray]:
    """64-bit keys of all n-grams of a lower-cased text, repeats included, in bounded arrays.

    Any white space counts as one kind of character, and both ends of the text
    as white space.
    """
    text = f" {text} "
    for begin in range(0, len(text), WINDOW):
        piece = text[begin:begin + WINDOW + max(LENGTHS) - 1].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        codes[(codes >= 9) & (codes <= 13)] = 32
        key = codes
        for n in range(2, max(LENGTHS) + 1):
            if len(codes) < n:
                break
            key = (key[:-1] + np.uint64(n)) * MULTIPLIER
            key ^= key >> np.uint64(31)
            key += codes[n - 1:]
            if n in LENGTHS:
                yield key * MULTIPLIER


@dataclass(frozen=True)
class NgramTable:
    """A set of n-grams, found quickly in long texts."""

    keys: np.ndarray  # sorted

    def filter(self) -> np.ndarray:
        """Which leading bits the keys have."""
        known = np.zeros(1 << FILTER_BITS, bool)
        known[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        return known

    def found(self, text: str | None, known: np.ndarray) -> np.ndarray:
        """Places in ``keys`` of the n-grams that a text contains, each once."""
        places = [np.empty(0, np.int64)]
        for keys in ngram_keys(text or ""):
            keys = keys[known[keys >> np.uint64(64 - FILTER_BITS)]]
            at = np.searchsorted(self.keys, keys)
            at[at == len(self.keys)] = 0
            places.append(np.unique(at[self.keys[at] == keys]) if len(self.keys) else places[0])
        return np.unique(np.concatenate(places))


@dataclass(frozen=True)
class ToxicityModel:
    table: NgramTable
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, score)`` of every document, read whole; the score is between 0 and 1.

        A null text counts as empty.  Repeated rows are scored one by one.
        """
        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = self.table.filter()
            for batch in batches:
                strength = np.array([self.weights[self.table.found(text.as_py(), known)].sum()
                                     for text in batch.column("text")], np.float64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"),
                    "score": 1 / (1 + np.exp(-np.clip(strength + self.intercept, -500, 500)))})

        return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_labelled: int) -> DataFrame:
    """Texts and label of at most ``max_labelled`` documents, chosen by key hash.

    Null labels are left out; a document with several labels takes the highest.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    return stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text"),
                 "toxicity_sample")


def count_ngrams(sample: DataFrame) -> DataFrame:
    """``(key, toxic, other)``: documents of either label that contain each n-gram."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch adds up its documents, so that frequent n-grams leave it as one row.
        for batch in batches:
            for begin in range(0, len(batch), 500):
                some = batch.slice(begin, 500)
                by_label = []
                for label in (1, 0):
                    keys = [np.unique(np.concatenate([np.empty(0, np.uint64), *ngram_keys(text.as_py() or "")]))
                            for text, y in zip(some.column("text"), some.column("label").to_pylist()) if y == label]
                    by_label.append(np.unique(np.concatenate([np.empty(0, np.uint64), *keys]), return_counts=True))
                (toxic, n_toxic), (other, n_other) = by_label
                yield pa.RecordBatch.from_pydict({
                    "key": np.concatenate([toxic, other]).view(np.int64),
                    "toxic": np.concatenate([n_toxic, np.zeros(len(other), np.int64)]),
                    "other": np.concatenate([np.zeros(len(toxic), np.int64), n_other])})

    per_task = sample.mapInArrow(counts, "key long, toxic long, other long")
    return per_task.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model on labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column.  With one label only there is
    nothing to tell apart, and every text scores that label's share.
    """
    sample = labelled_sample(docs, labels, label, max_labelled)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_other:
        share = (n_toxic + 0.5) / (n_toxic + n_other + 1)
        return ToxicityModel(NgramTable(np.empty(0, np.uint64)), np.empty(0), float(np.log(share / (1 - share))))
    counts = stage(count_ngrams(sample), "toxicity_ngrams")
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count("*").alias("n")).first()
    toxic, other = F.col("toxic") + 1, F.col("other") + 1
    ratio = F.log(toxic / (total["toxic"] + total["n"])) - F.log(other / (total["other"] + total["n"]))
    deviation = F.abs(F.col("ratio")) / F.sqrt(1 / toxic + 1 / other)
    chosen = (counts.withColumn("ratio", ratio).withColumn("deviation", deviation)
              .where(F.col("deviation") >= MIN_DEVIATION).orderBy(F.desc("deviation"), "key").limit(MAX_NGRAMS)
              .select("key", "ratio").toPandas())
    keys = chosen["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    table, ratios = NgramTable(keys[order]), chosen["ratio"].to_numpy(np.float64)[order]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.filter()
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label").cast(pa.float64()),
                "at": pa.array([table.found(text.as_py(), known) for text in batch.column("text")],
                               pa.list_(pa.int64()))})

    scaled = F.udf(lambda at: Vectors.sparse(max(len(ratios), 1), at, ratios[at]), VectorUDT())
    features = sample.mapInArrow(found, "label double, at array<long>").select("label", scaled("at").alias("features"))
    features = features.coalesce(4).cache()
    # Features keep their scale: it is what naive Bayes says about them.
    fitted = LogisticRegression(regParam=1 / (n_toxic + n_other), standardization=False, maxIter=100).fit(features)
    features.unpersist()
    return ToxicityModel(table, fitted.coefficients.toArray()[:len(ratios)] * ratios, float(fitted.intercept))
