"""Document quality learned from preference pairs (Bradley-Terry model).

A pair says that one document is better than another.  Each document has a
strength that is linear in features of its form, and the chance that it wins
against another is the logistic function of the difference of strengths.  The
weights are fitted by logistic loss on feature differences.  A quantile of the
strengths of labelled documents then separates good documents from poor ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from retcast.llm.inputs import bind, stage
from retcast.llm.text_stats import count_of, form_counts
from retcast.operators.splits import rank_within

# Column with the features of a text, see :func:`with_features`.
FEATURES = "form_features"
# Preference pairs per document of the rarer label.
PAIRS_PER_DOCUMENT = 20
PAIRS_PER_TASK = 50_000
# Score of a document whose strength lies exactly at the chosen quantile.
CUT_SCORE = 0.3


def form_features(text: Column) -> Column:
    """Features of a text's form as an array of numbers between 0 and about 1.

    Shares of symbols, repeated wording, repeated lines, capitals, exclamation
    marks, digits and distinct words, each with its square root so that small
    shares count too, then word length and text length.  A null text counts as
    empty.
    """
    text = F.coalesce(text, F.lit(""))

    def build(c: Column) -> Column:
        words = F.greatest(c["n_words"], F.lit(1))
        chars = F.greatest(c["word_chars"], F.lit(1))
        shares = [
            F.least(c["n_symbols"] / words, F.lit(1.0)),
            c["n_repeat_words"] / words,
            F.least(c["n_dup_lines"] / words, F.lit(1.0)),
            count_of(text, "[A-Z]") / chars,
            F.least(count_of(text, "[!?]") / words, F.lit(1.0)),
            count_of(text, "[0-9]") / chars,
            1 - c["n_distinct_words"] / words,
        ]
        sizes = [F.least(c["word_chars"] / words / 20, F.lit(2.0)), F.log1p(words) / 10, 1 / (1 + words)]
        return F.array(*[x.cast("double") for s in shares for x in (s, F.sqrt(s))], *sizes)

    return bind(form_counts(text), build)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the strength at which the quantile cuts."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: Column) -> Column:
        """Score from 0 to 1; ``CUT_SCORE`` lies at the cut.

        Without weights (no labelled pair to learn from) every text scores 0.5.
        """
        return bind(form_features(text), self.score_features) if self.weights else F.lit(0.5)

    def score_features(self, features: Column) -> Column:
        """:meth:`score` from the features of a text."""
        if not self.weights:
            return F.lit(0.5)
        strength = strength_of(features, self.weights)
        offset = math.log(CUT_SCORE / (1 - CUT_SCORE)) - self.cut
        return 1 / (1 + F.exp(-(strength + F.lit(offset))))


def strength_of(features: Column, weights: tuple[float, ...]) -> Column:
    return sum((features[i] * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))


def with_features(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``docs`` and the features of their texts, written once for fitting and scoring."""
    return stage(docs.select(*columns, form_features(F.col("text")).alias(FEATURES)), "document_features")


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label, x)`` of every labelled document.

    Null labels are left out; a document with several labels takes the lowest.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))
    return docs.select("doc_id", F.col(FEATURES).alias("x")).join(known, "doc_id").select("doc_id", "label", "x")


def exact_quantile(values: DataFrame, share: float) -> float:
    """Quantile of the column ``v``, interpolated linearly.

    A sketch brackets it, and only values within the bracket are sorted.
    """
    n = values.count()
    slack, at = max(0.001, 2 / n), share * (n - 1)
    low, high = values.agg(F.percentile_approx("v", [max(0.0, share - slack), min(1.0, share + slack)], 10_000)).first()[0]
    near = values.where(F.col("v").between(low, high))
    below, inside = values.where(F.col("v") < low).count(), near.count()
    return float(near.agg(F.percentile("v", min(1.0, max(0.0, (at - below) / max(1, inside - 1))))).first()[0])


def preference_pairs(labelled: DataFrame, rarer: int, n_other: int, pairs: int) -> DataFrame:
    """Differences of features, better minus worse, as ``(label 1, difference)``.

    Every document of the rarer label meets ``pairs`` documents of the other
    one, drawn by hash.  Every second pair is turned round, with label 0.
    The other ones are numbered in ranges, so no task sorts all of them.
    """
    few = (labelled.where(F.col("label") == rarer)
           .select("doc_id", F.col("x").alias("few"), F.explode(F.sequence(F.lit(1), F.lit(pairs))).alias("draw"))
           .withColumn("n", F.pmod(F.xxhash64("doc_id", "draw"), F.lit(n_other)) + 1))
    others = rank_within(labelled.where(F.col("label") == 1 - rarer), "label", "doc_id", seed=3).select(
        F.col("x").alias("other"), (F.col("__rank") + 1).alias("n"))
    sign = F.when(F.col("draw") % 2 == 0, 1.0).otherwise(-1.0) * (1.0 if rarer == 1 else -1.0)
    return few.join(others, "n").select(
        F.when(F.col("draw") % 2 == 0, 1.0).otherwise(0.0).alias("label"),
        array_to_vector(F.zip_with("few", "other", lambda a, b: (a - b) * sign)).alias("features"))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", reject_share: float | None = None,
                pairs: int = PAIRS_PER_DOCUMENT) -> QualityModel:
    """Fit strengths on pairs of all labelled documents and choose the cut.

    ``labels`` has ``doc_id`` and a 0/1 column; label 1 is preferred.  The cut
    is the quantile of labelled strengths at ``reject_share``, by default the
    share of label 0.  With fewer than two different labels there is nothing
    to compare, and the model accepts every document.
    """
    if FEATURES not in docs.columns:
        docs = with_features(docs, ["doc_id"])
    labelled = stage(labelled_documents(docs, labels, label), "labelled_documents")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return QualityModel((), 0.0)
    rarer = min((0, 1), key=counts.get)
    pairs_table = preference_pairs(labelled, rarer, counts[1 - rarer], pairs) \
        .coalesce(4 + counts[rarer] * pairs // PAIRS_PER_TASK).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs_table)
    pairs_table.unpersist()
    weights = tuple(float(w) for w in fitted.coefficients)
    share = counts[0] / (counts[0] + counts[1]) if reject_share is None else reject_share
    return QualityModel(weights, exact_quantile(labelled.select(strength_of(F.col("x"), weights).alias("v")), share))
