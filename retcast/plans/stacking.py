"""Does a regression on the four models' scores beat their average and each model?"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.functions.columns import sigmoid
from retcast.operators import metrics
from retcast.operators.tuning import run_parallel
from retcast.plans.common import MODELS, labelled_lines
from retcast.session import work_path
from retcast.sources import tables

SCORES = [f"{m}_cal" for m in MODELS]


def complete_scores(scores: DataFrame) -> DataFrame:
    """Calibrated scores with each missing one replaced by the mean of the row's others."""
    present = F.array_compact(F.array(*SCORES))
    mean = F.aggregate(present, F.lit(0.0), lambda a, b: a + b) / F.size(present)
    return scores.withColumn("average", mean).withColumns({c: F.coalesce(F.col(c), F.col("average")) for c in SCORES})


def stack_scores(rows: DataFrame) -> DataFrame:
    """``rows`` with ``p_stack``, from a regression fitted on the rows of all other folds.

    ``rows`` has ``fold``, the label ``y`` and the four scores, and should be a
    written table: each fold's fit reads it several times.  The fit is the
    unpenalised maximum of the likelihood.
    """
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    data = VectorAssembler(inputCols=SCORES, outputCol="x").transform(
        rows.where(F.col("y").isNotNull()).withColumn("y", F.col("y").cast("double")))

    def fit(fold: int) -> tuple[int, list[float]]:
        model = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="x", labelCol="y",
                                            regParam=0.0, maxIter=100, tol=1e-12).fit(data.where(F.col("fold") != fold))
        return fold, [model.intercept, *model.coefficients]

    p = None
    for fold, (intercept, *weights) in run_parallel([lambda f=f: fit(f) for f in folds]):
        score = sigmoid(sum((F.col(c) * F.lit(float(w)) for c, w in zip(SCORES, weights)), F.lit(float(intercept))))
        p = F.when(F.col("fold") == fold, score) if p is None else p.when(F.col("fold") == fold, score)
    return rows.withColumn("p_stack", F.lit(None).cast("double") if p is None else p)


def stacked_ensemble(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stacked score of every saved prediction.

    The log loss per fold of the stacked score, the average and each model is
    written to the ``log_loss`` table under ``out``.
    """
    out = out or work_path(spark, "stacked_ensemble")
    labels = labelled_lines(spark, data_dir).select("order_item_id", F.col("return").alias("y"))
    rows = tables.save_and_reload(
        complete_scores(tables.read_cv_scores(spark, data_dir)).join(labels, "order_item_id", "left")
        .select("order_item_id", "fold", "y", "average", *SCORES), f"{out}/scores")
    stacked = tables.save_and_reload(stack_scores(rows), f"{out}/stacked")
    methods = {"stacked": "p_stack", "average": "average", **{m: f"{m}_cal" for m in MODELS}}
    long = stacked.where(F.col("y").isNotNull()).select("fold", "y", F.explode(F.array(*[
        F.struct(F.lit(name).alias("method"), F.col(c).alias("p")) for name, c in methods.items()])).alias("s"))
    metrics.log_loss(long.select("fold", "y", "s.*"), ["fold", "method"]).write.mode("overwrite").parquet(f"{out}/log_loss")
    return stacked.select("order_item_id", "fold", "p_stack")
