"""Classifiers, calibration and model reports on top of ``pyspark.ml``.

Every learner is a Spark estimator fitted on a distributed table of
``features`` vectors; predictions come back as a ``p_return`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.operators.calibration import apply_platt, fit_platt

LABEL = "return"

# Default settings per learner, inside the ranges the shop tuned over:
# forests of 300-500 trees with 3-6 features per split and nodes of 5-30 rows;
# boosting rate .001-.3, 50-200 rounds, depth 3-6; one hidden layer of 4-8 units;
# single trees with splits of 10-30 rows and leaves of 5-30 rows.
DEFAULTS = {
    "lr": {},
    "rf": {"numTrees": 300, "featureSubsetStrategy": "4", "minInstancesPerNode": 10, "maxDepth": 10},
    "gbt": {"stepSize": 0.1, "maxIter": 50, "maxDepth": 4},
    "mlp": {"hidden": 6, "maxIter": 200},
    "tree": {"minInstancesPerNode": 10, "maxDepth": 8, "minInfoGain": 0.0},
}
LEARNERS = ["lr", "rf", "gbt", "mlp", "tree"]
# Learners start several small jobs per round, so a task gets at least this many training rows.
ROWS_PER_TASK = 10_000


def make_classifier(kind: str, n_features: int, params: dict | None = None, label: str = LABEL,
                    features: str = "features", seed: int = 7):
    """An unfitted ``pyspark.ml`` classifier of the given kind."""
    p = dict(DEFAULTS[kind])
    p.update(params or {})
    common = {"featuresCol": features, "labelCol": label}
    if kind == "lr":
        return LogisticRegression(regParam=0.0, elasticNetParam=0.0, maxIter=p.get("maxIter", 100), **common)
    if kind == "rf":
        return RandomForestClassifier(numTrees=int(p["numTrees"]), featureSubsetStrategy=str(p["featureSubsetStrategy"]),
                                      minInstancesPerNode=int(p["minInstancesPerNode"]), maxDepth=int(p["maxDepth"]),
                                      seed=seed, **common)
    if kind == "gbt":
        return GBTClassifier(stepSize=float(p["stepSize"]), maxIter=int(p["maxIter"]), maxDepth=int(p["maxDepth"]),
                             minInfoGain=float(p.get("minInfoGain", 0.0)),
                             subsamplingRate=float(p.get("subsamplingRate", 1.0)), seed=seed, **common)
    if kind == "mlp":
        # A network needs all inputs on one scale; the scale comes from the training rows.
        scaler = StandardScaler(withMean=True, inputCol=features, outputCol="scaled")
        network = MultilayerPerceptronClassifier(layers=[n_features, int(p["hidden"]), 2], maxIter=int(p["maxIter"]),
                                                 seed=seed, featuresCol="scaled", labelCol=label)
        return Pipeline(stages=[scaler, network])
    if kind == "tree":
        return DecisionTreeClassifier(minInstancesPerNode=int(p["minInstancesPerNode"]), maxDepth=int(p["maxDepth"]),
                                      minInfoGain=float(p["minInfoGain"]), seed=seed, **common)
    raise ValueError(f"unknown learner {kind}")


def fit_classifier(kind: str, train: DataFrame, n_features: int, params: dict | None = None,
                   label: str = LABEL) -> Model:
    """Fit one learner; ``train`` should be a written or persisted table, since it is read many times."""
    tasks = 1 + train.count() // ROWS_PER_TASK
    train = train.withColumn(label, F.col(label).cast("double")).coalesce(tasks)
    return make_classifier(kind, n_features, params, label).fit(train)


def predict(model: Model, df: DataFrame, out: str = "p_return") -> DataFrame:
    """Probability of the positive class as a plain double column."""
    pred = model.transform(df)
    return pred.withColumn(out, vector_to_array(F.col("probability"))[1]) \
        .drop("rawPrediction", "probability", "prediction", "scaled")


@dataclass
class PlattCalibrator:
    """Platt scaling of raw probabilities, fitted on held-out rows."""

    p: str = "p_raw"
    label: str = LABEL

    def fit(self, scored: DataFrame) -> "PlattModel":
        params = fit_platt(scored.select(F.col(self.p).alias("p"), F.col(self.label).alias("y"))).first()
        return PlattModel(float(params["a"]), float(params["b"]), self.p)


@dataclass
class PlattModel:
    a: float
    b: float
    p: str = "p_raw"

    def transform(self, df: DataFrame, out: str = "p_cal") -> DataFrame:
        return df.withColumn(out, apply_platt(F.col(self.p), F.lit(self.a), F.lit(self.b)))


def coefficient_table(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Unpenalized logistic fit with standard errors, z and two-sided p-values.

    ``GeneralizedLinearRegression`` with a binomial family solves the maximum
    likelihood by iteratively reweighted least squares; for the logit link the
    observed and expected information coincide.
    """
    from pyspark.ml.feature import VectorAssembler
    data = VectorAssembler(inputCols=list(features), outputCol="__x").transform(
        df.withColumn(label, F.col(label).cast("double")))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="__x", labelCol=label,
                                      regParam=0.0, maxIter=100, tol=1e-10)
    model = glr.fit(data)
    s = model.summary
    terms = list(features) + ["intercept"]
    est = list(model.coefficients) + [model.intercept]
    rows = [(t, float(e), float(se), float(z), float(p))
            for t, e, se, z, p in zip(terms, est, s.coefficientStandardErrors, s.tValues, s.pValues)]
    spark: SparkSession = df.sparkSession
    order = ["intercept"] + list(features)
    rows.sort(key=lambda r: order.index(r[0]))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double")


def feature_importance(model: Model, names: Sequence[str], k: int = 20) -> list[tuple[int, str, float]]:
    """Top ``k`` features by importance (descending, ties by name)."""
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:k]
    return [(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)]
