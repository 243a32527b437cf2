"""Model-ready features: impute, scale and WOE-encode, fitted on training rows.

``FeaturePrep.fit`` learns everything that depends on the training rows —
imputation values, scaling statistics, weights of evidence, customer totals —
and ``transform`` applies them to any table: the training rows themselves,
a held-out fold, or the unlabelled lines to score.  Nothing is learned from
the rows being transformed, so their labels cannot leak into their features.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.operators import encoding, enrich, splits
from retcast.session import work_path
from retcast.sources.tables import save_and_reload

SCALED = ["age", "account_age_order", "user_total_items", "user_total_expen", "deliver_time",
          "item_basket_size_same", "item_basket_size_diff", "item_basket_same_category",
          "discount_pc", "item_price"]
WOE = ["user_id", "item_id", "item_size", "brand_id", "basket_size"]
FLAGS = ["basket_big", "no_return"]
MODEL_FEATURES = SCALED + [f"woe_{c}" for c in WOE] + FLAGS


def _with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Customer totals of the training rows, joined like WOE so that lines move once for both."""
    known = totals.where(F.col("user_id").isNotNull()).withColumn("level", F.col("user_id").cast("string")).drop("user_id")
    out = encoding.attach_level(df.drop("user_total_expen", "user_total_items"), known, "user_id")
    return out.withColumns({"user_total_expen": F.coalesce("user_total_expen", F.lit(0.0)),
                            "user_total_items": F.coalesce("user_total_items", F.lit(0)).cast("long")})


def _in_all_folds(rows: DataFrame, train: DataFrame, key: str, fold: str) -> DataFrame:
    """``rows``, those of a repeated key once for each fold entry of that key; usually there are none.

    ``rows`` are those of ``train`` with their folds.  Keys are counted in ``train``, which needs no folds.
    """
    if train.groupBy(key).count().where(F.col("count") > 1).isEmpty():
        return rows
    keys = rows.select(F.col(key).alias("__key"), F.col(fold).alias("__of"))
    entries = keys.groupBy("__key").agg(F.collect_list("__of").alias("__folds")).where(F.size("__folds") > 1)
    entries = save_and_reload(entries, work_path(rows.sparkSession, "repeated_keys"))
    joined = rows.join(enrich.bounded_broadcast(entries), F.col(key) == F.col("__key"), "left")
    folds = F.coalesce("__folds", F.array(fold))
    return joined.withColumn("__of", F.explode(folds)).drop("__key", "__folds", fold).withColumnRenamed("__of", fold)


@dataclass
class FeaturePrepModel:
    means: dict[str, float]
    medians: dict[str, float]
    totals: DataFrame
    scaler: encoding.ScalerModel
    woe: encoding.WoeModel
    features: list[str] = field(default_factory=lambda: list(MODEL_FEATURES))

    def transform(self, df: DataFrame, assemble: bool = True, output: str = "features") -> DataFrame:
        out = self.woe.transform(self._scaled(df))
        out = out.fillna(0.0, subset=[c for c in self.features])
        out = out.withColumns({c: F.col(c).cast("double") for c in self.features})
        if assemble:
            out = VectorAssembler(inputCols=self.features, outputCol=output).transform(out)
        return out

    def _scaled(self, df: DataFrame) -> DataFrame:
        """All features but WOE: totals attached, gaps filled, scaled."""
        out = _with_totals(df, self.totals)
        out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in self.means.items()})
        out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in self.medians.items()})
        return self.scaler.transform(out)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state: one row of numbers, and the tables by customer and by level."""
        state = json.dumps({"means": self.means, "medians": self.medians, "features": self.features,
                            "scaler": self.scaler.stats, "woe": self.woe.cols})
        spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").parquet(f"{path}/state")
        self.totals.write.mode("overwrite").parquet(f"{path}/totals")
        self.woe.save(f"{path}/woe")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FeaturePrepModel:
        state = json.loads(spark.read.parquet(f"{path}/state").first()["state"])
        scaler = encoding.ScalerModel({c: tuple(s) for c, s in state["scaler"].items()})
        return FeaturePrepModel(state["means"], state["medians"], spark.read.parquet(f"{path}/totals"), scaler,
                                encoding.WoeModel.load(spark, f"{path}/woe", state["woe"]), state["features"])


@dataclass
class FeaturePrep:
    """Fits imputation, customer totals, scaling and WOE on training rows.

    Scaling uses the training mean and sample sd (a constant column maps
    to 0); WOE columns are not scaled; remaining nulls become 0.
    """

    label: str = "return"
    features: list[str] = field(default_factory=lambda: list(MODEL_FEATURES))

    def fit(self, train: DataFrame) -> FeaturePrepModel:
        stats = train.agg(F.avg("age").alias("age"),
                          F.median(F.col("deliver_time").cast("double")).alias("deliver_time")).first()
        means = {"age": float(stats["age"]) if stats["age"] is not None else 0.0}
        further = [c for c in self.features if c in train.columns and c not in MODEL_FEATURES]
        if further:  # features beyond the model's own are filled with their training mean
            row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in further]).first()
            means |= {c: float(row[c] or 0.0) for c in further}
        medians = {"deliver_time": float(stats["deliver_time"]) if stats["deliver_time"] is not None else 0.0}
        totals = save_and_reload(enrich.fit_entity_totals(train, "user_id"), work_path(train.sparkSession, "customer_totals"))
        filled = _with_totals(train, totals)
        filled = filled.withColumns({"age": F.coalesce(F.col("age").cast("double"), F.lit(means["age"])),
                                     "deliver_time": F.coalesce(F.col("deliver_time").cast("double"),
                                                                F.lit(medians["deliver_time"]))})
        scaled_cols = [c for c in SCALED if c in self.features]
        scaler = encoding.fit_scaler(filled, scaled_cols)
        woe_cols = [c for c in WOE if f"woe_{c}" in self.features]
        woe = encoding.WoeEncoder(woe_cols, self.label).fit(train)
        woe.table = save_and_reload(woe.table, work_path(train.sparkSession, "woe_levels"))
        return FeaturePrepModel(means, medians, totals, scaler, woe, list(self.features))

    def transform_training(self, model: FeaturePrepModel, train: DataFrame, k: int = 5, seed: int = 29,
                           key: str = "order_item_id", output: str = "features") -> DataFrame:
        """The training rows with WOE columns fitted out of fold.

        ``model`` is this prep fitted on ``train``.  Everything but WOE is
        applied as usual; each training row's WOE comes from the other ``k``
        stratified inner folds only (as in :func:`encoding.out_of_fold_woe`), so a
        learner cannot read a row's label back from its own encoding.  Rows
        that are scored later keep the WOE fitted on all of ``train``.  Rows
        that share a key appear once for each row of that key, with its fold.
        """
        woe_cols = [c for c in WOE if f"woe_{c}" in self.features]
        folds = splits.stratified_folds(train, self.label, key, k, seed, out="__inner_fold")
        levels = encoding.fold_levels(folds, woe_cols, "__inner_fold", self.label)
        folds = _in_all_folds(folds, train, key, "__inner_fold")
        out = encoding.attach_fold_woe(model._scaled(folds), levels, woe_cols, "__inner_fold")
        out = out.drop("__inner_fold").fillna(0.0, subset=model.features)
        out = out.withColumns({c: F.col(c).cast("double") for c in model.features})
        return VectorAssembler(inputCols=model.features, outputCol=output).transform(out)
