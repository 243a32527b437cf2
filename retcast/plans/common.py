"""Inputs shared by the queries: cleaned lines and long score rows."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.operators.cleaning import clean_lines, distinct_lines
from retcast.sources import tables

MODELS = ["lr", "rf", "nn", "xgb"]
KINDS = ["raw", "cal"]


def reference_sql(name: str) -> str:
    """The SQL statement that states what query ``name`` returns.

    Written for any engine that has the input tables registered under their
    own names; the tests run it in DuckDB and compare.
    """
    for package in ("retcast.plans", "retcast.streaming"):
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL for {name}")


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled lines, raw text columns untouched."""
    return distinct_lines(tables.read_order_lines(spark, data_dir))


def pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(tables.read_pending_lines(spark, data_dir))


def clean_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled lines, cleaned and typed."""
    return clean_lines(tables.read_order_lines(spark, data_dir))


def clean_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(tables.read_pending_lines(spark, data_dir))


def score_rows(spark: SparkSession, data_dir: str, kinds=KINDS, models=MODELS) -> DataFrame:
    """Long score table ``(order_item_id, fold, model, kind, p, y, v)``.

    Saved predictions are joined to the label and price of their line first,
    then unpivoted, so the join moves one row per line rather than eight.  A
    null score leaves that row out for that model and kind.
    """
    scores = tables.read_cv_scores(spark, data_dir)
    lines = labelled_lines(spark, data_dir).select(
        "order_item_id", F.col("return").alias("y"), F.col("item_price").alias("v"))
    wide = scores.join(lines, "order_item_id", "inner")
    pairs = [F.struct(F.lit(m).alias("model"), F.lit(k).alias("kind"),
                      F.col(f"{m}_{k}").alias("p"))
             for m in models for k in kinds]
    long = wide.select("order_item_id", "fold", "y", "v", F.explode(F.array(*pairs)).alias("s"))
    return (long.select("order_item_id", "fold", "s.model", "s.kind", "s.p", "y", "v")
            .where(F.col("p").isNotNull()))
