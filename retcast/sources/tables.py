"""Readers and writers for the order-line tables and their lookups.

Raw order lines arrive as exported by the shop: every date is ``yyyy-MM-dd``
text and ``?`` marks a missing value.  Readers therefore declare the schema and
keep dates as strings; parsing happens in :mod:`retcast.operators.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw order-line columns in export order; the label comes last when present.
RAW_LINE_FIELDS = [
    T.StructField("order_item_id", T.LongType(), False),
    T.StructField("order_date", T.StringType()),
    T.StructField("delivery_date", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_size", T.StringType()),
    T.StructField("item_color", T.StringType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_title", T.StringType()),
    T.StructField("user_dob", T.StringType()),
    T.StructField("user_state", T.StringType()),
    T.StructField("user_reg_date", T.StringType()),
]
LABEL_FIELD = T.StructField("return", T.IntegerType())


def raw_line_schema(labelled: bool) -> T.StructType:
    """Declared schema of raw order lines, with or without the label."""
    return T.StructType(RAW_LINE_FIELDS + ([LABEL_FIELD] if labelled else []))


SCORE_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType(), False),
    T.StructField("fold", T.IntegerType()),
] + [T.StructField(f"{m}_{k}", T.DoubleType())
     for m in ("lr", "rf", "nn", "xgb") for k in ("raw", "cal")])

LOOKUP_SCHEMAS = {
    "color_map": T.StructType([T.StructField("item_color", T.StringType()),
                               T.StructField("color_group", T.StringType())]),
    "state_income": T.StructType([T.StructField("user_state", T.StringType()),
                                  T.StructField("income_bl", T.DoubleType()),
                                  T.StructField("west", T.IntegerType())]),
    "age_bands": T.StructType([T.StructField("age_group", T.StringType()),
                               T.StructField("lo", T.DoubleType()),
                               T.StructField("hi", T.DoubleType()),
                               T.StructField("income_age", T.DoubleType())]),
    "size_lists": T.StructType([T.StructField("list_name", T.StringType()),
                                T.StructField("category", T.StringType()),
                                T.StructField("size_token", T.StringType())]),
}


def _parquet(spark: SparkSession, data_dir: str, name: str,
             schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled raw order lines (``order_lines``), dates as text."""
    return _parquet(spark, data_dir, "order_lines", raw_line_schema(True))


def read_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled raw order lines to score (``pending_lines``)."""
    return _parquet(spark, data_dir, "pending_lines", raw_line_schema(False))


def read_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved out-of-fold predictions of the four models, one row per line."""
    return _parquet(spark, data_dir, "cv_scores", SCORE_SCHEMA)


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the fixed-size lookup tables: colours, states, age bands, sizes."""
    return _parquet(spark, data_dir, name, LOOKUP_SCHEMAS[name])


def save_stage(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Keep a table between stages as Parquet; later stages re-read it.

    Stage tables stay until the shared folder is cleared, so they are compressed well.
    """
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`save_stage`."""
    return spark.read.parquet(path)


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and continue from the written copy, cutting the lineage."""
    save_stage(df, path)
    return load_stage(df.sparkSession, path)


def write_predictions(df: DataFrame, path: str, key: str = "order_item_id",
                      label: str = "return") -> None:
    """Write the prediction file: header ``order_item_id,return``, no row names."""
    (df.select(key, label).write.mode("overwrite")
     .option("header", True).csv(path))
