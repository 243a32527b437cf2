"""Cleaning, imputation and data-quality reports on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.operators import cleaning, profiling
from retcast.operators.cleaning import CLEAN_COLUMNS
from retcast.plans.common import clean_labelled, clean_pending, labelled_lines, pending_lines
from retcast.session import work_path
from retcast.sources import tables

NUMERIC = ["item_price", "age", "deliver_time", "account_age_order"]


def clean_order_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the labelled lines and write them for later stages.

    The raw file is read with a declared schema (dates as text); the result is
    one typed row per distinct line, written as Parquet and read back.
    """
    out = out or work_path(spark, "clean_order_lines")
    return tables.save_and_reload(clean_labelled(spark, data_dir), out)


def clean_pending_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the unlabelled lines by the same rules and write them for scoring."""
    out = out or work_path(spark, "clean_pending_lines")
    return tables.save_and_reload(clean_pending(spark, data_dir), out)


def impute_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mean age and median delivery time filled in, written for feature building."""
    filled = cleaning.impute_lines(clean_labelled(spark, data_dir))
    out = out or work_path(spark, "impute_lines")
    return tables.save_and_reload(filled.select("order_item_id", "age", "deliver_time"), out)


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the cleaned lines with no missing value in any column."""
    kept = cleaning.drop_incomplete(clean_labelled(spark, data_dir))
    return kept.select("order_item_id", "item_id", "user_id", "item_price", "age",
                       "deliver_time", "return")


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count per combination of missing delivery, birth date, age and delivery time."""
    return profiling.missing_patterns(clean_labelled(spark, data_dir),
                                      ["delivery_date", "user_dob", "age", "deliver_time"])


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every cleaned column."""
    return profiling.missing_rates(clean_labelled(spark, data_dir), CLEAN_COLUMNS + ["return"])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max, nulls and whiskers of the numeric columns."""
    d = profiling.describe(clean_labelled(spark, data_dir), NUMERIC)
    return d.select("column_name", "min", "q1", "median", "mean", "q3", "max", "nulls",
                    "lower_whisker", "upper_whisker")


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per fixed-width bin of age, delivery time (1 day/year) and price (5)."""
    return profiling.histogram(clean_labelled(spark, data_dir),
                               {"age": 1.0, "deliver_time": 1.0, "item_price": 5.0}) \
        .select("column_name", "bin_lo", "lines", "mean_value")


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric columns and the label."""
    return profiling.correlations(clean_labelled(spark, data_dir), NUMERIC + ["return"])


def labelled_pending_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts of categorical columns in labelled against pending lines."""
    cols = ["user_title", "user_state", "item_size", "item_color"]

    def prep(df):
        return df.withColumn("item_size", F.upper("item_size"))
    return profiling.compare_distributions(prep(labelled_lines(spark, data_dir)),
                                           prep(pending_lines(spark, data_dir)), cols)


def return_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, returned, total and rate per level of the categorical columns."""
    cols = ["user_title", "user_state", "item_size", "item_color", "brand_id",
            "order_month", "order_weekday", "no_return"]
    return profiling.rate_by_category(clean_labelled(spark, data_dir), cols)


def return_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rate per distinct price, ascending."""
    return (profiling.rate_by_value(labelled_lines(spark, data_dir), "item_price")
            .select("value", "kept", "returned", "total", "rate").orderBy("value"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and 90th percentile per brand, both tables.

    ``percentile_approx`` keeps a bounded sketch per brand, so a brand with a
    huge share of the lines costs no more memory than a small one; with
    accuracy 10000 the rank error is within 1/10000 of the brand's lines.
    """
    both = labelled_lines(spark, data_dir).select("order_item_id", "brand_id", "item_price") \
        .unionByName(pending_lines(spark, data_dir).select("order_item_id", "brand_id", "item_price"))
    both = cleaning.distinct_lines(both)
    q = F.percentile_approx("item_price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (both.groupBy("brand_id")
            .agg(F.count("*").cast("long").alias("lines"), q.alias("__q"))
            .select("brand_id", "lines", *[F.col("__q")[i].alias(n)
                                           for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def impute_age_pmm(spark: SparkSession, data_dir: str, m: int = 5, k: int = 5, seed: int = 123) -> DataFrame:
    """Five completed draws of missing ages by predictive mean matching.

    Predictors: title, price, basket value and size, customer spend and line
    count.  Each missing age takes the observed age of one of the five donor
    lines whose predicted age is nearest.
    """
    from retcast.operators import baskets, imputation
    lines = baskets.customer_totals(baskets.basket_totals(clean_labelled(spark, data_dir)))
    lines = lines.select("order_item_id", "age", "user_title", "item_price", "basket_value",
                         F.col("basket_size").cast("double"), "user_total_expen",
                         F.col("user_total_items").cast("double"))
    lines = tables.save_and_reload(lines, work_path(spark, "impute_age_pmm_input"))
    return imputation.impute_pmm(
        lines, "age", ["item_price", "basket_value", "basket_size", "user_total_expen", "user_total_items"],
        ["user_title"], "order_item_id", m, k, seed)
