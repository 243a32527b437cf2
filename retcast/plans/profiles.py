"""Entity profiles (brands, sizes, items) and price binning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.operators import baskets, binning, enrich, profiling
from retcast.operators.cleaning import distinct_lines
from retcast.operators.profiling import value_range
from retcast.plans.common import clean_labelled, clean_pending, labelled_lines
from retcast.plans.features import with_categories
from retcast.sources import tables

PRICE_BINS = 23


def brand_profile_table(lines: DataFrame, state_income: DataFrame, size_lists: DataFrame) -> DataFrame:
    """Twelve values per brand from cleaned lines: the input to brand segments."""
    lines = with_categories(lines, size_lists)
    lines = enrich.enrich(lines, state_income.select("user_state", "income_bl"), "user_state")
    return profiling.entity_profile(lines, ["brand_id"], {
        "age_mean": F.avg("age"), "age_range": value_range("age").cast("double"),
        "price_mean": F.avg("item_price"), "price_range": value_range("item_price"),
        "income_mean": F.avg("income_bl"), "income_range": value_range("income_bl"),
        "lines": F.count("*").cast("long"), "price_sum": F.sum("item_price"),
        "items": F.count_distinct("item_id"), "colors": F.count_distinct("item_color"),
        "sizes": F.count_distinct("item_size"), "categories": F.count_distinct("category"),
    })


PROFILE_COLUMNS = ["age_mean", "age_range", "price_mean", "price_range", "income_mean",
                   "income_range", "lines", "price_sum", "items", "colors", "sizes", "categories"]


def brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve descriptive values per brand used to segment brands."""
    return brand_profile_table(clean_labelled(spark, data_dir),
                               tables.read_lookup(spark, data_dir, "state_income"),
                               tables.read_lookup(spark, data_dir, "size_lists")) \
        .select("brand_id", *PROFILE_COLUMNS)


def brand_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: age and price statistics with exact medians, lines and variety."""
    lines = clean_labelled(spark, data_dir)
    return profiling.entity_profile(lines, ["brand_id"], {
        "age_mean": F.avg("age"), "age_median": F.median("age"),
        "age_min": F.min("age"), "age_max": F.max("age"), "age_range": value_range("age"),
        "price_median": F.median("item_price"), "price_min": F.min("item_price"),
        "price_max": F.max("item_price"), "price_range": value_range("item_price"),
        "lines": F.count("*").cast("long"), "items": F.count_distinct("item_id"),
        "colors": F.count_distinct("item_color"),
    })


def brand_top_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent order month of each brand; the smallest month on a tie."""
    lines = clean_labelled(spark, data_dir).withColumn("month", F.month("order_date"))
    return profiling.group_mode(lines, "brand_id", "month", "top_month", "month_lines") \
        .select("brand_id", F.col("top_month").cast("int"), "month_lines")


def size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upper-cased size: age and price statistics, return rate and lines."""
    lines = clean_labelled(spark, data_dir)
    return profiling.entity_profile(lines, ["item_size"], {
        "age_min": F.min("age"), "age_mean": F.avg("age"), "age_max": F.max("age"),
        "price_min": F.min("item_price"), "price_mean": F.avg("item_price"),
        "price_max": F.max("item_price"), "price_range": value_range("item_price"),
        "rate": F.avg(F.col("return").cast("double")), "lines": F.count("*").cast("long"),
    })


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: return rate, sales, mean price, sizes and colours ordered."""
    raw = tables.read_order_lines(spark, data_dir)
    lines = distinct_lines(baskets.by_customer(raw, raw.count(), "order_item_id"))
    # Counting distinct sizes and colours repeats each row, so lines are first summed up by both.
    kinds = profiling.entity_profile(lines.withColumn("item_size", F.upper("item_size")), ["item_id", "item_size", "item_color"], {
        "returned": F.sum("return"), "labels": F.count("return"), "rows": F.count("*"),
        "spent": F.sum("item_price"), "prices": F.count("item_price")})
    return profiling.entity_profile(kinds, ["item_id"], {
        "rate": F.try_divide(F.sum("returned").cast("double"), F.sum("labels")), "lines": F.sum("rows").cast("long"),
        "price_mean": F.try_divide(F.sum("spent"), F.sum("prices")), "sizes": F.count_distinct("item_size"),
        "colors": F.count_distinct("item_color"),
    })


def equal_frequency_price_bins(spark: SparkSession, data_dir: str, n: int = PRICE_BINS) -> DataFrame:
    """About ``n`` equal-frequency right-closed price bins plus a zero bin, with rates."""
    _, rates = binning.equal_frequency_bins(labelled_lines(spark, data_dir), "item_price", n)
    return rates


def power_price_bins(spark: SparkSession, data_dir: str, n: int = 10, base: float = 2.0) -> DataFrame:
    """Price bins at powers of ``base`` below the maximum, with rates."""
    lines = labelled_lines(spark, data_dir)
    vmax = lines.agg(F.max("item_price")).first()[0] or 0.0
    return binning.bin_rates(lines, "item_price", binning.power_edges(float(vmax), n, base))


def price_bin_edges(spark: SparkSession, data_dir: str, n: int = PRICE_BINS) -> list[float]:
    """Equal-frequency edges fitted on labelled lines."""
    lines = labelled_lines(spark, data_dir)
    hist = profiling.rate_by_value(lines, "item_price")
    total = int(hist.agg(F.sum("total")).first()[0] or 0)
    return binning.equal_frequency_edges(hist, n, total)


def assign_price_bins(spark: SparkSession, data_dir: str, n: int = PRICE_BINS) -> DataFrame:
    """Equal-frequency price bin of every labelled and pending line.

    Edges are fitted on labelled lines only; the top bin is open above, so a
    higher pending price falls into it.
    """
    edges = price_bin_edges(spark, data_dir, n)
    idx = binning.bin_index(F.col("item_price"), edges)
    lab = clean_labelled(spark, data_dir).select("order_item_id", F.lit("labelled").alias("source"),
                                                 idx.alias("bin_no"))
    pen = clean_pending(spark, data_dir).select("order_item_id", F.lit("pending").alias("source"),
                                                idx.alias("bin_no"))
    return lab.unionByName(pen)
