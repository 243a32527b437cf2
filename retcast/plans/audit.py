"""Audit of raw order lines: which rules do they break, and which lines to set aside?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.functions import columns as C
from retcast.operators import enrich
from retcast.operators.cleaning import DELIVERY_PLACEHOLDER, MAX_AGE, MIN_AGE, MISSING, distinct_lines
from retcast.session import work_path
from retcast.sources import tables

# Attributes that belong to the customer and so are the same on all their lines.
CUSTOMER_COLUMNS = ["user_title", "user_dob", "user_state", "user_reg_date"]
RULES = ["repeated_line", "placeholder_delivery", "early_delivery", "implausible_age", "late_signup",
         "unmapped_color", "unmapped_state", "unmapped_size", "customer_conflict"]
LABELLED_RULES = [*RULES, "returned_undelivered"]


def _known(df: DataFrame, value: Column, lookup: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: true where ``value`` is in the lookup's column, else null."""
    listed = lookup.select(F.col(column).alias("__value")).where(F.col("__value").isNotNull()).distinct()
    return df.join(listed.withColumn(out, F.lit(True)), value == F.col("__value"), "left").drop("__value")


def broken_rules(raw: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw lines that break a rule, with ``rules``, the names of all that each breaks.

    A comparison with a missing or invalid date breaks nothing.  A customer is
    in conflict if two of their lines differ in a customer attribute; only
    minima and maxima are compared, so a heavy customer costs no more memory
    than others.  Repeated keys and customers in conflict are found from those
    columns alone, and only offending lines move between tasks as a whole.
    """
    spark = raw.sparkSession
    copies = raw.groupBy("order_item_id").agg(F.count("*").alias("__copies")).where("__copies > 1")
    copies = tables.save_and_reload(copies.withColumnRenamed("order_item_id", "__key"), work_path(spark, "repeated_lines"))
    customers = raw.where(F.col("user_id").isNotNull()).select("user_id", *CUSTOMER_COLUMNS).distinct()
    extremes = customers.groupBy("user_id").agg(
        *[(F.min(c) != F.max(c)).alias(c) for c in CUSTOMER_COLUMNS])
    differs = F.lit(False)
    for c in CUSTOMER_COLUMNS:
        differs = differs | F.coalesce(F.col(c), F.lit(False))
    conflicts = extremes.where(differs).select("user_id", F.lit(True).alias("__conflict"))
    conflicts = tables.save_and_reload(conflicts, work_path(spark, "customer_conflicts"))

    lines = raw.join(enrich.bounded_broadcast(copies, enrich.LEVELS_MAX_ROWS),
                     F.col("order_item_id").eqNullSafe(F.col("__key")), "left")
    lines = lines.join(enrich.bounded_broadcast(conflicts, enrich.LEVELS_MAX_ROWS), "user_id", "left")
    lines = _known(lines, F.col("item_color"), lookups["color_map"], "item_color", "__color")
    lines = _known(lines, F.col("user_state"), lookups["state_income"], "user_state", "__state")
    lines = _known(lines, C.normalize_label("item_size"), lookups["size_lists"], "size_token", "__size")

    ordered, delivered = C.parse_date("order_date"), C.parse_date("delivery_date")
    age = C.age_at(ordered, C.parse_date("user_dob"))
    placeholder = F.col("delivery_date") == DELIVERY_PLACEHOLDER
    breaks = {
        "repeated_line": F.col("__copies") > 1,
        "placeholder_delivery": placeholder,
        "early_delivery": ~placeholder & (delivered < ordered),
        "implausible_age": (age < MIN_AGE) | (age >= MAX_AGE),
        "late_signup": C.parse_date("user_reg_date") > ordered,
        "unmapped_color": F.col("__color").isNull(),
        "unmapped_state": F.col("__state").isNull(),
        "unmapped_size": F.col("__size").isNull(),
        "customer_conflict": F.col("__conflict").isNotNull(),
    }
    if "return" in raw.columns:
        breaks["returned_undelivered"] = (F.col("delivery_date") == MISSING) & (F.col("return") == 1)
    found = lines.select(*raw.columns, F.array_compact(F.array(*[
        F.when(broken, F.lit(name)) for name, broken in breaks.items()])).alias("rules"))
    return distinct_lines(found.where(F.size("rules") > 0))


def order_line_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines that break each rule, labelled and pending, as a count and a share.

    Every offending line is written once, with the names of its broken rules,
    to the ``quarantine`` table under ``out``; the counts are read from there.
    """
    lookups = {n: tables.read_lookup(spark, data_dir, n) for n in ("color_map", "state_income", "size_lists")}
    sources = {"labelled": tables.read_order_lines(spark, data_dir), "pending": tables.read_pending_lines(spark, data_dir)}
    found = [broken_rules(raw, lookups).withColumn("source", F.lit(name)) for name, raw in sources.items()]
    offending = found[0].unionByName(found[1], allowMissingColumns=True)
    quarantine = tables.save_and_reload(offending, f"{out or work_path(spark, 'order_line_audit')}/quarantine")

    broken = (quarantine.select("source", F.explode("rules").alias("rule"))
              .groupBy("source", "rule").agg(F.count("*").alias("lines")))
    sizes = [raw.select("order_item_id").distinct().agg(F.count("*").alias("total")).withColumn("source", F.lit(name))
             for name, raw in sources.items()]
    rules = spark.createDataFrame([("labelled", r) for r in LABELLED_RULES] + [("pending", r) for r in RULES],
                                  "source string, rule string")
    lines = F.coalesce("lines", F.lit(0))
    return (rules.join(broken, ["source", "rule"], "left").join(sizes[0].unionByName(sizes[1]), "source")
            .select("source", "rule", lines.cast("long").alias("lines"),
                    F.try_divide(lines.cast("double"), F.col("total").cast("double")).alias("share")))
