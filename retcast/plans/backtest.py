"""Would the warnings have saved money month by month, learning from earlier orders only?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retcast.functions.columns import parse_date, sigmoid
from retcast.operators import decisions as D
from retcast.operators.encoding import woe_expr
from retcast.plans.common import labelled_lines
from retcast.session import work_path
from retcast.sources import tables

FIRST_THRESHOLD = 0.5


def earlier_counts(lines: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Returned and kept lines of each group before each month in which it has lines.

    The window runs over monthly totals, so even the largest group has only as
    many rows as there are months.
    """
    monthly = lines.groupBy(*keys, "month").agg(F.sum("y").alias("r"), F.sum(1 - F.col("y")).alias("k"))
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(*[F.col(c).alias(f"{prefix}_{c}") for c in [*keys, "month"]], *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{prefix}_{c}") for c in ("r", "k")])


def scores_from_earlier_months(lines: DataFrame) -> DataFrame:
    """``(month, p, y, v)`` of lines in months with a returned and a kept line before them.

    ``p`` comes from the weights of evidence of customer and item on all
    earlier months; ``lines`` has ``month, user_id, item_id, y, v``.
    """
    out = lines
    for prefix, column in (("user", "user_id"), ("item", "item_id")):
        counts = earlier_counts(lines, [column], prefix)
        out = out.join(counts, F.col(column).eqNullSafe(F.col(f"{prefix}_{column}"))
                       & (F.col("month") == F.col(f"{prefix}_month")))
    # One row per month, so a window over the whole table is small.
    totals = earlier_counts(lines.withColumn("all", F.lit(0)), ["all"], "total").where(
        (F.col("total_r") > 0) & (F.col("total_k") > 0))
    out = out.join(totals, F.col("month") == F.col("total_month"))
    weight = sum(woe_expr(F.col(f"{s}_r"), F.col(f"{s}_k"), F.col("total_r"), F.col("total_k")) for s in ("user", "item"))
    return out.select("month", F.round(sigmoid(weight), 6).alias("p"), "y", "v")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: lines, warnings, threshold, cost, cost without warnings, saving.

    The threshold of a month is the cheapest one over all earlier scored
    months; the first scored month uses 0.5.  Lines without a valid order date
    belong to no month.
    """
    lines = (labelled_lines(spark, data_dir)
             .select(F.date_format(parse_date("order_date"), "yyyy-MM").alias("month"), "user_id", "item_id",
                     F.col("return").alias("y"), F.col("item_price").alias("v"))
             .where(F.col("month").isNotNull()))
    lines = tables.save_and_reload(lines, work_path(spark, "backtest_lines"))
    scored = tables.save_and_reload(scores_from_earlier_months(lines), work_path(spark, "backtest_scores"))

    before = Window.partitionBy("threshold").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    curve = D.threshold_curve(scored, ["month"], keep_exact=True).withColumn("past", F.sum("cost_exact").over(before))
    cheapest = F.struct((-F.col("past")).alias("c"), F.col("threshold").alias("t"))
    chosen = curve.groupBy("month").agg(
        F.coalesce(F.min_by("threshold", F.when(F.col("past").isNotNull(), cheapest)), F.lit(FIRST_THRESHOLD))
        .alias("threshold"))

    warn = (F.col("p") > F.col("threshold")).cast("int")
    y, v = F.col("y"), F.col("v")
    cost, never = F.col("exact").cast("double"), F.col("never_exact").cast("double")
    return (scored.join(chosen, "month").groupBy("month", "threshold")
            .agg(F.count("*").alias("lines"), F.sum(warn).alias("warned"),
                 F.sum(D.row_cost(y, warn, v)).alias("exact"), F.sum(D.row_cost(y, F.lit(0), v)).alias("never_exact"))
            .select("month", "lines", "warned", "threshold", cost.alias("cost"), never.alias("never_cost"),
                    F.try_divide(never - cost, never).alias("saving")))
