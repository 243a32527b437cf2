"""At what score should the shop warn a customer, and how much does it save?

Held-out lines (``order_item_id % 3 = 0``) are scored by the weights of
evidence of their customer and item, learned on the other lines; undelivered
lines score 0.  The cost-optimal warning threshold on the held-out lines is
compared with never warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.functions.columns import sigmoid
from retcast.operators import decisions as D
from retcast.operators.encoding import WoeEncoder
from retcast.plans.common import labelled_lines


def woe_threshold_saving(spark: SparkSession, data_dir: str, holdout_mod: int = 3) -> DataFrame:
    """One row: best threshold, its cost, the cost of never warning, the saving."""
    lines = labelled_lines(spark, data_dir)
    is_eval = (F.col("order_item_id") % holdout_mod) == 0
    fit = lines.where(~is_eval)
    held = lines.where(is_eval)
    model = WoeEncoder(["user_id", "item_id"]).fit(fit)
    scored = model.transform(held).select(
        F.when(F.col("delivery_date") == "?", F.lit(0.0))
         .otherwise(sigmoid(F.col("woe_user_id") + F.col("woe_item_id"))).alias("p"),
        F.col("return").alias("y"), F.col("item_price").alias("v"))
    scored = scored.withColumn("__g", F.lit(0))
    curve = D.threshold_curve(scored, ["__g"], keep_exact=True)
    best = D.best_threshold(curve, ["__g"])
    # The best threshold is chosen from the full curve; carry its exact cost.
    best_exact = curve.join(best.select("__g", F.col("best_threshold").alias("threshold")),
                            ["__g", "threshold"]).select("__g", "cost_exact", "threshold")
    never = D.never_warn_cost(scored, ["__g"])
    out = best_exact.join(never, "__g")
    return out.select(
        F.col("threshold").cast("double").alias("threshold"),
        F.col("cost_exact").cast("double").alias("cost"),
        F.col("never_exact").cast("double").alias("never_cost"),
        D.relative_gain(F.col("cost_exact"), F.col("never_exact")).alias("saving"))
