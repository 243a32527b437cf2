"""Weight-of-evidence tables, encodings, scaling and feature scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.operators import baskets, cleaning, encoding, selection, splits
from retcast.plans.common import clean_labelled
from retcast.session import work_path
from retcast.sources import tables
from retcast.sources.tables import save_and_reload

WOE_COLUMNS = ["user_id", "item_id", "item_size", "brand_id", "basket_size"]
IV_COLUMNS = ["user_id", "item_id", "item_size", "brand_id", "user_title", "user_state",
              "item_color", "order_month"]


def _with_basket_size(lines: DataFrame) -> DataFrame:
    return baskets.basket_totals(lines)


def _lines_with_basket_size(raw: DataFrame) -> DataFrame:
    """Clean lines with their basket's size; every line moves between tasks once."""
    return baskets.basket_sums(cleaning.clean_lines(baskets.by_customer(raw, raw.count()), near=["user_id"]))


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE per level of customer, item, size, brand and basket size."""
    lines = _with_basket_size(clean_labelled(spark, data_dir))
    model = encoding.WoeEncoder(WOE_COLUMNS).fit(lines)
    return model.table.select("feature", "level", "returned", "kept", "woe")


def woe_encode_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending lines encoded with the labelled-line WOE; unseen levels give 0.

    The pending line's basket size is counted among pending lines.
    """
    train = save_and_reload(_lines_with_basket_size(tables.read_order_lines(spark, data_dir)).select(*WOE_COLUMNS, "return"),
                            work_path(spark, "woe_lines"))
    model = encoding.WoeEncoder(WOE_COLUMNS).fit(train)
    # Written once, since each column is joined with its own levels.
    model.table = save_and_reload(model.table, work_path(spark, "woe_levels"))
    pending = _lines_with_basket_size(tables.read_pending_lines(spark, data_dir))
    names = {"user_id": "woe_user", "item_id": "woe_item", "item_size": "woe_size",
             "brand_id": "woe_brand", "basket_size": "woe_basket_size"}
    out = model.transform(pending, names)
    return out.select("order_item_id", *names.values())


def information_value(spark: SparkSession, data_dir: str, cutoff: float = 0.04) -> DataFrame:
    """Information value per categorical feature; flagged when at most ``cutoff``."""
    iv = encoding.information_value(clean_labelled(spark, data_dir), IV_COLUMNS)
    return iv.select("feature", "levels", "iv",
                     (F.col("iv") <= cutoff).cast("int").alias("flagged"))


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed numeric columns z-scaled with their own mean and sample sd."""
    lines = cleaning.impute_lines(clean_labelled(spark, data_dir))
    cols = ["age", "deliver_time", "item_price", "account_age_order"]
    out = encoding.standardize(lines, cols)
    return out.select("order_item_id", *[F.col(c).cast("double").alias(c) for c in cols])


def fisher_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher and separation scores of the numeric features against the label."""
    lines = _with_basket_size(cleaning.impute_lines(clean_labelled(spark, data_dir)))
    cols = ["age", "deliver_time", "item_price", "account_age_order", "basket_size"]
    return selection.fisher_scores(lines, cols)


def one_hot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level positions for one-hot encoding, most frequent first."""
    lines = clean_labelled(spark, data_dir)
    return encoding.one_hot_index(lines, ["user_title", "user_state", "item_size", "item_color"]) \
        .select("column_name", "level", "lines", "position")


def out_of_fold_woe(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 18) -> DataFrame:
    """Customer and item WOE of every labelled line from the other folds only.

    The folds are the stratified folds of the labelled lines (the same
    assignment as the fold query); a line's own label, and every label of its
    fold, is left out of its encoding.  Use these columns to train on, and
    the full-table WOE (:func:`woe_table`) only for lines that are scored.
    """
    folds = splits.stratified_folds(clean_labelled(spark, data_dir), "return", "order_item_id", k, seed)
    # The encoder reads its input once per column and once for the fold
    # totals; the folded lines are written once so the ranking runs once.
    lines = save_and_reload(folds.select("order_item_id", "fold", "user_id", "item_id", "return"),
                            work_path(spark, "out_of_fold_woe"))
    enc = encoding.out_of_fold_woe(lines, ["user_id", "item_id"])
    return enc.select("order_item_id", "fold", "woe_user_id", "woe_item_id")
