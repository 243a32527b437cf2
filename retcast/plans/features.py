"""Line features: enrichment from lookups, baskets, customers and items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retcast.operators import baskets, decisions, encoding, enrich, history
from retcast.operators.cleaning import distinct_lines
from retcast.plans.common import clean_labelled, clean_pending, labelled_lines, pending_lines
from retcast.session import work_path
from retcast.sources import tables

# Basket counts: lines in the same basket sharing these columns (sizes upper-cased).
MATCHES = {
    "order_same_item": ["item_id"],
    "item_basket_size_same": ["item_id", "item_size"],
    "item_basket_same_category": ["category"],
    "color_size_same": ["item_color", "item_size"],
    "color_brand_same": ["item_color", "brand_id"],
    "brand_size_same": ["brand_id", "item_size"],
}
# Distinct sizes in the basket among lines sharing these columns.
VARIETY = {
    "item_basket_size_diff": ["item_id"],
    "category_basket_size_diff": ["category"],
}


def _upper_size(df: DataFrame) -> DataFrame:
    return df.withColumn("item_size", F.upper("item_size"))


def with_categories(df: DataFrame, size_lists: DataFrame) -> DataFrame:
    """Attach each line's item category inferred from the item's sizes."""
    return enrich.attach_profile(df, enrich.item_categories(df, size_lists), "item_id")


def discount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price (highest price paid for the item) and the line's discount."""
    out = baskets.discount_features(labelled_lines(spark, data_dir))
    return out.select("order_item_id", "list_price", "discount_abs", "discount_pc", "is_discount")


def item_size_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's category from the sizes it is ordered in."""
    return enrich.item_categories(labelled_lines(spark, data_dir),
                                  tables.read_lookup(spark, data_dir, "size_lists"))


def unambiguous_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size tokens that name exactly one category."""
    return enrich.unambiguous_tokens(tables.read_lookup(spark, data_dir, "size_lists")) \
        .select("size_token", "category")


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """cheap / neutral / luxus by the price's quartile within the item category."""
    lines = with_categories(labelled_lines(spark, data_dir),
                            tables.read_lookup(spark, data_dir, "size_lists"))
    return baskets.price_tier(lines).select("order_item_id", "category", "tier")


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket value, size and several-lines flag per line."""
    return baskets.basket_totals(labelled_lines(spark, data_dir)) \
        .select("order_item_id", "basket_value", "basket_size", "basket_big")


def basket_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the basket sharing item, size, category, colour or brand."""
    raw = tables.read_order_lines(spark, data_dir)
    items = tables.save_and_reload(enrich.item_categories(raw, tables.read_lookup(spark, data_dir, "size_lists")),
                                   work_path(spark, "item_categories"))
    lines = enrich.attach_profile(_upper_size(raw), enrich.bounded_broadcast(items, enrich.LEVELS_MAX_ROWS), "item_id")
    lines = distinct_lines(baskets.by_customer(lines, raw.count()), near=["user_id"])
    out = baskets.count_matches(lines, MATCHES)
    return out.select("order_item_id", *MATCHES,
                      (F.col("order_same_item") > 1).cast("int").alias("same_item_flag"),
                      (F.col("item_basket_same_category") > 1).cast("int").alias("same_category_flag"))


def basket_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sizes of the same item and of the same category in the basket."""
    lines = with_categories(_upper_size(labelled_lines(spark, data_dir)),
                            tables.read_lookup(spark, data_dir, "size_lists"))
    out = baskets.basket_variety(lines, VARIETY)
    return out.select("order_item_id", "item_basket_size_diff",
                      (F.col("item_basket_size_diff") > 1).cast("int").alias("item_size_diff_flag"),
                      "category_basket_size_diff",
                      (F.col("category_basket_size_diff") > 1).cast("int").alias("category_size_diff_flag"))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer spend and line count over all their labelled lines."""
    return baskets.customer_totals(labelled_lines(spark, data_dir)) \
        .select("order_item_id", "user_total_expen", "user_total_items")


def purchase_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the line's basket among the customer's order days."""
    lines = clean_labelled(spark, data_dir).select("order_item_id", "user_id", "order_date")
    return baskets.purchase_number(lines).select("order_item_id", "purchase_number")


def customer_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer's baskets, lines and return rate before each line's order day.

    A leak-free customer feature: unlike the customer WOE or totals, it uses
    no label of the line itself nor of any later basket.  The rate is null
    for a customer's first basket.
    """
    lines = clean_labelled(spark, data_dir).select("order_item_id", "user_id", "order_date", "return")
    return baskets.earlier_basket_history(lines).select(
        "order_item_id", "prior_baskets", "prior_lines", "prior_returns", "prior_return_rate")


def features_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and item history of every labelled and pending line as known on its order day."""
    columns = ["source", "order_item_id", "user_id", "item_id", "item_price", "order_date", "delivery_date", "return"]
    labelled = clean_labelled(spark, data_dir).withColumn("source", F.lit("labelled"))
    pending = clean_pending(spark, data_dir).withColumns({"source": F.lit("pending"), "return": F.lit(None).cast("int")})
    lines = tables.save_and_reload(labelled.select(columns).unionByName(pending.select(columns)),
                                   work_path(spark, "dated_lines"))
    customer, item = (history.known_history(lines, key) for key in ("user_id", "item_id"))
    customer = customer.select("user_id", "order_date", F.col("lines").alias("user_lines"), F.col("spend").alias("user_spend"),
                               F.col("known").alias("user_known"), F.col("returned").alias("user_returned"))
    item = item.select("item_id", "order_date", F.col("known").alias("item_known"),
                       F.col("returned").alias("item_returned"), F.col("top_price").alias("list_price"))
    counts = ["user_lines", "user_known", "user_returned", "item_known", "item_returned"]
    known = (lines.join(customer, ["user_id", "order_date"], "left").join(item, ["item_id", "order_date"], "left")
             .fillna(0, subset=[*counts, "user_spend"]))
    price = F.col("list_price")
    return known.select(
        "source", "order_item_id", "user_lines", "user_spend", *counts[1:], "list_price",
        F.when(price == 0, 0.0).otherwise((price - F.col("item_price")) / price).alias("discount_pc"))


def color_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour group of each line by exact spelling; unknown spellings are ``other``."""
    out = enrich.map_categories(labelled_lines(spark, data_dir), "item_color",
                                tables.read_lookup(spark, data_dir, "color_map"),
                                "item_color", "color_group")
    return out.select("order_item_id", "item_color", "color_group")


def state_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """State mean income and region flag per line."""
    out = enrich.enrich(labelled_lines(spark, data_dir).select("order_item_id", "user_state"),
                        tables.read_lookup(spark, data_dir, "state_income"), "user_state")
    return out.select("order_item_id", "user_state", "income_bl", "west")


def income_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer income estimated from state and age band, and price relative to it."""
    lines = clean_labelled(spark, data_dir).select("order_item_id", "age", "user_state", "item_price")
    lines = enrich.band_lookup(lines, "age", tables.read_lookup(spark, data_dir, "age_bands"))
    lines = enrich.enrich(lines, tables.read_lookup(spark, data_dir, "state_income").drop("west"),
                          "user_state")
    ind, ratio = enrich.income_proxy(F.col("income_bl"), F.col("income_age"), F.col("item_price"))
    return lines.select("order_item_id", "age_group", "income_age", "income_bl",
                        ind.alias("income_ind"), ratio.alias("price_inc_ratio"))


def train_entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer spend and line count from labelled lines, attached to pending lines."""
    totals = enrich.fit_entity_totals(labelled_lines(spark, data_dir), "user_id")
    out = enrich.attach_entity_totals(pending_lines(spark, data_dir), totals, "user_id")
    return out.select("order_item_id", "user_id", "user_total_expen", "user_total_items")


def ordered_on_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered on the signup day, and account age at order in days."""
    lines = clean_labelled(spark, data_dir)
    return lines.select("order_item_id",
                        (F.col("order_date") == F.col("user_reg_date")).cast("int").alias("first_order"),
                        "account_age_order")


def cost_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each error's cost relative to the price; null for free items."""
    lines = labelled_lines(spark, data_dir)
    fp, fn = decisions.cost_ratios(F.col("item_price"))
    return lines.select("order_item_id", fp.cast("double").alias("fp_ratio"), fn.alias("fn_ratio"))


def target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and item return rate and line count from labelled lines, on pending lines."""
    train = labelled_lines(spark, data_dir)
    brand = encoding.fit_target_stats(train, "brand_id", "brand_rate", "brand_lines")
    item = encoding.fit_target_stats(train, "item_id", "item_rate", "item_lines")
    out = item.transform(brand.transform(pending_lines(spark, data_dir)))
    return out.select("order_item_id", "brand_rate", "brand_lines", "item_rate", "item_lines")


def line_features(lines: DataFrame, lookups: dict[str, DataFrame], learn_from: DataFrame | None = None) -> DataFrame:
    """Every per-line feature that needs no label: the feature table without encodings.

    ``lines`` are cleaned lines (upper-cased sizes).  Lookups: ``color_map``,
    ``state_income``, ``age_bands`` and ``size_lists``.  Lines are dealt to tasks
    by customer once; all counts and sums of a customer and of their baskets
    are windows within that.

    What items are (category, list price, price tiers) is learned from the
    cleaned lines ``learn_from``, by default ``lines`` themselves.  An item
    without a line there has category ``unknown`` and its own price as list price.
    """
    known = lines if learn_from is None else learn_from
    spark = lines.sparkSession
    known = tables.save_and_reload(known.select("item_id", "item_size", "item_price"), work_path(spark, "known_lines"))
    prices = known.groupBy("item_id").agg(F.max("item_price").alias("list_price"))
    items = tables.save_and_reload(enrich.item_categories(known, lookups["size_lists"]).join(prices, "item_id"),
                                   work_path(spark, "known_items"))
    items = enrich.bounded_broadcast(items, enrich.LEVELS_MAX_ROWS)
    tiers = known.join(items, "item_id").groupBy("category").agg(
        F.percentile("item_price", 0.25).alias("__q1"), F.percentile("item_price", 0.75).alias("__q3"))
    base = enrich.attach_profile(lines, items, "item_id").fillna(enrich.UNKNOWN, subset=["category"])
    base = enrich.map_categories(base, "item_color", lookups["color_map"], "item_color", "color_group")
    base = enrich.enrich(base, lookups["state_income"], "user_state")
    base = enrich.band_lookup(base, "age", lookups["age_bands"])
    ind, ratio = enrich.income_proxy(F.col("income_bl"), F.col("income_age"), F.col("item_price"))
    base = base.withColumns({"income_ind": ind, "price_inc_ratio": ratio})
    customer = Window.partitionBy("user_id")
    whole = Window.partitionBy(*baskets.BASKET)
    out = base.withColumns({
        "purchase_number": F.dense_rank().over(customer.orderBy("order_date")).cast("long"),
        "user_total_expen": F.sum("item_price").over(customer), "user_total_items": F.count("*").over(customer),
        "basket_value": F.sum("item_price").over(whole), "basket_size": F.count("*").over(whole)})
    out = baskets.count_variety(baskets.count_matches(out, MATCHES), VARIETY)
    out = baskets.attach_all(out, [(enrich.bounded_broadcast(tiers), ["category"])])
    lp, price = F.coalesce("list_price", "item_price"), F.col("item_price")
    return out.withColumns({
        "list_price": lp,
        "discount_abs": lp - price,
        "discount_pc": F.when(lp == 0, F.lit(0.0)).otherwise((lp - price) / lp),
        "is_discount": ((lp - price) > 0).cast("int"),
        "tier": F.when(price >= F.col("__q3"), "luxus").when(price <= F.col("__q1"), "cheap").otherwise("neutral"),
        "basket_big": (F.col("basket_size") > 1).cast("int"),
        "same_item_flag": (F.col("order_same_item") > 1).cast("int"),
        "same_category_flag": (F.col("item_basket_same_category") > 1).cast("int"),
        "item_size_diff_flag": (F.col("item_basket_size_diff") > 1).cast("int"),
        "category_size_diff_flag": (F.col("category_basket_size_diff") > 1).cast("int"),
        "first_order": (F.col("order_date") == F.col("user_reg_date")).cast("int"),
        "order_month_no": F.month("order_date"),
        "order_weekday_no": F.dayofweek("order_date"),
    }).drop("__q1", "__q3")


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: tables.read_lookup(spark, data_dir, n)
            for n in ("color_map", "state_income", "age_bands", "size_lists")}
