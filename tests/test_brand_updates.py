"""Brand profiles merged from daily summaries, against the profiles of all lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import sf_dir
from retcast.plans import brand_updates
from retcast.sources import tables


def _check(got: pd.DataFrame, lines: pd.DataFrame) -> None:
    lines = lines.drop_duplicates("order_item_id")
    periods = pd.concat([lines.assign(period=lines["order_date"].str[:7]), lines.assign(period="all")])
    got = got.set_index(["brand_id", "period"])
    truth = periods.groupby(["brand_id", "period"])
    assert got.index.is_unique and set(got.index) == set(truth.groups)
    for key, rows in truth:
        row, n = got.loc[key], len(rows)
        assert row["lines"] == n and np.isclose(row["revenue"], rows["item_price"].sum(), rtol=1e-12)
        for column, source in (("customers", "user_id"), ("items", "item_id")):
            assert abs(row[column] - rows[source].nunique()) <= 0.05 * rows[source].nunique()
        low, high = (rows["item_price"] < row["price_median"]).sum() + 1, (rows["item_price"] <= row["price_median"]).sum()
        assert low <= high and low - 0.01 * n <= np.ceil(n / 2) <= high + 0.01 * n


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_profiles_of_all_lines(spark, data):
    lines = tables.read_order_lines(spark, sf_dir(data))
    _check(brand_updates.brand_profile_updates(spark, sf_dir(data)).toPandas(), lines.toPandas())


def test_days_in_any_order_and_a_day_delivered_again(spark, tmp_path):
    lines = tables.read_order_lines(spark, sf_dir("sf0.001")).toPandas()
    days = sorted(lines["order_date"].unique())[-4:]
    schema = tables.raw_line_schema(True)
    first = lines[lines["order_date"] == days[1]]
    # The first delivery of this day had only some lines and a brand that the second one lacks.
    deliveries = [first.head(2).assign(brand_id=999_999), *[lines[lines["order_date"] == d] for d in (days[3], days[1], days[0], days[2])]]
    for day in deliveries:
        brand_updates.add_days(spark.createDataFrame(day, schema), str(tmp_path))
    got = brand_updates.brand_profiles(brand_updates.current_days(spark, str(tmp_path))).toPandas()
    _check(got, lines[lines["order_date"].isin(days)])
