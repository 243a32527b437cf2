"""The latest baskets do not depend on how and in which order lines arrive."""

from __future__ import annotations

from retcast.sources.tables import raw_line_schema
from retcast.streaming.latest_baskets import current_baskets, start_baskets


def _arrive(spark, folder: str, rows: list[tuple]) -> None:
    lines = [(k, day, "?", item, size, "blue", 1, price, user, "Mrs", "?", "Berlin", "2016-01-01") for k, user, day, item, size, price in rows]
    spark.createDataFrame(lines, raw_line_schema(False)).coalesce(1).write.mode("append").parquet(folder)


def test_late_lines_copies_and_a_restart(spark, tmp_path):
    # Made-up order lines: key, customer, day, item, size, price.
    source, out = str(tmp_path / "lines"), str(tmp_path / "out")
    _arrive(spark, source, [(1, 7, "2016-05-01", 3, "M", 10.0), (2, 7, "2016-05-01", 3, "L", 10.0), (9, 8, "2016-05-01", 3, "m", 1.0)])
    start_baskets(spark, source, out).awaitTermination()
    assert {tuple(r)[0]: tuple(r)[2:] for r in current_baskets(spark, out).collect()} == {7: (2, 20.0, 1), 8: (1, 1.0, 0)}
    _arrive(spark, source, [(3, 7, "2016-06-01", 4, "M", 0.1), (3, 7, "2016-06-01", 4, "M", 0.1), (9, 8, "2016-05-01", 3, "m", 1.0)])
    start_baskets(spark, source, out).awaitTermination()
    # A late line of an old basket, a late line of the latest one, and a copy.
    _arrive(spark, source, [(4, 7, "2016-05-01", 3, "S", 5.0), (5, 7, "2016-06-01", 4, "m", 0.2), (3, 7, "2016-06-01", 4, "M", 0.1),
                            (10, 8, "2016-05-01", 3, "L", 2.0)])
    start_baskets(spark, source, out, max_files_per_trigger=1).awaitTermination()
    got = {r.user_id: (str(r.order_date), r.lines, round(r.basket_value, 9), r.size_choices) for r in current_baskets(spark, out).collect()}
    assert got == {7: ("2016-06-01", 2, 0.3, 0), 8: ("2016-05-01", 2, 3.0, 1)}


def test_only_the_latest_basket_is_remembered(spark, tmp_path):
    # Made-up order lines: one customer orders on five days, one file for each day.
    source, out = str(tmp_path / "lines"), str(tmp_path / "out")
    for day in range(1, 6):
        _arrive(spark, source, [(10 * day + i, 7, f"2016-05-0{day}", 3, "M", 1.0) for i in range(2)])
    start_baskets(spark, source, out, max_files_per_trigger=1).awaitTermination()
    assert sorted(p.name for p in (tmp_path / "out" / "baskets").iterdir()) == ["3", "4"]
    assert {str(r.order_date) for r in spark.read.parquet(f"{out}/baskets/4").collect()} == {"2016-05-05"}
    assert [tuple(r)[2:] for r in current_baskets(spark, out).collect()] == [(2, 2.0, 0)]
