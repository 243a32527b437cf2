"""Loading comma-separated exports with broken records."""

from __future__ import annotations

from retcast.sources import exports
from retcast.sources.tables import raw_line_schema

HEADER = ",".join(raw_line_schema(True).names)


def _record(key: object, size: str = "M", price: str = "9.5", user: str = "7", label: str = "1", end: str = "") -> str:
    return f"{key},2016-05-01,?,3,{size},blue,4,{price},{user},Mrs,?,Berlin,2016-01-01,{label}{end}"


def test_broken_records_are_set_aside_with_their_text(spark, tmp_path):
    # Made-up records, most of them broken on purpose.
    sizes = {1: ('" a, ""b""\n\\é "', ' a, "b"\n\\é '), 2: ('""', ""), 3: ("", ""), 4: ("  x ", "  x "), 5: ("\\", "\\"), 6: ("n/a", "n/a")}
    broken = {"10,2016-05-01,?,3,M": "missing values", "11": "missing values", _record(12, end=",1"): "extra values",
              _record(13, end=","): "extra values", _record(14, '"a,b"', end=",,"): "extra values", _record(15, price="n/a"): "bad value",
              _record(16, user=""): "bad value", _record(17, user="1.5"): "bad value", _record(18, price="NaN"): "bad value",
              _record(19, label="99999999999"): "bad value", _record(20, price="1e999"): "bad value", _record("x"): "bad value",
              _record(22, price="9.5d"): "bad value", _record(23, label=""): "bad value"}
    records = [_record(k, text) for k, (text, _) in sizes.items()] + list(broken)
    (tmp_path / "in").mkdir()
    for i in range(3):
        (tmp_path / "in" / f"{i}.csv").write_text("\n".join([HEADER, *records[i::3]]) + "\n", encoding="utf-8", newline="")
    out = str(tmp_path / "out")
    rows = exports.load_order_export(spark, str(tmp_path / "in"), out).collect()
    assert {r.order_item_id: r.item_size for r in rows if r.problem is None} == {k: want for k, (_, want) in sizes.items()}
    assert {r.record: r.problem for r in rows if r.problem} == broken
    assert exports.export_report(spark, out) == {"read": 20, "loaded": 6, "set_aside": 14}
    loaded = spark.read.parquet(f"{out}/records/state=loaded")
    assert loaded.drop("problem", "record").dtypes == [(f.name, f.dataType.simpleString()) for f in raw_line_schema(True)]
    assert spark.read.parquet(f"{out}/records/state=quarantine").where("record is null").isEmpty()
