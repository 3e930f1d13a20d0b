"""Files with unknown columns: types found from all values, damaged lines set aside."""

from __future__ import annotations

import datetime
from decimal import Decimal

from grocerlens.sources.unknown_export import read_unknown_exports
from grocerlens.workspace import read_table

RAW = "file_name string, line_no bigint, line string"


def test_types_come_from_all_values(spark):
    # made-up export lines
    rows = [
        ("a", 1, "id,Name,price,when,code\r"),
        ("a", 2, '1,"Salsa, ""hot""",2.50,2016-05-01 10:00:00,007\r'),
        ("a", 3, "-2,NULL,10,2016/05/02 11:00:00,12\r"),
        ("a", 4, "\r"),
        ("a", 5, "3,too few"),
        ("b", 1, "id|big|none"),
        ("b", 2, "0|9223372036854775808|\\N"),
        ("b", 3, "|1|"),
        ("c", 2, "no|header|line"),
        ("d", 1, "only a name"),
    ]
    found = read_unknown_exports(spark.createDataFrame(rows, RAW))
    types = {row["column"]: tuple(row)[1:] for row in found.columns.collect()}
    assert types == {
        "id": ("bigint", 3, 1, 3, 3, 0),
        "Name": ("string", 1, 1, 0, 0, 0),
        "price": ("decimal", 2, 0, 1, 2, 0),
        "when": ("timestamp", 2, 0, 0, 0, 2),
        "code": ("string", 2, 0, 1, 1, 0),
        "big": ("decimal", 2, 0, 1, 2, 0),
        "none": ("string", 0, 2, 0, 0, 0),
        "only a name": ("string", 0, 0, 0, 0, 0),
    }
    typed = {(row.file_name, row.line_no): row for row in found.typed.collect()}
    assert set(typed) == {("a", 2), ("a", 3), ("b", 2), ("b", 3)}
    one = typed["a", 2]
    assert (one.id, one.Name, one.price, one.code, one.big) == (1, 'Salsa, "hot"', Decimal("2.50"), "007", None)
    assert one.when == datetime.datetime(2016, 5, 1, 10)
    assert typed["b", 2].big == Decimal(2**63)
    assert sorted((row.file_name, row.line_no) for row in found.quarantine.collect()) == [("a", 5), ("c", 2)]


def test_names_that_clash_get_numbers(spark):
    rows = [("a", 1, "total\tTotal\t\tline_no"), ("a", 2, "1\t2\t3\t4"), ("b", 1, "total,total"), ("b", 2, "5,6")]
    found = read_unknown_exports(spark.createDataFrame(rows, RAW))
    assert {row["column"]: row.filled for row in found.columns.collect()} == {"total": 3, "Total": 1, "": 1, "line_no": 1}
    assert len({name.lower() for name in found.typed.columns}) == len(found.typed.columns) == 6
    assert found.typed.count() == 2


def test_no_lines_give_no_columns(spark, odd_dir):
    raw = read_table(spark, odd_dir, "pos_export")
    assert read_unknown_exports(raw.limit(0)).columns.count() == 0
    found = read_unknown_exports(raw)
    assert found.typed.count() + found.quarantine.count() == raw.where("line_no <> 1 and line not in ('', '\r')").count()
