"""Column functions: time parsing edge cases, the sale rule, labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grocerlens.functions import dollar_label, is_item_sale, parse_trans_date

TIMES = [
    ("2016-05-11 08:00:00", dt.datetime(2016, 5, 11, 8, 0, 0)),
    ("2016/05/11 08:00:00", dt.datetime(2016, 5, 11, 8, 0, 0)),
    ("2016-05-11T08:00:00", dt.datetime(2016, 5, 11, 8, 0, 0)),
    ("2016-3-1 8:5:9", dt.datetime(2016, 3, 1, 8, 5, 9)),
    ("2016-03-13 02:30:00", dt.datetime(2016, 3, 13, 2, 30, 0)),
    ("2015-02-30 10:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("2016-05-11 24:00:00", None),
    ("2016-05-11 23:59:60", None),
    ("2016-05-11", None),
    ("not recorded", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_parse_trans_date(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "datetime string")
        got = [r[0] for r in df.select(parse_trans_date("datetime")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [want for _, want in TIMES]


def test_item_sale_three_valued(spark):
    rows = [("I", "10.00"), ("I", "0.00"), ("I", "100.00"), ("i", "5.00"), ("T", None), ("I", None), (None, "5.00"), (None, "150.00")]
    df = spark.createDataFrame(rows, "trans_type string, total string").withColumn("total", F.col("total").cast("decimal(12,2)"))
    got = [r[0] for r in df.select(is_item_sale()).collect()]
    assert got == [True, False, False, False, False, None, None, False]


def test_dollar_label(spark):
    df = spark.createDataFrame([("1234.5",), ("12",), ("1234567.891",)], "x string").select(F.col("x").cast("decimal(22,2)").alias("x"))
    assert [r[0] for r in df.select(dollar_label("x")).collect()] == ["$1,234.50", "$12.00", "$1,234,567.89"]
