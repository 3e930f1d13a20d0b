"""Monthly department shares, owner trends and receipt rules against SQL stating the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grocerlens.plans import sales, trends
from grocerlens.workspace import read_table
from tests.compare import assert_same


def _prepared(spark, tables):
    return sales.prepare_transactions(read_table(spark, tables, "pos_lines"))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_department_share_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    result = trends.department_share_by_month(_prepared(spark, tables))
    assert_same(result, trends.DEPARTMENT_SHARE_BY_MONTH_SQL, tables)


def test_month_shares_add_up_to_one(spark, sf001):
    result = trends.department_share_by_month(_prepared(spark, sf001))
    sums = result.groupBy("y", "m").agg(F.sum("share").alias("s")).collect()
    assert sums
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_owner_trend_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    result = trends.owner_monthly_trend_from_prepared(_prepared(spark, tables))
    assert_same(result, trends.OWNER_MONTHLY_TREND_SQL, tables)


def test_owner_trend_worked_example(spark):
    monthly = spark.createDataFrame(
        [
            (1, 2016, 11, 10.0),
            (1, 2016, 12, 15.0),
            (1, 2017, 3, 5.0),
            (1, None, None, 99.0),
            (None, 2016, 1, 4.0),
            (None, 2016, 2, 2.0),
        ],
        "card_no bigint, y int, m int, sales double",
    )
    rows = {
        (r["card_no"], r["y"], r["m"]): r
        for r in trends.owner_monthly_trend(monthly).collect()
    }
    assert len(rows) == 5
    first = rows[(1, 2016, 11)]
    assert first["prev_sales"] is None and first["gap_months"] is None and first["change"] is None
    assert rows[(1, 2016, 12)]["gap_months"] == 1
    assert rows[(1, 2016, 12)]["change"] == 5.0
    across_year = rows[(1, 2017, 3)]
    assert (across_year["prev_y"], across_year["prev_m"], across_year["gap_months"]) == (2016, 12, 3)
    assert across_year["change_ratio"] == pytest.approx(-10.0 / 15.0)
    assert rows[(None, 2016, 2)]["change"] == -2.0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_owner_lapse_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    result = trends.owner_lapse_from_prepared(_prepared(spark, tables))
    n = assert_same(result, trends.OWNER_LAPSE_SQL, tables)
    if which == "sf001":
        assert n > 0


def test_owner_lapse_worked_example(spark):
    monthly = spark.createDataFrame(
        [
            (1, 2016, 9, 10.0),
            (1, 2016, 12, 30.0),
            (2, 2017, 3, 5.0),
            (3, 2016, 12, 8.0),
            (3, 2017, 1, 1.0),
            (4, None, None, 50.0),
        ],
        "card_no bigint, y int, m int, sales double",
    ).withColumn("sales", F.col("sales").cast("decimal(22,2)"))
    rows = {r["card_no"]: r for r in trends.owner_lapse(monthly).collect()}
    # The data ends in March 2017: owner 1 last bought in December 2016 (3 months), owner 3 in January (2).
    assert set(rows) == {1}
    assert (rows[1]["last_y"], rows[1]["last_m"], rows[1]["months_since"]) == (2016, 12, 3)
    assert rows[1]["active_months"] == 2
    assert rows[1]["mean_monthly_sales"] == pytest.approx(20.0)
