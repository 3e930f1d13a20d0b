"""Sales reports and first looks against SQL stating the same result."""

from __future__ import annotations

import pytest

from grocerlens.plans import explore, sales
from grocerlens.workspace import read_table
from tests.compare import assert_same

CASES = [
    ("prepared", lambda p, l, d: p, sales.PREPARED_LINES_SQL),
    ("owner_monthly_sales", lambda p, l, d: sales.owner_monthly_sales(p), sales.OWNER_MONTHLY_SALES_SQL),
    ("owner_sales", lambda p, l, d: sales.owner_sales(p), sales.OWNER_SALES_SQL),
    ("owner_sales_chart", lambda p, l, d: sales.owner_sales_chart(p), sales.OWNER_SALES_CHART_SQL),
    ("department_sales", lambda p, l, d: sales.department_sales(p), sales.DEPARTMENT_SALES_SQL),
    (
        "department_sales_named",
        lambda p, l, d: sales.department_sales_named(p, d),
        sales.DEPARTMENT_SALES_NAMED_SQL,
    ),
    (
        "department_month_owners",
        lambda p, l, d: sales.department_month_owners(p),
        sales.DEPARTMENT_MONTH_OWNERS_SQL,
    ),
    (
        "department_owner_sales",
        lambda p, l, d: sales.department_owner_sales(p),
        sales.DEPARTMENT_OWNER_SALES_SQL,
    ),
    ("owner_features", lambda p, l, d: sales.owner_features(p), sales.OWNER_FEATURES_SQL),
    ("owner_daily_sales", lambda p, l, d: sales.owner_daily_sales(p), sales.OWNER_DAILY_SALES_SQL),
    (
        "monthly_from_daily",
        lambda p, l, d: sales.monthly_from_daily(sales.owner_daily_sales(p)),
        sales.MONTHLY_FROM_DAILY_SQL,
    ),
    ("transaction_count", lambda p, l, d: explore.transaction_count(l), explore.TRANSACTION_COUNT_SQL),
    ("owner_count", lambda p, l, d: explore.owner_count(l), explore.OWNER_COUNT_SQL),
    ("records_per_owner", lambda p, l, d: explore.records_per_owner(l), explore.RECORDS_PER_OWNER_SQL),
    ("time_range", lambda p, l, d: explore.time_range(p), explore.TIME_RANGE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, which, name, build, sql):
    tables = request.getfixturevalue(which)
    lines = read_table(spark, tables, "pos_lines")
    departments = read_table(spark, tables, "departments")
    result = build(sales.prepare_transactions(lines), lines, departments)
    assert_same(result, sql, tables)
