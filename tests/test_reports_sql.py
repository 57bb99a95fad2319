"""Report and promotion queries against their SQL statements, run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from tilldeck.plans import dashboard, promotion
from tilldeck.plans.sql import read_sql

SQL_NAMES = sorted(
    f[:-4] for f in os.listdir(os.path.join(os.path.dirname(dashboard.__file__), "sql")) if f.endswith(".sql")
)


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, list):
        return tuple(value)
    return value


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("warehouse_lines", "staged_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", SQL_NAMES)
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    func = getattr(dashboard, name, None) or getattr(promotion, name)
    df = func(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cur = con.execute(read_sql(name))
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert df.columns == cols
    assert _bag(got) == _bag(want)


def test_approx_orders_within_bound(spark, tables):
    folder, _ = tables
    exact = dashboard.total_orders(spark, folder).collect()[0][0]
    approx = dashboard.approx_total_orders(spark, folder).collect()[0][0]
    assert math.isclose(approx, exact, rel_tol=0.05)


def test_laws_between_reports(spark, tables):
    folder, _ = tables
    daily = dashboard.daily_sales(spark, folder).collect()
    undated = dashboard.undated_sales(spark, folder).collect()[0]
    kpis = dashboard.kpi_summary(spark, folder).collect()[0]
    assert sum(r.total_sale for r in daily) + undated.total_sale == kpis.total_revenue
    assert sum(r.profit for r in daily) + undated.profit == kpis.total_profit
    filled = dashboard.daily_sales_gap_filled(spark, folder).collect()
    days = sorted(r.day for r in filled)
    assert len(days) == (days[-1] - days[0]).days + 1
    assert sum(r.total_sale for r in filled) == sum(r.total_sale for r in daily)


def test_listing_positions_are_dense(spark, tables):
    folder, _ = tables
    rows = dashboard.sales_newest_first(spark, folder).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    top = dashboard.sales_newest_first(spark, folder, n=5).collect()
    full = {r.position: r.line_item_id for r in rows}
    assert [r.line_item_id for r in sorted(top, key=lambda r: r.position)] == [full[i] for i in range(1, 6)]
