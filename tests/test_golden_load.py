"""End-to-end load of four small dirty CSV files, with exact expected results."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest

from tilldeck.plans import dashboard, load
from tilldeck.sources.tables import Warehouse

# Made-up till exports: a duplicate key, quoting, blanks, junk numbers, a return, a missing date.
A_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country,desc_low,category,margin,profit
1001,A1,Red Mug,2,2024-03-01 09:00:00,2.50,501,France,red mug,kitchen,0.20,1.00
1001,A1,Red Mug,5,2024-03-01 09:00:00,2.50,501,France,red mug,kitchen,0.20,2.50
1001,B2,"7"" Pan, Blue",3.9,2024-03-01 09:00:00,2.675,501,France,pan,kitchen,0.25,2.00
1002,C3,,4,2024-03-04 23:59:00,1.00,,Spain,,unclassified,oops,NA
C1003,A1,Red Mug,-1,2024-03-04 10:00:00,2.50,501,France,red mug,kitchen,0.20,-0.50
1004,D4,Lamp,abc,,10.00,502,Spain,lamp,Unclassified,0.35,3.00
"""
# Reordered, absent and extra columns, month-first dates, a key already in a.csv.
B_CSV = """Price,Quantity,StockCode,Invoice,InvoiceDate,margin,profit,Till
9.99,7,A1,1001,3/2/2024 8:05,0.10,7.00,T1
4.00,2,E5,1005,3/2/2024 8:05,0.50,4.00,T1
"""
# Rejected whole for one bad date.
C_CSV = """Invoice,StockCode,Quantity,InvoiceDate,Price,margin,profit
1006,F6,1,2024-03-05 10:00:00,1.00,0.10,0.10
1007,F6,1,not a date,1.00,0.10,0.10
"""
# Rejected for lacking profit.
D_CSV = """Invoice,StockCode,Quantity,InvoiceDate,Price,margin
1008,G7,1,2024-03-05 10:00:00,1.00,0.10
"""


@pytest.fixture()
def landed(workdir):
    folder = os.path.join(workdir, "incoming")
    os.makedirs(os.path.join(folder, "archive"))
    for name, text in [("a.csv", A_CSV), ("b.csv", B_CSV), ("c.csv", C_CSV), ("d.csv", D_CSV)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    # Files a load must not pick up.
    for name in ("x.CSV", "y.txt", "archive/a.csv"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("Invoice,StockCode,Quantity,InvoiceDate,Price,margin,profit\n9999,Z9,1,2024-01-01,1,0,0\n")
    return workdir, folder


EXPECTED_CORE = {
    "1001_A1": ("Red Mug", 2, datetime(2024, 3, 1, 9, 0), "2.50", "France", "kitchen", "0.2000", "1.00"),
    "1001_B2": ('7" Pan, Blue', 3, datetime(2024, 3, 1, 9, 0), "2.68", "France", "kitchen", "0.2500", "2.00"),
    "1002_C3": ("Unknown", 4, datetime(2024, 3, 4, 23, 59), "1.00", "Spain", "unclassified", "0.0000", "0.00"),
    "1004_D4": ("Lamp", 0, None, "10.00", "Spain", "Unclassified", "0.3500", "3.00"),
    "1005_E5": (None, 2, datetime(2024, 3, 2, 8, 5), "4.00", None, None, "0.5000", "4.00"),
    "C1003_A1": ("Red Mug", -1, datetime(2024, 3, 4, 10, 0), "2.50", "France", "kitchen", "0.2000", "-0.50"),
}


def test_golden_load(spark, landed):
    root, folder = landed
    wh_dir = os.path.join(root, "warehouse")
    report = load.batch_load(spark, folder, wh_dir, base=root)
    assert report.files_found == 4
    assert report.rows_staged == 8
    assert report.rows_inserted == 6
    status = {f.file_path: (f.status, sorted(f.reasons)) for f in report.files}
    assert status == {
        "incoming/a.csv": ("loaded", []),
        "incoming/b.csv": ("loaded", []),
        "incoming/c.csv": ("rejected", ["bad_date"]),
        "incoming/d.csv": ("rejected", ["missing_column"]),
    }
    core = {r.line_item_id: r for r in Warehouse(spark, wh_dir).core().collect()}
    got = {
        k: (r.description, r.quantity, r.invoicedate, str(r.price), r.country, r.category, str(r.margin), str(r.profit))
        for k, r in core.items()
    }
    assert got == EXPECTED_CORE
    assert Warehouse(spark, wh_dir).staging().count() == 0
    quarantined = Warehouse(spark, wh_dir).quarantine().collect()
    assert [(q.file_path, q.record_no, q.reason, q.record_text) for q in quarantined] == [
        ("incoming/c.csv", 2, "bad_date", "1007,F6,1,not a date,1.00,0.10,0.10")
    ]

    again = load.batch_load(spark, folder, wh_dir, base=root)
    assert again.rows_inserted == 0 and again.core_rows == 6

    kpi = dashboard.kpi_summary(spark, wh_dir).collect()[0]
    assert (kpi.total_revenue, kpi.total_profit, kpi.total_orders) == (Decimal("22.54"), Decimal("9.50"), 5)
    assert kpi.avg_margin == pytest.approx(0.25)
    daily = [(str(r.day), str(r.total_sale), str(r.profit)) for r in dashboard.daily_sales_gap_filled(spark, wh_dir).orderBy("day").collect()]
    assert daily == [
        ("2024-03-01", "13.04", "3.00"),
        ("2024-03-02", "8.00", "4.00"),
        ("2024-03-03", "0.00", "0.00"),
        ("2024-03-04", "1.50", "-0.50"),
    ]
    products = [(r.description, r.total_quantity) for r in dashboard.top_products(spark, wh_dir).orderBy("rank").collect()]
    assert products == [("Unknown", 4), ('7" Pan, Blue', 3), ("Red Mug", 1), ("Lamp", 0)]
    countries = [(r.country, str(r.total_profit)) for r in dashboard.top_countries(spark, wh_dir).orderBy("rank").collect()]
    assert countries == [("Spain", "3.00"), ("France", "2.50")]
    categories = [(r.category, str(r.total_revenue)) for r in dashboard.top_categories(spark, wh_dir).orderBy("rank").collect()]
    assert categories == [("kitchen", "10.54"), ("Unclassified", "0.00")]
    listing = [r.line_item_id for r in dashboard.sales_newest_first(spark, wh_dir).orderBy("position").collect()]
    assert listing == ["1004_D4", "1002_C3", "C1003_A1", "1005_E5", "1001_A1", "1001_B2"]
    text = dashboard.format_metrics(spark, wh_dir).collect()[0]
    assert (text.revenue_text, text.profit_text, text.orders_text, text.margin_text) == ("$22.54", "$9.50", "5", "25.00%")


def test_new_key_dated_earlier_extends_series(spark, landed):
    root, folder = landed
    wh_dir = os.path.join(root, "warehouse")
    load.batch_load(spark, folder, wh_dir, base=root)
    with open(os.path.join(folder, "e.csv"), "w", encoding="utf-8") as fh:
        fh.write("Invoice,StockCode,Quantity,InvoiceDate,Price,margin,profit\n2001,Q1,1,2019-06-01 10:00:00,5.00,0.10,0.50\n")
    report = load.batch_load(spark, folder, wh_dir, base=root)
    assert report.rows_inserted == 1
    first_day = dashboard.daily_sales_gap_filled(spark, wh_dir).orderBy("day").first().day
    assert str(first_day) == "2019-06-01"


def test_empty_folder_and_empty_core(spark, workdir):
    folder = os.path.join(workdir, "incoming")
    os.makedirs(folder)
    wh_dir = os.path.join(workdir, "warehouse")
    report = load.batch_load(spark, folder, wh_dir)
    assert report.files_found == 0 and report.rows_inserted == 0 and report.core_rows == 0
    kpi = dashboard.kpi_summary(spark, wh_dir).collect()[0]
    assert (kpi.total_revenue, kpi.total_profit, kpi.total_orders, kpi.avg_margin) == (0, 0, 0, None)
    assert dashboard.top_products(spark, wh_dir).count() == 0
    assert dashboard.daily_sales_gap_filled(spark, wh_dir).count() == 0
    assert dashboard.sales_newest_first(spark, wh_dir).count() == 0


def test_split_files_keep_record_numbers(spark, workdir):
    """Large files may be split; record numbers stay exact."""
    folder = os.path.join(workdir, "incoming")
    os.makedirs(folder)
    # Made-up sales lines: 3000 records in one file, every 7th one repeating an earlier key.
    lines = ["Invoice,StockCode,Quantity,InvoiceDate,Price,margin,profit"]
    for i in range(1, 3001):
        inv = i - 5 if i % 7 == 0 else i
        lines.append(f"{inv},S{inv % 13},{i},2024-03-01 09:00:00,1.00,0.10,{i}.00")
    with open(os.path.join(folder, "big.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        whole = load.batch_load(spark, folder, os.path.join(workdir, "w1"), base=workdir)
        split = load.batch_load(spark, folder, os.path.join(workdir, "w2"), base=workdir, split=True)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert whole.rows_staged == split.rows_staged == 3000
    a = sorted(tuple(r) for r in Warehouse(spark, os.path.join(workdir, "w1")).core().collect())
    b = sorted(tuple(r) for r in Warehouse(spark, os.path.join(workdir, "w2")).core().collect())
    assert a == b
    # The first row of each key wins: quantity equals the record number of its first appearance.
    first = {}
    for i in range(1, 3001):
        inv = i - 5 if i % 7 == 0 else i
        first.setdefault(f"{inv}_S{inv % 13}", i)
    assert {r[0]: r[4] for r in b} == first


def test_chunked_backlog_equals_one_load(spark, landed):
    root, folder = landed
    one = load.batch_load(spark, folder, os.path.join(root, "w_one"), base=root)
    chunked = load.batch_load(spark, folder, os.path.join(root, "w_chunked"), base=root, files_per_load=1)
    assert (chunked.rows_staged, chunked.rows_inserted, chunked.core_rows) == (one.rows_staged, one.rows_inserted, one.core_rows)
    a = sorted(tuple(r) for r in Warehouse(spark, os.path.join(root, "w_one")).core().collect())
    b = sorted(tuple(r) for r in Warehouse(spark, os.path.join(root, "w_chunked")).core().collect())
    assert a == b
    assert {f.file_path: f.rows_inserted for f in chunked.files} == {f.file_path: f.rows_inserted for f in one.files}


def test_windows_line_endings_load_the_same(spark, workdir):
    folder = os.path.join(workdir, "incoming")
    os.makedirs(folder)
    for name, text in [("a.csv", A_CSV), ("b.csv", B_CSV)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text.replace("\n", "\r\n"))
    wh_dir = os.path.join(workdir, "warehouse")
    report = load.batch_load(spark, folder, wh_dir, base=workdir)
    assert report.rows_staged == 8 and report.rows_inserted == 6
    core = {r.line_item_id: r for r in Warehouse(spark, wh_dir).core().collect()}
    got = {
        k: (r.description, r.quantity, r.invoicedate, str(r.price), r.country, r.category, str(r.margin), str(r.profit))
        for k, r in core.items()
    }
    assert got == EXPECTED_CORE


def test_file_names_with_spaces_and_symbols(spark, workdir):
    folder = os.path.join(workdir, "incoming")
    os.makedirs(folder)
    name = "till 3 export+50%.csv"
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(B_CSV)
    report = load.batch_load(spark, folder, os.path.join(workdir, "warehouse"), base=workdir)
    assert [(f.file_path, f.status, f.rows_staged, f.rows_inserted) for f in report.files] == [
        (f"incoming/{name}", "loaded", 2, 2)
    ]
