"""The live dashboard and the comparison of core with landed files, on small made-up sales files."""

import os

import pytest

from tilldeck.operators import reports
from tilldeck.plans import dashboard, landing, load
from tilldeck.sources.tables import Warehouse
from tilldeck.streaming import live

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Country,Category,margin,profit"


def write(folder, name, *rows, landed=None):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([HEADER, *rows, ""]))
    if landed:
        os.utime(f"{folder}/{name}", (landed, landed))


def expected(spark, warehouse):
    """The same figures by the batch reports over all of core."""
    kpis = dashboard.kpi_summary(spark, warehouse).first().asDict()
    found = {("kpi", name): value for name, value in kpis.items()}
    for row in dashboard.daily_sales_gap_filled(spark, warehouse).collect():
        found |= {("daily_revenue", str(row.day)): row.total_sale, ("daily_profit", str(row.day)): row.profit}
    for name in live.RANKINGS:
        found |= {(name, row[1]): row[2] for row in getattr(dashboard, name)(spark, warehouse).collect()}
    return {key: None if value is None else pytest.approx(float(value)) for key, value in found.items()}


def test_live_dashboard(spark, workdir, monkeypatch):
    """Figures follow core over restarts, a batch that fails after its rows reached core, and rejected files."""
    folder, warehouse, figures = f"{workdir}/in", f"{workdir}/wh", f"{workdir}/figures"
    run = lambda: live.start_live_dashboard(
        spark, folder, warehouse, figures, f"{workdir}/checkpoint", available_now=True, max_files_per_trigger=1).awaitTermination()
    shown = lambda: {(row.section, row.label): row.value for row in live.read_dashboard(spark, figures).collect()}
    os.makedirs(folder)
    run()
    assert shown() == expected(spark, warehouse)
    write(folder, "a.csv", "1,A,Mug,2,2024-03-01,2.50,France,kitchen,0.2,1.00", "1,B,Pan,1,2024-03-04,9.00,Spain,unclassified,0.4,3.00")
    write(folder, "_b.csv", "2,A,Mug,-1,2024-03-02,2.50,France,kitchen,0.1,-0.50")
    run()
    add, calls = live.add_figures, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        add(*args)

    write(folder, "c.csv", "1,A,Mug,7,2024-03-01,2.50,France,kitchen,0.2,1.00", "3,A,Mug,4,,2.50,Italy,garden,0.2,2.00")
    write(folder, "d.csv", "4,A,Mug,4,soon,2.50,Italy,garden,0.2,2.00")
    monkeypatch.setattr(live, "add_figures", fail_once)
    with pytest.raises(Exception):
        run()
    run()
    assert {r.line_item_id for r in Warehouse(spark, warehouse).core().collect()} == {"1_A", "1_B", "2_A", "3_A"}
    assert shown() == expected(spark, warehouse)


def test_reconcile_core(spark, workdir):
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    write(folder, "a.csv", "1,A,Mug,2,2024-03-01,2.50,France,kitchen,0.2,1.00", "1,B,Pan,1,2024-03-04,9.00,Spain,x,0.4,3.00", landed=1_700_000_000)
    load.batch_load(spark, folder, warehouse)
    write(folder, "b.csv", "1,A,Mug,3,2024-03-01,2.50,France,kitchen,0.2,1.00", "2,A,Mug,4,,2.50,Italy,garden,0.2,2.00",
          "1,A,Mug,5,2024-03-01,2.50,France,kitchen,0.2,1.00", landed=1_700_000_100)
    write(folder, "0.csv", "1,A,Mug,9,2024-03-01,2.50,France,kitchen,0.2,1.00", "1,B,Big pan,1,2024-03-04,9.00,Spain,x,0.4,3.00", landed=1_700_000_050)
    found = {(r.line_item_id, r.status, r.source_file, r.source_row, str(r.sale_change)) for r in landing.reconcile_core(spark, folder, warehouse).collect()}
    assert found == {("1_A", "changed", "b.csv", 3, "7.50"), ("2_A", "missing", "b.csv", 2, "10.00")}


def test_long_invoices_are_counted_in_blocks(spark, data_root):
    core = dashboard.core_scan(spark, f"{data_root}/odd")
    rows = lambda **options: {tuple(row) for row in reports.bought_together(core, **options).collect()}
    assert rows(block_products=2) == rows()
