"""Returns matched to purchases, versions of sales, and rejected files loaded again, on made-up sales."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tilldeck.operators import reports
from tilldeck.operators.returns import match_returns
from tilldeck.plans import landing, load
from tilldeck.schema import CORE_SCHEMA
from tilldeck.sources.tables import Warehouse

HEADER = "Invoice,StockCode,Quantity,InvoiceDate,Price,margin,profit"
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def write(folder, name, *lines, landed=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([HEADER, *lines]) + "\n")
    os.utime(path, (START.timestamp() + landed, START.timestamp() + landed))


def core_rows(spark, rows):
    """Core lines from dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in CORE_SCHEMA.fieldNames()) for row in rows], CORE_SCHEMA)


def taken_one_by_one(rows):
    """The same matches, unit by unit from a queue of bought units."""
    found, queues = Counter(), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["invoicedate"], r["quantity"] < 0, r["line_item_id"])):
        queue = queues[row["customer_id"].removesuffix(".0"), row["stockcode"]]
        if row["quantity"] > 0:
            queue += [row] * row["quantity"]
        for _ in range(-row["quantity"]):
            bought = queue.pop(0) if queue else None
            found[row["line_item_id"], bought and bought["line_item_id"], bought and row["price"] - bought["price"]] += 1
    return {(one, other, n, above if above is None else n * above) for (one, other, above), n in found.items()}


def test_returns_take_the_oldest_units(spark):
    draw = random.Random(5)
    rows = [
        {
            "line_item_id": f"k{i:03}", "stockcode": draw.choice("AB"), "customer_id": draw.choice(["1", "1.0", "2"]),
            "quantity": draw.choice([-4, -2, -1, 0, 1, 2, 3]), "price": Decimal(draw.randrange(100, 400)) / 100,
            "invoicedate": START + timedelta(hours=draw.randrange(60)),
        }
        for i in range(300)
    ]
    odd = [rows[0] | {"line_item_id": f"odd{i}", "quantity": -9} | change for i, change in enumerate(
        [{"customer_id": None}, {"customer_id": "Unknown"}, {"customer_id": ".0"}, {"stockcode": "nan"}, {"invoicedate": None}]
    )]
    found = match_returns(core_rows(spark, rows + odd)).collect()
    assert len(found) == len({(r.return_id, r.purchase_id) for r in found})
    assert {tuple(r) for r in found} == taken_one_by_one(rows)
    assert match_returns(core_rows(spark, [])).count() == 0


def test_more_sales_take_more_tasks_for_the_cube(spark, monkeypatch):
    monkeypatch.setattr(reports, "LINES_PER_TASK", 10)
    rows = [{"line_item_id": str(i), "invoice": str(i), "quantity": 1, "price": Decimal(1), "profit": Decimal(1), "margin": Decimal(0)} for i in range(195)]
    cube = reports.kpi_cube(core_rows(spark, rows))
    assert {r.total_orders for r in cube.collect()} == {195}
    assert ", 20), REPARTITION_BY_NUM" in cube._jdf.queryExecution().executedPlan().toString()


def test_more_sales_take_more_tasks_for_returns(spark, monkeypatch):
    monkeypatch.setattr(reports, "LINES_PER_TASK", 10)
    rows = [
        {"line_item_id": f"{i}", "customer_id": f"{i // 2}", "stockcode": "A", "invoicedate": START + timedelta(days=i), "quantity": 1 - i % 2 * 2, "price": Decimal(1)}
        for i in range(200)
    ]
    matched = match_returns(core_rows(spark, rows))
    assert matched.count() == 100 and matched.rdd.getNumPartitions() == 20


def test_rejected_files_are_loaded_without_their_bad_records(spark, workdir):
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    write(folder, "a.csv", "1,A,1,2024-03-01,2.50,0.20,1.00", "2,A,1,soon,2.50,0.20,1.00", "3,A,5,2024-03-01,2.50,0.20,1.00", "3,A,6,2024-03-01,2.50,0.20,1.00")
    write(folder, "b.csv", "3,A,7,2024-03-01,2.50,0.20,1.00,stray", "1,A,9,2024-03-01,2.50,0.20,1.00", "4,A,1,2024-03-01,2.50,0.20,1.00")
    write(folder, "good.csv", "4,A,2,2024-03-01,2.50,0.20,1.00")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/short.csv", "w") as file:
        file.write("Invoice,Price\n5,1.00\n")
    load.batch_load(spark, folder, warehouse)
    second = load.batch_load(spark, folder, warehouse, resubmit=True)
    added = load.inserted_rows(spark, warehouse, second.load_id).collect()
    assert {(r.line_item_id, r.quantity) for r in added} == {("1_A", 1), ("3_A", 5)}
    assert {(os.path.basename(f.file_path), f.status, f.rows_staged) for f in second.files} == {("a.csv", "loaded", 3), ("b.csv", "loaded", 2)}
    held = Warehouse(spark, warehouse).quarantine().where(f"load_id = '{second.load_id}'").collect()
    assert {(os.path.basename(r.file_path), r.record_no, r.reason) for r in held} == {("a.csv", 2, "bad_date"), ("b.csv", 1, "extra_field")}
    assert Warehouse(spark, warehouse).core().count() == 3 and Warehouse(spark, warehouse).staging().count() == 0
    assert load.batch_load(spark, folder, warehouse, resubmit=True).rows_inserted == 0


def test_sales_keep_their_versions(spark, workdir):
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    sale = lambda invoice, quantity: f"{invoice},A,{quantity},2024-03-01,2.50,0.20,1.00"
    write(folder, "c.csv", sale(1, 1), sale(2, 5), sale(2, 6), landed=10)
    write(folder, "b.csv", sale(1, 1), sale(2, 6), landed=20)
    write(folder, "a.csv", sale(1, 3), landed=30)
    Warehouse(spark, warehouse).create().append_core(core_rows(spark, [
        {"line_item_id": "1_A", "quantity": 2, "invoicedate": START, "price": Decimal("2.50"), "margin": Decimal("0.2"), "profit": Decimal(1)},
        {"line_item_id": "9_A", "quantity": 1},
    ]))
    rows = landing.sales_history(spark, folder, warehouse).collect()
    second = lambda at: at and int(at.timestamp() - START.timestamp())
    found = {(r.line_item_id, r.version): (r.quantity, second(r.valid_from), second(r.valid_to)) for r in rows}
    assert len(rows) == len(found) and found == {
        ("1_A", 1): (2, None, 10), ("1_A", 2): (1, 10, 30), ("1_A", 3): (3, 30, None), ("2_A", 1): (6, 10, None), ("9_A", 1): (1, None, None),
    }
