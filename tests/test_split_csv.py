"""Large CSV files are read in many tasks with the same records as in one."""

import os
import random

import pytest

from tilldeck.plans import load
from tilldeck.sources.landing import scan_positional
from tilldeck.sources.split_csv import ends_inside
from tilldeck.sources.tables import Warehouse


@pytest.fixture
def small_splits(spark):
    """Splits of 1,000 bytes."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1000")
    yield
    spark.conf.set(name, before)


def test_open_quotes():
    outside = {'12" pan,7': False, '"a,b",c': False, '"a ""b"" c",d': False, '"",""': False, "": False, 'x,"open': True, '"""': True, 'x,"y""': True}
    assert {line: ends_inside(line, False) for line in outside} == outside
    inside = {"still open": True, "": True, 'say ""no""': True, 'end",5': False, 'end","a"': False, 'end",5,"again': True}
    assert {line: ends_inside(line, True) for line in inside} == inside


def made_up_cell(draw):
    """Plain, blank, quoted, broken over lines, or with quotes and commas inside."""
    long = "\n".join("word " * draw.randrange(1, 9) for _ in range(draw.randrange(1, 12)))
    return draw.choice(["12", "", '""', '7" pan', '"a, b"', '"say ""no"""', '"\n"', f'"{long}"', '"x\n,""y"",\nz"', "é€"])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_same_records_as_in_one_task(spark, workdir, small_splits, line_end):
    draw = random.Random(3)
    for name in ("one.csv", "_two.csv"):
        records = [",".join(made_up_cell(draw) for _ in range(draw.randrange(2, 6))) for _ in range(300)]
        with open(f"{workdir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\ufeff" + "\n".join(["A,B,C", *records, ""]).replace("\n", line_end))
    paths = [f"{workdir}/one.csv", f"{workdir}/_two.csv"]

    def rows(split):
        found = {}
        scan = scan_positional(spark, paths, 8, split=split)
        for row in sorted(scan.collect(), key=lambda r: (r.file_uri, r.row_id)):
            found.setdefault(os.path.basename(row.file_uri), []).append((row.cells, row.n_fields))
        return scan, found

    (whole, expected), (parts, found) = rows(False), rows(True)
    assert parts.rdd.getNumPartitions() > 10
    assert {name: len(own) for name, own in found.items()} == {name: len(own) for name, own in expected.items()}
    assert found == expected


def test_a_load_splits_its_files(spark, workdir, small_splits):
    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/a.csv", "w") as file:
        file.write("Invoice,StockCode,Description,Quantity,InvoiceDate,Price,margin,profit\n")
        file.writelines(f'{i},A,"Mug\nno. {i}",1,2024-03-01,2.50,0.20,1.00\n' for i in range(100))
    report = load.batch_load(spark, f"{workdir}/in", f"{workdir}/wh", split=True)
    rows = {r.line_item_id: r.description for r in Warehouse(spark, f"{workdir}/wh").core().collect()}
    assert report.rows_inserted == 100 and rows == {f"{i}_A": f"Mug\nno. {i}" for i in range(100)}
