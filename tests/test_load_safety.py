"""Loads on made-up files that are easy to get wrong: odd names, wide headers, inch marks, interrupted writes."""

import os

import pytest
from pyspark.sql import functions as F

from tilldeck.functions import cells, display
from tilldeck.operators import reports
from tilldeck.plans import landing, load
from tilldeck.schema import MEASURE_TYPES
from tilldeck.session import settings
from tilldeck.sources.landing import scan_positional
from tilldeck.sources.tables import Warehouse
from tilldeck.streaming import ingest

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,margin,profit,desc_low,category"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def line(invoice, description="Mug", low="mug"):
    return f"{invoice},A1,{description},1,2024-03-01,2.50,0.20,1.00,{low},kitchen\n"


def core_keys(spark, warehouse):
    return {row.line_item_id for row in Warehouse(spark, warehouse).core().collect()}


def test_odd_files_load_together(spark, workdir):
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    long = "x" * 5_000
    write(folder, "export[1].csv", f"{HEADER}\n" + line(1, '7" Pan', '7" pan') + line(2, f'"{long}, ""y"""', '""'))
    extra = ",".join(f"extra{i}" for i in range(35))
    write(folder, "wide.csv", f"{extra},{HEADER}\n{',' * 35}{line(3)}")
    report = load.batch_load(spark, folder, warehouse)
    assert {file.status for file in report.files} == {"loaded"}
    rows = {row.invoice: row for row in Warehouse(spark, warehouse).core().collect()}
    assert (rows["1"].description, rows["1"].category, str(rows["1"].profit)) == ('7" Pan', "kitchen", "1.00")
    assert rows["3"].category == "kitchen" and set(rows) >= {"1", "3"}


def test_new_checkpoint_keeps_loading(spark, workdir, monkeypatch):
    monkeypatch.chdir(workdir)
    write("in", "a.csv", f"{HEADER}\n{line(1)}")
    run = lambda name: ingest.start_incremental_load(spark, "in", f"{workdir}/wh", f"{workdir}/{name}", available_now=True).awaitTermination()
    run("one")
    write("in", "b.csv", f"{HEADER}\n{line(2)}{line(3)}")
    run("two")
    assert core_keys(spark, f"{workdir}/wh") == {"1_A1", "2_A1", "3_A1"}


def test_retry_after_a_failed_write(spark, workdir):
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    write(folder, "a.csv", f"{HEADER}\n{line(1)}")
    tried = load.files_digest(load.list_files(spark, folder))
    os.makedirs(f"{warehouse}/_loads/again/inserts-{tried}.parquet/_temporary")
    load.batch_load(spark, folder, warehouse, load_id="again")
    assert core_keys(spark, warehouse) == {"1_A1"}


def test_rejections_are_stored_once(spark, workdir):
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    write(folder, "a.csv", "Invoice\n1\n")
    for _ in range(2):
        load.batch_load(spark, folder, warehouse, load_id="same")
    rejected = Warehouse(spark, warehouse).rejected()
    assert rejected.count() == rejected.dropDuplicates(["file_path", "reason"]).count() == 1


def test_chunked_load_lists_its_rows(spark, workdir):
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    for i in (1, 2):
        write(folder, f"{i}.csv", f"{HEADER}\n{line(i)}")
    report = load.batch_load(spark, folder, warehouse, files_per_load=1)
    assert load.inserted_rows(spark, warehouse, report.load_id).count() == 2


def test_cell_rules(spark):
    one = lambda value: spark.range(1).select(value.alias("x")).first().x
    quantity = lambda text: one(cells.coerce_quantity(F.lit(text))[0])
    assert one(cells.parse_invoice_date(F.lit("2024-03-01 10:30:60"))[1]) is False
    assert (quantity("2.9999999999999999999e0"), quantity("5\n"), quantity("5")) == (2, 0, 5)
    assert [quantity(text) for text in (".5", "-.5e1", "0.", ".", "-3.9", "+.5E1")] == [0, -5, 0, 0, -3, 5]
    measure = lambda text: str(one(cells.coerce_measure(F.lit(text), MEASURE_TYPES["price"])[0]))
    assert [measure(text) for text in (".50", "-.005", "2.", ".", "1.2.3")] == ["0.50", "-0.01", "2.00", "0.00", "0.00"]
    assert one(display.percent(F.lit(12.5))) == "1250.00%"


def test_listing_follows_core(spark):
    def rows(n):
        ids = spark.range(n)
        day = F.timestamp_millis(F.lit(1_700_006_400_000) + F.col("id") % 7 * 43_200_000 + F.col("id") % 3 * 400)
        return ids.select(
            F.concat(F.lit("k"), F.col("id")).alias("line_item_id"), F.when(F.col("id") % 5 > 0, day).alias("invoicedate"),
            F.lit(1).alias("quantity"), F.lit(2).cast("decimal(10,2)").alias("price"),
        )

    for n in (50, 90):
        found = reports.sales_newest_first(spark, rows(n)).collect()
        want = sorted(rows(n).collect(), key=lambda r: (r.invoicedate is not None, -(r.invoicedate.timestamp() if r.invoicedate else 0), r.line_item_id))
        assert [(r.position, r.line_item_id) for r in found] == [(i + 1, r.line_item_id) for i, r in enumerate(want)]


def test_rejections_of_all_loads(spark, workdir):
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    write(folder, "bad.csv", f"{HEADER}\n{line(1)}" + 2 * line(2).replace("2024-03-01", "soon"))
    write(folder, "short.csv", "Invoice,Price\n3,1.00\n")
    write(folder, "good.csv", f"{HEADER}\n{line(4)}")
    for load_id in ("first", "second", "second"):  # the last one is a replay
        load.batch_load(spark, folder, warehouse, load_id=load_id)
    found = {(os.path.basename(r.file_path), r.reason): (r.records, r.loads) for r in load.rejected_file_reasons(spark, warehouse).collect()}
    assert found == {("bad.csv", "bad_date"): (2, 2), ("short.csv", "missing_column"): (0, 2)}


def test_underscore_names_and_wide_headers(spark, workdir):
    """Names that start with '_' are picked up, hidden files aren't; headers count at any width."""
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    extra = [f"Extra {i}" for i in range(35)]
    write(folder, "_x 1.csv", f"{HEADER}\n{line(1)}")
    write(folder, ".y.csv", f"{HEADER}\n{line(2)}")
    write(folder, "_SUCCESS", "")
    write(folder, "wide.csv", f"{','.join(extra)},{HEADER}\n{',' * 35}{line(3)}")
    names = lambda rows: {os.path.basename(r.file_path) for r in rows.collect()}
    assert names(landing.discover_files(spark, folder)) == {"_x 1.csv", "wide.csv"}
    assert {r.invoice for r in landing.union_files(spark, folder).collect()} == {"1", "3"}
    assert {r.present for r in landing.project_known_columns(spark, folder).where("column_name = 'profit'").collect()} == {True}
    fields = landing.normalize_headers(spark, [f"{folder}/wide.csv"]).orderBy("position").collect()
    assert len(fields) == 45 and (fields[34].column_name, fields[35].column_name) == ("extra_34", "invoice")
    assert len(landing.csv_scan(spark, landing.every_file(spark, workdir)).where("profit = '1.00'").collect()) == 2
    report = load.batch_load(spark, folder, warehouse)
    assert core_keys(spark, warehouse) == {"1_A1", "3_A1"} and {f.file_name for f in load.list_files(spark, folder)} == {"_x 1.csv", "wide.csv"}
    assert {file.status for file in report.files} == {"loaded"}


def test_a_load_id_is_used_again(spark, workdir):
    """Other files under a known load id are loaded, and so are other staged rows; the same ones add nothing."""
    folder, warehouse = f"{workdir}/in", f"{workdir}/wh"
    write(folder, "a.csv", f"{HEADER}\n{line(1)}")
    load.batch_load(spark, folder, warehouse, load_id="daily")
    write(folder, "b.csv", f"{HEADER}\n{line(2)}{line(3)}")
    for _ in range(2):
        load.batch_load(spark, folder, warehouse, load_id="daily")
        assert core_keys(spark, warehouse) == {"1_A1", "2_A1", "3_A1"} and Warehouse(spark, warehouse).core().count() == 3
    for i in (4, 5):
        write(folder, "c.csv", f"{HEADER}\n{line(i)}")
        load.stage_landing(spark, folder, warehouse)
        load.promote(spark, warehouse, "again")
    assert core_keys(spark, warehouse) == {f"{i}_A1" for i in range(1, 6)}


def most_tasks(spark, group, action):
    """Tasks of the largest stage that `action` runs."""
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup(group, group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for stage in stages if (info := tracker.getStageInfo(stage)))


def test_many_files_are_listed_in_few_tasks(spark, workdir):
    n_files = 4 * spark.sparkContext.defaultParallelism + 40
    for i in range(n_files):
        write(workdir, f"{i}.csv", f"{HEADER}\n{line(i)}")
    paths = [f"{workdir}/{i}.csv" for i in range(n_files)]
    assert most_tasks(spark, "listing", lambda: scan_positional(spark, paths)) <= 4 * spark.sparkContext.defaultParallelism


def test_settings_come_back_after_a_failure(spark):
    key = "spark.sql.codegen.wholeStage"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), settings(spark, load.CHECK_SETTINGS):
        assert spark.conf.get(key) == "false"
        raise ValueError
    assert spark.conf.get(key) == before
