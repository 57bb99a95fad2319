"""A dashboard kept current while sales files land.

Each batch of files is loaded as by `ingest`. What it adds to core also adds to
the figures: sums per day, product, country and category, which are stored as
one small table per load. The dashboard is the sum of these tables and of the
one made from core at the start, so a refresh never reads core again. A replayed
batch has the same load id and the same rows, and writes its table anew: no row
counts twice, whatever stops, restarts or replays happen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilldeck.functions.keys import unix_day
from tilldeck.operators.reports import PROFIT_SUM_TYPE, REVENUE_TYPE, filter_classified, gap_fill_days, sale_value
from tilldeck.plans.load import LoadReport, inserted_rows
from tilldeck.sources.tables import Warehouse, finished
from tilldeck.streaming import ingest

SUMS = "section string, label string, amount decimal(38,4), n long"
RANKINGS = ("top_products", "top_countries", "top_categories")


def partial_sums(lines: DataFrame) -> DataFrame:
    """(section, label, amount, n) of some core lines; sums of several sets of lines add up."""
    day = unix_day("invoicedate").cast("string")

    def sums(rows: DataFrame, section: str, label: Column, amount: Column) -> DataFrame:
        grouped = rows.groupBy(label.alias("label")).agg(F.sum(amount).cast("decimal(38,4)").alias("amount"), F.count("*").alias("n"))
        return grouped.where(F.col("label").isNotNull()).select(F.lit(section).alias("section"), "label", "amount", "n")

    parts = [sums(lines, "kpi", F.lit(name), amount) for name, amount in
             (("total_revenue", sale_value()), ("total_profit", F.col("profit")), ("avg_margin", F.col("margin")))]
    parts += [
        sums(lines, "daily_revenue", day, sale_value()),
        sums(lines, "daily_profit", day, F.col("profit")),
        sums(lines, "top_products", F.col("description"), F.col("quantity")),
        sums(lines, "top_countries", F.col("country"), F.col("profit")),
        sums(filter_classified(lines), "top_categories", F.col("category"), sale_value()),
    ]
    return union(parts)


def union(parts: list[DataFrame]) -> DataFrame:
    first, *others = parts
    for part in others:
        first = first.union(part)
    return first


def add_figures(lines: DataFrame, figures_dir: str, source: str) -> None:
    """Store the sums and invoices of the lines that `source` added, replacing an earlier try."""
    lines.select("invoice").where("invoice is not null").distinct().write.mode("overwrite").parquet(f"{figures_dir}/invoices/{source}.parquet")
    partial_sums(lines).repartition(1).write.mode("overwrite").parquet(f"{figures_dir}/sums/{source}.parquet")


def start_live_dashboard(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, figures_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    """Load new files continuously and refresh the figures after each batch; returns the running query.

    `options` are those of `ingest.start_incremental_load`. Read the figures with `read_dashboard`.
    """
    wh = Warehouse(spark, warehouse_dir).create()
    if not finished(spark, f"{figures_dir}/sums/start.parquet"):
        add_figures(wh.core(), figures_dir, "start")

    def refresh(report: LoadReport) -> None:
        add_figures(inserted_rows(spark, warehouse_dir, report.load_id), figures_dir, report.load_id)

    return ingest.start_incremental_load(spark, landing_dir, warehouse_dir, checkpoint_dir, after_load=refresh, **options)


def read_dashboard(spark: SparkSession, figures_dir: str, k: int = 10) -> DataFrame:
    """The current figures: section, label, value.

    Section 'kpi' has the four headline figures, 'daily_revenue' and
    'daily_profit' every day from first to last, and the rankings the k best.
    """
    parts = spark.read.schema(SUMS).parquet(f"{figures_dir}/sums/*.parquet")
    sums = parts.groupBy("section", "label").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    invoices = spark.read.schema("invoice string").parquet(f"{figures_dir}/invoices/*.parquet")
    names = spark.createDataFrame([("total_revenue",), ("total_profit",), ("avg_margin",)], "label string")
    mean = F.col("amount").cast("double") / F.col("n")
    value = F.when(F.col("label") == "avg_margin", mean).otherwise(F.coalesce("amount", F.lit(0)).cast("double"))
    kpis = names.join(sums.where("section = 'kpi'"), "label", "left").select(F.lit("kpi").alias("section"), "label", value.alias("value"))
    orders = invoices.agg(F.count_distinct("invoice").cast("double").alias("value")).select(F.lit("kpi"), F.lit("total_orders"), "value")
    amount = lambda section: F.sum(F.when(F.col("section") == section, F.col("amount")))
    days = sums.where(F.col("section").isin("daily_revenue", "daily_profit")).groupBy(F.col("label").cast("date").alias("day")).agg(
        amount("daily_revenue").alias("daily_revenue"), amount("daily_profit").alias("daily_profit")
    )
    filled = gap_fill_days(days, {"daily_revenue": REVENUE_TYPE, "daily_profit": PROFIT_SUM_TYPE})
    daily = [filled.select(F.lit(name), F.col("day").cast("string"), F.col(name).cast("double")) for name in ("daily_revenue", "daily_profit")]
    tops = [
        sums.where(F.col("section") == name).orderBy(F.desc("amount"), "label").limit(k).select("section", "label", F.col("amount").cast("double"))
        for name in RANKINGS
    ]
    return union([kpis, orders, *daily, *tops])
