"""Dashboard reports over a warehouse folder.

Each function takes the session and a warehouse folder (one that holds
`warehouse_lines.parquet`) and returns a lazy DataFrame; nothing is
collected. `refresh` recomputes every figure of the dashboard at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldeck.operators import reports as R
from tilldeck.operators import customers, products, returns
from tilldeck.schema import CORE_SCHEMA, CORE_TABLE
from tilldeck.sources.tables import read_table, table_path


def core_scan(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The whole core table, typed (invoicedate an instant)."""
    return read_table(spark, table_path(warehouse_dir, CORE_TABLE), CORE_SCHEMA)


def line_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.line_revenue(core_scan(spark, warehouse_dir))


def filter_described(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.filter_described(core_scan(spark, warehouse_dir))


def filter_classified(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.filter_classified(core_scan(spark, warehouse_dir))


def total_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.total_revenue(core_scan(spark, warehouse_dir))


def total_profit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.total_profit(core_scan(spark, warehouse_dir))


def total_orders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.total_orders(core_scan(spark, warehouse_dir))


def approx_total_orders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.approx_total_orders(core_scan(spark, warehouse_dir))


def avg_margin(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.avg_margin(core_scan(spark, warehouse_dir))


def kpi_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.kpi_summary(core_scan(spark, warehouse_dir))


def format_metrics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.format_metrics(kpi_summary(spark, warehouse_dir))


def daily_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.daily_sales(core_scan(spark, warehouse_dir))


def daily_sales_gap_filled(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.daily_sales_gap_filled(core_scan(spark, warehouse_dir))


def undated_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.undated_sales(core_scan(spark, warehouse_dir))


def top_products(spark: SparkSession, warehouse_dir: str, k: int = 10) -> DataFrame:
    return R.top_products(core_scan(spark, warehouse_dir), k)


def top_countries(spark: SparkSession, warehouse_dir: str, k: int = 10) -> DataFrame:
    return R.top_countries(core_scan(spark, warehouse_dir), k)


def top_categories(spark: SparkSession, warehouse_dir: str, k: int = 10) -> DataFrame:
    return R.top_categories(core_scan(spark, warehouse_dir), k)


def sales_newest_first(spark: SparkSession, warehouse_dir: str, n: int | None = None) -> DataFrame:
    return R.sales_newest_first(spark, core_scan(spark, warehouse_dir), n)


def kpi_cube(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.kpi_cube(core_scan(spark, warehouse_dir))


def bought_together(spark: SparkSession, warehouse_dir: str, k: int = 10) -> DataFrame:
    return R.bought_together(core_scan(spark, warehouse_dir), k)


def customer_retention(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.customer_retention(core_scan(spark, warehouse_dir))


def match_returns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return returns.match_returns(core_scan(spark, warehouse_dir))


def customer_segments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return customers.customer_segments(core_scan(spark, warehouse_dir))


def demand_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return products.demand_forecast(core_scan(spark, warehouse_dir))


def fill_categories(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return products.fill_categories(core_scan(spark, warehouse_dir))


def refresh(spark: SparkSession, warehouse_dir: str, k: int = 10) -> dict[str, DataFrame]:
    """Every dashboard panel, recomputed from core: name -> DataFrame."""
    core = core_scan(spark, warehouse_dir)
    return {
        "kpis": R.kpi_summary(core),
        "kpi_text": R.format_metrics(R.kpi_summary(core)),
        "daily": R.daily_sales_gap_filled(core),
        "top_products": R.top_products(core, k),
        "top_countries": R.top_countries(core, k),
        "top_categories": R.top_categories(core, k),
        "listing": R.sales_newest_first(spark, core),
    }


def dashboard_refresh(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """All panels of a refresh in one long table: panel, position, label, value.

    KPIs and the daily series give one row per figure, the rankings one
    row per ranked group, the listing one row per core line (its sale value).
    """
    panels = refresh(spark, warehouse_dir)

    def rows(df: DataFrame, panel: str, position, label, value) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"),
            position.cast("bigint").alias("position"),
            label.cast("string").alias("label"),
            value.cast("string").alias("value"),
        )

    kpis = panels["kpis"]
    kpi_rows = kpis.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("p"), F.lit(name).alias("l"), F.col(name).cast("string").alias("v"))
                    for i, name in enumerate(["total_revenue", "total_profit", "total_orders", "avg_margin"])
                ]
            )
        ).alias("x")
    )
    daily = panels["daily"]
    parts = [
        rows(kpi_rows, "kpis", F.col("x.p"), F.col("x.l"), F.col("x.v")),
        rows(daily, "daily_revenue", F.unix_date("day"), F.col("day"), F.col("total_sale")),
        rows(daily, "daily_profit", F.unix_date("day"), F.col("day"), F.col("profit")),
        rows(panels["top_products"], "top_products", F.col("rank"), F.col("description"), F.col("total_quantity")),
        rows(panels["top_countries"], "top_countries", F.col("rank"), F.col("country"), F.col("total_profit")),
        rows(panels["top_categories"], "top_categories", F.col("rank"), F.col("category"), F.col("total_revenue")),
        rows(panels["listing"], "listing", F.col("position"), F.col("line_item_id"), F.col("total_sale")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
