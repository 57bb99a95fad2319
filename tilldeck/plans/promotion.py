"""What promoting the staging table into core does, without doing it.

Each function reads a warehouse folder holding `staged_lines.parquet`
(staging) and `warehouse_lines.parquet` (core) and returns a lazy
DataFrame: the rows a promotion would add, the rows it would drop and why,
the figures after it, and key checks. `tilldeck.plans.load.promote_staging`
performs the promotion itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldeck.functions.keys import line_item_id as key_of
from tilldeck.operators import dedup as D
from tilldeck.operators import reports as R
from tilldeck.schema import CORE_COLUMNS, CORE_SCHEMA, CORE_TABLE, STAGING_SCHEMA, STAGING_TABLE
from tilldeck.sources.tables import read_table, table_path


def staged(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_table(spark, table_path(warehouse_dir, STAGING_TABLE), STAGING_SCHEMA)


def core(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_table(spark, table_path(warehouse_dir, CORE_TABLE), CORE_SCHEMA)


def line_item_id(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every staged row's key: source_file, source_row, invoice, stockcode, line_item_id."""
    return staged(spark, warehouse_dir).select(
        "source_file", "source_row", "invoice", "stockcode", key_of("invoice", "stockcode").alias("line_item_id")
    )


def dedup_first_wins(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One staged row per key, the first by source_file then source_row."""
    return D.dedup_first_wins(staged(spark, warehouse_dir)).select(*CORE_COLUMNS)


def insert_if_absent(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The first staged row of each key core does not hold yet."""
    first = D.dedup_first_wins(staged(spark, warehouse_dir))
    return D.insert_if_absent(first, core(spark, warehouse_dir)).select(*CORE_COLUMNS)


def core_after_promotion(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Core as a promotion would leave it: every core row plus the inserted ones."""
    return core(spark, warehouse_dir).unionByName(insert_if_absent(spark, warehouse_dir))


def kpi_after_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.kpi_summary(core_after_promotion(spark, warehouse_dir))


def daily_sales_delta(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per UTC day, the lines, revenue and profit a promotion adds."""
    return R.daily_delta(insert_if_absent(spark, warehouse_dir))


def skipped_conflicts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return D.skipped_conflicts(staged(spark, warehouse_dir), core(spark, warehouse_dir))


def key_collisions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return D.key_collisions(staged(spark, warehouse_dir), core(spark, warehouse_dir))


def core_key_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Keys held more than once in core after promotion (a sound core gives none)."""
    return D.duplicate_keys(core_after_promotion(spark, warehouse_dir))
