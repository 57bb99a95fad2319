"""Dashboard figures maintained over core read as a stream of appended rows.

Core only ever grows by appended Parquet files, so it can be read with the
Parquet streaming source. There is no watermark: a line of any age updates
its day, as the batch reports do. State lives in the query's checkpoint,
so a restart resumes without counting a file twice. Results are small
(one row, or one row per day); each micro-batch writes the complete result
to a new folder and the dashboard reads the newest one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilldeck.functions.keys import unix_day
from tilldeck.operators.reports import PROFIT_SUM_TYPE, REVENUE_TYPE, best_k, filter_described, sale_value
from tilldeck.schema import CORE_SCHEMA


def core_stream(spark: SparkSession, core_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CORE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(core_path)


def _snapshot(result_dir: str, result: Callable[[DataFrame], DataFrame]):
    """Write each micro-batch's complete result to its own folder, batch_id=N.

    Nothing earlier is deleted; readers take the newest batch. A replayed
    batch rewrites only its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        result(batch).write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest result written by `_snapshot`; one still being written has no success marker yet and is passed over."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{result_dir}/batch_id=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    batches = [int(status.getPath().getParent().getName().split("=")[1]) for status in found or []]
    if not batches:
        raise ValueError(f"no finished result in {result_dir}")
    return spark.read.parquet(f"{result_dir}/batch_id={max(batches)}")


def _start(
    agg: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool, interval: str,
    result: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_snapshot(result_dir, result))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_daily_sales(
    spark: SparkSession,
    core_path: str,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Revenue and profit per UTC day, kept current as core grows.

    Read the current series with `read_daily_sales(spark, result_dir)`.
    """
    daily = (
        core_stream(spark, core_path, max_files_per_trigger)
        .where(F.col("invoicedate").isNotNull())
        .groupBy(unix_day("invoicedate").alias("day"))
        .agg(F.sum(sale_value()).alias("total_sale"), F.sum("profit").alias("profit"))
        .select("day", F.col("total_sale").cast(REVENUE_TYPE).alias("total_sale"), F.col("profit").cast(PROFIT_SUM_TYPE).alias("profit"))
    )
    return _start(daily, result_dir, checkpoint_dir, available_now, interval)


def read_daily_sales(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_latest(spark, result_dir)


def start_top_products(
    spark: SparkSession,
    core_path: str,
    result_dir: str,
    checkpoint_dir: str,
    k: int = 10,
    available_now: bool = False,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The k best-selling products, kept current as core grows: rank, description, total_quantity.

    The state holds the units of every description, since returns can drop a
    product from the ranking and let another back in; only the ranking is written.
    Read it with `read_latest(spark, result_dir)`.
    """
    lines = filter_described(core_stream(spark, core_path, max_files_per_trigger))
    units = lines.groupBy("description").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    ranking = lambda batch: best_k(batch, "description", "total_quantity", k)
    return _start(units, result_dir, checkpoint_dir, available_now, interval, ranking)


def start_kpi_summary(
    spark: SparkSession,
    core_path: str,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Headline figures kept current as core grows.

    Streaming aggregations cannot count distinct values, so two queries
    run: one global aggregate of the sums and the margin mean, and one that
    keeps each invoice once (`dropDuplicates` state, exact) and counts them.
    Read the result with `read_kpi_summary`.
    """
    stream = core_stream(spark, core_path, max_files_per_trigger)
    sums = stream.agg(
        F.sum(sale_value()).alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("margin").alias("margin_sum"),
        F.count("margin").alias("margin_n"),
    )
    orders = (
        stream.where(F.col("invoice").isNotNull())
        .select("invoice")
        .dropDuplicates(["invoice"])
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return [
        _start(sums, f"{result_dir}/sums", f"{checkpoint_dir}/sums", available_now, interval),
        _start(orders, f"{result_dir}/orders", f"{checkpoint_dir}/orders", available_now, interval),
    ]


def read_kpi_summary(spark: SparkSession, result_dir: str) -> DataFrame:
    """The KPI row from the streamed partial results (zeros before any data)."""
    sums = read_latest(spark, f"{result_dir}/sums").select(
        "revenue", "profit", "margin_sum", "margin_n", F.lit(None).cast("bigint").alias("orders")
    )
    orders = read_latest(spark, f"{result_dir}/orders").select(
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("revenue", "decimal(31,2)"), ("profit", "decimal(20,2)"), ("margin_sum", "decimal(20,4)"), ("margin_n", "bigint")]],
        "orders",
    )
    row = sums.unionByName(orders).agg(*[F.max(c).alias(c) for c in ["revenue", "profit", "margin_sum", "margin_n", "orders"]])
    return row.select(
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("total_revenue"),
        F.coalesce(F.col("profit"), F.lit(0)).cast(PROFIT_SUM_TYPE).alias("total_profit"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        (F.col("margin_sum").cast("double") / F.col("margin_n")).alias("avg_margin"),
    )
