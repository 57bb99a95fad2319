"""Continuous loading: new files in the landing folder flow into core.

The landing folder is read as a Structured Streaming file source of file
paths only (`binaryFile`, contents never read by the stream itself).
Each micro-batch hands its new files, in landing order, to the batch
loader, so header handling, rejection and deduplication are exactly those
of a batch load. The stream's checkpoint records which files were
processed; core records which keys exist. A restart resumes after the last
committed batch; a batch replayed after a failure reuses the rows it
already chose to insert, so counts and core stay the same.

A file rewritten in place is not read again (the file source tracks
paths); deliver corrections under a new name or run a batch load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tilldeck.plans.load import FILES_PER_LOAD, LandedFile, LoadReport, files_digest, load_files
from tilldeck.session import listing_in_few_tasks
from tilldeck.sources.landing import DEFAULT_MAX_FIELDS, _path_only, absolute_folder, base_name, relative_path, underscore_files
from tilldeck.sources.tables import Warehouse, exists, finished

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Files older than this (relative to the newest seen) would be ignored by
# the file source; landed files can carry old modification times.
MAX_FILE_AGE = "36500d"


def new_files_stream(spark: SparkSession, landing_dir: str, pattern: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of newly landed file paths with their modification time."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select(F.col("path").alias("file_uri"), F.col("modificationTime").alias("landed_at"))


def underscore_files_of_batch(spark: SparkSession, wh: Warehouse, landing_dir: str, base: str | None, batch: str) -> list[LandedFile]:
    """Files named '_...' that no earlier batch took; the stream's file source skips them, so they join its batches.

    A batch's choice is stored before it is loaded, and a replay takes the same files.
    """
    path = f"{wh.root}/_loads/underscore/{batch}.parquet"
    if not finished(spark, path):
        found = underscore_files(spark, landing_dir).select(
            "file_uri", relative_path(F.col("file_uri"), base).alias("file_path"), "file_name", "landed_at"
        )
        if exists(spark, f"{wh.root}/_loads/underscore/*"):
            found = found.join(spark.read.schema(found.schema).parquet(f"{wh.root}/_loads/underscore/*"), ["file_uri", "landed_at"], "left_anti")
        files = found.collect()
        if not files:
            return []
        spark.createDataFrame(files, found.schema).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).collect()
    return [LandedFile(r["file_uri"], r["file_path"], r["file_name"], r["landed_at"]) for r in rows]


def start_incremental_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    checkpoint_dir: str,
    base: str | None = None,
    available_now: bool = False,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = FILES_PER_LOAD,
    null_label: str = "Unknown",
    max_fields: int = DEFAULT_MAX_FIELDS,
    after_load: Callable[[LoadReport], None] | None = None,
) -> StreamingQuery:
    """Start the continuous load; returns the running query.

    `after_load` is called with each batch's report before the batch counts as
    processed; a replayed batch calls it again with the same load id.

    `available_now=True` processes everything present and stops; otherwise
    a micro-batch runs every `interval`. `max_files_per_trigger` bounds a
    micro-batch (and the file list its driver holds) when a backlog lands.
    """
    wh = Warehouse(spark, warehouse_dir).create()
    landing_dir = absolute_folder(landing_dir)
    folder = _path_only(landing_dir).rstrip("/")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        local = F.regexp_replace("file_uri", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
        rows = (
            batch.where(F.regexp_extract(local, r"^(.*)/[^/]*$", 1) == F.lit(folder))
            .select("file_uri", relative_path(F.col("file_uri"), base).alias("file_path"),
                    base_name(F.col("file_uri")).alias("file_name"), "landed_at")
            .collect()
        )
        files = [LandedFile(r["file_uri"], r["file_path"], r["file_name"], r["landed_at"]) for r in rows]
        files += underscore_files_of_batch(spark, wh, landing_dir, base, f"{batch_id:010d}-{files_digest(files)}")
        files.sort(key=lambda f: (f.landed_at, f.file_path))
        # Named by its files too: another checkpoint's batch of the same number is another load.
        load_id = f"stream-{batch_id:010d}-{files_digest(files)}"
        report = load_files(spark, wh, files, base, load_id, null_label, max_fields, arrival_order=True)
        if after_load and files:
            after_load(report)

    writer = (
        new_files_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    # The query lists each batch's files as long as it runs, so this setting stays.
    for key, value in listing_in_few_tasks(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return writer.start()


def stream_load_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per-file outcome of every stream batch so far, in the order files appeared."""
    root = Warehouse(spark, warehouse_dir).root
    return spark.read.parquet(f"{root}/_loads/stream-*/audit.parquet").select(
        "file_path", "landed_at", "status", "rows_staged", "rows_inserted"
    )
