"""The warehouse: a folder of Parquet tables.

`warehouse_lines` (core) holds one row per line_item_id and is only ever
appended to; `staged_lines` (staging) holds the cleaned rows of the load in
flight. Plain Parquet enforces no key, so the loader keeps core unique by
anti-joining every batch against it; there must be one loader at a time.
Bad records and rejected files of each load are kept in their own tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.schema import (
    CORE_COLUMNS,
    CORE_SCHEMA,
    CORE_TABLE,
    QUARANTINE_TABLE,
    REJECTED_TABLE,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    STAGING_TABLE,
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("record_text", T.StringType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


_PROBE = T.StructType([T.StructField("_probe", T.StringType())])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (a file listing only; no data is read)."""
    try:
        spark.read.schema(_PROBE).parquet(path)
        return True
    except AnalysisException:
        return False


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` was completed; a failed one leaves its folder without the success marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


class Warehouse:
    """Core, staging and quarantine tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.core_path = table_path(self.root, CORE_TABLE)
        self.staging_path = table_path(self.root, STAGING_TABLE)
        self.quarantine_path = table_path(self.root, QUARANTINE_TABLE)
        self.rejected_path = table_path(self.root, REJECTED_TABLE)

    # -- creation -------------------------------------------------------
    def _create_empty(self, path: str, schema: T.StructType) -> None:
        if not exists(self.spark, path):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

    def create(self) -> "Warehouse":
        """Create staging, core and the audit tables if they do not exist."""
        self._create_empty(self.core_path, CORE_SCHEMA)
        self._create_empty(self.staging_path, STAGING_SCHEMA)
        self._create_empty(self.quarantine_path, QUARANTINE_SCHEMA)
        self._create_empty(self.rejected_path, REJECTED_SCHEMA)
        return self

    # -- reads ----------------------------------------------------------
    def core(self) -> DataFrame:
        """The whole core table with its typed columns (a fresh listing each call)."""
        return read_table(self.spark, self.core_path, CORE_SCHEMA)

    def staging(self) -> DataFrame:
        return read_table(self.spark, self.staging_path, STAGING_SCHEMA)

    def quarantine(self) -> DataFrame:
        return read_table(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def rejected(self) -> DataFrame:
        return read_table(self.spark, self.rejected_path, REJECTED_SCHEMA)

    # -- writes ---------------------------------------------------------
    def append_core(self, rows: DataFrame) -> None:
        rows.select(*CORE_COLUMNS).write.mode("append").parquet(self.core_path)

    def append_staging(self, rows: DataFrame) -> None:
        """Append cleaned rows to staging, duplicates included (positional columns fixed by a select)."""
        rows.select(*STAGING_COLUMNS).write.mode("append").parquet(self.staging_path)

    def truncate_staging(self) -> None:
        """Empty staging; call only after the promotion to core has committed."""
        self.spark.createDataFrame([], STAGING_SCHEMA).write.mode("overwrite").parquet(self.staging_path)

    def append_quarantine(self, rows: DataFrame, load_id: str) -> None:
        """Add a load's bad records; those that a replay brings again are already there."""
        known = self.quarantine().where(F.col("load_id") == load_id)
        rows.join(known, ["file_path", "record_no", "reason"], "left_anti").select(
            F.lit(load_id).alias("load_id"), "file_path", "record_no", "reason", "record_text"
        ).write.mode("append").parquet(self.quarantine_path)

    def append_rejected(self, rows: DataFrame, load_id: str) -> None:
        """Add a load's rejected files, each once per reason however often the load is replayed."""
        known = self.rejected().where(F.col("load_id") == load_id)
        rows.join(known, ["file_path", "reason"], "left_anti").select(
            F.lit(load_id).alias("load_id"), "file_path", "reason", "records"
        ).write.mode("append").parquet(self.rejected_path)

    def run_dir(self, load_id: str) -> str:
        """Folder for one load's intermediate tables."""
        return f"{self.root}/_loads/{load_id}"
