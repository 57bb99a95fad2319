"""Copying core rows to and from an external SQL database over JDBC.

Writes go out in parallel batches (`batchsize` rows per round trip, at
most `write_partitions` open connections); reads come back in parallel
slices of invoicedate, bounded by the column's range, with undated rows
in the first slice. Column types are declared on create so decimals keep
their scale and text its length limits; timestamps travel as instants.

The caller supplies the JDBC URL, driver class and credentials; the
driver's jar must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldeck.schema import CORE_COLUMNS, CORE_SCHEMA

# Column types for a table the writer creates (lengths as in the warehouse).
CORE_TABLE_COLUMN_TYPES = (
    "line_item_id VARCHAR(100), invoice VARCHAR(50), stockcode VARCHAR(50), customer_id VARCHAR(50), "
    "country VARCHAR(100), category VARCHAR(100)"
)


def write_core(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    write_partitions: int = 8,
) -> None:
    """Append core rows to `table`, creating it with the warehouse's types if needed."""
    (
        rows.select(*CORE_COLUMNS)
        .coalesce(write_partitions)
        .write.mode("append")
        .option("batchsize", str(batch_size))
        .option("createTableColumnTypes", CORE_TABLE_COLUMN_TYPES)
        .option("numPartitions", str(write_partitions))
        .jdbc(url, table, properties=properties)
    )


def read_core(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    slices: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read core rows back in parallel slices of invoicedate, typed as in the warehouse."""
    props = {**properties, "fetchsize": str(fetch_size)}
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN(invoicedate) AS lo, MAX(invoicedate) AS hi FROM {table}) bounds",
        properties=props,
    ).collect()[0]
    if bounds["lo"] is None or bounds["lo"] == bounds["hi"]:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column="invoicedate",
            lowerBound=str(bounds["lo"]),
            upperBound=str(bounds["hi"]),
            numPartitions=slices,
            properties=props,
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CORE_SCHEMA.fields])
