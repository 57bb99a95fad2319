"""Inspection queries over a landing folder: what a load would read and why.

They share the load's own building blocks (`tilldeck.sources.landing`,
`tilldeck.operators.validate`), so what they report is what a load does.
`files` arguments are file URIs, as `picked_files` or `every_file` list them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilldeck.functions.keys import line_item_id
from tilldeck.operators import validate as V
from tilldeck.schema import CORE_SCHEMA, CORE_TABLE, KNOWN_COLUMNS, MEASURE_TYPES, REQUIRED_COLUMNS, TEXT_COLUMNS
from tilldeck.sources import landing as L
from tilldeck.sources.tables import read_table, table_path


def picked_files(spark: SparkSession, landing_dir: str) -> list[str]:
    """URIs of the files a load picks up (directly in the folder, '*.csv')."""
    return [r["file_uri"] for r in L.list_landed(spark, landing_dir).select("file_uri").collect()]


def every_file(spark: SparkSession, root: str) -> list[str]:
    """URIs of every file below `root`, whatever its name or sub-folder."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    found = [r["path"] for r in listing.collect()]
    folders = {root.rstrip("/")} | {path.rpartition("/")[0] for path in found}
    return found + [r["file_uri"] for folder in sorted(folders) for r in L.underscore_files(spark, folder, "*").collect()]


def discover_files(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    return L.discover_files(spark, landing_dir, base).select("file_path")


def normalize_headers(spark: SparkSession, files: list[str], base: str | None = None) -> DataFrame:
    return L.header_fields(spark, files, base)


def csv_scan(spark: SparkSession, files: list[str], base: str | None = None) -> DataFrame:
    """Raw text cells of the twelve known columns per record, by each file's header."""
    return L.read_landing(spark, files, base).select("file_path", "record_no", *KNOWN_COLUMNS, "n_fields")


def tag_source_file(spark: SparkSession, files: list[str], base: str | None = None) -> DataFrame:
    return L.read_landing(spark, files, base).select("file_path", "record_no", "source_file")


def _picked_records(spark: SparkSession, landing_dir: str, base: str | None) -> DataFrame:
    return L.read_landing(spark, picked_files(spark, landing_dir), base)


def union_files(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    """Records of all picked-up files, lined up by column name."""
    return _picked_records(spark, landing_dir, base).select("file_path", "record_no", *KNOWN_COLUMNS, "source_file")


def schema_variants(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    """Distinct normalised header layouts: columns, files, has_required."""
    headers = L.file_headers(spark, picked_files(spark, landing_dir), base)
    return headers.groupBy("columns").agg(F.count(F.lit(1)).alias("files")).select(
        "columns",
        "files",
        F.forall(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: F.array_contains("columns", c)).alias(
            "has_required"
        ),
    )


def project_known_columns(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    """Per picked-up file and known column: whether the file supplies it."""
    headers = L.file_headers(spark, picked_files(spark, landing_dir), base)
    return headers.select(
        "file_path",
        F.explode(F.array(*[F.lit(c) for c in KNOWN_COLUMNS])).alias("column_name"),
        "columns",
    ).select("file_path", "column_name", F.array_contains("columns", F.col("column_name")).alias("present"))


def _typed(spark: SparkSession, landing_dir: str, base: str | None, null_label: str = "Unknown") -> DataFrame:
    return V.with_typed_cells(_picked_records(spark, landing_dir, base), null_label)


def fill_strings(spark: SparkSession, landing_dir: str, base: str | None = None, null_label: str = "Unknown") -> DataFrame:
    return _typed(spark, landing_dir, base, null_label).select(
        "file_path", "record_no", *[F.col(f"t_{c}").alias(c) for c in TEXT_COLUMNS]
    )


def coerce_quantity(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    return (
        _typed(spark, landing_dir, base)
        .where(F.col("quantity").isNotNull())
        .select("file_path", "record_no", F.col("quantity").alias("raw"), F.col("t_quantity").alias("quantity"),
                F.col("q_overflow").alias("overflow"))
    )


def coerce_measures(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    return _typed(spark, landing_dir, base).select(
        "file_path", "record_no", *[F.col(f"t_{m}").alias(m) for m in MEASURE_TYPES], F.col("m_overflow").alias("overflow")
    )


def parse_invoice_date(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    return (
        _typed(spark, landing_dir, base)
        .where(F.col("invoicedate").isNotNull())
        .select("file_path", "record_no", F.col("invoicedate").alias("raw"), F.col("t_invoicedate").alias("invoicedate"),
                F.col("date_valid").alias("valid"))
    )


def _checked(spark: SparkSession, landing_dir: str, base: str | None, null_label: str = "Unknown") -> DataFrame:
    return V.checked_records(_picked_records(spark, landing_dir, base), null_label)


def enforce_types(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    return V.enforce_types(_checked(spark, landing_dir, base))


def quarantine_records(spark: SparkSession, landing_dir: str, base: str | None = None) -> DataFrame:
    return V.quarantine_records(_checked(spark, landing_dir, base))


def accepted_records(spark: SparkSession, landing_dir: str, base: str | None = None, null_label: str = "Unknown") -> DataFrame:
    """The checked records of files that a load accepts.

    A file is refused when its header lacks a required column or repeats a
    known one, or when any of its records breaks a rule; the file-wide
    verdict is a window over the file's records, so the files are read once.
    """
    checked = _checked(spark, landing_dir, base, null_label)
    bad_record = (F.size("reasons") > 0).cast("int")
    bad_header = ((F.size("missing_required") > 0) | (F.size("duplicated") > 0)).cast("int")
    file_bad = F.max(F.greatest(bad_record, bad_header)).over(Window.partitionBy("file_path"))
    return checked.withColumn("_file_bad", file_bad).where(F.col("_file_bad") == 0)


def clean_records(spark: SparkSession, landing_dir: str, base: str | None = None, null_label: str = "Unknown") -> DataFrame:
    """Typed staging rows of the records of accepted files."""
    return V.clean_rows(accepted_records(spark, landing_dir, base, null_label))


#: What a later version of a sale may correct.
CORRECTED = ("quantity", "invoicedate", "price", "margin", "profit")


def reconcile_core(spark: SparkSession, landing_dir: str, warehouse_dir: str, base: str | None = None) -> DataFrame:
    """Sales whose newest landed version isn't in core: line_item_id, status, source_file, source_row, sale_change.

    Core keeps the first version of a sale, so later corrections never reach
    it, and files may have been missed. `status` is 'missing' or 'changed';
    `sale_change` is what core's revenue would gain. The newest version is the
    one in the file that landed last, and the last one in it.
    """
    landed = L.discover_files(spark, landing_dir, base).select("file_path", "landed_at")
    rows = V.clean_rows(accepted_records(spark, landing_dir, base), keep=("file_path",)).join(landed, "file_path")
    rows = rows.withColumn("line_item_id", line_item_id("invoice", "stockcode"))
    place = F.row_number().over(Window.partitionBy("line_item_id").orderBy(*map(F.desc, ("landed_at", "file_path", "source_row"))))
    newest = rows.withColumn("place", place).where("place = 1").select("line_item_id", F.struct("source_file", "source_row", *CORRECTED).alias("new"))
    core = read_table(spark, table_path(warehouse_dir, CORE_TABLE), CORE_SCHEMA).select("line_item_id", F.struct(*CORRECTED).alias("old"))
    # One join: each further use of the landed rows would read all files again.
    both = newest.join(core, "line_item_id", "left")
    missing = F.col("old").isNull()
    sale = lambda row: F.coalesce((F.col(f"{row}.quantity") * F.col(f"{row}.price")), F.lit(0))
    return both.where(missing | ~F.col("new").dropFields("source_file", "source_row").eqNullSafe(F.col("old"))).select(
        "line_item_id",
        F.when(missing, "missing").otherwise("changed").alias("status"),
        "new.source_file",
        "new.source_row",
        (sale("new") - sale("old")).cast("decimal(22,2)").alias("sale_change"),
    )


def sales_history(spark: SparkSession, landing_dir: str, warehouse_dir: str, base: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """Every version of each sale with the period it was valid, so that figures can be restated as of any day.

    The first version is core's, valid from ever (NULL); files change it in the
    order they landed. A row that corrects nothing starts no version, and of a
    sale's rows landed at one instant the last one counts. `landed` (file_path,
    landed_at) gives landing times more exact than the milliseconds of the files'.
    """
    if landed is None:
        landed = L.discover_files(spark, landing_dir, base).select("file_path", "landed_at")
    rows = V.clean_rows(accepted_records(spark, landing_dir, base), keep=("file_path",)).join(landed, "file_path")
    corrections = rows.groupBy(line_item_id("invoice", "stockcode").alias("line_item_id"), F.col("landed_at").alias("valid_from")).agg(
        F.max_by(F.struct(*CORRECTED), F.struct("source_file", "source_row")).alias("sale")
    )
    core = read_table(spark, table_path(warehouse_dir, CORE_TABLE), CORE_SCHEMA)
    loaded = core.select("line_item_id", F.lit(None).cast("timestamp").alias("valid_from"), F.struct(*CORRECTED).alias("sale"))
    in_time = Window.partitionBy("line_item_id").orderBy(F.asc_nulls_first("valid_from"))
    versions = loaded.union(corrections).withColumn("before", F.lag("sale").over(in_time)).where(~F.col("sale").eqNullSafe(F.col("before")))
    return versions.select(
        "line_item_id", F.row_number().over(in_time).alias("version"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "sale.*"
    )
