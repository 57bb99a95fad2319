"""Reading a landing folder of point-of-sale CSV files.

Files in one folder may each have their own header: fields in any order,
any case, with extra or missing columns. Reading them all in one CSV scan
with `header=True` would line cells up by position, so the scan instead
reads every file positionally (`header=False`) into a wide row of string
cells, and each file's own first row is used to name its cells.

* A file is read whole by one task (`multiLine=True` makes CSV files
  unsplittable), so its rows are contiguous within a partition and
  `monotonically_increasing_id()` taken at the scan orders them; the
  record number is the distance from the file's header row. With
  `split=True`, many tasks read a file (`tilldeck.sources.split_csv`).
* The per-file header row is found by a hash aggregate of one number per
  file and joined back to the records; it is broadcast only when the
  number of files, known from the listing, is under a fixed bound.
* The read schema is wider than any header, so every ordinary record is
  "short" for the parser, which then keeps the record's raw text in the
  corrupt-record column. That text gives the exact field count (Spark
  reads empty unquoted cells as NULL, so the cells alone cannot tell an
  empty cell from a missing one) and is kept for quarantining bad records.
"""

from __future__ import annotations

import fnmatch
import os
import posixpath
import re
import uuid
from urllib.parse import quote, unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.schema import KNOWN_COLUMNS, REQUIRED_COLUMNS
from tilldeck.session import listing_in_few_tasks, settings
from tilldeck.sources.split_csv import read_records

# Positional cells read per record, unless a header has more fields.
DEFAULT_MAX_FIELDS = 32
# Lines that a header with quoted line breaks may take.
HEADER_LINES = 50
# Files whose header table is broadcast to the record scan (about 1 KB each).
BROADCAST_FILE_LIMIT = 50_000

_CORRUPT = "_raw_record"


def _path_only(location: str) -> str:
    parsed = urlparse(location)
    path = parsed.path if parsed.scheme else location
    return posixpath.normpath(path)


def absolute_folder(folder: str) -> str:
    """A relative folder as seen from the working folder; other locations unchanged."""
    return folder if urlparse(folder).scheme else os.path.abspath(folder)


def _literal_path(uri: str) -> str:
    """The path with its glob characters escaped, so that 'export[1].csv' names itself."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", uri)


def _skipped_by_spark(uri: str) -> bool:
    """Spark's file sources take names that start with '_' and hold no '=' for their own helper files."""
    name = uri.rpartition("/")[2]
    return name.startswith("_") and "=" not in name


def underscore_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The files of `list_landed` whose names start with '_', which Spark's own listing skips."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{re.sub(r'([][{}*?])', chr(92) * 2 + r'1', absolute_folder(folder))}/_*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    files = [(unquote(f.getPath().toUri().toString()), f.getModificationTime(), f.getLen()) for f in found if f.isFile()]
    files = [f for f in files if _skipped_by_spark(f[0]) and fnmatch.fnmatchcase(f[0].rpartition("/")[2], pattern)]
    rows = spark.createDataFrame(files, "file_uri string, landed_ms long, size long")
    return rows.select("file_uri", base_name(F.col("file_uri")).alias("file_name"), F.timestamp_millis("landed_ms").alias("landed_at"), "size")


def _readable(reader, paths: list[str]):
    """(reader, paths) under which Spark reads all `paths`.

    Files that it would skip for their names get other names in a mount table
    that only this reader sees: the whole path, encoded.
    """
    table, known = f"landing-{uuid.uuid4().hex}", []
    for path in paths:
        if _skipped_by_spark(path):
            name = quote(path, safe="")
            reader = reader.option(f"fs.viewfs.mounttable.{table}.link./{name}", quote(path, safe=":/"))
            path = f"viewfs://{table}/{name}"
        known.append(_literal_path(path))
    return reader, known


def _scanned_uri() -> Column:
    """Path of the scanned file, as listed."""
    # The scan reports paths URI-encoded ('a b.csv' as 'a%20b.csv'); the
    # listing does not. Decode ('+' is literal in a path, not a space).
    decode = lambda path: F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    path = decode(F.col("_metadata.file_path"))
    return F.when(path.startswith("viewfs://landing-"), decode(F.substring_index(path, "/", -1))).otherwise(path)


def fields_needed(spark: SparkSession, paths: list[str]) -> int:
    """Cells to read per record so that every header fits: more than the widest header has fields.

    Commas of the first lines are counted; no record is parsed.
    """
    if not paths:
        return DEFAULT_MAX_FIELDS
    reader, known = _readable(spark.read, paths)
    lines = reader.text(known).where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value"
    )
    count = lambda sign: F.length("value") - F.length(F.replace("value", F.lit(sign), F.lit("")))
    first = lines.groupBy("file").agg(F.min("at").alias("first"))
    near = lines.join(F.broadcast(first) if len(paths) <= BROADCAST_FILE_LIMIT else first, "file")
    near = near.where(F.col("at") < F.col("first") + HEADER_LINES).select("file", (F.col("at") - F.col("first")).alias("line"), count(",").alias("commas"), count('"').alias("quotes"))
    # An odd number of quotes means that the header goes on in the next lines.
    goes_on = F.max(F.when(F.col("line") == 0, F.col("quotes") % 2)) == 1
    widths = near.groupBy("file").agg(F.when(goes_on, F.sum("commas")).otherwise(F.max(F.when(F.col("line") == 0, F.col("commas")))).alias("n"))
    return max(DEFAULT_MAX_FIELDS, (widths.agg(F.max("n")).first()[0] or 0) + 2)


def relative_path(uri: Column, base: str | None) -> Column:
    """Path of a file below `base`, or the full URI when no base is given."""
    if base is None:
        return uri
    base_path = _path_only(base).rstrip("/") + "/"
    without_scheme = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(without_scheme.startswith(base_path), F.substring(without_scheme, len(base_path) + 1, 1 << 30)).otherwise(uri)


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def list_landed(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every file directly in `folder` whose name matches `pattern` (case-sensitive).

    Columns: file_uri, file_name, landed_at (modification time), size.
    Only metadata is read, never file contents. Files in sub-folders are
    not picked up.
    """
    folder = absolute_folder(folder)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(
            F.col("path").alias("file_uri"),
            F.col("modificationTime").alias("landed_at"),
            F.col("length").alias("size"),
        )
    )
    folder_path = _path_only(folder).rstrip("/")
    local_path = F.regexp_replace("file_uri", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    parent = F.regexp_extract(local_path, r"^(.*)/[^/]*$", 1)
    return listing.where(parent == F.lit(folder_path)).select(
        "file_uri", base_name(F.col("file_uri")).alias("file_name"), "landed_at", "size"
    ).union(underscore_files(spark, folder, pattern))


def discover_files(spark: SparkSession, folder: str, base: str | None = None, pattern: str = "*.csv") -> DataFrame:
    """The files a load picks up: `file_path` (relative to `base`), name and landing time."""
    files = list_landed(spark, folder, pattern)
    return files.select(relative_path(F.col("file_uri"), base).alias("file_path"), "file_uri", "file_name", "landed_at", "size")


def _field_parts(raw: Column) -> Column:
    """The record's fields with quoted sections neutralised: a non-empty
    quoted field becomes 'Q', an empty one ''. Splitting on ',' is then exact."""
    # A quote opens a section only at the start of a field: inch marks don't.
    filled = r'(^|,)"(?!"(?:,|\z))[^"]*+(?:""[^"]*+)*+"'
    neutral = F.regexp_replace(F.regexp_replace(raw, filled, "$1Q"), r'(^|,)""(?=,|\z)', "$1")
    return F.split(neutral, ",", -1)


#: How cells are told apart, for files and for single records.
CSV_FORMAT = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _field_count(raw: Column) -> Column:
    # Most records hold no quote: their fields are the commas plus one.
    return F.when(~raw.contains('"'), F.length(raw) - F.length(F.replace(raw, F.lit(","), F.lit(""))) + 1).otherwise(
        F.size(_field_parts(raw))
    )


def scan_positional(spark: SparkSession, paths: list[str], max_fields: int = DEFAULT_MAX_FIELDS, split: bool = False) -> DataFrame:
    """Parse CSV files by position, header row included.

    Columns: file_uri, row_id (orders rows within a file, header first),
    cells (array of `max_fields` strings, unquoted; empty cells NULL),
    raw (the record's text; NULL only when it has exactly `max_fields` fields),
    n_fields (number of fields of the record).

    By default one task reads a file whole. With `split`, many tasks read a
    large file, which takes a second pass over its lines.
    """
    cells = [T.StructField(f"c{i}", T.StringType()) for i in range(max_fields)]
    reader, known = _readable(spark.read, paths)
    if split:
        with settings(spark, listing_in_few_tasks(spark)):
            lines = reader.option("lineSep", "\n").text(known)
        lines = lines.select(
            _scanned_uri().alias("file_uri"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_block_length").alias("length"),
            "value",
        )
        raw = F.regexp_replace("raw", "^\ufeff", "")
        records = read_records(lines).select("file_uri", "row_id", F.when(F.col("row_id") == 0, raw).otherwise(F.col("raw")).alias("raw"))
        row = F.from_csv("raw", T.StructType(cells).simpleString()[len("struct<"):-1].replace(":", " "), CSV_FORMAT)
        parsed = records.select("file_uri", "row_id", row.alias("row"), "raw")
        return parsed.select("file_uri", "row_id", F.array("row.*").alias("cells"), "raw", _field_count(F.col("raw")).alias("n_fields"))
    reader = reader.schema(T.StructType([*cells, T.StructField(_CORRUPT, T.StringType())])).options(
        **CSV_FORMAT, header="false", multiLine="true", encoding="UTF-8", columnNameOfCorruptRecord=_CORRUPT
    )
    with settings(spark, listing_in_few_tasks(spark)):
        parsed = reader.csv(known)
    raw = F.col(_CORRUPT)
    return parsed.select(
        _scanned_uri().alias("file_uri"),
        F.monotonically_increasing_id().alias("row_id"),
        F.array(*[F.col(cell.name) for cell in cells]).alias("cells"),
        raw.alias("raw"),
        F.when(raw.isNull(), F.lit(max_fields)).otherwise(_field_count(raw)).alias("n_fields"),
    )


def header_table(positional: DataFrame, max_fields: int = DEFAULT_MAX_FIELDS, n_files: int | None = None) -> DataFrame:
    """One row per file from its first (header) row.

    Columns: file_uri, header_row_id, header_fields (count), raw_names
    (as written, byte-order mark removed), columns (normalised names:
    lowercase, each space replaced by '_', nothing trimmed), and the
    0-based position of the first field of each known column (pos_<name>,
    NULL when absent).
    """
    # The header row is the file's lowest row_id: a hash aggregate of one
    # number per file finds it (no sort of the records), and a join on
    # (file, row_id) picks those rows out.
    header_ids = positional.groupBy("file_uri").agg(F.min("row_id").alias("row_id"))
    if n_files is not None and n_files <= BROADCAST_FILE_LIMIT:
        header_ids = F.broadcast(header_ids)
    first = positional.join(header_ids, ["file_uri", "row_id"]).select(
        "file_uri", F.struct("row_id", "cells", "n_fields").alias("h")
    )
    raw_names = F.transform(
        F.slice(F.col("h.cells"), 1, F.least(F.col("h.n_fields"), F.lit(max_fields))),
        lambda cell, i: F.when(i == 0, F.regexp_replace(F.coalesce(cell, F.lit("")), "^\ufeff", "")).otherwise(
            F.coalesce(cell, F.lit(""))
        ),
    )
    files = first.select(
        "file_uri",
        F.col("h.row_id").alias("header_row_id"),
        F.col("h.n_fields").alias("header_fields"),
        raw_names.alias("raw_names"),
    ).withColumn("columns", F.transform("raw_names", lambda n: F.replace(F.lower(n), F.lit(" "), F.lit("_"))))
    positions = [
        F.nullif(F.array_position("columns", F.lit(name)), F.lit(0)).cast("int") - 1 for name in KNOWN_COLUMNS
    ]
    return files.select(
        "*",
        *[p.alias(f"pos_{name}") for p, name in zip(positions, KNOWN_COLUMNS)],
        F.filter(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: ~F.array_contains("columns", c)).alias(
            "missing_required"
        ),
        F.filter(
            F.array(*[F.lit(c) for c in KNOWN_COLUMNS]),
            lambda c: F.size(F.filter("columns", lambda x: x == c)) > 1,
        ).alias("duplicated"),
    )


def _join_headers(records: DataFrame, headers: DataFrame, n_files: int | None) -> DataFrame:
    if n_files is not None and n_files <= BROADCAST_FILE_LIMIT:
        headers = F.broadcast(headers)
    return records.join(headers, "file_uri")


def read_landing(
    spark: SparkSession,
    paths: list[str],
    base: str | None = None,
    max_fields: int | None = None,
    positional: DataFrame | None = None,
    headers: DataFrame | None = None,
    split: bool = False,
) -> DataFrame:
    """Every record of the given files with its cells named by the file's header.

    One row per data record (header rows excluded). Columns: file_path
    (relative to `base`), file_uri, record_no (from 1), source_file (base
    name), the twelve known columns as raw text (NULL when the header lacks
    the column or the record is too short; empty cells are ''), n_fields,
    header_fields, columns (the file's normalised header), the file's
    header faults (missing_required, duplicated), extra_field (more fields
    than the header and one of the extras non-empty), record_text (the
    record exactly as written).
    """
    max_fields = max_fields or fields_needed(spark, paths)
    if positional is None:
        positional = scan_positional(spark, paths, max_fields, split)
    if headers is None:
        headers = header_table(positional, max_fields, len(paths))
    # Per-file values are computed once per file, not once per record.
    headers = headers.withColumn("file_path", relative_path(F.col("file_uri"), base)).withColumn(
        "source_file", base_name(F.col("file_uri"))
    )
    joined = _join_headers(positional, headers, len(paths)).where(F.col("row_id") > F.col("header_row_id"))

    def cell(name: str) -> Column:
        pos = F.col(f"pos_{name}")
        return F.when(pos.isNull() | (pos >= F.col("n_fields")), F.lit(None).cast("string")).otherwise(
            F.coalesce(F.get(F.col("cells"), pos), F.lit(""))
        )

    parts = _field_parts(F.col("raw"))
    h = F.col("header_fields")
    extra_from_raw = F.exists(F.slice(parts, h + 1, F.greatest(F.col("n_fields") - h, F.lit(1))), lambda x: x != "")
    extra_from_cells = F.exists(
        F.slice(F.col("cells"), h + 1, F.greatest(F.lit(max_fields) - h, F.lit(1))), lambda x: F.coalesce(x, F.lit("")) != ""
    )
    extra = (F.col("n_fields") > h) & F.when(F.col("raw").isNotNull(), extra_from_raw).otherwise(extra_from_cells)
    rebuilt = F.concat_ws(
        ",",
        F.transform(
            F.slice(F.col("cells"), 1, F.col("n_fields")),
            lambda x: F.when(
                F.coalesce(x, F.lit("")).rlike('[",\n\r]'), F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
            ).otherwise(F.coalesce(x, F.lit(""))),
        ),
    )
    return joined.select(
        "file_path",
        "file_uri",
        (F.col("row_id") - F.col("header_row_id")).alias("record_no"),
        "source_file",
        *[cell(name).alias(name) for name in KNOWN_COLUMNS],
        F.col("n_fields").cast("int").alias("n_fields"),
        F.col("header_fields").cast("int").alias("header_fields"),
        "columns",
        "missing_required",
        "duplicated",
        extra.alias("extra_field"),
        F.coalesce(F.col("raw"), rebuilt).alias("record_text"),
    )


def header_fields(spark: SparkSession, paths: list[str], base: str | None = None, max_fields: int | None = None,
                  positional: DataFrame | None = None) -> DataFrame:
    """Per file and header field: file_path, position (from 1), raw_name, column_name, known."""
    max_fields = max_fields or fields_needed(spark, paths)
    if positional is None:
        positional = scan_positional(spark, paths, max_fields)
    headers = header_table(positional, max_fields, len(paths))
    return headers.select(
        relative_path(F.col("file_uri"), base).alias("file_path"),
        F.posexplode(F.arrays_zip("raw_names", "columns")).alias("i", "f"),
    ).select(
        "file_path",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("f.raw_names").alias("raw_name"),
        F.col("f.columns").alias("column_name"),
        F.col("f.columns").isin(*KNOWN_COLUMNS).alias("known"),
    )


def file_headers(spark: SparkSession, paths: list[str], base: str | None = None, max_fields: int | None = None,
                 positional: DataFrame | None = None) -> DataFrame:
    """One row per file: file_path, file_uri, columns, header_fields, missing_required, duplicated."""
    max_fields = max_fields or fields_needed(spark, paths)
    if positional is None:
        positional = scan_positional(spark, paths, max_fields)
    headers = header_table(positional, max_fields, len(paths))
    return headers.select(
        relative_path(F.col("file_uri"), base).alias("file_path"),
        "file_uri",
        "columns",
        "header_fields",
        "missing_required",
        "duplicated",
    )
