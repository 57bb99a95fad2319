"""Loading landed CSV files into the warehouse.

One load: discover files -> parse each by its own header -> clean and
check -> reject bad files whole (reasons and bad records kept) -> append
the rest to staging -> keep the first staged row per key -> insert the keys
core lacks -> empty staging. A rerun over the same files inserts nothing.

Only file paths, per-file counts and reasons reach the driver; they grow
with the number of files, which the file listing holds on the driver
anyway. The parsed files are persisted for the load's few passes (header
table, per-file checks, staging write); a lost executor's share is
re-parsed from the files. The rows to insert are written to the load's own
folder before core is touched, so a repeated or resumed load reuses them
and core never receives a key twice.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.operators.dedup import (
    BROADCAST_KEY_LIMIT,
    STAGED_ORDER,
    dedup_first_wins,
    insert_if_absent,
    key_ranges,
    with_line_item_id,
    within_ranges,
)
from tilldeck.operators.validate import checked_records, clean_rows, for_staging, quarantine_records
from tilldeck.schema import (
    CORE_COLUMNS,
    CORE_SCHEMA,
    REASON_BAD_DATE,
    REASON_DUPLICATE_COLUMN,
    REASON_EXTRA_FIELD,
    REASON_MISSING_COLUMN,
    REASON_OVERFLOW,
    REASON_TOO_LONG,
)
from tilldeck.session import settings
from tilldeck.sources.landing import DEFAULT_MAX_FIELDS, discover_files, header_table, read_landing, scan_positional
from tilldeck.sources.tables import Warehouse, finished


RECORD_REASONS = (REASON_BAD_DATE, REASON_OVERFLOW, REASON_TOO_LONG, REASON_EXTRA_FIELD)

# All checks of a record in one generated function are more than the JVM compiles well.
CHECK_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}


@dataclass
class LandedFile:
    file_uri: str
    file_path: str
    file_name: str
    landed_at: datetime | None


@dataclass
class FileOutcome:
    file_path: str
    landed_at: datetime | None
    status: str
    rows_staged: int
    rows_inserted: int
    reasons: dict = field(default_factory=dict)


@dataclass
class LoadReport:
    load_id: str
    files: list[FileOutcome]
    rows_staged: int
    rows_inserted: int
    core_rows: int

    @property
    def files_found(self) -> int:
        return len(self.files)

    def audit(self, spark: SparkSession) -> DataFrame:
        """Per picked-up file: status, rows staged, rows inserted, core rows after the load."""
        rows = [(f.file_path, f.landed_at, f.status, f.rows_staged, f.rows_inserted, self.core_rows) for f in self.files]
        return spark.createDataFrame(
            rows,
            "file_path string, landed_at timestamp, status string, rows_staged bigint, rows_inserted bigint, core_rows bigint",
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row: files_found, rows_staged, rows_inserted, core_rows."""
        return spark.createDataFrame(
            [(self.files_found, self.rows_staged, self.rows_inserted, self.core_rows)],
            "files_found bigint, rows_staged bigint, rows_inserted bigint, core_rows bigint",
        )


def new_load_id(prefix: str = "load") -> str:
    return f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def list_files(spark: SparkSession, landing_dir: str, base: str | None = None, since: datetime | None = None) -> list[LandedFile]:
    """Files a load picks up, in landing order (time, then path)."""
    files = discover_files(spark, landing_dir, base)
    if since is not None:
        files = files.where(F.col("landed_at") >= F.lit(since))
    rows = files.select("file_uri", "file_path", "file_name", "landed_at").collect()
    found = [LandedFile(r["file_uri"], r["file_path"], r["file_name"], r["landed_at"]) for r in rows]
    return sorted(found, key=lambda f: (f.landed_at or datetime.min, f.file_path))


@dataclass
class StageOutcome:
    staged_per_file: dict
    rejected: dict  # file_path -> {reason: records}


def stage_files(
    spark: SparkSession,
    wh: Warehouse,
    files: list[LandedFile],
    base: str | None,
    load_id: str,
    null_label: str = "Unknown",
    max_fields: int = DEFAULT_MAX_FIELDS,
    split: bool = False,
    resubmit: bool = False,
) -> StageOutcome:
    """Parse, check and stage the given files; rejected files go to the audit tables.

    With `resubmit`, a bad record is left out and does not reject its file.

    Jobs: the header table (one row per file), per-file record checks (one
    row per file), the staging append, and the quarantine append when a
    record is bad. The parsed and checked records are persisted for them.
    """
    paths = [f.file_uri for f in files]
    positional = scan_positional(spark, paths, max_fields, split).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        header_rows = header_table(positional, max_fields, len(paths)).collect()
        headers = {r["file_uri"]: r for r in header_rows}
        too_wide = [uri for uri, h in headers.items() if h["header_fields"] >= max_fields]
        if too_wide:  # read again, wide enough for the widest header
            widest = max(headers[uri]["header_fields"] for uri in too_wide)
            return stage_files(spark, wh, files, base, load_id, null_label, widest + 1, split, resubmit)
        rejected: dict = {}
        for f in files:
            h = headers.get(f.file_uri)
            if h is None or h["missing_required"]:
                rejected.setdefault(f.file_path, {})[REASON_MISSING_COLUMN] = 0
            if h is not None and h["duplicated"]:
                rejected.setdefault(f.file_path, {})[REASON_DUPLICATE_COLUMN] = 0
        # The header table is one row per file and already on the driver: reuse it.
        header_df = spark.createDataFrame(header_rows, header_table(positional, max_fields).schema)
        records = read_landing(spark, paths, base, max_fields, positional, header_df)
        with settings(spark, CHECK_SETTINGS):
            checked = for_staging(checked_records(records, null_label)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            stats = checked.groupBy("file_path").agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.size("reasons") > 0).alias("bad_records"),
                *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in RECORD_REASONS],
            )
            with settings(spark, CHECK_SETTINGS):
                stats = stats.collect()
            counts = {}
            any_bad_record = any(r["bad_records"] for r in stats)
            for r in stats:
                # Files that are not rejected stage all their good records.
                counts[r["file_path"]] = r["records"] - r["bad_records"]
                for reason in RECORD_REASONS:
                    if r[reason] and not resubmit:
                        rejected.setdefault(r["file_path"], {})[reason] = r[reason]
            bad = list(rejected)
            accepted = checked.where(~F.col("file_path").isin(bad)) if bad else checked
            wh.append_staging(clean_rows(accepted.where(F.size("reasons") == 0)))
            if any_bad_record:
                wh.append_quarantine(quarantine_records(checked.where(F.size("reasons") > 0)), load_id)
            if bad:
                wh.append_rejected(
                    spark.createDataFrame(
                        [(path, reason, n) for path, reasons in rejected.items() for reason, n in reasons.items()],
                        "file_path string, reason string, records bigint",
                    ),
                    load_id,
                )
        finally:
            checked.unpersist()
    finally:
        positional.unpersist()
    staged = {f.file_path: (0 if f.file_path in rejected else counts.get(f.file_path, 0)) for f in files}
    return StageOutcome(staged_per_file=staged, rejected=rejected)


# Files of one load. Every load looks its keys up in core, so a backlog takes few
# loads; the driver holds a few KB for each file of a load.
FILES_PER_LOAD = 20_000

# Rows per Parquet file appended to core (about 50-100 MB of sales lines).
CORE_ROWS_PER_FILE = 1_000_000

INSERTS_SCHEMA = T.StructType(
    CORE_SCHEMA.fields + [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())]
)


@dataclass
class PromoteOutcome:
    rows_inserted: int
    inserted_per_file: dict
    staged_before: int


def files_digest(files: list[LandedFile]) -> str:
    """Short name of a set of files as they landed."""
    return hashlib.sha256("\n".join(sorted(f"{f.file_uri} {f.landed_at}" for f in files)).encode()).hexdigest()[:16]


def promote_staging(
    spark: SparkSession,
    wh: Warehouse,
    load_id: str,
    file_order: dict[str, int] | None = None,
    source: str | None = None,
) -> PromoteOutcome:
    """Staging -> core: first row per key, insert keys core lacks, then empty staging.

    `file_order` ranks source files (base names) when the batch's arrival
    order is not their name order (a stream); by default rows are taken in
    source_file, then source_row order. The rows to insert are written to
    the load's folder first; when that folder already holds them (a replay
    of the same load), they are reused and only keys still absent from core
    are appended. A replay has the load id and the `source` of the first try:
    a name for what was staged, by default a checksum of staging's rows. A load
    id may so be used again for other files. Staging is emptied only after
    core's append committed.
    """
    staged = wh.staging()
    # All of staging counts, rows left by an interrupted load included.
    content = staged.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*staged.columns).cast("decimal(38,0)")).alias("sum")).first()
    staged_before = content.n
    inserts_path = f"{wh.run_dir(load_id)}/inserts-{source or f'{content.n}-{content.sum or 0}'}.parquet"
    replay = finished(spark, inserts_path)
    if not replay:
        order: tuple = STAGED_ORDER
        if file_order:
            ranks = spark.createDataFrame(list(file_order.items()), "source_file string, file_rank int")
            staged = staged.join(F.broadcast(ranks), "source_file", "left").withColumn(
                "file_rank", F.coalesce("file_rank", F.lit(1 << 30))
            )
            order = ("file_rank", "source_file", "source_row")
        # Distinct keys are at most the staged rows: that bound decides the broadcast.
        first = dedup_first_wins(staged, order, keep=["source_file", "source_row"])
        # Persisted, or Spark would build the key again for every range it tests.
        core, keys = wh.core(), with_line_item_id(staged).select("line_item_id").distinct().persist()
        if staged_before <= BROADCAST_KEY_LIMIT:  # a larger batch has keys nearly everywhere
            core = within_ranges(core, key_ranges(keys))
        insert_if_absent(first, core, staged_before, keys).write.mode("overwrite").parquet(inserts_path)
        keys.unpersist()
    inserts = spark.read.schema(INSERTS_SCHEMA).parquet(inserts_path)
    per_file = {r["source_file"]: r["n"] for r in inserts.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    to_core = inserts
    if replay:
        to_core = inserts.join(wh.core().select("line_item_id"), "line_item_id", "left_anti")
    # Frequent small loads would litter core with tiny files: size the append.
    files_out = max(1, -(-sum(per_file.values()) // CORE_ROWS_PER_FILE))
    # Sorted files let later loads skip the parts of core without their keys.
    wh.append_core(to_core.select(*CORE_COLUMNS).coalesce(files_out).sortWithinPartitions("line_item_id"))
    wh.truncate_staging()
    return PromoteOutcome(rows_inserted=sum(per_file.values()), inserted_per_file=per_file, staged_before=staged_before)


def load_files(
    spark: SparkSession,
    wh: Warehouse,
    files: list[LandedFile],
    base: str | None = None,
    load_id: str | None = None,
    null_label: str = "Unknown",
    max_fields: int = DEFAULT_MAX_FIELDS,
    arrival_order: bool = False,
    split: bool = False,
    resubmit: bool = False,
) -> LoadReport:
    """Stage and promote the given files as one load (see `batch_load`)."""
    load_id = load_id or new_load_id()
    wh.create()
    if not files:
        return LoadReport(load_id, [], 0, 0, wh.core().count())
    staged = stage_files(spark, wh, files, base, load_id, null_label, max_fields, split, resubmit)
    order = {f.file_name: i for i, f in enumerate(files)} if arrival_order else None
    promoted = promote_staging(spark, wh, load_id, order, files_digest(files))
    core_rows = wh.core().count()
    outcomes = [
        FileOutcome(
            file_path=f.file_path,
            landed_at=f.landed_at,
            status="rejected" if f.file_path in staged.rejected else "loaded",
            rows_staged=staged.staged_per_file.get(f.file_path, 0),
            rows_inserted=0 if f.file_path in staged.rejected else promoted.inserted_per_file.get(f.file_name, 0),
            reasons=staged.rejected.get(f.file_path, {}),
        )
        for f in files
    ]
    report = LoadReport(load_id, outcomes, sum(o.rows_staged for o in outcomes), promoted.rows_inserted, core_rows)
    report.audit(spark).write.mode("overwrite").parquet(f"{wh.run_dir(load_id)}/audit.parquet")
    return report


def batch_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    base: str | None = None,
    since: datetime | None = None,
    null_label: str = "Unknown",
    max_fields: int = DEFAULT_MAX_FIELDS,
    load_id: str | None = None,
    split: bool = False,
    files_per_load: int = FILES_PER_LOAD,
    resubmit: bool = False,
) -> LoadReport:
    """Load every picked-up file of `landing_dir` (landed at or after `since`) into the warehouse.

    A rerun over the same files inserts nothing. `split` lets many tasks read
    one large file.

    `resubmit` recovers the sales that rejected files hold back: files that an
    earlier load rejected for some of their records are loaded without these.
    The records left out stay in quarantine with their reasons, and the landed
    files stay as they are. Files with a faulty header stay rejected.
    """
    wh = Warehouse(spark, warehouse_dir).create()
    files = list_files(spark, landing_dir, base, since)
    if resubmit:
        rejected = wh.rejected().where(F.col("reason").isin(*RECORD_REASONS)).select("file_path").distinct().collect()
        paths = {r["file_path"] for r in rejected}
        files = [f for f in files if f.file_path in paths]
    if len(files) <= files_per_load:
        return load_files(spark, wh, files, base, load_id, null_label, max_fields, split=split, resubmit=resubmit)
    # A backlog is loaded in chunks of files taken in name order: a key's first
    # row by source file then row lands with the earliest chunk holding it, so
    # the result equals one load, while each load's file metadata stays bounded.
    load_id = load_id or new_load_id()
    ordered = sorted(files, key=lambda f: (f.file_name, f.file_path))
    reports = [
        load_files(spark, wh, ordered[i : i + files_per_load], base, f"{load_id}-{i // files_per_load:05d}",
                   null_label, max_fields, split=split, resubmit=resubmit)
        for i in range(0, len(ordered), files_per_load)
    ]
    by_path = {o.file_path: o for r in reports for o in r.files}
    return LoadReport(
        load_id,
        [by_path[f.file_path] for f in files],
        sum(r.rows_staged for r in reports),
        sum(r.rows_inserted for r in reports),
        reports[-1].core_rows,
    )


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_staged", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("core_rows", T.LongType()),
    ]
)


def load_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per-file outcome of every load so far: load_id, file_path, landed_at,
    status, rows_staged, rows_inserted, and core_rows after that load."""
    wh = Warehouse(spark, warehouse_dir)
    audits = spark.read.schema(AUDIT_SCHEMA).parquet(f"{wh.root}/_loads/*/audit.parquet")
    load_id = F.regexp_extract(F.col("_metadata.file_path"), r"/_loads/([^/]+)/audit\.parquet/", 1)
    return audits.select(load_id.alias("load_id"), *AUDIT_SCHEMA.fieldNames())


def rejected_file_reasons(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Files rejected by any load so far: file_path, reason, records and loads.

    `records` counts a file's bad records once, however many loads met it;
    `loads` counts the loads that rejected it for that reason.
    """
    rejected = Warehouse(spark, warehouse_dir).rejected()
    return rejected.groupBy("file_path", "reason").agg(
        F.max("records").alias("records"), F.count_distinct("load_id").alias("loads")
    )


def stage_landing(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    base: str | None = None,
    since: datetime | None = None,
    null_label: str = "Unknown",
    max_fields: int = DEFAULT_MAX_FIELDS,
    load_id: str | None = None,
) -> StageOutcome:
    """Append the cleaned rows of the accepted picked-up files to staging, without promoting."""
    wh = Warehouse(spark, warehouse_dir).create()
    files = list_files(spark, landing_dir, base, since)
    if not files:
        return StageOutcome({}, {})
    return stage_files(spark, wh, files, base, load_id or new_load_id("stage"), null_label, max_fields)


def promote(spark: SparkSession, warehouse_dir: str, load_id: str | None = None) -> PromoteOutcome:
    """Promote whatever staging holds into core (see `promote_staging`)."""
    wh = Warehouse(spark, warehouse_dir).create()
    return promote_staging(spark, wh, load_id or new_load_id("promote"))


def inserted_rows(spark: SparkSession, warehouse_dir: str, load_id: str) -> DataFrame:
    """The core rows that loads of this id added, whether they ran at once or in chunks of files."""
    run = Warehouse(spark, warehouse_dir).run_dir(load_id)
    parts = f"{run}{{,-[0-9][0-9][0-9][0-9][0-9]}}/inserts-*.parquet"
    return spark.read.schema(INSERTS_SCHEMA).parquet(parts).select(*CORE_COLUMNS)
