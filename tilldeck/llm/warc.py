"""Write web pages to WARC archives and read archives back, in pieces of any file.

Reading starts from the record magic. A file is cut at every place where the
magic occurs, and these pieces are spread over tasks. But a payload may hold the
magic too, so a piece is only a candidate. Each candidate names its successor:
the offset at which its record ends, by the length it declares. Records are
exactly the candidates that can be reached from the start of the file. Runs of
candidates that each point to the next are taken as one step, and the steps
are followed by pointer jumping: each round doubles the distance. Candidates
that aren't reached are put back into the payload they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilldeck.llm.scratch import saved

#: Records of versions 1.0 and 1.1 start so; the rest of their first line follows.
MAGIC = "WARC/1."
VERSION = "1\r\n"
BREAK = "\r\n\r\n"
#: Payloads shorter than this are always stored in full.
REVISIT_BYTES = 1_000
PAGE_ID = "urn:page:"


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    compression: str = "gzip", written_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page below `path`, one archive per task.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the
    largest id is a response and the others are revisit records that refer to
    it. A NULL page has an empty payload, a NULL address an empty one; line
    breaks in addresses are escaped.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    shown = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    repeated = (
        shown.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    placed = shown.join(saved(repeated, "repeated-pages"), "digest", "left")
    revisits = F.coalesce(F.col("original") != F.col("id"), F.lit(False))
    body = F.when(revisits, F.lit("")).otherwise(F.col("payload"))
    address = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE_ID}"), F.col("id"), F.lit(">")),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisits, F.concat(F.lit(f"WARC-Refers-To: <{PAGE_ID}"), F.col("original"), F.lit(">"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    ]
    record = F.concat(F.lit(MAGIC + VERSION), F.concat_ws("\r\n", *fields), F.lit(BREAK), body)
    placed.select(record).write.option("lineSep", BREAK).option("compression", compression).text(path)


def field(head: Column, name: str) -> Column:
    """Value of a header field, NULL if there is none."""
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _head(piece: Column) -> Column:
    return F.substring_index(piece, BREAK, 1)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between occurrences of the magic, with its place: file, block of the file, row."""
    lines = spark.read.option("lineSep", MAGIC).option("recursiveFileLookup", "true").text(path)
    return saved(
        lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.octet_length("value").cast("bigint").alias("length"),
            F.octet_length(_head("value")).cast("bigint").alias("head_length"),
            F.expr("try_cast(nullif(regexp_extract(substring_index(value, '\r\n\r\n', 1), '(?im)^Content-Length:[ \\\\t]*([0-9]+)', 1), '') as bigint)").alias("declared"),
            "value",
        ),
        "warc-pieces",
    )


def candidates(pieces: DataFrame) -> DataFrame:
    """Per possible record: its offset `at`, the offset `next` of its successor, and its run.

    A run is a series of candidates of which each is followed by the next one.
    """
    in_file = Window.partitionBy("file").orderBy("block", "row")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("at", F.sum(F.col("length") + len(MAGIC)).over(before) - len(MAGIC)).where("at >= 0")
    ends = F.col("at") + len(MAGIC) + F.col("head_length") + len(BREAK) + F.col("declared") + len(BREAK)
    placed = placed.select("file", "block", "row", "at", ends.alias("next"))
    by_place = Window.partitionBy("file").orderBy("at")
    breaks = F.coalesce(F.lag(F.col("next")).over(by_place) == F.col("at"), F.lit(False))
    return placed.withColumn("run", F.sum((~breaks).cast("bigint")).over(by_place.rowsBetween(Window.unboundedPreceding, 0)))


def reached_runs(found: DataFrame) -> DataFrame:
    """Runs that hold records: file, run and the offset `entry` of the first record in it."""
    exits = found.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    steps = exits.join(found.select("file", "at", F.col("run").alias("to")), ["file", "at"]).select("file", "run", "to", F.col("at").alias("entry"))
    steps = saved(steps, "warc-steps")
    reached = found.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    count = 0
    while not steps.isEmpty():
        onward = reached.join(steps.drop("entry").join(steps.select("file", "run", F.col("entry").alias("new")), ["file", "run"]), ["file", "run"])
        reached = saved(reached.union(onward.select("file", F.col("to").alias("run"), F.col("new").alias("entry"))).distinct(), "warc-reached")
        if (now := reached.count()) == count:
            break
        count = now
        further = steps.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("last_entry"))
        steps = saved(
            steps.join(further, ["file", "to"]).select("file", "run", F.col("last").alias("to"), F.col("last_entry").alias("entry")),
            "warc-steps",
        )
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below `path`: file, head (its header fields as text) and payload (binary).

    Works on plain archives, read in parallel blocks, and on gzipped ones, one
    task each. A file that doesn't start with a record gives none; a record
    that is cut off keeps the payload that is there.
    """
    pieces = _pieces(spark, path)
    found = saved(candidates(pieces.drop("value")), "warc-candidates")
    in_file = Window.partitionBy("file").orderBy("at")
    # `real` is the offset of the record that a candidate starts or belongs to.
    is_record = F.col("at") >= F.col("entry")
    owner = F.max(F.when(is_record, F.col("at"))).over(in_file.rowsBetween(Window.unboundedPreceding, 0))
    owned = found.join(reached_runs(found), ["file", "run"], "left").withColumn("record", owner)
    parts = F.count("*").over(Window.partitionBy("file", "record"))
    # Only records with the magic in their payload, and what lies outside of records, need putting together.
    broken = owned.withColumn("parts", parts).where("parts > 1 or record is null").select("file", "block", "row", "record")
    # What stands before the first magic of a file is no record.
    before = pieces.where("block = 0").groupBy("file", "block").agg(F.min("row").alias("row"), F.lit(None).cast("bigint").alias("record"))
    broken = saved(broken.union(before), "warc-broken")
    place = ["file", "block", "row"]
    whole = pieces.join(broken, place, "left_anti").select("file", "value")
    joined = (
        pieces.join(broken.where("record is not null"), place)
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("block", "row", "value")))["value"].alias("values"))
        .select("file", F.array_join("values", MAGIC).alias("value"))
    )
    head = _head(F.col("value"))
    length = F.coalesce(field(head, "Content-Length").try_cast("int"), F.lit(0))
    body = F.substring(F.col("value").cast("binary"), F.octet_length(head) + len(BREAK) + 1, length)
    fields = head.substr(F.lit(len(VERSION) + 1), F.length(head))
    return whole.union(joined).select("file", fields.alias("head"), body.alias("payload"))


def page_records(records: DataFrame) -> DataFrame:
    """Per page record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A revisit has the size and digest of the payload that it refers to, NULL if
    that record is in none of the archives.
    """
    number = lambda name: F.regexp_extract(field(F.col("head"), name), rf"{PAGE_ID}(-?\d+)", 1)
    told = records.select(
        number("WARC-Record-ID").cast("bigint").alias("page_id"),
        field(F.col("head"), "WARC-Type").alias("record_type"),
        F.when(field(F.col("head"), "WARC-Refers-To").isNotNull(), number("WARC-Refers-To")).cast("bigint").alias("refers_to"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    told = saved(told, "warc-records")
    stored = told.where("record_type = 'response'")
    originals = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    revisits = told.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return stored.select(columns).union(revisits.select(columns))
