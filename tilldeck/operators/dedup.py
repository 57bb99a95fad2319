"""Keeping one row per line_item_id.

Core is insert-only: the first row ever loaded for a key wins, later
versions (corrected quantities, re-exports) are dropped, never merged.

Within a batch the winner is the first row per key in arrival order. Spark
takes the first rows of every task before the shuffle: a key repeated many
times (a re-exported file, a hot key) is reduced to one row per task. Against core, the batch's keys are
anti-joined to core's keys; core is far larger than a batch, so when the
batch's key set is small enough it is broadcast to cut core's key scan
down to the matching keys first (a semi-join), and only that small result
takes part in the anti-join.

Core needs no index of its own for this. Its files are sorted by key, so
their Parquet statistics tell which key range each page holds. A batch's keys
are summed up in a few ranges, and pages outside of them are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilldeck.functions.keys import line_item_id
from tilldeck.schema import CORE_COLUMNS, SALES_COLUMNS

# Batch keys broadcast to probe core (a key is under 100 characters).
BROADCAST_KEY_LIMIT = 2_000_000

STAGED_ORDER = ("source_file", "source_row")


def with_line_item_id(df: DataFrame) -> DataFrame:
    """Add the line_item_id key column."""
    return df.withColumn("line_item_id", line_item_id("invoice", "stockcode"))


def dedup_first_wins(staged: DataFrame, order: tuple[str, ...] = STAGED_ORDER, keep: list[str] | None = None) -> DataFrame:
    """One row per line_item_id: the first by `order` (ascending, binary).

    Rows tying on the whole order are identical, so which one is taken
    does not matter. Returns line_item_id plus the sales columns (and any
    `keep` columns).
    """
    keyed = staged if "line_item_id" in staged.columns else with_line_item_id(staged)
    carried = [c for c in SALES_COLUMNS + list(keep or []) if c != "line_item_id"]
    place = F.row_number().over(Window.partitionBy("line_item_id").orderBy(*order))
    return keyed.withColumn("_place", place).where(F.col("_place") == 1).select("line_item_id", *carried)


def key_ranges(keys: DataFrame, most: int = 64) -> list[tuple[str, str]]:
    """(least, greatest) line_item_id of at most `most` groups of neighbouring keys, which together hold all keys.

    Keys between two clusters of a batch may fall inside a range: they cost reading, never a wrong result.
    """
    dealt = keys.select("line_item_id").repartitionByRange(most, "line_item_id")
    ranges = dealt.groupBy(F.spark_partition_id().alias("part")).agg(F.min("line_item_id").alias("low"), F.max("line_item_id").alias("high"))
    return [(row.low, row.high) for row in ranges.collect()]


def within_ranges(core: DataFrame, ranges: list[tuple[str, str]]) -> DataFrame:
    """Core's rows with a key in one of the ranges; the scan skips files and pages that hold none."""
    inside = [F.col("line_item_id").between(F.lit(low), F.lit(high)) for low, high in ranges]
    return core.where(reduce(lambda a, b: a | b, inside, F.lit(False)))


def insert_if_absent(
    first_rows: DataFrame, core: DataFrame, batch_key_count: int | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """Rows of a deduplicated batch whose key core does not hold yet.

    Keeps the batch's columns (core columns first). Existing core rows are
    never touched: a key already in core adds nothing, whatever its values.
    `keys` are rows with the batch's keys, repeats included: taking keys from
    `first_rows` deduplicates the batch a second time.
    """
    present = core.select("line_item_id")
    if batch_key_count is not None and batch_key_count <= BROADCAST_KEY_LIMIT:
        batch_keys = (first_rows if keys is None else keys).select("line_item_id").distinct()
        present = F.broadcast(present.join(F.broadcast(batch_keys), "line_item_id", "left_semi"))
    extra = [c for c in first_rows.columns if c not in CORE_COLUMNS]
    return first_rows.join(present, "line_item_id", "left_anti").select(*CORE_COLUMNS, *extra)


def skipped_conflicts(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Staged rows a promotion drops, with reason and whether they differ.

    reason: 'in_core' (key already in core) or 'later_in_batch' (an earlier
    staged row has the key). differs: any sales column differs from the
    row core keeps for the key after promotion (NULL equal to NULL).
    Rows staged twice are identical, so they are first counted per
    (key, source_file, source_row) and expanded again only for the output:
    of the winning position all copies but one are dropped.
    """
    keyed = with_line_item_id(staged)
    positions = keyed.groupBy("line_item_id", *STAGED_ORDER).agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in SALES_COLUMNS]
    )
    first = dedup_first_wins(keyed, keep=list(STAGED_ORDER))
    existing = core.select("line_item_id", *[F.col(c).alias(f"k_{c}") for c in SALES_COLUMNS])
    from_batch = first.select("line_item_id", *[F.col(c).alias(f"k_{c}") for c in SALES_COLUMNS])
    # The row core holds after promotion: core's own row, else the batch's first row.
    kept = from_batch.join(existing.select("line_item_id"), "line_item_id", "left_anti").withColumn(
        "in_core", F.lit(False)
    ).unionByName(
        existing.join(keyed.select("line_item_id"), "line_item_id", "left_semi").withColumn("in_core", F.lit(True))
    )
    winners = first.select("line_item_id", F.struct(*STAGED_ORDER).alias("win"))
    marked = positions.join(winners, "line_item_id").join(kept, "line_item_id")
    is_winner = F.struct(*STAGED_ORDER) == F.col("win")
    dropped = F.when(F.col("in_core") | ~is_winner, F.col("copies")).otherwise(F.col("copies") - 1)
    differs = F.lit(False)
    for c in SALES_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"k_{c}"))
    return (
        marked.withColumn("dropped", dropped)
        .where(F.col("dropped") > 0)
        .select(
            "source_file",
            "source_row",
            "line_item_id",
            F.when(F.col("in_core"), F.lit("in_core")).otherwise(F.lit("later_in_batch")).alias("reason"),
            differs.alias("differs"),
            F.explode(F.array_repeat(F.lit(1), F.col("dropped").cast("int"))).alias("_copy"),
        )
        .drop("_copy")
    )


def key_collisions(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Keys that more than one distinct (invoice, stockcode) pair produces.

    Pairs compare NULL and '' as different. Distinct pairs are reduced
    per task before the shuffle, so a hot key costs one row per task.
    """
    pairs = with_line_item_id(staged).select("line_item_id", "invoice", "stockcode").unionByName(
        core.select("line_item_id", "invoice", "stockcode")
    )
    distinct_pairs = pairs.distinct()
    return (
        distinct_pairs.groupBy("line_item_id")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") > 1)
    )


def duplicate_keys(core: DataFrame) -> DataFrame:
    """Keys held by more than one core row (or NULL keys): line_item_id, copies."""
    return (
        core.groupBy("line_item_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where((F.col("copies") > 1) | F.col("line_item_id").isNull())
    )
