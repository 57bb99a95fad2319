"""Shards of near-equal size, found by histogram sort.

Every document gets a key of 62 bits: 31 bits of its text's hash, then 31 bits
of its id's hash. Shards are ranges of that order, so equal texts share a shard
unless their group is too large for it. To find the range boundaries, exact
bytes are counted in a coarse grid of key cells; only the cells in which a
boundary must fall are counted again in a finer grid, until every boundary is
within tolerance. Only these few counts reach the driver. Then each row knows
its shard, and one exchange brings the rows of a shard together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tilldeck.llm.scratch import saved, spare_name

KEY_BITS = 62
FIRST_BITS, MORE_BITS = 10, 6
TOLERANCE = 0.01
#: Rows numbered by one task.
ROWS_PER_CELL = 1_000_000


def text_key(text: Column, row_id: Column) -> Column:
    """Position of a row in the order that is cut into shards."""
    upper = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 33)
    return F.shiftleft(upper, 31).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 33))


def size_of(text: Column) -> Column:
    """UTF-8 bytes of a text plus 8 for its record; NULL has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint")


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2, ... begin, for columns `key` and `size`.

    The bytes before each lie within `tolerance` of a shard's fair size from
    where they should, or as near as whole rows allow.
    """
    cells = lambda bits: F.shiftright("key", KEY_BITS - bits).alias("cell")
    bits = FIRST_BITS
    counts = keyed.groupBy(cells(bits)).agg(F.sum("size").alias("size"))
    counted = {row["cell"]: row["size"] for row in counts.collect()}
    total = sum(counted.values())
    slack = tolerance * total / shards
    open_cells = {None: (0, 1 << bits, 0, [total * k / shards for k in range(1, shards)])}
    found: dict[float, int] = {}
    while open_cells:
        finer = {}
        for first, last, below, goals in open_cells.values():
            goals = list(goals)
            for cell in range(first, last):
                above = below + counted.get(cell, 0)
                inside = [goal for goal in goals if goal <= above or cell == last - 1]
                goals = goals[len(inside) :]
                deeper = []
                for goal in inside:
                    near, edge = min((abs(goal - below), cell), (abs(above - goal), cell + 1))
                    if near <= slack or bits == KEY_BITS:
                        found[goal] = edge << (KEY_BITS - bits)
                    else:
                        deeper.append(goal)
                if deeper:
                    finer[cell] = (below, deeper)
                below = above
                if not goals:
                    break
        if finer:
            step = min(MORE_BITS, KEY_BITS - bits)
            inside_open = F.shiftright("key", KEY_BITS - bits).isin(list(finer))
            bits += step
            counts = keyed.where(inside_open).groupBy(cells(bits)).agg(F.sum("size").alias("size"))
            counted = {row["cell"]: row["size"] for row in counts.collect()}
            finer = {cell: (cell << step, (cell + 1) << step, below, goals) for cell, (below, goals) in finer.items()}
        open_cells = finer
    return [found[goal] for goal in sorted(found)]


def shard_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or before the key."""
    return sum(((key >= edge).cast("int") for edge in splitters), F.lit(0))


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and its gapless slot in the shard.

    NULL and empty texts have size 8 and checksum 0. An empty table gives no
    rows. Rows that repeat both id and text stay next to each other.
    """
    text = F.col(text_col)
    keyed = saved(
        docs.select(
            F.col(id_col),
            size_of(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            text_key(text, F.col(id_col)).alias("key"),
        ),
        "shard-keys",
    )
    placed = keyed.withColumn("shard", shard_of(F.col("key"), find_splitters(keyed, shards)))
    # Slots: rows of a shard are dealt to cells of bounded size, numbered there
    # and moved up by the rows of the cells before.
    cells = 1 + keyed.count() // (shards * ROWS_PER_CELL)
    placed = placed.withColumn("cell", F.pmod(F.xxhash64(id_col), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    in_cell = Window.partitionBy("shard", "cell").orderBy("key", id_col)
    return (
        placed.withColumn("place", F.row_number().over(in_cell) - 1)
        .join(offsets, ["shard", "cell"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )


def sharded(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with a column `shard` (renamed if taken), rows of a shard brought together in one exchange."""
    key, shard = spare_name(docs, "key"), spare_name(docs, "shard")
    text = F.col(text_col)
    keyed = saved(docs.select(size_of(text).alias("size"), text_key(text, F.col(id_col)).alias("key")), "shard-keys")
    splitters = find_splitters(keyed, shards)
    placed = docs.withColumn(key, text_key(text, F.col(id_col))).withColumn(shard, shard_of(F.col(key), splitters))
    # A shard may be far larger than a task's share, so it is dealt to several.
    parts = placed.repartition(F.col(shard), F.pmod(F.col(key), F.lit(16)))
    return parts.drop(key)
