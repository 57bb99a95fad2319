"""Groups of linked rows: candidates that share a key, exact comparison, connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilldeck.llm.scratch import saved

#: Bytes of items that one task compares with each other.
BLOCK_BYTES = 8_000_000


def star_edges(keys: DataFrame) -> DataFrame:
    """Edges (a, b) from every row of `keys` (key, id) to the smallest id with the same key.

    They connect all ids that share a key without forming pairs among them.
    """
    keys = saved(keys, "keys")
    centres = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    return keys.join(centres, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in `edges` (a, b); a component is named by its smallest id.

    Alternates two steps that keep components intact and pull every node
    towards the smallest one it can see: first its larger neighbours are
    linked to the smallest neighbour, then its smaller ones. The edges end as
    stars, after a number of rounds that grows with the logarithm of the graph.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"), "edges")
    size = lambda table: tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = None
    while (now := size(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        pulled = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = pulled.groupBy("a").agg(F.min("b").alias("low"))
        lower = pulled.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(lower.where("a > b").union(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))


def compare_within_groups(
    members: DataFrame, find_links: Callable[[list, int], list[tuple[int, int]]], decode: Callable[[bytes], object]
) -> DataFrame:
    """Links (a, b) that connect all similar items of each component, from rows (id, component, item as bytes).

    A large component is dealt to blocks, and every pair of blocks is compared
    by a task of its own. `find_links(items, split)` gets decoded items and
    returns positions to link; with `split` > 0 only items on different sides
    of that position need comparing. It returns fewer links than items, never
    all pairs.
    """
    members = saved(members, "members")
    blocks = F.ceil(F.sum(F.length("item")) / BLOCK_BYTES)
    sizes = members.groupBy("component").agg(F.greatest(F.lit(1), blocks).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (
        members.join(sizes, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "item")
    )
    kinds = dict(members.dtypes)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("own", "ascending"), ("id", "ascending")])
        own = table["own"].to_numpy()
        split = int(np.searchsorted(own, own[0], "right")) if table["low"][0] != table["high"][0] else 0
        links = [] if split == len(own) else find_links([decode(item) for item in table["item"].to_pylist()], split)
        ids = table["id"].combine_chunks()
        one, other = zip(*links) if links else ((), ())
        return pa.table({"a": ids.take(pa.array(one, pa.int64())), "b": ids.take(pa.array(other, pa.int64()))})

    return dealt.groupBy("component", "low", "high").applyInArrow(compare, f"a {kinds['id']}, b {kinds['id']}")
