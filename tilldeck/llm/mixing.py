"""Mix sources to target weights, repeating or leaving out documents as needed.

Each source's documents are dealt to blocks by a hash of their id. A source's
target in words decides how many of its blocks the mix draws, some of them
twice. A splitting tree shares these block quotas among the output shards:
each node halves its shards and draws, from a multivariate hypergeometric
distribution, how many blocks of each source go left. So every shard is a
random draw from the whole mix while the totals stay exact. Within a source,
shards take consecutive runs of one random order of blocks, so no block is
drawn twice for one copy. Rows are shuffled inside their shard at the end.

All random choices come from hashes and a fixed seed: reruns agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilldeck.llm.scratch import join_few, saved, spare_name
from tilldeck.llm.wording import n_words

WEIGHTS = (5, 2, 1)
#: Words of the mix, and of one source at most, as multiples of what there is.
MIX_SHARE, SOURCE_LIMIT = 1.5, 2.0
BLOCKS = 4096
SHARDS = 24
SEED = 11


def source_key(source: Column) -> Column:
    """A value that is never NULL and differs for every source, NULL included."""
    return F.struct(source.isNull().alias("missing"), F.coalesce(source.cast("string"), F.lit("")).alias("name"))


def block_of(row_id: Column) -> Column:
    return F.pmod(F.xxhash64(row_id, F.lit(SEED)), F.lit(BLOCKS))


def targets(sizes: DataFrame, weights=WEIGHTS, share=MIX_SHARE, limit=SOURCE_LIMIT) -> DataFrame:
    """Add `target` to one row per source (columns `source`, `source_size`).

    Sources in order of name, NULL last, take the weights in turn and share
    `share` times all words by weight. None gets more than `limit` times its
    own words; what it can't take is shared again among the others. Sorted by
    how soon they reach their limit, the first sources are full and the rest
    get the same amount per unit of weight, so one pass settles all targets.
    """
    by_name = Window.orderBy("source")
    cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    weighed = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    cap = limit * F.col("source_size")
    by_limit = Window.orderBy(cap / F.col("weight"), "source")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    rated = weighed.withColumn("rate", rate).withColumn("full", F.col("rate") * F.col("weight") > cap)
    settled = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), "source", "rate"))).over(everything)["rate"]
    return rated.withColumn("target", F.when(F.col("full"), cap).otherwise(settled * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def draw_blocks(blocks: DataFrame, goals: DataFrame) -> DataFrame:
    """Choose how often the mix takes each block (source, block, size): columns rank and copies.

    Every block is taken as often as the target holds the whole source. The
    remainder comes from the blocks of a random order, each one that still fits
    into what is left, and from one more block that fills the gap best.
    """
    source = Window.partitionBy("source")
    turn = F.xxhash64("source", "block", F.lit(SEED + 1))
    whole = F.floor(F.col("target") / F.col("source_size"))
    goals = (
        goals.withColumn("whole", F.when(F.col("source_size") > 0, whole).otherwise(1).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source", "whole", "rest")
    )
    in_turn = blocks.groupBy("source").agg(F.array_sort(F.collect_list(F.struct(turn.alias("turn"), "block", "size"))).alias("queue"))
    start = F.struct(F.col("rest").cast("double").alias("gap"), F.array().cast("array<bigint>").alias("fitting"))
    take = lambda done, one: F.when(
        (F.col("rest") > 0) & (one["size"] <= done["gap"]),
        F.struct(
            (done["gap"] - one["size"]).alias("gap"),
            F.concat(done["fitting"], F.array(one["block"].cast("bigint"))).alias("fitting"),
        ),
    ).otherwise(done)
    filled = in_turn.join(goals, "source").select("source", "whole", F.aggregate("queue", start, take).alias("filled"))
    ranked = (
        blocks.join(filled.select("source", "whole", "filled.*"), "source")
        .withColumn("rank", F.row_number().over(source.orderBy(turn, "block")))
        .withColumn("fits", F.array_contains("fitting", F.col("block").cast("bigint")))
    )
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = F.min(F.when(~F.col("fits") & (miss < F.col("gap")), F.struct(miss, "rank"))).over(source)["rank"]
    more = F.col("fits") | F.coalesce(F.col("rank") == F.col("filler"), F.lit(False))
    return (
        ranked.withColumn("filler", filler)
        .select("source", "block", "rank", (F.col("whole") + more.cast("int")).alias("copies"))
    )


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Share blocks per source among shards of equal block counts, by recursive random halving."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards)
    return split_quotas(taken, left, rng) + split_quotas(quotas - taken, shards - left, rng)


def place_blocks(drawn: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """One row per copy of a drawn block: source, block, shard.

    The driver handles one number per source and shard.
    """
    order = Window.partitionBy("source").orderBy("copy", "rank")
    copies = (
        drawn.where(F.col("copies") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("turn", F.row_number().over(order))
    )
    quotas = copies.groupBy("source").agg(F.count("*").alias("n")).orderBy("source").collect()
    if not quotas:
        return copies.select("source", "block", F.lit(0).alias("shard"))
    shares = split_quotas(np.array([row.n for row in quotas]), shards, np.random.default_rng(seed))
    ends = np.cumsum(shares, axis=0).T.tolist()
    limits = drawn.sparkSession.createDataFrame(
        [(row.source, end) for row, end in zip(quotas, ends)], copies.select("source", F.array(F.lit(0).cast("bigint")).alias("ends")).schema
    )
    shard = F.size(F.filter("ends", lambda end: end < F.col("turn")))
    return copies.join(limits, "source").select("source", "block", shard.alias("shard"))


def _plan(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with their words, sources with their targets, blocks with their copies."""
    sized = saved(
        docs.select(
            F.col(id_col),
            source_key(F.col(source_col)).alias("source"),
            block_of(F.col(id_col)).alias("block"),
            n_words(F.col(text_col)).alias("size"),
        ),
        "mix-sizes",
    )
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("size"))
    goals = targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")))
    drawn = saved(draw_blocks(blocks, goals), "mix-blocks")
    return sized, goals, drawn


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: size in words, its source's size and target, and the words of it that the mix deals to shards.

    NULL and empty texts have size 0; NULL is a source of its own. No document
    is taken more than twice.
    """
    sized, goals, drawn = _plan(docs, id_col, text_col, source_col)
    placed = saved(place_blocks(drawn).groupBy("source", "block").agg(F.count("shard").alias("copies")), "mix-places")
    taken = F.col("size") * F.coalesce("copies", F.lit(0))
    return (
        sized.join(placed, ["source", "block"], "left")
        .join(goals, "source")
        .select(id_col, "size", "source_size", "target", taken.alias("taken"))
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of the mix with the columns of `docs`: shard after shard, in random order within a shard."""
    _, _, drawn = _plan(docs, id_col, text_col, source_col)
    # One row per block, with the shard of each of its copies.
    placed = place_blocks(drawn).groupBy("source", "block").agg(F.array_sort(F.collect_list("shard")))
    placed = saved(placed, "mix-places")
    source, block, shard = (spare_name(docs, name) for name in ("source_key", "block", "shard"))
    placed = placed.toDF(source, block, shard)
    keyed = docs.withColumn(source, source_key(F.col(source_col))).withColumn(block, block_of(F.col(id_col)))
    rows = join_few(keyed, placed, [source, block]).withColumn(shard, F.explode(shard))
    return (
        rows.repartition(F.col(shard), F.pmod(F.col(block), F.lit(16)))
        .sortWithinPartitions(shard, F.xxhash64(id_col, shard))
        .select(*(F.col(name) for name in docs.columns))
    )
