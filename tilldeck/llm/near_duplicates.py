"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.85 or more; links chain into groups.

Candidates come from MinHash tables. An ordinary table key joins six minimum
hashes, and 64 tables would take 384 of them. Here two collections of 8 short
codes, three hashes each, are made, and table (i, j) uses code i of the first
and code j of the second: 48 hashes give all 64 keys. At a similarity of 0.85 a
pair shares no key once in a thousand times, and then only if no third document
brings the two together. Since a shared key needs a shared code on both sides,
documents whose codes nobody shares leave before keys are built.

Candidates are then compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.llm.groups import compare_within_groups, components, star_edges
from tilldeck.llm.scratch import join_few, saved
from tilldeck.llm.wording import window_codes, word_codes

SHINGLE_WORDS = 5
CODES, HASHES = 8, 3
SIMILAR = (85, 100)
#: Odd multipliers of the minimum hashes, from a fixed seed.
FACTORS = np.random.default_rng(5).integers(0, 1 << 62, 2 * CODES * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("codes", T.ArrayType(T.LongType())),
    ]
)
SKETCH_ARROW = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("codes", pa.list_(pa.int64()))])


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text; with fewer than five words, of all its words as one."""
    parts = (text or b"").lower().split()
    return np.unique(window_codes(word_codes(parts), min(SHINGLE_WORDS, len(parts)))) if parts else np.empty(0, np.uint64)


def short_codes(shingles: np.ndarray) -> np.ndarray:
    """The two collections of codes, each a hash of three minimum hashes and of its own position."""
    lowest = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 8192):
        block = shingles[start : start + 8192, None] * FACTORS
        lowest = np.minimum(lowest, block.min(axis=0))
    triples = lowest.reshape(-1, HASHES)
    numbered = np.column_stack([triples, np.arange(len(triples), dtype=np.uint64)])
    return window_codes(numbered.reshape(-1), HASHES + 1)[:: HASHES + 1]


@F.arrow_udf(SKETCH)
def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = []
        for text in texts.cast(pa.binary()):
            shingles = shingle_set(text.as_py())
            codes = short_codes(shingles).view(np.int64) if len(shingles) else ()
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles), codes))
        counts, digests, codes = zip(*rows) if rows else ((), (), ())
        yield pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(codes, pa.list_(pa.int64()))],
            fields=list(SKETCH_ARROW),
        )


@F.arrow_udf(T.BinaryType())
def shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_set(text.as_py()).tobytes() for text in texts.cast(pa.binary())], pa.binary())


def as_shingles(item: bytes) -> np.ndarray:
    return np.frombuffer(item, np.uint64)


def table_keys(sketches: DataFrame) -> DataFrame:
    """(key, id) of every table in which a document may meet another."""
    codes = sketches.select("id", F.posexplode("codes").alias("place", "code"))
    shared = codes.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code")
    sides = (
        codes.join(shared, "code", "left_semi")
        .groupBy("id")
        .agg(
            F.collect_list(F.when(F.col("place") < CODES, F.col("code"))).alias("first"),
            F.collect_list(F.when(F.col("place") >= CODES, F.col("code"))).alias("second"),
        )
    )
    pairs = F.flatten(F.transform("first", lambda a: F.transform("second", lambda b: F.xxhash64(a, b))))
    return sides.select(F.explode(pairs).alias("key"), "id")


def links_among(members: list[np.ndarray], split: int) -> list[tuple[int, int]]:
    """Links that connect all similar members. With `split`, only members on different sides of it are compared.

    Shared shingles are counted through an inverted index. A member found
    similar to an earlier one needs no second link to the same group.
    """
    sizes = np.array([len(member) for member in members])
    owner = np.repeat(np.arange(len(members)), sizes)
    shingles = np.concatenate(members)
    order = np.argsort(shingles, kind="stable")
    owner, shingles = owner[order], shingles[order]
    least, whole = SIMILAR
    group, links = np.arange(len(members)), []
    for one in range(split or len(members)):
        low = np.searchsorted(shingles, members[one], "left")
        length = np.searchsorted(shingles, members[one], "right") - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(length)[:-1])), length) + np.arange(length.sum())
        common = np.bincount(owner[at], minlength=len(members))
        similar = whole * common >= least * (sizes + sizes[one] - common)
        similar[: split or one + 1] = False
        for other in np.flatnonzero(similar):
            if group[one] != group[other]:
                links.append((one, int(other)))
                group[group == group[other]] = group[one]
    return links


def near_duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_shingles, component_id (smallest id of its group) and kept (it has that id).

    Documents without words, NULL texts included, have no shingles and are
    groups of their own. Documents with equal shingle sets are one candidate.
    """
    sketches = saved(
        docs.select(F.col(id_col).alias("id"), sketch(F.col(text_col)).alias("s")).select("id", "s.*"), "sketches"
    )
    alike = F.when(F.col("n_shingles") > 0, F.col("digest"))
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("root"), F.first("codes").alias("codes"))
    classes = saved(classes, "classes")
    coarse = components(star_edges(table_keys(classes.select(F.col("root").alias("id"), "codes"))))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    members = join_few(texts, saved(coarse, "candidates"), "id").select("id", "component", shingle_bytes("text").alias("item"))
    links = compare_within_groups(members, links_among, as_shingles)
    linked = components(links).withColumnRenamed("id", "root")
    by_digest = classes.join(linked, "root", "left").select("digest", F.coalesce("component", "root").alias("component_id"))
    joined = sketches.withColumn("digest", alike).join(by_digest, "digest", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, with its own columns unchanged."""
    doomed = near_duplicate_report(docs, id_col, text_col).where("not kept").select(id_col)
    return join_few(docs, saved(doomed, "near-duplicates"), id_col, "left_anti").select(docs.columns)
