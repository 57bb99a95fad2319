"""Compress vectors to short codes with one codebook for each part of the vector.

Vectors are cut into equal parts, and every part is replaced by the number of
the nearest entry of its codebook. Codebooks are learnt from all rows by
repeated assignment and averaging (k-means), in whole numbers, so that results
don't depend on how rows are spread over tasks.

Most of that work is measuring distances. The distinct parts are sorted, which
makes them the leaves of a trie: parts that begin with the same components
share the nodes down to where they differ. A walk along the sorted leaves
goes depth first through the trie. At each node the distances to all entries are those
of its parent plus one squared difference, so shared beginnings are measured
once. Leaves take the nearest entry and count as often as their part occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilldeck.llm.scratch import join_few, saved
from tilldeck.llm.vectors import as_matrix, whole_vectors

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Leaves of the trie that are walked at once.
SUBTREE_LEAVES = 4096

SUMS = "part int, entry int, n long, total array<long>"


def nearest_entries(leaves: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of sorted distinct parts; ties go to the lower entry."""
    entries, distances = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for start in range(0, len(leaves), SUBTREE_LEAVES):
        subtree = leaves[start : start + SUBTREE_LEAVES]
        node = np.zeros(len(subtree), np.int64)  # the node above each leaf, here the root
        reached = np.zeros((1, len(codebook)), np.int64)
        fresh = np.arange(len(subtree)) == 0
        for depth in range(leaves.shape[1]):
            fresh[1:] |= subtree[1:, depth] != subtree[:-1, depth]
            first = np.flatnonzero(fresh)  # the first leaf below each node of this depth
            step = subtree[first, depth, None] - codebook[None, :, depth]
            reached = reached[node[first]] + step * step
            node = np.cumsum(fresh) - 1
        best = reached.argmin(axis=1)
        entries[start : start + len(subtree)] = best[node]
        distances[start : start + len(subtree)] = reached[np.arange(len(best)), best][node]
    return entries, distances


def distinct_parts(vectors: DataFrame, width: int) -> DataFrame:
    """(part, leaf, n): the distinct parts at each position with their number of rows, every stored file in order."""
    size = width // PARTS
    cut = F.array(*[F.slice("vector", 1 + part * size, size) for part in range(PARTS)])
    leaves = vectors.select(F.posexplode(cut).alias("part", "leaf")).groupBy("part", "leaf").agg(F.count("*").alias("n"))
    return saved(leaves.repartitionByRange("part", "leaf").sortWithinPartitions("part", "leaf"), "vector-parts")


def weighted_sums(leaves: DataFrame, codebooks: list[np.ndarray], size: int) -> DataFrame:
    """Rows and componentwise sums of the parts nearest to every entry, one row per task and entry."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PARTS, ENTRIES), np.int64)
        totals = np.zeros((PARTS, ENTRIES, size), np.int64)
        for batch in batches:
            part, n = batch["part"].to_numpy(), batch["n"].to_numpy()
            rows = as_matrix(batch["leaf"], size)
            for one in np.unique(part):
                own = part == one
                entry, _ = nearest_entries(rows[own], codebooks[one])
                np.add.at(counts[one], entry, n[own])
                np.add.at(totals[one], entry, rows[own] * n[own, None])
        part, entry = np.nonzero(counts)
        columns = [part.astype(np.int32), entry.astype(np.int32), counts[part, entry], list(totals[part, entry])]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "entry", "n", "total"])

    return leaves.mapInArrow(walk, SUMS)


def learn_codebooks(vectors: DataFrame, width: int) -> list[np.ndarray]:
    """A codebook for every part, learnt from all rows (id, vector) of whole numbers.

    Codebooks start as the parts of the vectors with the smallest ids; with
    fewer vectors than entries they are that short. Entries that no part is
    nearest to stay as they are. Only sums per entry reach the driver.
    """
    size = width // PARTS
    lowest = [row.id for row in vectors.select("id").distinct().orderBy("id").limit(ENTRIES).collect()]
    first = {row.id: row.vector for row in vectors.where(F.col("id").isin(lowest)).dropDuplicates(["id"]).collect()}
    start = np.array([first[one] for one in lowest], np.int64).reshape(-1, width)
    codebooks = [start[:, part * size : (part + 1) * size].copy() for part in range(PARTS)]
    leaves = distinct_parts(vectors, width)
    for _ in range(ROUNDS if len(start) else 0):
        sums = weighted_sums(leaves, codebooks, size)
        totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(size)]
        for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
            codebooks[row.part][row.entry] = [row[f"t{i}"] // row.n for i in range(size)]
    return codebooks


def with_codes(vectors: DataFrame, codebooks: list[np.ndarray], width: int) -> DataFrame:
    """Add each row's code (two hex digits per part) and error (squared distances, summed over parts) to (id, vector, label)."""
    size = width // PARTS
    kinds = dict(vectors.dtypes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch["vector"], width)
            codes, errors = np.empty((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
            for part in range(PARTS if len(rows) else 0):
                leaves, place = np.unique(rows[:, part * size : (part + 1) * size], axis=0, return_inverse=True)
                entry, distance = nearest_entries(leaves, codebooks[part])
                codes[:, part], errors = entry[place.ravel()], errors + distance[place.ravel()]
            columns = [batch["id"], batch["label"], pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(errors)]
            yield pa.record_batch(columns, ["id", "label", "code", "error"])

    return vectors.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and place, as decimal text joined by commas."""
    numbers = [str(x) for codebook in codebooks for x in codebook.ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """id, code, error, label_error (summed over rows with the same label, NULL being one) and the digest of the codebooks.

    Vectors that are NULL or hold NULL, infinite or undefined components get no
    row, so an empty table gives none. Repeated rows are coded each time. Other
    columns are ignored, whatever their names.
    """
    vectors, width = whole_vectors(table, SCALE, id_col, vector_col, label_col, PARTS)
    vectors = saved(vectors, "whole-vectors")
    codebooks = learn_codebooks(vectors, width)
    coded = saved(with_codes(vectors, codebooks, width), "vector-codes")
    coded = coded.withColumn("known", F.col("label").isNotNull()).withColumn("label", F.coalesce(F.col("label").cast("string"), F.lit("")))
    by_label = saved(coded.groupBy("label", "known").agg(F.sum("error").alias("label_error")), "label-errors")
    return join_few(coded, by_label, ["label", "known"]).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
