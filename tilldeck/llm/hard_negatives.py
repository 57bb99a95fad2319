"""Hard negatives: rows of other classes that score close to an anchor's positives, exactly, by a scan over columns.

An anchor's positives are the rows of its own label with the highest inner
products. Its hard negatives for a positive are the best rows of other labels
whose score lies in a window relative to the positive's score.

Rows are stored in blocks, one array per component, with the least and
greatest value of each. For an anchor, components are read in the order of the
anchor's own magnitudes, large ones first. After every few components, each row's
final score is bounded by what it has so far and the most and least that the
remaining components can add. Rows that can't be among those wanted leave the
candidate bitmap and aren't read again; the last components settle exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilldeck.llm.scratch import saved
from tilldeck.llm.vectors import as_matrix, whole_vectors

BLOCK_ROWS = 8192
#: Components read between two looks at the bounds.
STEP = 8
#: Bytes of anchors that every task holds at once; more anchors go in further passes.
ANCHOR_BYTES = 64_000_000


def store_columns(vectors: DataFrame, width: int) -> DataFrame:
    """Rows (id, label, vector) in blocks: ids, labels, and the vectors component by component."""
    kinds = dict(vectors.dtypes)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                columns = np.ascontiguousarray(as_matrix(part["vector"], width).T.astype(np.int32))
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part[name]) for name in ("id", "label")]
                yield pa.record_batch([*lists, pa.array([columns.tobytes()])], ["ids", "labels", "columns"])

    stored = vectors.select("id", "label", "vector").mapInArrow(
        turn, f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, columns binary"
    )
    return saved(stored, "vector-columns")


def scan(
    columns: np.ndarray, ends: np.ndarray, anchor: np.ndarray, alive: np.ndarray, windows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of all rows that may be among the k best in one of the `windows` (lowest, highest score).

    `ends` holds the least and greatest value of each component; `alive` is the
    bitmap of rows to look at.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = ends[:, order] * anchor[order]
    # What the components from each place on can add, at least and at most.
    least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
    places = np.flatnonzero(alive)
    reached = np.zeros(len(places), columns.dtype)
    for start in range(0, len(order), STEP):
        read, end = order[start : start + STEP], min(start + STEP, len(order))
        reached = reached + anchor[read] @ columns[read[:, None], places]
        low, high = reached + least[end], reached + most[end]
        wanted = np.zeros(len(places), bool)
        for bottom, top in windows:
            sure = low[(low >= bottom) & (high <= top)]
            # With k rows sure to lie in the window, the others must reach the k-th of these.
            needed = np.partition(sure, -k)[-k] if len(sure) >= k else bottom
            wanted |= (high >= needed) & (low <= top)
        places, reached = places[wanted], reached[wanted]
    return places, reached


def best_in_windows(
    stored: DataFrame, anchors: list, windows_of: Callable[[object], list], same_label: bool, k: int, width: int
) -> DataFrame:
    """(anchor, window, score, id): from each block, the k best rows per anchor and window of scores.

    Rows have the anchor's label or, without `same_label`, another one.
    """
    kind = dict(stored.dtypes)["ids"][6:-1]
    names, labels = [row.id for row in anchors], [row.label for row in anchors]
    vectors = np.array([row.vector for row in anchors], np.int64).reshape(-1, width)
    windows = [np.array(windows_of(row), np.float64).reshape(-1, 2) for row in anchors]

    def search_block(ids: pa.Array, own: pa.Array, columns: np.ndarray) -> list[tuple]:
        exact = np.float64 if float(np.abs(columns).max()) * float(np.abs(vectors).max()) * width < 2.0**52 else np.int64
        columns, numbers, own = columns.astype(exact), np.array(ids.to_pylist(), object), np.array(own.to_pylist(), object)
        ends, alike = np.stack([columns.min(axis=1), columns.max(axis=1)]), {one: own == one for one in set(labels)}
        rows = []
        for name, label, vector, wanted in zip(names, labels, vectors.astype(exact), windows):
            alive = (alike[label] == same_label) & (numbers != name)
            places, scores = scan(columns, ends, vector, alive, wanted, k)
            for window, (bottom, top) in enumerate(wanted):
                inside = (scores >= bottom) & (scores <= top)
                best = sorted(zip((-scores[inside]).tolist(), numbers[places[inside]]))[:k]
                rows += [(name, window, int(-score), number) for score, number in best]
        return rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, own, columns in zip(*(batch[name] for name in ("ids", "labels", "columns"))):
                rows = search_block(ids.values, own.values, np.frombuffer(columns.as_py(), np.int32).reshape(width, -1))
                if rows:
                    kinds = [ids.values.type, pa.int32(), pa.int64(), ids.values.type]
                    arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                    yield pa.record_batch(arrays, ["anchor", "window", "score", "id"])

    found = stored.mapInArrow(search, f"anchor {kind}, window int, score long, id {kind}")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return saved(found.withColumn("rank", rank).where(F.col("rank") <= k), "best-in-windows")


def mine(
    table: DataFrame,
    is_anchor: Callable[[Column], Column],
    scale: int,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    Components x count as floor(scale * x); scores are inner products with the
    anchor. Positives are the anchor's best other rows of its label. Negatives
    are the best rows of other labels that score between the two percentages of
    the positive's score. Ties go to the smaller id, and where there are fewer
    rows, all are returned. Rows with a NULL label, or a vector that is NULL or
    holds NULL, infinite or undefined components, take no part. A repeated anchor counts
    once, other repeated rows each time; a row is never its own positive. Other
    columns are ignored.
    """
    vectors, width = whole_vectors(table.where(F.col(label_col).isNotNull()), scale, id_col, vector_col, label_col)
    vectors = saved(vectors, "whole-vectors")
    stored = store_columns(vectors, width)
    anchors = saved(vectors.where(is_anchor(F.col("id"))).dropDuplicates(["id"]), "anchors")
    low, high = percent
    # Whole scores s with low * positive <= 100 * s <= high * positive.
    window = lambda score: (-(-low * score // 100), high * score // 100)
    blocks = max(1, -(-anchors.count() * width * 8 // ANCHOR_BYTES))
    parts = []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        best = best_in_windows(stored, own.collect(), lambda row: [(-np.inf, np.inf)], True, positives, width)
        scores = best.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("best"))
        windows_of = lambda row: [window(one.score) for one in row.best]
        hard = best_in_windows(stored, own.join(scores, "id").collect(), windows_of, False, negatives, width)
        known = best.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        parts.append(hard.join(known, ["anchor", "window"]))
    return reduce(DataFrame.union, parts).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
