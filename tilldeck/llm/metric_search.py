"""The k rows with the highest inner product for each query vector, exactly, by M-trees.

An inner product isn't a distance, but becomes one with one more component:
with M the length of the longest row, a row y gets sqrt(M^2 - |y|^2) and a query
q gets 0. Then distance^2 = |q|^2 + M^2 - 2 q.y, so the nearest rows are those with
the highest inner products, and the triangle inequality holds.

Every task puts its rows into trees of two levels. A tree's root routes to
pages of up to PAGE_ROWS rows. A page knows its routing row, the distance from
there to the root's routing row (its parent), its covering radius, and each
row's distance to the routing row. Pages are stored; queries then visit them
best first, nearest possible distance first. Stored distances often prove by the
triangle inequality that a page or row can't be among the best, without
measuring anything. What is left is measured, and ranked by exact whole numbers.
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

TREE_ROWS, PAGE_ROWS = 8192, 128
#: Pages that a task holds as arrays at once.
PAGES_AT_ONCE = 512
#: Bytes of query vectors that every task holds at once; more queries go in further passes.
BLOCK_BYTES = 64_000_000
#: Distances are rounded; bounds keep this share of the longest possible distance as a margin.
MARGIN = 1e-9

PAGES = "root binary, parent double, routing binary, radius double, ids array<{id}>, vectors binary, distances binary"


def lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with the component that turns inner products into distances."""
    rest = np.maximum(longest**2 - np.einsum("ij,ij->i", rows, rows), 0)
    return np.column_stack([rows, np.sqrt(rest)])


def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(rows - point).sum(axis=1))


def split(points: np.ndarray) -> list[np.ndarray]:
    """Positions of rows page by page: a group that is too large is dealt to two far rows, the nearer one each."""
    pages, open_groups = [], [np.arange(len(points))]
    while open_groups:
        group = open_groups.pop()
        if len(group) <= PAGE_ROWS:
            pages.append(group)
            continue
        own = points[group]
        one = distances(own, own.mean(axis=0)).argmax()
        other = (to_one := distances(own, own[one])).argmax()
        near = to_one < distances(own, own[other])
        if not PAGE_ROWS // 4 <= near.sum() <= len(group) - PAGE_ROWS // 4:  # many equal rows: halve them
            near = np.argsort(to_one, kind="stable").argsort() < len(group) // 2
        open_groups += [group[near], group[~near]]
    return pages


def tree_pages(ids: pa.Array, rows: np.ndarray, longest: float) -> pa.RecordBatch:
    """The pages of one tree."""
    points = lifted(rows, longest)
    centre = lambda group: group[distances(points[group], points[group].mean(axis=0)).argmin()]
    root = points[centre(np.arange(len(points)))]
    found = []
    for group in split(points):
        routing = points[centre(group)]
        to_routing = distances(points[group], routing)
        order = np.argsort(to_routing, kind="stable")
        group, to_routing = group[order], to_routing[order]
        parent = float(distances(routing[None], root)[0])
        found.append((root.tobytes(), parent, routing.tobytes(), float(to_routing[-1]), ids.take(pa.array(group)).to_pylist(),
                      rows[group].astype(np.int32).tobytes(), to_routing.tobytes()))
    names = ["root", "parent", "routing", "radius", "ids", "vectors", "distances"]
    kinds = [pa.binary(), pa.float64(), pa.binary(), pa.float64(), pa.list_(ids.type), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names)


def build_index(vectors: DataFrame, width: int) -> tuple[DataFrame, float]:
    """The stored pages of rows (id, vector), and the length of the longest row."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = float(np.sqrt(vectors.agg(F.max(square)).first()[0] or 0.0))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                yield tree_pages(part["id"], as_matrix(part["vector"], width), longest)

    pages = vectors.select("id", "vector").mapInArrow(build, PAGES.format(id=dict(vectors.dtypes)["id"]))
    return saved(pages, "metric-pages"), longest


class Found:
    """The best rows of one query so far, as (-score, id): highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    def add(self, rows: list[tuple]) -> None:
        self.rows = sorted(self.rows + rows)[: self.k]

    def least(self) -> float:
        """A row needs this score at least to enter."""
        return -self.rows[-1][0] if len(self.rows) == self.k else -np.inf


def read_pages(batch: pa.RecordBatch, width: int) -> dict:
    """Pages as arrays; `tree` says which root a page belongs to."""
    point = lambda column: np.frombuffer(b"".join(batch[column].to_pylist())).reshape(-1, width + 1)
    roots, tree = np.unique(point("root"), axis=0, return_inverse=True)
    rows = [np.frombuffer(vectors, np.int32).reshape(-1, width) for vectors in batch["vectors"].to_pylist()]
    return {
        "roots": roots, "tree": tree.ravel(), "parent": batch["parent"].to_numpy(), "routing": point("routing"),
        "radius": batch["radius"].to_numpy(), "ids": batch["ids"].to_pylist(), "rows": rows,
        "distances": [np.frombuffer(one) for one in batch["distances"].to_pylist()],
    }


def search_pages(pages: dict, query_id: object, query: np.ndarray, found: Found, longest: float) -> None:
    """Add to `found` the best rows of the pages, other than the query's own."""
    point = np.append(query, 0).astype(np.float64)
    reach = float(point @ point) + longest**2
    margin = MARGIN * (np.sqrt(reach) + longest + 1)
    limit = lambda: np.sqrt(max(reach - 2 * found.least(), 0.0)) + margin

    def visit(page: int, to_routing: float) -> None:
        near = np.flatnonzero(np.abs(pages["distances"][page] - to_routing) <= limit())
        scores, ids = pages["rows"][page][near] @ query, pages["ids"][page]
        best = np.flatnonzero(scores >= found.least())
        found.add([(-int(scores[i]), ids[near[i]]) for i in best if ids[near[i]] != query_id])

    # A page's distance to its parent bounds its distance to the query, before that is measured.
    bound = np.abs(distances(pages["roots"], point)[pages["tree"]] - pages["parent"]) - pages["radius"]
    first = int(bound.argmin())
    if bound[first] <= limit():
        visit(first, float(distances(pages["routing"][first : first + 1], point)[0]))
    left = np.flatnonzero(bound <= limit())
    left = left[left != first]
    to_routing = distances(pages["routing"][left], point)
    bound = to_routing - pages["radius"][left]
    for at in np.argsort(bound, kind="stable"):
        if bound[at] > limit():
            break
        visit(left[at], to_routing[at])


def search_index(index: DataFrame, queries: list, k: int, width: int, longest: float) -> DataFrame:
    """(query, score, id) of the best k rows that each task finds for every query, from its own pages."""
    kind = dict(index.dtypes)["ids"][6:-1]
    names = [row.id for row in queries]
    asked = np.array([row.vector for row in queries], np.int32).reshape(-1, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Found(k) for _ in names]
        exact = np.float64 if longest * np.abs(asked).max() * width < 2.0**52 else np.int64
        for batch in batches:
            id_type = batch["ids"].type.value_type
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                pages = read_pages(batch.slice(start, PAGES_AT_ONCE), width)
                pages["rows"] = [rows.astype(exact) for rows in pages["rows"]]
                for name, query, best in zip(names, asked.astype(exact), found):
                    search_pages(pages, name, query, best, longest)
        rows = [(name, -score, one) for name, best in zip(names, found) for score, one in best.rows]
        if rows:
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), (id_type, pa.int64(), id_type))]
            yield pa.record_batch(arrays, ["query", "score", "id"])

    return index.mapInArrow(search, f"query {kind}, score long, id {kind}")


def top_matches(
    table: DataFrame, is_query: Callable[[Column], Column], k: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): for each row of `table` that is a query, the k other rows of highest inner product.

    Components x count as floor(scale * x). Ties go to the smaller id. A query
    with fewer than k other rows gets them all. Vectors that are NULL or hold
    NULL, infinite or undefined components take no part. Ids name rows: a row
    never matches one with its own id, a repeated query is answered once, and
    other repeated rows count each time. Other columns are ignored.
    """
    vectors, width = whole_vectors(table, scale, id_col, vector_col)
    vectors = saved(vectors, "whole-vectors")
    index, longest = build_index(vectors, width)
    queries = saved(vectors.where(is_query(F.col("id"))).dropDuplicates(["id"]), "queries")
    blocks = -(-queries.count() * width * 8 // BLOCK_BYTES)
    parts = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        parts.append(saved(search_index(index, own, k, width, longest), "matches"))
    found = reduce(DataFrame.union, parts) if parts else vectors.select(F.col("id").alias("query"), F.lit(0).cast("long").alias("score"), "id").limit(0)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"
    )
