"""Vector operators on small made-up tables, against slow numpy versions."""

import hashlib

import numpy as np
import pytest

from tilldeck.llm import hard_negatives, metric_search, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector string"


@pytest.fixture(scope="module", params=[300, 40, 7, 0])
def rows(request):
    """Vectors in clusters, with equal ones, ties, and rows that take no part; two columns named like helpers'."""
    rng = np.random.default_rng(request.param)
    centres = rng.normal(size=(4, 16))
    found = []
    for i in range(request.param):
        vector = (centres[i % 4] + rng.normal(size=16) * 0.4).round(1 if i % 3 else 6).tolist()
        found.append((i * 5, centres[0].tolist() if i % 5 == 1 else vector, None if i % 11 == 3 else i % 4, "x", None))
    odd = [None, [None] * 16, [float("nan")] + [0.0] * 15, [float("inf")] + [0.0] * 15]
    return found + ([(9000 + i * 100, vector, 1, "x", None) for i, vector in enumerate(odd)] if found else [])


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def whole(rows, scale):
    kept = [row for row in rows if row[0] < 9000]
    vectors = np.array([row[1] for row in kept], np.float32).reshape(len(kept), 16).astype(float)
    return [row[0] for row in kept], np.floor(vectors * scale).astype(np.int64), [row[2] for row in kept]


def test_codes(table, rows):
    ids, vectors, labels = whole(rows, 4096)
    parts = vectors.reshape(len(ids), 8, 2)
    books = [parts[:16, part].copy() for part in range(8)]
    nearest = lambda part: np.square(parts[:, part, None] - books[part][None]).sum(axis=2)
    for _ in range(6 if ids else 0):
        for part in range(8):
            owner = nearest(part).argmin(axis=1)
            for entry in set(owner):
                books[part][entry] = parts[owner == entry, part].sum(axis=0) // (owner == entry).sum()
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    errors = sum(nearest(part).min(axis=1) for part in range(8)).tolist() if ids else []
    codes = zip(*(nearest(part).argmin(axis=1) for part in range(8))) if ids else []
    by_label = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in labels}
    want = {i: (bytes(map(int, code)).hex(), e, by_label[label], digest) for i, code, e, label in zip(ids, codes, errors, labels)}
    assert {row[0]: tuple(row[1:]) for row in vector_codes.compress(table).collect()} == want


def best(ids, scores, allowed, k):
    return sorted((-int(scores[j]), ids[j]) for j in range(len(ids)) if allowed(j))[:k]


def test_top_matches(table, rows, monkeypatch):
    monkeypatch.setattr(metric_search, "BLOCK_BYTES", 1000)  # several passes
    ids, vectors, _ = whole(rows, 256)
    want = {}
    for i in range(0, len(ids), 4):
        found = best(ids, vectors @ vectors[i], lambda j: j != i, 5)
        want |= {(ids[i], rank): (one, -score) for rank, (score, one) in enumerate(found, 1)}
    found = metric_search.top_matches(table, lambda one: one % 20 == 0, 5, 256).collect()
    assert {tuple(row[:2]): tuple(row[2:]) for row in found} == want and len(found) == len(want)


def test_pages_hold_their_rows():
    """Every row is in one page of limited size, also where many rows are equal."""
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(700, 5)), np.ones((600, 5))])
    groups = metric_search.split(points)
    assert sorted(np.concatenate(groups)) == list(range(1300)) and max(map(len, groups)) <= metric_search.PAGE_ROWS


def test_hard_negatives(table, rows):
    ids, vectors, labels = whole([row for row in rows if row[2] is not None], 256)
    want = {}
    for i in range(len(ids)):
        if ids[i] % 20:
            continue
        scores = vectors @ vectors[i]
        for high, positive in best(ids, scores, lambda j: j != i and labels[j] == labels[i], 5):
            fits = lambda j: labels[j] != labels[i] and 30 * -high <= 100 * scores[j] <= 90 * -high
            for rank, (score, one) in enumerate(best(ids, scores, fits, 10), 1):
                want[ids[i], positive, rank] = one, -high, -score
    found = hard_negatives.mine(table, lambda one: one % 20 == 0, 256).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == want and len(found) == len(want)


def test_repeated_rows(spark):
    """A repeated query is answered once; a row never matches one with its own id."""
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (1, [1.0], 1), (2, [0.5, 9.0], 2)],
                                  "vec_id int, embedding array<double>, label int")
    found = metric_search.top_matches(table, lambda one: one == 0, 2, 256).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 65536), (0, 2, 1, 65536)]
    assert vector_codes.compress(table).count() == 5
    mined = hard_negatives.mine(table, lambda one: one == 0, 256).collect()
    assert [tuple(row) for row in mined] == [(0, 1, 1, 2, 65536, 32768)] * 2
