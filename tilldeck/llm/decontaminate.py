"""Benchmark decontamination: find test passages in training texts and take them out.

The benchmark's word windows are hashed into a set that is broadcast to all
tasks. Each task slides the same windows over whole training texts, compares
the words themselves wherever a hash is in the set, and marks every word that
lies inside a benchmark passage.

Words are runs of ASCII digits, letters and all non-ASCII characters, with A-Z
lower-cased. A benchmark item shorter than a window counts as one window.

Only a bounded part of the benchmark is broadcast at a time: a larger one is
cut into parts that are scanned one after the other, with the same result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.llm.scratch import saved, spare_name
from tilldeck.llm.wording import window_codes, word_codes

WINDOW_WORDS = 13
#: Benchmark text broadcast at once; its index takes about 60 times as much memory in each task.
PART_BYTES = 2_000_000
PIECE_WORDS = 2_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Lower-cases A-Z and turns every ASCII character that is no digit or letter into a space.
TO_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("spans", T.ArrayType(SPAN)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
HITS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


class WindowSet:
    """Word windows of benchmark pieces, looked up by hash and confirmed word by word."""

    FILTER_BITS = 22

    def __init__(self, pieces: list[tuple[str | None, list[bytes]]], window: int):
        self.pieces = pieces
        found = defaultdict(lambda: ([], [], []))
        for number, (_, words) in enumerate(pieces):
            size = min(window, len(words))
            codes = window_codes(word_codes(words), size)
            for column, values in zip(found[size], (codes, np.full(len(codes), number), np.arange(len(codes)))):
                column.append(values)
        self.sizes = {}
        for size, columns in found.items():
            codes, piece, start = map(np.concatenate, columns)
            order = np.argsort(codes, kind="stable")
            known = np.zeros(1 << self.FILTER_BITS, bool)
            known[codes >> np.uint64(64 - self.FILTER_BITS)] = True
            self.sizes[size] = known, codes[order], piece[order], start[order]

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside a benchmark window, and the items those windows come from."""
        marked, items = np.zeros(len(words), bool), set()
        own = word_codes(words)
        for size, (known, codes, piece, start) in self.sizes.items():
            windows = window_codes(own, size)
            likely = np.flatnonzero(known[windows >> np.uint64(64 - self.FILTER_BITS)])
            first = np.searchsorted(codes, windows[likely], "left")
            last = np.searchsorted(codes, windows[likely], "right")
            for at, low, high in zip(likely[first < last], first[first < last], last[first < last]):
                here = words[at : at + size]
                for k in range(low, high):
                    item, text = self.pieces[piece[k]]
                    if text[start[k] : start[k] + size] == here:
                        marked[at : at + size] = True
                        if item is not None:
                            items.add(item)
        return marked, items


def spans_of(marked: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of marked words: first word and the word after the last."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def _scan(broadcast):
    """A column function that adds the hits of one broadcast part to those of earlier parts."""

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        part: WindowSet = broadcast.value
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts.cast(pa.binary()), earlier):
                words = (text.as_py() or b"").translate(TO_WORDS).split()
                marked, items = part.hits(words)
                if before.is_valid:
                    items.update(before["items"].as_py())
                    for span in before["spans"].as_py():
                        marked[span["start"] : span["end"]] = True
                rows.append({"n_words": len(words), "n_hit": int(marked.sum()), "spans": spans_of(marked), "items": sorted(items)})
            yield pa.array(rows, HITS_ARROW)

    return scan


def benchmark_pieces(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Item and words of each piece; long items are cut into pieces that overlap by one word less than a window."""
    plain = F.translate(F.col(text_col), UPPER, LOWER)
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"),
        F.filter(F.split(plain, NOT_WORD), lambda word: word != "").alias("words"),
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)), F.lit(PIECE_WORDS))
    return items.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), PIECE_WORDS + window - 1).alias("words")
    )


def with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
    name: str = "hits",
) -> DataFrame:
    """`docs` with a struct column `name`: n_words, n_hit, spans (in words) and items (ids as strings).

    NULL and empty texts have no words and no hits; NULL or empty items match
    nothing; an item without an id marks words but is not listed. Repeated
    items count once.
    """
    context = docs.sparkSession.sparkContext
    pieces = saved(benchmark_pieces(benchmark, item_col, item_text_col, window), "benchmark").withColumn(
        "bytes", F.octet_length(F.array_join("words", " "))
    )
    total = pieces.agg(F.sum("bytes")).first()[0] or 0
    parts = max(1, -(-2 * total // part_bytes)) if total > part_bytes else 1
    result = docs.withColumn(name, F.lit(None).cast(HITS))
    for part in range(parts):
        chosen = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part)
        rows = [(row.item, [word.encode() for word in row.words]) for row in chosen.select("item", "words").collect()]
        scan = _scan(context.broadcast(WindowSet(rows, window)))
        if part:
            result = saved(result, "hits")
        result = result.withColumn(name, scan(F.col(text_col), F.col(name)))
    return result


def is_contaminated(hits: Column) -> Column:
    """True where at least a twentieth of the words, and at least one, lie in benchmark passages."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their own columns unchanged."""
    name = spare_name(docs, "hits")
    return with_hits(docs, benchmark, name=name, **options).where(~is_contaminated(F.col(name))).drop(name)


@F.arrow_udf(T.StringType())
def _without_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
    kept = []
    for text, hit in zip(texts.cast(pa.binary()).to_pylist(), hits.to_pylist()):
        if text and hit["spans"]:
            places = [match.span() for match in WORD.finditer(text)]
            for span in reversed(hit["spans"]):
                text = text[: places[span["start"]][0]] + text[places[span["end"] - 1][1] :]
        kept.append(text)
    return pa.array(kept, pa.binary()).cast(pa.string())


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, with the benchmark passages cut out of their texts."""
    name = spare_name(docs, "hits")
    found = with_hits(docs, benchmark, text_col=text_col, name=name, **options)
    return found.withColumn(text_col, _without_spans(F.col(text_col), F.col(name))).drop(name)
