"""Words of texts, as Spark columns and as hash codes inside Python tasks.

Unless a function says otherwise, words are runs of characters other than the
space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[ \t-\r]+"
MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Array of the words of `text`; empty for NULL and for texts without words."""
    core = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(core) > 0, F.split(core, BLANK_RUN)).otherwise(F.array().cast("array<string>"))


def n_words(text: Column) -> Column:
    """Number of words of `text` (bigint)."""
    core = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    # Each word, with the blanks after it, becomes one character.
    return F.length(F.regexp_replace(core, r"[^ \t-\r]++[ \t-\r]*+", "w")).cast("bigint")


def word_codes(parts: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` consecutive words; empty if there are fewer."""
    count = len(codes) - size + 1
    if count < 1:
        return codes[:0]
    mixed = codes[:count].copy()
    for offset in range(1, size):
        mixed *= MIX
        mixed += codes[offset : offset + count]
    mixed ^= mixed >> HALF
    mixed *= MIX
    return mixed ^ (mixed >> HALF)
