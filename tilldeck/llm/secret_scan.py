"""Find secrets in texts: known forms, and strings that compression can't explain.

Known forms are assignments to names like `password` or `token`, access keys
and long hexadecimal strings. Beyond these, a string that follows a sensitive
word is judged by novelty: how many bytes it adds to the compressed text around
it, against a random string of the same length and alphabet, when the compressor
already knows common identifiers. Names and words are largely explained by the
dictionary and the context; random strings are not.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(r"(?i:passphrase|passw|pwd|secret|token|credential|private|auth|_key|key\b|bearer|signature)", re.ASCII)
#: Cheap test for the words above; every match contains one of these in lower case.
HINTS = ("pass", "pwd", "secret", "token", "credential", "private", "auth", "key", "bearer", "signature")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
REACH, AROUND = 40, 200
#: Compressed bytes that a candidate must add, as a share of what a random string would add.
NOVELTY = 0.9
#: The first of these that holds all characters of a candidate is its alphabet.
ALPHABETS = tuple(
    (re.compile(f"[{chars}]+"), "".join(c for c in map(chr, range(128)) if re.match(f"[{chars}]", c)))
    for chars in ("0-9a-f", "0-9A-F", "0-9a-z", "0-9A-Z", "0-9A-Za-z", "0-9A-Za-z+/_=-")
)
#: Names and words that often stand near secrets without being any.
IDENTIFIERS = (
    "authentication authorization authenticate authorize credentials configuration environment certificate "
    "application administrator connection_string client_id client_secret access_token refresh_token private_key "
    "public_key api_key session_id request response username password database repository development production "
    "getElementById addEventListener createElement undefined function return import export default class public "
    "static void string boolean integer example placeholder changeme your_password_here REPLACE_ME xxxxxxxxxxxxxxxx "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 1234567890 https://www.example.com/index.html"
)

FOUND = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
FOUND_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def known_forms(text: str, lowered: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of assignments, access keys and hexadecimal strings."""
    found = []
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def surroundings(text: str, start: int, end: int) -> str:
    """What stands around text[start:end], without further copies of it, whole or cut off."""
    own, size = text[start:end], end - start
    low, high = max(0, start - AROUND), min(len(text), end + AROUND)
    cut = text.rfind(own, max(0, low - size + 1), min(start, low + size - 1))
    low = cut + size if cut >= 0 else low
    cut = text.find(own, max(end, high - size + 1), high + size - 1)
    high = cut if cut >= 0 else high
    return text[low:start].replace(own, "") + text[end:high].replace(own, "")


def novelty(compressor: zstandard.ZstdCompressor, text: str, start: int, end: int) -> float:
    """Compressed bytes that text[start:end] adds to what surrounds it, as a share of what a random string adds."""
    own, around = text[start:end], surroundings(text, start, end)
    letters = next(letters for alphabet, letters in ALPHABETS if alphabet.fullmatch(own))
    size = lambda part: len(compressor.compress((around + part).encode()))
    least = size("")
    return (size(own) - least) / (size("".join(random.Random(end - start).choices(letters, k=end - start))) - least)


def novel_strings(compressor, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings near a sensitive word that compression can't explain and that no known form covers.

    Strings without a digit or without a letter are taken for words, dates or numbers.
    """
    taken = sorted((start, end) for start, _, end in taken)
    starts = [start for start, _ in taken]
    furthest = list(accumulate((end for _, end in taken), max))
    found, passed = [], 0
    for word in SENSITIVE.finditer(text):
        for near in CANDIDATE.finditer(text, max(passed, word.end()), word.end() + REACH + 16):
            start, passed = near.start(), CANDIDATE.match(text, near.start()).end()
            before = bisect_left(starts, passed)
            if before and furthest[before - 1] > start:
                continue
            whole = text[start:passed]
            mixed = re.search("[0-9]", whole) and re.search("[A-Za-z]", whole)
            if mixed and novelty(compressor, text, start, passed) >= NOVELTY:
                found.append((start, 3, passed))
    return found


def with_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """`docs` with an array `name` of kind, start and end (in characters, end exclusive), in order of start.

    NULL and empty texts have none. Spans of different known forms may overlap.
    """

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                text = text or ""
                lowered = text.lower()
                spans = known_forms(text, lowered)
                if any(hint in lowered for hint in HINTS):
                    spans += novel_strings(compressor, text, spans)
                rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)])
            yield pa.array(rows, FOUND_ARROW)

    return docs.withColumn(name, scan(F.col(text_col)))
