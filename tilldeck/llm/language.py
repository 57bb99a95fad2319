"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector: the letters' vectors, shifted by their place in the run, are
multiplied. A text is the sum of the vectors of its runs, and a language is
the sum of its training texts. A text gets the language whose profile has the
largest cosine with it.

Texts are lower-cased; everything between letters counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.llm.scratch import join_few, saved

LENGTH = 1024
#: About how many labelled texts per language the profiles are made of.
TEXTS_PER_LANGUAGE = 2_000
UNKNOWN = "und"
SEED = 3
#: Vectors of letter runs that a task remembers (4 KB each).
REMEMBERED = 20_000
#: Texts encoded at once, their characters (one longer text goes alone), and letter runs added up at once.
CHUNK_TEXTS, CHUNK_LETTERS, STEP = 64, 400_000, 4096
LETTERS = regex.compile(r"\p{L}+")
GUESS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


class Encoder:
    """Turns texts into vectors; remembers the vectors of letters and letter runs."""

    def __init__(self):
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.runs = np.empty((1024, LENGTH), np.float32)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng((SEED, code)).choice(np.array([-1, 1], np.float32), LENGTH)
        return self.letters[code]

    def row(self, run: int) -> int:
        """Where the vector of three letters (21 bits each) is kept."""
        if run not in self.rows:
            if len(self.rows) == len(self.runs):
                self.runs = np.concatenate([self.runs, np.empty_like(self.runs)])
            first, second, third = run >> 42, run >> 21 & 0x1FFFFF, run & 0x1FFFFF
            self.runs[len(self.rows)] = np.roll(self.letter(first), 2) * np.roll(self.letter(second), 1) * self.letter(third)
            self.rows[run] = len(self.rows)
        return self.rows[run]

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """One row of length 1 per text; zeros for texts without letters."""
        found = np.zeros((len(texts), LENGTH), np.float32)
        start, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size > CHUNK_LETTERS or end - start == CHUNK_TEXTS or end == len(texts):
                self._encode(texts[start:end], found[start:end])
                start, size = end, 0
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def _encode(self, texts: list[str | None], sums: np.ndarray) -> None:
        """Add up the vectors of each text's letter runs in `sums`; a run is looked up once for all texts."""
        words = [LETTERS.findall((text or "").lower()) for text in texts]
        codes = [np.frombuffer(f" {' '.join(found)} ".encode("utf-32-le"), np.uint32).astype(np.int64) for found in words if found]
        lettered = [i for i, found in enumerate(words) if found]
        if not lettered:
            return
        runs = [(code[:-2] << 42) | (code[1:-1] << 21) | code[2:] for code in codes]
        owner = np.repeat(np.arange(len(runs)), [len(run) for run in runs])
        distinct, place = np.unique(np.concatenate(runs), return_inverse=True)
        for start in range(0, len(distinct), STEP):
            if len(self.rows) > REMEMBERED:
                self.rows.clear()
                self.letters.clear()
                self.runs = self.runs[:1024].copy()
            part = distinct[start : start + STEP]
            here = (place >= start) & (place < start + len(part))
            counts = np.bincount(owner[here] * len(part) + place[here] - start, minlength=len(runs) * len(part))
            rows = [self.row(run) for run in part.tolist()]
            sums[lettered] += counts.reshape(len(runs), -1).astype(np.float32) @ self.runs[rows]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One vector per language and task."""
    encoder, sums = Encoder(), {}
    for batch in batches:
        for lang, vector in zip(batch["lang"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
            sums[lang] = sums.get(lang, 0) + vector
    if sums:
        vectors = [vector.astype(float).tolist() for vector in sums.values()]
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": vectors})


def learn_profiles(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> dict[str, np.ndarray]:
    """Profile of each language in `labelled`; rows without a language are left out.

    A language with many more than `texts_per_language` rows is sampled by a
    hash of the id, down to about that number; rare languages are used whole.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    shares = rows.groupBy("lang").agg((F.lit(1_000_000 * texts_per_language) / F.count("*")).alias("share"))
    # One row per language, so the texts stay where they are.
    chosen = join_few(rows, saved(shares, "language-shares"), "lang").where(F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1_000_000)) < F.col("share"))
    sums = chosen.select("lang", "text").mapInArrow(_sums, "lang string, vector array<double>")
    numbers = sums.select("lang", F.posexplode("vector").alias("place", "value"))
    table = numbers.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vectors = table.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("vector"))
    profiles = {row.lang: np.array(row.vector, np.float32) for row in vectors.orderBy("lang").collect()}
    return {lang: vector / max(float(np.linalg.norm(vector)), 1e-9) for lang, vector in profiles.items()}


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", name: str = "guess") -> DataFrame:
    """`docs` with a struct `name` of lang and score (the cosine, 0 if negative).

    Texts without letters, NULL included, get `und` and 0, as do all texts if
    there are no profiles. Of equal cosines the first language in order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf(GUESS)
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, names = Encoder(), sorted(shared.value)
        matrix = np.array([shared.value[lang] for lang in names])
        for texts in batches:
            found = []
            for vector in encoder.encode(texts.to_pylist()) if names else [np.zeros(0)] * len(texts):
                if not vector.any():
                    found.append((UNKNOWN, 0.0))
                else:
                    likeness = matrix @ vector
                    best = int(likeness.argmax())
                    found.append((names[best], min(1.0, max(0.0, float(likeness[best])))))
            langs, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(name, guess(F.col(text_col)))
