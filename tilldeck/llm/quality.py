"""Quality rules for documents, run as a short-circuit cascade.

Every rule is a plain column expression over measures of the text. A rule that
costs little and rejects much should run first, so that the costly ones see
few documents: each rule is timed on a sample, the rules are sorted by
rejections per second, and the cascade stops at the first rule that rejects.
The order affects speed and the rule named as the reason, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldeck.llm.wording import BLANKS, let, words

#: Characters that mark left-over markup, tables and noise.
SYMBOLS = "#*$%&|<>"
FEW = 16
SAMPLE_ROWS = 2_000
SAMPLE_SHARE = 0.1

Measures = Mapping[str, Column]


def repeated_words(parts: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the array `parts`.

    Windows are first compared by hash: if all hashes differ, so do the
    windows. Only other texts have their windows sorted by hash, so that equal
    ones become neighbours, whose words are then compared.
    """
    return let(parts, _repeated_words).cast("bigint")


def _repeated_words(parts: Column) -> Column:
    # The last two windows are shorter; they can't equal a full one.
    codes = F.transform(parts, lambda word, i: F.xxhash64(word, F.get(parts, i + 1), F.get(parts, i + 2)))

    def same(one: Column, other: Column) -> Column:
        words_equal = [F.get(parts, one["start"] + k) == F.get(parts, other["start"] + k) for k in range(3)]
        return F.coalesce((one["code"] == other["code"]) & words_equal[0] & words_equal[1] & words_equal[2], F.lit(False))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered, lambda window, i: same(window, F.get(ordered, i - 1)) | same(window, F.get(ordered, i + 1))
        )
        return F.aggregate(
            F.array_sort(F.transform(repeated, lambda window: window["start"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, start: F.struct(
                (seen["n"] + start + 3 - F.greatest(start, seen["end"])).alias("n"), (start + 3).alias("end")
            ),
            lambda seen: seen["n"],
        )

    def counted(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda code, i: F.struct(code.alias("code"), i.alias("start")))
        again = let(
            F.sort_array(hashes),
            lambda ordered: F.array_distinct(F.filter(ordered, lambda code, i: F.coalesce(code == F.get(ordered, i + 1), F.lit(False)))),
        )
        # With few repeated hashes it is cheaper to pick out their windows than to sort all.
        some = lambda repeated: F.when(
            F.size(repeated) <= FEW, F.filter(windows, lambda window: F.array_contains(repeated, window["code"]))
        ).otherwise(windows)
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, 0).otherwise(let(F.sort_array(let(again, some)), covered))

    return let(codes, counted)


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)


def measures(text: Column, parts: Column | None = None) -> dict[str, Column]:
    """What the rules look at; a NULL text counts as empty. `parts` is the column of its words, if there is one."""
    parts = words(text) if parts is None else parts
    full = F.coalesce(text, F.lit(""))
    count = {
        "n_words": F.size(parts),
        "word_chars": F.length(F.array_join(parts, "")),
        "n_symbols": F.length(full) - F.length(F.translate(full, SYMBOLS, "")),
        "n_dup_lines": let(_worded_lines(full), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(parts),
        "n_lines": F.size(_worded_lines(full)),
    }
    return {name: value.cast("bigint") for name, value in count.items()}


#: Each rule is true for documents to reject.
BASE_RULES: dict[str, Callable[[Measures], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repetition": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
}
MORE_RULES: dict[str, Callable[[Measures], Column]] = {
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "duplicate_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: (m["word_chars"] > 12 * m["n_words"]) | (m["word_chars"] < 2 * m["n_words"]),
}
RULES = BASE_RULES | MORE_RULES


def order_rules(docs: DataFrame, rules: Mapping[str, Callable[[Measures], Column]], text_col: str = "text") -> list[str]:
    """Rule names, most rejections per second first, as measured on a sample.

    The sample takes a tenth of the rows of as many partitions as it needs to
    reach SAMPLE_ROWS, so its cost doesn't grow with the table.
    """
    sample = docs.select(F.col(text_col).alias("text")).sample(SAMPLE_SHARE, seed=7).limit(SAMPLE_ROWS)
    sample = sample.cache()
    try:
        sample.count()
        found = measures(F.col("text"))
        gain = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule(found))).first()[0]
            gain[name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(gain, key=gain.get, reverse=True)


def cascade(names: Iterable[str], found: Measures) -> Column:
    """Name of the first of these rules that rejects, else NULL; the rules after it aren't evaluated."""
    reason = F.lit(None).cast("string")
    for name in reversed(list(names)):
        reason = F.when(RULES[name](found), F.lit(name)).otherwise(reason)
    return reason


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns unchanged. NULL and empty texts are rejected."""
    order, text = order_rules(docs, RULES, text_col), F.col(text_col)
    # Texts are split into words once for all rules.
    return docs.where(let(words(text), lambda parts: cascade(order, measures(text, parts))).isNull())


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    base_failed: fewer than 50 words, or over half of them repeated. Documents
    that pass go through the cascade of the other rules; `kept` is true where
    no rule rejects and `rejected_by` names the one that did.
    """
    order = order_rules(docs, MORE_RULES, text_col)
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text")).withColumn("parts", words(F.col("text")))
    measured = texts.select(id_col, *(value.alias(name) for name, value in measures(F.col("text"), F.col("parts")).items()))
    found = {name: F.col(name) for name in measured.columns if name != id_col}
    base = cascade(BASE_RULES, found)
    more = cascade(order, found)
    judged = measured.withColumn("rejected_by", F.coalesce(base, more))
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.isNotNull().alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )
