"""Plain-Python versions of the corpus operators, slow and simple, to compare results with."""

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def benchmark_hits(docs, items, window=13):
    """{doc_id: (n_words, n_hit, n_items, digest, contaminated)}"""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").translate(SMALL))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    sizes, result = {len(w) for w in windows}, {}
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    found |= own
                    hit |= set(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        result[doc_id] = len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)
    return result


def quality_measures(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def near_duplicates(docs):
    """{doc_id: (n_shingles, component_id)}"""
    sets = {}
    for doc_id, text in docs:
        words = tuple(WORD.findall((text or "").translate(SMALL)))
        size = min(5, len(words))
        sets[doc_id] = frozenset(words[i : i + size] for i in range(len(words) - size + 1)) if words else frozenset()
    parent = {doc_id: doc_id for doc_id in sets}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    with_shingle = {}
    for doc_id in sorted(sets):
        own = sets[doc_id]
        shared = Counter(other for shingle in own for other in with_shingle.get(shingle, ()))
        for other, common in shared.items():
            if 100 * common >= 85 * (len(own) + len(sets[other]) - common):
                a, b = root(other), root(doc_id)
                parent[max(a, b)] = min(a, b)
        for shingle in own:
            with_shingle.setdefault(shingle, []).append(doc_id)
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in sets}


def mix_targets(sizes, weights=(5, 2, 1), share=1.5, limit=2.0):
    """{source: target}; full sources drop out one at a time."""
    order = sorted(sizes, key=lambda source: (source is None, (source or "").encode()))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    left, open_sources, result = share * sum(sizes.values()), set(order), {}
    while open_sources:
        unit = left / sum(weight[source] for source in open_sources)
        full = {source for source in open_sources if unit * weight[source] > limit * sizes[source]}
        if not full:
            return result | {source: unit * weight[source] for source in open_sources}
        for source in full:
            result[source] = limit * sizes[source]
            left -= result[source]
        open_sources -= full
    return result
