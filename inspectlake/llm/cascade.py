"""Quality rules as a short-circuit cascade.

Every rule rejects documents by itself, so their order never changes the
verdict, only the time spent. ``rank_rules`` runs all rules on a small sample,
measures how long each takes and how often it rejects, and sorts them by
rejections per second. ``apply_rules`` then runs them in that order and stops at
a document's first rejection.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ONE_IN = 64
SAMPLE_ROWS = 2_000


@dataclass
class Measures:
    """What the rules look at. Counts that every result reports are taken at once."""

    text: str
    words: list[bytes] = field(init=False)
    word_chars: int = field(init=False)
    n_symbols: int = field(init=False)
    n_dup_lines: int = field(init=False)
    n_repeat_words: int = field(init=False)

    def __post_init__(self):
        self.words = self.text.encode().split()
        self.word_chars = len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))
        self.n_symbols = sum(map(self.text.count, "#*$%&|<>"))
        self.n_dup_lines = duplicate_lines(self.text)
        self.n_repeat_words = repeated_words(self.words)


def duplicate_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.encode().split())


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen: set[tuple[bytes, bytes, bytes]] = set(windows)
    if len(seen) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered_to = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered_to)
            covered_to = i + 3
    return total


def too_short_or_repetitive(m: Measures) -> bool:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return len(m.words) < 50 or 100 * m.n_repeat_words > 50 * len(m.words)


def many_symbols(m: Measures) -> bool:
    return 10 * m.n_symbols > len(m.words)


def many_duplicate_lines(m: Measures) -> bool:
    return 10 * m.n_dup_lines > 3 * (m.text.count("\n") + 1)


def odd_word_length(m: Measures) -> bool:
    return not 2 * len(m.words) <= m.word_chars <= 15 * len(m.words)


def one_word_dominates(m: Measures) -> bool:
    return 5 * max(Counter(m.words).values(), default=0) > len(m.words)


def mostly_capitals(m: Measures) -> bool:
    upper = sum(map(str.isupper, m.text.split()))
    return 10 * upper > 3 * len(m.words)


RULES: dict[str, Callable[[Measures], bool]] = {
    "many_symbols": many_symbols,
    "many_duplicate_lines": many_duplicate_lines,
    "odd_word_length": odd_word_length,
    "one_word_dominates": one_word_dominates,
    "mostly_capitals": mostly_capitals,
}


def rank_rules(docs: DataFrame, rules: dict[str, Callable[[Measures], bool]] = RULES) -> list[str]:
    """Rule names, best first, by rejections per second on a sample.

    The sample takes one document in ``SAMPLE_ONE_IN`` by id hash, up to
    ``SAMPLE_ROWS``. It sets the order alone, never a verdict.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = Counter(), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                m = Measures(text or "")
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected[name] += rule(m)
                    seconds[name] += time.perf_counter() - began
        columns = [list(rules), [float(seconds[name]) for name in rules], [int(rejected[name]) for name in rules]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["rule", "s", "n"])

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0).select("text").limit(SAMPLE_ROWS)
    tried = some.mapInArrow(trial, "rule string, s double, n long").groupBy("rule").agg(F.sum("s"), F.sum("n"))
    value = {name: n / max(s, 1e-9) for name, s, n in tried.collect()}  # one row a rule
    return sorted(rules, key=lambda name: -value.get(name, 0.0))


def apply_rules(docs: DataFrame, rules: dict[str, Callable[[Measures], bool]] = RULES) -> DataFrame:
    """One row per input row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, the counts of ``Measures``, base_failed and kept. A null
    text counts as empty, so it fails the base rule.
    """
    order = [rules[name] for name in rank_rules(docs, rules)]
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean"
    )
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64()] * 6 + [pa.bool_()] * 2

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                m = Measures(text.as_py() or "")
                failed = too_short_or_repetitive(m)
                kept = not failed and not any(rule(m) for rule in order)
                counts = (len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
                rows.append((doc_id, *counts, failed, kept))
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(judge, schema)
