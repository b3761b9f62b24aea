"""Periodic runs against a plain search over all periods, on made-up texts of few words."""

import random

import pytest

from inspectlake.llm import periodic_runs


def plain_runs(words, least):
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= least:
                found.setdefault((start, end + period), period)  # periods rise, so the smallest stays
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_text(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = []
    for i in range(500):
        letters = ["é", "b", "cc"][: 1 + i % 3] + ["d", "e", "f", "g"] * (i % 4 == 0)
        words = [rng.choice(letters) for _ in range(rng.randrange(60))]
        if i % 5 == 0 and words:
            at = rng.randrange(len(words))
            words[at:at] = words[at : at + rng.randrange(1, 9)] * rng.randrange(2, 6)
        made.append(rng.choice([" ", "\n", " \t "]).join(words))
    loop = " ".join(f"w{i}" for i in range(700))
    return [*made, None, "", " \n ", "one", "a " * 3_000, f"{loop} {loop} {loop} x {loop}", "x y " * 5 + "z"]


@pytest.mark.parametrize("least", [12, 5, 2])
def test_runs_and_collapsed_text(spark, texts, least):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.collapse(docs, least).collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(len(texts)), 0])
    for row in found:
        words = (texts[row.doc_id] or "").split()
        expected = plain_runs(words, least)
        assert [tuple(r) for r in row.runs] == expected, (row.doc_id, texts[row.doc_id])
        assert row.n_words == len(words)
        assert row.text == plain_text(words, expected)


def test_no_documents(spark):
    assert periodic_runs.collapse(spark.createDataFrame([], "doc_id long, text string")).collect() == []
