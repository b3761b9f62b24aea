"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from inspectlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = set()
    for item_id, text in set(items):
        scored = []
        for doc_id, c in counted:
            m = 75 + 25 * c.total() * n_docs // total if total else 0
            score = 0
            for t in terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score:
                scored.append((-score, doc_id))
        out |= {(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = [f"{c}{i}" for i in range(60) for c in "aÉ"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    made = [" ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60))) for _ in range(600)]
    docs = list(enumerate([*made, None, "", "?!", made[0], made[0].upper().replace("É", "é"), made[1] * 200]))
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(40)]
    return docs, [*items, items[0], (90, None), (91, "nowhere"), (92, "a0 a0 a0"), (93, made[0])]


@pytest.mark.parametrize("top", [20, 3])
def test_same_as_scoring_everything(spark, rows, top):
    docs, items = rows
    documents = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.search(documents, benchmark, top).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_search(docs, items, top)


def test_empty_tables(spark, rows):
    no_docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(rows[1], "item_id int, text string")
    assert ranked_search.search(no_docs, items).collect() == []
    assert ranked_search.search(spark.createDataFrame(rows[0], no_docs.schema), items.limit(0)).collect() == []
