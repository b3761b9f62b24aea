"""Rank all documents for a set of queries by their words, exactly.

A word's weight falls with the documents that hold it, and its effect with the
document's length (see ``effects``); a document's score sums the effects of the
query's words. Everything but the logarithm is whole numbers, so results don't
depend on how the work is cut.

Each document is indexed once, as the counts of the words that some query holds.
Tasks then search shards of the index. A shard's documents are clustered by
similarity, and each word's posting list is cut into blocks that follow the
clusters. A block keeps a summary: for every word, the greatest effect that it has
in any of its documents. The summary's score for a query is a bound for all of
them, and only a block whose bound reaches the query's current ``top``-th score is
opened. Lists of words that could not lift a document to that score are not read.

A first search over one document in ``SEED`` gives every query a score that its
last hit must reach, so shards return few rows however many they are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectlake.llm.text import LOWER, prefix_hashes, range_hashes, ranges, text_slices, words
from inspectlake.workspace import stored

#: True for the bytes between words: all of ASCII but letters and digits.
SEPARATES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SHARD_DOCS = 2_048
BLOCK_DOCS = 32
#: Queries that a shard answers at once.
GROUP = 256
#: Distinct query words that one pass over the documents looks for.
PASS_WORDS = 1 << 20
SEED = 64


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first word of each text and the total); A to Z count as a to z."""
    lowered = np.frombuffer(LOWER, np.uint8)[data]
    starts, ends, first = words(lowered, offsets, SEPARATES)
    return range_hashes(prefix_hashes(lowered), starts, ends), first


@dataclass
class Queries:
    """Queries as counts of words; query i has the words terms[ends[i]:ends[i+1]], which are places in ``vocabulary``."""

    vocabulary: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def to_queries(texts: list[str]) -> Queries:
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    held = [Counter() for _ in texts]
    for row, data, offsets in text_slices(batch):
        hashes, first = hashed_words(data, offsets)
        for i in range(len(offsets) - 1):
            held[row + i] = Counter(hashes[first[i] : first[i + 1]].tolist())
    vocabulary = np.unique(np.array([h for words in held for h in words], np.uint64))
    ends = np.concatenate([[0], np.cumsum([len(words) for words in held])]).astype(np.int64)
    terms = np.searchsorted(vocabulary, np.array([h for words in held for h in words], np.uint64))
    return Queries(vocabulary, ends, terms, np.array([n for words in held for n in words.values()], np.int64))


def index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of words, and its counts of the vocabulary's words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # PASS_WORDS hashes and one query's at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row, data, offsets in text_slices(batch):
                hashes, first = hashed_words(data, offsets)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = np.flatnonzero(known[at] == hashes)
                doc = np.searchsorted(first, found, "right") - 1
                keys, counts = np.unique(doc * len(known) + at[found], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(first)) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(first) - 1),
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(ends, pa.array((keys % len(known)).astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Weights:
    """``words``: the weight of each word of the vocabulary; ``docs`` with a word; ``total`` words in all documents."""

    words: np.ndarray
    docs: int
    total: int

    def effects(self, terms: np.ndarray, counts: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What each word of a document with ``n`` words adds to the score, once for each time the query holds it."""
        length = 75 + 25 * n * self.docs // max(1, self.total)
        return self.words[terms] * (1_000_000_000 * counts // (1_000 * counts + 12 * length))


def weigh(indexed: DataFrame, size: int) -> Weights:
    docs, total = indexed.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = indexed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    frequency = np.zeros(size, np.int64)
    for row in held.toLocalIterator():  # a row for each word of the vocabulary at most
        frequency[row.term] = row.docs
    words = [math.floor(1_000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in frequency.tolist()]
    return Weights(np.array(words, np.int64), docs, total)


def similar_order(effects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, cluster): documents sorted by the most similar of a few of them, and which that is."""
    lengths = np.sqrt((effects**2).sum(axis=1))
    vectors = (effects / np.maximum(lengths, 1)[:, None]).astype(np.float32)
    centres = vectors[:: max(1, round(len(vectors) ** 0.5))]
    nearest = (vectors @ centres.T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, nearest[order]


def search_shard(effects: np.ndarray, asked: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, documents, scores) that reach the query's ``least`` score.

    ``effects`` has a row a document and a column a word, ``asked`` a row a word and
    a column a query. All numbers are whole and below 2**53, so floats are exact.
    """
    order, cluster = similar_order(effects)
    effects = effects[order]
    # Words that together can't lift a document to the least score need no list of their own.
    most = asked * effects.max(axis=0)[:, None]
    ranked = np.argsort(most, axis=0)
    reached = np.cumsum(np.take_along_axis(most, ranked, axis=0), axis=0) >= least
    needed = np.zeros(asked.shape, bool)
    np.put_along_axis(needed, ranked, reached, axis=0)
    needed &= most > 0
    opened = np.zeros((len(effects), asked.shape[1]), bool)
    for term in np.flatnonzero(needed.any(axis=1)):
        queries = np.flatnonzero(needed[term])
        columns = np.flatnonzero(asked[:, queries].any(axis=1))
        listed = np.flatnonzero(effects[:, term])
        new = np.arange(len(listed)) % BLOCK_DOCS == 0
        new[1:] |= cluster[listed[1:]] != cluster[listed[:-1]]
        blocks = np.flatnonzero(new)
        summaries = np.maximum.reduceat(effects[np.ix_(listed, columns)], blocks, axis=0)
        bounds = summaries @ asked[np.ix_(columns, queries)]
        passed = np.repeat(bounds >= least[queries], np.diff(np.append(blocks, len(listed))), axis=0)
        rows, which = np.nonzero(passed)
        opened[listed[rows], queries[which]] = True
    for query in np.flatnonzero(opened.any(axis=0)):
        rows = np.flatnonzero(opened[:, query])
        columns = np.flatnonzero(asked[:, query])
        scores = effects[np.ix_(rows, columns)] @ asked[columns, query]
        good = scores >= least[query]
        yield query, order[rows[good]], scores[good]


def search_index(indexed: DataFrame, queries: Queries, weights: Weights, top: int, least: np.ndarray) -> DataFrame:
    """(query, doc_id, score): every task's best documents that reach ``least``; the best of all are among them."""
    shared = indexed.sparkSession.sparkContext.broadcast((queries, weights, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, least = shared.value
        least = least.copy()
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(0, len(batch), SHARD_DOCS):
                shard = batch.slice(row, SHARD_DOCS)
                ids, n = (shard.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
                sizes = np.diff(shard.column("terms").offsets.to_numpy())
                terms, counts = (shard.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(shard)), sizes)
                values = weights.effects(terms, counts, n[doc])
                for low in range(0, len(least), GROUP):
                    high = min(low + GROUP, len(least))
                    part = slice(queries.ends[low], queries.ends[high])
                    columns, column = np.unique(queries.terms[part], return_inverse=True)
                    if not len(columns):
                        continue
                    asked = np.zeros((len(columns), high - low))
                    asked[column, np.repeat(np.arange(high - low), np.diff(queries.ends[low : high + 1]))] = queries.counts[part]
                    at = np.minimum(np.searchsorted(columns, terms), len(columns) - 1)
                    held = columns[at] == terms
                    effects = np.zeros((len(shard), len(columns)))
                    effects[doc[held], at[held]] = values[held]
                    for query, rows, scores in search_shard(effects, asked, least[low:high]):
                        query += low
                        old = best.get(query, (ids[:0], scores[:0]))
                        found, scores = np.concatenate([old[0], ids[rows]]), np.concatenate([old[1], scores])
                        first = np.lexsort((found, -scores))[:top]
                        best[query] = found[first], scores[first]
                        if len(first) == top:
                            least[query] = max(least[query], scores[first[-1]])
        for query, (found, scores) in best.items():
            columns = [np.full(len(found), query, np.int32), found, scores.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    return indexed.mapInArrow(search, "query int, doc_id long, score long")


def best_of(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def passes(items: DataFrame) -> Iterator[list]:
    """The queries, in lists of about ``PASS_WORDS`` words at most."""
    held, size = [], 0
    for item in items.toLocalIterator():
        held.append(item)
        size += len(item.text or "") // 2 + 1
        if size >= PASS_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``top`` documents with a score above 0, the best first.

    Equal scores go by ascending doc_id. Texts that are null or without words match
    nothing. Repeated rows of ``items`` count once; an item_id with several texts is
    ranked for each. Repeated rows of ``docs`` are documents of their own.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType
    result = spark.createDataFrame([], "rank int, doc_id long, score long").withColumn("item_id", F.lit(None).cast(kind))
    for held in passes(items.select("item_id", "text").distinct()):
        queries = to_queries([item.text for item in held])
        if not len(queries.vocabulary):
            continue
        indexed = stored(index(docs, queries.vocabulary))
        weights = weigh(indexed, len(queries.vocabulary))
        least = np.ones(len(held))
        seed = indexed.where(F.pmod(F.xxhash64("doc_id"), F.lit(SEED)) == 0)
        last = best_of(search_index(seed, queries, weights, top, least), top).where(F.col("rank") == top)
        for row in last.toLocalIterator():  # one row a query
            least[row.query] = row.score
        found = best_of(search_index(indexed, queries, weights, top, least), top)
        names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(held)], "query int, item_id " + kind.simpleString())
        result = result.unionByName(found.join(F.broadcast(names), "query").drop("query"))
    return result.select("item_id", "rank", "doc_id", "score")
