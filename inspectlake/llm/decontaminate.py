"""Find benchmark passages in a corpus with a positional inverted index.

``build_index`` turns documents into index segments. A segment covers a bounded
block of documents and stores, for every word that the benchmark uses, the
sorted list of positions where the block has it. ``match_benchmark`` takes each
benchmark window, starts from the positions of its rarest word in the whole
corpus, and intersects them with the lists of its other words, rarest first,
each shifted by the word's place in the window. What is left are exact phrases,
or, with ``slop`` above 0, places where every word lies within that many words
of its place.

Segments are matched where they lie, so neither a passage that many documents
share nor a long document gathers rows in one task. The benchmark is handled in
blocks of ``BLOCK_BYTES`` of text; each task holds one block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectlake.workspace import stored

#: Words consist of a-z, 0-9 and any non-ASCII character, after lower-casing A-Z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SEGMENT_WORDS = 500_000
BLOCK_BYTES = 16 << 20

INDEX_SCHEMA = "doc_ids binary, digests binary, doc_starts binary, terms binary, list_ends binary, positions binary"
MATCH_SCHEMA = "doc_id long, digest long, n_words long, hits array<int>, items array<string>, near_items array<string>"


def split_words(text: str | bytes | None) -> list[bytes]:
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(WORD_BYTES).split()


class Benchmark:
    """One block of benchmark items: its vocabulary and its distinct windows."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.names = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in split_words(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                windows.setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.by_size = {
            size: np.array([w for w in windows if len(w) == size], np.int64) for size in {len(w) for w in windows}
        }
        self.items = {
            size: [sorted(windows[tuple(w)]) for w in found.tolist()] for size, found in self.by_size.items()
        }


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Index segments (``INDEX_SCHEMA``) of ``docs`` (doc_id, text) for the words in ``vocabulary``."""

    def segment(ids: list[int], digests: list[bytes], counts: list[int], terms: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(terms)
        places = np.flatnonzero(found >= 0)
        order = places[np.argsort(found[places], kind="stable")]
        used, sizes = np.unique(found[places], return_counts=True)
        starts = np.concatenate([[0], np.cumsum(counts)])
        columns = [np.array(ids, np.int64), np.frombuffer(b"".join(digests), np.int64), starts, used, np.cumsum(sizes), order.astype(np.int32)]
        names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns], names=names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        digests: list[bytes] = []
        counts: list[int] = []
        terms: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(
                batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True
            ):
                raw = text.as_py()
                found = split_words(raw)
                ids.append(doc_id)
                digests.append(hashlib.blake2b(raw or b"", digest_size=8).digest())
                counts.append(len(found) + 1)  # the gap keeps windows from crossing documents
                lookup = vocabulary.get
                terms.append(np.fromiter((lookup(w, -1) for w in found), np.int64, len(found)))
                terms.append(np.array([-1]))
                size += len(found) + 1
                if size >= SEGMENT_WORDS:
                    yield segment(ids, digests, counts, terms)
                    ids, digests, counts, terms, size = [], [], [], [], 0
        if ids:
            yield segment(ids, digests, counts, terms)

    return docs.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA)


def term_counts(index: DataFrame, terms: int) -> np.ndarray:
    """Occurrences of every benchmark word in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for used, ends in zip(batch.column("terms").to_pylist(), batch.column("list_ends").to_pylist(), strict=True):
                total[np.frombuffer(used, np.int64)] += np.diff(np.frombuffer(ends, np.int64), prepend=0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    counts = np.zeros(terms, np.int64)
    summed = index.select("terms", "list_ends").mapInArrow(count, "term long, n long").groupBy("term")
    for row in summed.agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.term] = row.n
    return counts


def _match_segment(row: dict, block: dict, slop: int) -> list[tuple]:
    doc_ids, doc_starts, terms, list_ends = (
        np.frombuffer(row[c], np.int64) for c in ("doc_ids", "doc_starts", "terms", "list_ends")
    )
    positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
    list_starts = np.concatenate([[0], list_ends[:-1]]) if len(terms) else list_ends
    span = int(doc_starts[-1]) + 1
    keys = np.repeat(terms, list_ends - list_starts) * span + positions  # sorted: all lists one after another
    covered = np.zeros(span + 1, np.int32)
    exact_items: dict[int, set[int]] = {}
    near_items: dict[int, set[int]] = {}
    for size, found in block["by_size"].items():
        slot = np.full(block["terms"], -1)
        slot[terms] = np.arange(len(terms))
        alive = np.flatnonzero((slot[found] >= 0).all(axis=1))
        if not len(alive):
            continue
        order = block["rarity"][size][alive]
        first = slot[found[alive, order[:, 0]]]
        n = list_ends[first] - list_starts[first]
        which = np.repeat(np.arange(len(alive)), n)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        anchor = positions[list_starts[first][which] + rank]
        docs = np.searchsorted(doc_starts, anchor, "right") - 1
        # The rarest word may itself be out of its place, so each start that it allows is tried.
        shift = np.tile(np.arange(-slop, slop + 1), len(which))
        which, anchor, docs = (np.repeat(x, 2 * slop + 1) for x in (which, anchor, docs))
        begin, exact = anchor - order[which, 0] + shift, shift == 0
        for step in range(1, size):
            offset = order[which, step]
            wanted = begin + offset
            low = found[alive[which], offset] * span
            start, end = doc_starts[docs], doc_starts[docs + 1] - 1
            at = np.searchsorted(keys, low + np.maximum(wanted - slop, start))
            hit = np.minimum(at, len(keys) - 1)
            keep = (at < len(keys)) & (keys[hit] <= low + np.minimum(wanted + slop, end - 1))
            if slop:
                there = np.searchsorted(keys, low + np.maximum(wanted, 0))
                exact &= (keys[np.minimum(there, len(keys) - 1)] == low + wanted) & (start <= wanted) & (wanted < end)
            which, docs, begin, exact = which[keep], docs[keep], begin[keep], exact[keep]
            if not len(which):
                break
        np.add.at(covered, begin[exact], 1)
        np.add.at(covered, begin[exact] + size, -1)
        for doc, w, is_exact in zip(docs.tolist(), alive[which].tolist(), exact.tolist(), strict=True):
            near_items.setdefault(doc, set()).update(block["items"][size][w])
            if is_exact:
                exact_items.setdefault(doc, set()).update(block["items"][size][w])
    hit = np.cumsum(covered)[:-1] > 0
    out = []
    digests = np.frombuffer(row["digests"], np.int64).tolist()
    for doc, doc_id in enumerate(doc_ids.tolist()):
        lo, hi = int(doc_starts[doc]), int(doc_starts[doc + 1])
        places = np.flatnonzero(hit[lo : hi - 1]).tolist() if doc in exact_items else []
        names = [sorted({block["names"][i] for i in found.get(doc, ())}) for found in (exact_items, near_items)]
        out.append((doc_id, digests[doc], hi - lo - 1, places, *names))
    return out


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0) -> DataFrame:
    """Benchmark passages in every document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns one row per input row: doc_id, n_words, hits
    (word positions inside an exact window), items (with an exact window) and
    near_items (with a window within ``slop``). Null and empty texts have no
    words and no hits; null item ids count as the text "null". An item with
    fewer words than ``window`` is one window. Repeated rows give repeated
    results.
    """
    spark = docs.sparkSession
    found: DataFrame | None = None
    for block in _blocks(benchmark, window):
        index = stored(build_index(docs, block.vocabulary))
        counts = term_counts(index, len(block.vocabulary))
        tables = {
            "terms": len(block.vocabulary),
            "names": block.names,
            "by_size": block.by_size,
            "items": block.items,
            "rarity": {size: np.argsort(counts[w], axis=1, kind="stable") for size, w in block.by_size.items()},
        }
        shared = spark.sparkContext.broadcast(tables)  # bounded by the block's size

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names = [c.split()[0] for c in MATCH_SCHEMA.split(", ")]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.string())]
            for batch in batches:
                for i in range(batch.num_rows):
                    rows = _match_segment(batch.slice(i, 1).to_pylist()[0], shared.value, slop)
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
                    )

        part = index.mapInArrow(match, MATCH_SCHEMA)
        found = part if found is None else _merge(found, part)
    return found.drop("digest")


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Benchmark]:
    """The benchmark in blocks; at least one, which may be empty."""
    items, size, made = [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        items.append((row.item_id or "null", row.text))
        size += len(row.text or "") + 64
        if size >= BLOCK_BYTES:
            yield Benchmark(items, window)
            items, size, made = [], 0, True
    if items or not made:
        yield Benchmark(items, window)


def _merge(one: DataFrame, other: DataFrame) -> DataFrame:
    """Unite what two benchmark blocks found in each row; rows of equal id and text found the same."""
    both = {c: F.array_union(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in ("hits", "items", "near_items")}
    same_row = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.digest") == F.col("b.digest"))
    joined = one.alias("a").join(other.dropDuplicates(["doc_id", "digest"]).alias("b"), same_row)
    return joined.select("a.doc_id", "a.digest", "a.n_words", *both.values())


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """One row per document with its verdict.

    A document is contaminated if benchmark windows cover a twentieth of its
    words or more. ``items_sha256`` digests the sorted item ids.
    """
    found = match_benchmark(docs, benchmark, window)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        "items",
    )
