"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary.

A text is cut into words by the vocabulary's split pattern, and each word is
encoded by itself. Most words repeat, so the merges run once a distinct word: a
Spark higher-order function starts from the word's single bytes and folds the
merges in by their rank in the rank map. The map is a literal of the query, laid
out in hash slots so that a lookup compares a few pieces only.

The encodings of the ``KNOWN_WORDS`` most frequent words, a fixed bound, go to
every task, which replaces words by ids in whole columns. Rarer words pass
through as they are and are folded where they stand, so any corpus is encoded in
full without moving its texts.

The fold's work grows with the square of a word's length, and its cuts fit one number. Words over
``LONG_WORD`` bytes, such as a run of one letter, are merged with a heap instead,
to the same ids.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.llm.text import prefix_hashes, range_hashes, ranges, text_slices
from inspectlake.workspace import stored

#: How the vocabulary's words are cut; ``word_bounds`` finds the same cuts.
#: 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

KNOWN_WORDS = 1 << 20
LONG_WORD = 62
RANK_SLOTS = 1 << 16
CHUNK_IDS = 1 << 20

OTHER, LETTER, NUMBER, SPACE = range(4)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@cache
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    majors = {"L": LETTER, "N": NUMBER}
    kinds = np.array([majors.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cuts, first): word i is data[cuts[i]:cuts[i+1]], and text j has the words from first[j] to first[j+1]."""
    places = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of characters
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(codes)
    edges = np.searchsorted(places, offsets)  # each text's first character
    if not n:
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    kinds = character_kinds()[codes]
    opens = np.zeros(n + 1, bool)  # a text or a run of one kind begins
    opens[1:n] = kinds[1:] != kinds[:-1]
    opens[edges] = True
    begins_text = np.zeros(n + 1, bool)
    begins_text[edges] = True
    cuts = opens.copy()
    # The last white space before a word stands alone, or joins the word if it is a blank.
    after_space = np.flatnonzero(opens[1:n] & ~begins_text[1:n] & (kinds[:-1] == SPACE)) + 1
    cuts[after_space - 1] = True
    cuts[after_space[codes[after_space - 1] == 32]] = False
    # An apostrophe that opens a word takes one of the endings from the letters after it.
    quotes = np.flatnonzero((codes == 39) & cuts[:n])
    quotes = quotes[~begins_text[quotes + 1]]
    padded = np.concatenate([codes, np.zeros(2, np.uint32)])
    for ending in ENDINGS:
        found = padded[quotes + 1] == ord(ending[0])
        if len(ending) == 2:
            found &= (padded[quotes + 2] == ord(ending[1])) & ~begins_text[np.minimum(quotes + 2, n)]
        held = quotes[found]
        cuts[held + 1] = False
        end = held + 1 + len(ending)
        cuts[end[kinds[np.minimum(end, n - 1)] == LETTER]] = True
    cuts[n] = True
    at = np.flatnonzero(cuts)
    return np.append(places, len(data))[at], np.searchsorted(at, edges)


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one long word: the same merges in the same order, taken from a heap."""
    ends = list(range(1, len(word) + 1))  # end of the piece that starts here; 0 once merged away
    before = list(range(-1, len(word) - 1))
    waiting = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two pieces has changed since
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
            rank = ranks.get(word[start : ends[end]])
            if rank is not None:
                heapq.heappush(waiting, (rank, start, ends[end]))
        if start:
            rank = ranks.get(word[before[start] : end])
            if rank is not None:
                heapq.heappush(waiting, (rank, before[start], end))
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return ids


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def as_variable(value: DataFrame, kind: str) -> Column:
    """The one value of ``value`` as a literal that every expression of the session can use."""
    name = f"literal_{uuid.uuid4().hex}"
    session = value.sparkSession
    session.sql(f"DECLARE VARIABLE {name} {kind}")
    session.sql(f"SET VAR {name} = (SELECT * FROM {{value}})", value=value)
    return F.expr(f"session.{name}")


class Vocabulary:
    """The ranks of all pieces, also as a Spark literal that ``rank`` looks a piece up in."""

    def __init__(self, spark: SparkSession, path: str):
        self.ranks = read_ranks(path)
        table = pa.table({"piece": list(self.ranks), "id": pa.array(self.ranks.values(), pa.int32())})
        rows = spark.createDataFrame(table).withColumn("slot", self._slot(F.col("piece")))
        held = rows.groupBy("slot").agg(F.collect_list(F.struct("piece", "id")).alias("held"))
        slots = spark.range(RANK_SLOTS).select(F.col("id").cast("int").alias("slot")).join(held, "slot", "left")
        in_order = slots.agg(F.sort_array(F.collect_list(F.struct("slot", "held"))).alias("slots"))
        self._slots = as_variable(
            in_order.select(F.transform("slots", lambda s: F.map_from_entries(s["held"]))), "ARRAY<MAP<BINARY, INT>>"
        )
        opening = self._slot(F.substring("piece", 1, 3)).alias("slot")
        longest = rows.groupBy(opening).agg(F.max(F.octet_length("piece")).alias("longest"))
        reach = spark.range(RANK_SLOTS).select(F.col("id").cast("int").alias("slot")).join(longest, "slot", "left")
        by_slot = reach.agg(F.sort_array(F.collect_list(F.struct("slot", F.coalesce("longest", F.lit(2)).alias("longest")))).alias("slots"))
        self._reach = as_variable(by_slot.select("slots.longest"), "ARRAY<INT>")

    @staticmethod
    def _slot(piece: Column) -> Column:
        return F.pmod(F.xxhash64(piece), F.lit(RANK_SLOTS)).cast("int")

    def rank(self, piece: Column) -> Column:
        """The piece's rank, which is also its id; null for bytes that are no piece."""
        return self._slots[self._slot(piece)][piece]

    def fold(self, word: Column) -> Column:
        """Ids of a word (binary, 1 to ``LONG_WORD`` bytes).

        Every part of the word that is a piece is a possible merge. They are folded
        in by rank, then place, into a number whose bits mark the cuts between
        pieces. A merge applies where the part spans exactly two pieces by then; it
        never applies later, since a piece always outranks the pieces it grows from.
        """
        size = F.octet_length(word)

        def part(start: Column, end: Column) -> Column:
            return self.rank(F.substring(word, start + 1, end - start))

        def merges_from(start: Column) -> Column:
            # No piece that opens with these three bytes is longer; two bytes are always tried.
            reach = F.greatest(self._reach[self._slot(F.substring(word, start + 1, 3))], F.lit(2))
            return F.transform(
                F.sequence(start + 2, F.least(start + reach, size)), lambda end: part(start, end).cast("long") * 4096 + (start * 64 + end)
            )

        def merge(cuts: Column, code: Column) -> Column:
            first, last = _bit(F.shiftright(code, 6).bitwiseAND(63)), _bit(code.bitwiseAND(63))
            inside = cuts.bitwiseAND(last - first * 2)
            ends = cuts.bitwiseAND(first + last) == first + last
            return F.when(ends & (inside != 0) & (inside.bitwiseAND(inside - 1) == 0), cuts - inside).otherwise(cuts)

        def pieces(cuts: Column) -> Column:
            places = F.filter(F.sequence(F.lit(0), size), lambda i: cuts.bitwiseAND(_bit(i)) != 0)
            return F.transform(F.array(places), lambda at: F.transform(F.slice(at, 2, LONG_WORD), lambda end, i: part(at[i], end)))[0]

        merges = F.flatten(F.transform(F.sequence(F.lit(0), size - 2), merges_from))
        folded = F.aggregate(F.sort_array(F.array_compact(merges)), _bit(size) * 2 - 1, merge, pieces)
        whole = self.rank(word)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(folded)


@dataclass
class KnownWords:
    """Encodings of frequent words: word with hash keys[i] has ids[ends[i]:ends[i+1]]."""

    keys: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


def distinct_words(docs: DataFrame) -> DataFrame:
    """(hash, word, n): every distinct word of at most ``LONG_WORD`` bytes and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                cuts, _ = word_bounds(data, offsets)
                hashes = range_hashes(prefix_hashes(data), cuts[:-1], cuts[1:])[np.diff(cuts) <= LONG_WORD]
                starts, sizes = cuts[:-1][np.diff(cuts) <= LONG_WORD], np.diff(cuts)[np.diff(cuts) <= LONG_WORD]
                keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
                ends = np.concatenate([[0], np.cumsum(sizes[first])]).astype(np.int32)
                held = data[ranges(starts[first], sizes[first])]
                words = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(held)])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), words, pa.array(n)], names=["hash", "word", "n"])

    found = docs.select("text").mapInArrow(count, "hash long, word binary, n long")
    return found.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def known_words(docs: DataFrame, vocabulary: Vocabulary, limit: int = KNOWN_WORDS) -> KnownWords:
    """The encodings of about ``limit`` most frequent words, and never more."""
    counted = stored(distinct_words(docs))
    by_count = counted.groupBy(F.least("n", F.lit(limit)).alias("n")).agg(F.count(F.lit(1)).alias("words"))
    held, least = 0, sys.maxsize
    for row in by_count.orderBy(F.desc("n")).toLocalIterator():  # a row for each count, at most ``limit``
        if held + row.words > limit:
            break
        held, least = held + row.words, row.n
    encoded = counted.where(F.col("n") >= least).select("hash", vocabulary.fold(F.col("word")).alias("ids"))
    table = stored(encoded).toArrow().combine_chunks()
    keys = table["hash"].to_numpy().view(np.uint64)
    lists = table["ids"].combine_chunks()
    order = np.argsort(keys)
    starts = lists.offsets.to_numpy()
    sizes = np.diff(starts)[order]
    ids = lists.values.to_numpy()[ranges(starts[:-1][order], sizes)]
    return KnownWords(keys[order], np.concatenate([[0], np.cumsum(sizes)]), ids.astype(np.int32))


def encode(docs: DataFrame, vocabulary: Vocabulary, known: KnownWords | None = None) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, without special tokens.

    A null or empty text has no ids. Rows come back one for one, so repeated
    doc_ids repeat; other columns are ignored. ``known`` defaults to the frequent
    words of ``docs``; which words it holds changes the speed alone.
    """
    known = known_words(docs, vocabulary) if known is None else known
    shared = docs.sparkSession.sparkContext.broadcast((known, vocabulary.ranks))  # both of bounded size

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        for batch in batches:
            for row, data, offsets in text_slices(batch):
                cuts, first = word_bounds(data, offsets)
                starts, sizes = cuts[:-1], np.diff(cuts)
                hashes = range_hashes(prefix_hashes(data), starts, cuts[1:])
                if len(known.keys):
                    at = np.minimum(np.searchsorted(known.keys, hashes), len(known.keys) - 1)
                    rare = (known.keys[at] != hashes) | (sizes > LONG_WORD)
                    from_, n_ids = known.ends[at], np.where(rare, 0, known.ends[at + 1] - known.ends[at])
                else:
                    rare = np.ones(len(hashes), bool)
                    from_ = n_ids = np.zeros(len(hashes), np.int64)
                long = np.flatnonzero(sizes > LONG_WORD)
                merged = [merge_long(data[starts[i] : cuts[i + 1]].tobytes(), ranks) for i in long]
                extra = len(known.ids)
                pool = known.ids
                if merged:
                    pool = np.concatenate([pool, *(np.array(m, np.int32) for m in merged)])
                    lengths = np.array([len(m) for m in merged])
                    from_, n_ids = from_.copy(), n_ids.copy()
                    from_[long], n_ids[long] = extra + np.cumsum(lengths) - lengths, lengths
                    rare[long] = False
                ids = pool[ranges(from_, n_ids)]
                # A text's ids come in parts: rare words stand between them.
                odd = np.flatnonzero(rare)
                before = np.concatenate([[0], np.cumsum(n_ids)])
                per_text = np.searchsorted(odd, first)
                parts = np.sort(np.concatenate([before[odd], before[first[1:]]]), kind="stable")
                text_parts = (per_text + np.arange(len(first))).astype(np.int32)
                part_ends = np.concatenate([[0], parts]).astype(np.int32)
                held = data[ranges(starts[odd], sizes[odd])]
                ends = np.concatenate([[0], np.cumsum(sizes[odd])]).astype(np.int32)
                words = pa.Array.from_buffers(pa.binary(), len(odd), [None, pa.py_buffer(ends), pa.py_buffer(held)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(offsets) - 1),
                        pa.ListArray.from_arrays(text_parts, pa.ListArray.from_arrays(part_ends, pa.array(ids))),
                        pa.ListArray.from_arrays(per_text.astype(np.int32), words),
                    ],
                    names=["doc_id", "parts", "rare"],
                )

    found = docs.select("doc_id", "text").mapInArrow(replace, "doc_id long, parts array<array<int>>, rare array<binary>")
    parts, rare = F.col("parts"), F.col("rare")
    filled = F.transform(rare, lambda word, i: F.concat(parts[i], vocabulary.fold(word)))
    whole = F.flatten(F.concat(filled, F.slice(parts, F.size(rare) + 1, 1)))
    return found.select("doc_id", F.when(F.size(rare) == 0, parts[0]).otherwise(whole).alias("ids"))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_tokens, packed, decoded) of rows with ``ids``, one for one.

    ``packed`` holds the ids as little-endian 32-bit numbers and ``decoded`` the bytes
    that they stand for: the ids' pieces one after another. No ids give empty bytes.
    """
    pieces = [b""] * (max(vocabulary.ranks.values()) + 1)
    for piece, rank in vocabulary.ranks.items():
        pieces[rank] = piece
    lengths = np.array([len(piece) for piece in pieces])
    starts = np.cumsum(lengths) - lengths
    shared = encoded.sparkSession.sparkContext.broadcast((starts, lengths, b"".join(pieces)))  # the vocabulary's size

    def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, lengths, joined = shared.value
        joined = np.frombuffer(joined, np.uint8)
        for batch in batches:
            lists = batch.column("ids")
            offsets, ids = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
            row = 0
            while row < len(lists):
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_IDS, "right")) - 1)
                held = ids[offsets[row] : offsets[end]]
                bounds = offsets[row : end + 1] - offsets[row]
                ends = np.concatenate([[0], np.cumsum(lengths[held])])
                data = np.empty(ends[-1], np.uint8)
                for at in range(0, len(held), CHUNK_IDS):  # more than one for a very long text only
                    some = held[at : at + CHUNK_IDS]
                    data[ends[at] : ends[at + len(some)]] = joined[ranges(starts[some], lengths[some])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, end - row),
                        pa.array(np.diff(bounds)),
                        binaries(held.astype("<u4"), bounds * 4),
                        binaries(data, ends[bounds]),
                    ],
                    names=["doc_id", "n_tokens", "packed", "decoded"],
                )
                row = end

    return encoded.select("doc_id", "ids").mapInArrow(join, "doc_id long, n_tokens long, packed binary, decoded binary")
