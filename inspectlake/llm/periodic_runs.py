"""Find stretches of a text that repeat themselves word by word, and collapse them.

A run is a stretch of words in which every word equals the one ``period`` words
on, at least twice the period long, and that no neighbour continues. Such loops
come from failing generators, menus and tables, and teach a model to loop.

The search uses an enhanced suffix array over words: suffix array, its inverse and
the longest common prefixes of neighbours. An interval of suffixes that share
``depth`` words holds the right end of every run with that period: two suffixes
``depth`` apart that part ways right after. So each suffix of an interval's smaller
children looks up whether the suffix ``depth`` words before or after it lies in a
sibling. Every square found is turned to the left as far as it goes, and squares
that meet in one stretch make one run, with the smallest period.

Only words in phrases that repeat within their own text can belong to a run, so
only those are sorted.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inspectlake.llm.text import mix, prefix_hashes, range_hashes, ranges, sequence_hashes, text_slices, words

#: Suffixes looked up at once.
LOOKUP_BLOCK = 1 << 20

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def repeating_words(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Marks the words that lie in a phrase of ``size`` words found twice or more in their own text."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(len(hashes), bool)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    phrases = mix(owner[:n] + np.uint64(1))
    for k in range(size):
        phrases = mix(phrases + hashes[k : n + k] * np.uint64(2 * k + 3))
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    at = at[np.argsort(phrases[at])]
    same = phrases[at[1:]] == phrases[at[:-1]]
    twice = np.zeros(len(at), bool)
    twice[1:] |= same
    twice[:-1] |= same
    depth = np.zeros(len(hashes) + 1, np.int64)
    depth[at[twice]] += 1
    np.subtract.at(depth, at[twice] + size, 1)
    return np.cumsum(depth[:-1]) > 0


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of every suffix in sorted order (the inverse suffix array), by doubling the sorted length."""
    _, codes, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    n, step = len(symbols), 1
    rank = (np.cumsum(counts) - counts)[codes]
    active = np.flatnonzero(counts[codes] > 1)
    while len(active):
        after = active + step
        follows = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[active] * (n + 1) + follows
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        group = rank[active]
        opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        splits = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(splits, len(keys)))
        into_group = splits - opens[np.searchsorted(opens, splits, "right") - 1]
        rank[active] = group + np.repeat(into_group, sizes)
        active = active[np.repeat(sizes, sizes) > 1]
        step *= 2
    return rank


def common_prefixes(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in sorted order; 0 for the first."""
    n = len(symbols)
    sums = sequence_hashes(symbols)
    one, two = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(n, np.int64)
    step = 1 << max(0, n.bit_length() - 1)
    while step:
        fits = np.flatnonzero(np.maximum(one, two) + step <= n)
        a, b = one[fits], two[fits]
        same = fits[range_hashes(sums, a, a + step) == range_hashes(sums, b, b + step)]
        one[same] += step
        two[same] += step
        shared[same + 1] += step
        step //= 2
    return shared


def prefix_intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, first, last): the interval of each border between neighbours, and the intervals' bounds."""
    owner, first, last = array("q", bytes(8 * len(shared))), array("q"), array("q")
    depths, ids = [0], [-1]
    for i, depth in enumerate(memoryview(shared)):
        start = i - 1
        while depths[-1] > depth:
            depths.pop()
            done = ids.pop()
            last[done] = i - 1
            start = first[done]
        if depths[-1] < depth:
            depths.append(depth)
            ids.append(len(first))
            first.append(start)
            last.append(0)
        owner[i] = ids[-1]
    for done in ids[1:]:
        last[done] = len(shared) - 1
    return tuple(np.frombuffer(x, np.int64) if len(x) else np.zeros(0, np.int64) for x in (owner, first, last))


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of the stretches that repeat at once and are not continued by the word after them."""
    n = len(symbols)
    rank = suffix_ranks(symbols)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    shared = common_prefixes(symbols, suffixes)
    owner, first, last = prefix_intervals(shared)
    borders = np.flatnonzero(owner >= 0)
    borders = borders[np.argsort(owner[borders], kind="stable")]
    # Each interval's children: one from its first suffix, and one from each border inside.
    interval = np.concatenate([np.arange(len(first)), owner[borders]])
    begins = np.concatenate([first, borders])
    order = np.lexsort((begins, interval))
    interval, begins = interval[order], begins[order]
    ends = np.append(begins[1:], 0)
    closes = np.append(interval[1:] != interval[:-1], True)[: len(interval)]
    ends[closes] = last[interval[closes]] + 1
    sizes = ends - begins
    by_size = np.lexsort((sizes, interval))
    largest = by_size[np.flatnonzero(closes)]  # the last of each interval
    small = np.ones(len(interval), bool)
    small[largest] = False
    interval, begins, ends, sizes = interval[small], begins[small], ends[small], sizes[small]
    depths = np.zeros(len(first), np.int64)
    depths[owner[borders]] = shared[borders]
    starts, periods = [], []
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(LOOKUP_BLOCK, int(sizes.sum()) + 1, LOOKUP_BLOCK))
    for part in np.split(np.arange(len(interval)), np.unique(cuts)):
        child = np.repeat(part, sizes[part])
        suffix, period = suffixes[ranges(begins[part], sizes[part])], depths[interval[child]]
        for shift in (period, -period):
            other = suffix + shift
            place = rank[np.clip(other, 0, n - 1)]
            sibling = (other >= 0) & (other < n) & (place >= first[interval[child]]) & (place <= last[interval[child]])
            sibling &= (place < begins[child]) | (place >= ends[child])
            starts.append(np.minimum(suffix, other)[sibling])
            periods.append(period[sibling])
    return np.concatenate(starts), np.concatenate(periods)


def turn_left(symbols: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The first place of the run that each square ends."""
    sums = sequence_hashes(symbols)
    start = start.copy()
    step = 1 << max(0, len(symbols).bit_length() - 1)
    while step:
        fits = np.flatnonzero(start >= step)
        low, high = start[fits] - step, start[fits]
        same = range_hashes(sums, low, high) == range_hashes(sums, low + period[fits], high + period[fits])
        start[fits[same]] -= step
        step //= 2
    return start


def runs_of(hashes: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run of ``least`` words or more, in order; no run crosses texts."""
    held = repeating_words(hashes, first, (least + 1) // 2)
    places = np.flatnonzero(held)
    none = np.zeros(0, np.int64)
    if not len(places):
        return none, none, none
    # Kept stretches follow one another, each closed by a symbol of its own.
    opens = np.concatenate([[True], np.diff(places) > 1])
    texts = np.searchsorted(first, places, "right")
    opens[1:] |= texts[1:] != texts[:-1]
    at = np.arange(len(places)) + np.cumsum(opens) - 1
    symbols = mix(np.arange(at[-1] + 2, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    symbols[at] = hashes[places]
    back = np.full(len(symbols), -1)
    back[at] = places
    start, period = branching_squares(symbols)
    end = start + 2 * period
    start = turn_left(symbols, start, period)
    long = end - start >= least
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return back[start[order]], (end - start)[order], period[order]


def collapse(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, n_words, runs, text): every text's runs of ``least`` words or more, and the text without them.

    ``runs`` come by start, then period; starts count words from 0. Of each run
    only the first period stays in ``text``, whose words are joined by one space. A
    null text has no words, no runs and an empty text. Rows come back one for one,
    repeated doc_ids too; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch):
                starts, ends, first = words(data, offsets)
                hashes = range_hashes(prefix_hashes(data), starts, ends)
                start, length, period = runs_of(hashes, first, least)
                drop = np.zeros(len(starts) + 1, np.int64)
                np.add.at(drop, start + period, 1)
                np.subtract.at(drop, start + length, 1)
                kept = np.cumsum(drop[:-1]) == 0
                # Each kept word with the byte after it, which becomes a space; a text's last one goes.
                sizes = np.where(kept, ends - starts + 1, 0)
                after = np.cumsum(sizes)
                spaced = np.append(data, np.uint8(32))[ranges(starts, sizes)]
                spaced[after[kept] - 1] = 32
                bounds = np.concatenate([[0], after])[first]
                inside = np.ones(len(spaced), bool)
                filled = bounds[1:] > bounds[:-1]
                inside[bounds[1:][filled] - 1] = False
                text_ends = np.concatenate([[0], np.cumsum(np.diff(bounds) - filled)]).astype(np.int32)
                text = pa.StringArray.from_buffers(len(filled), pa.py_buffer(text_ends), pa.py_buffer(spaced[inside]))
                owner = np.searchsorted(first, start, "right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(start - first[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"]
                )
                per_text = np.searchsorted(start, first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(filled)),
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(per_text, found),
                        text,
                    ],
                    names=["doc_id", "n_words", "runs", "text"],
                )

    return docs.select("doc_id", "text").mapInArrow(find, RUNS)
