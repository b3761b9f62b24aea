"""Remove long byte strings that occur earlier in the corpus, with suffix arrays.

A suffix array of a whole corpus fits no task, so the work is cut where equal
strings are sure to meet. Anchors are short byte runs chosen by hash such that
equal strings of ``length`` bytes both hold the same one at the same offset.
Anchors that occur once are dropped early. The others meet in one bucket per
hash range, packed in columns. Surroundings that are equal as a whole settle
there without their bytes. The earliest of each kind then travel with their
bytes; a bucket compares parts of them and sorts the suffixes of what still
differs. Neighbours in the suffix array that share ``length`` bytes are copies,
and all but the earliest are removed.

``suffix_array`` builds the array in linear time by grouping: suffixes are
grouped by their Lyndon prefix, from the largest group down, and each group
refines the groups of its members' previous smaller suffixes. One pass over the
finished groups then emits the order, without renaming or recursion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectlake.llm.text import mix, prefix_hashes, range_hashes, text_slices
from inspectlake.workspace import stored

ANCHOR_BYTES = 24
#: String starts that a bucket settles together before it sorts suffixes.
STEP = 4
#: Bits of each filter of anchors. Chance hits cost time only.
FILTER_BITS = 28
BUCKET_ANCHORS = 200_000
BUCKET_DOCS = 4_000
SORTED_SYMBOLS = 400_000


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` (a list of numbers) in ascending order."""
    n = len(text)
    starts: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        starts.setdefault(symbol, []).append(i)
    # Groups are numbered as they arise; ``lower`` and ``upper`` lead to their neighbours in order.
    members = [starts[symbol] for symbol in sorted(starts)]
    lower = list(range(-1, len(members) - 1))
    upper = list(range(1, len(members) + 1))
    group = [0] * n
    for number, own in enumerate(members):
        for i in own:
            group[i] = number
    smaller = [-1] * n  # nearest earlier suffix of a smaller group: the previous smaller suffix
    before = list(range(-1, n - 1))  # skips suffixes of finished groups
    finished = bytearray(n)
    finished_groups: list[tuple[int, int]] = []
    current = len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        if own:
            finished_groups.append((current, len(own)))
            for i in own:
                finished[i] = 1
            extended: dict[int, int] = {}
            for i in own:
                j = before[i]
                while j >= 0 and finished[j]:
                    j = before[j]
                k = i
                while k != j and before[k] != j:
                    before[k], k = j, before[k]
                smaller[i] = j
                if j >= 0:
                    extended[j] = extended.get(j, 0) + 1
            # This group's word now ends the Lyndon prefixes of those suffixes: they move up in their groups.
            moving: dict[tuple[int, int], list[int]] = {}
            for j, times in extended.items():
                moving.setdefault((group[j], -times), []).append(j)
            for (old, _), some in sorted(moving.items()):
                new, over = len(members), upper[old]
                members.append(some)
                lower.append(old)
                upper.append(over)
                lower[over] = upper[old] = new
                for j in some:
                    group[j] = new
        current = lower[current]
    slot, end = {}, n
    for number, size in finished_groups:
        end -= size
        slot[number] = end
    order = [n] * n
    placed = bytearray(n)
    for at in range(-1, n):
        i = (order[at] if at >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            order[slot[group[i]]] = i
            slot[group[i]] += 1
            placed[i] = 1
            i = smaller[i]
    return order


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Least (or greatest) of every ``width`` neighbours; ``width - 1`` values shorter."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, hashes, running sums) of the anchors of all texts.

    A run of ``ANCHOR_BYTES`` is an anchor if its hash is the least of all runs
    in some string of ``length`` bytes within one text.
    """
    sums = prefix_hashes(data)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), sums
    runs = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = range_hashes(sums, runs, runs + ANCHOR_BYTES)
    width = length - ANCHOR_BYTES + 1
    least = sliding(hashes, width)
    for end in offsets[1:-1]:  # strings that would cross into the next text
        least[max(0, end - length + 1) : end] = 0
    edge = np.zeros(width - 1, np.uint64)
    # No string around a run has a least hash above the run's own, so the greatest of them tells.
    found = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    return found, hashes[found], sums


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(parts: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(zstandard.decompress(p), kind) for p in parts.to_pylist()])


def placed_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, low, at, high, hash, key) of every anchor; ``key`` tells the bytes from ``low`` to ``high``.

    They reach as far as any string of ``length`` that holds the anchor.
    """
    at, hashes, sums = anchors(data, offsets, length)
    text = np.searchsorted(offsets, at, "right") - 1
    low = np.maximum(at - (length - ANCHOR_BYTES), offsets[text])
    high = np.minimum(at + length, offsets[text + 1])
    return text, low, at, high, hashes, mix(range_hashes(sums, low, at) * np.uint64(3) + range_hashes(sums, at, high))


def _mark_parts(bits: np.ndarray, parts: int) -> list[bytes]:
    """Numbers below ``2 ** FILTER_BITS``, dealt by their first bits to ``2 ** parts`` packed lists."""
    bits, low = np.sort(bits), FILTER_BITS - parts
    cuts = np.searchsorted(bits >> np.uint64(low), np.arange((1 << parts) + 1))
    values = (bits & np.uint64((1 << low) - 1)).astype(np.uint32)
    return [_pack(values[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _bitmap(listed: DataFrame, parts: int, least: int) -> tuple[np.ndarray, int]:
    """(map of numbers listed ``least`` times or more, numbers in all) from rows (part, bits); its size is fixed."""
    low = FILTER_BITS - parts

    def merge(table: pa.Table) -> pa.Table:
        values = _unpack(table.column("bits"), np.uint32)
        found, times = np.unique(values, return_counts=True)
        marks = np.zeros(1 << low, bool)
        marks[found[times >= least]] = True
        return pa.table({"part": table.column("part")[:1], "map": [np.packbits(marks).tobytes()], "n": [len(values)]})

    rows = listed.groupBy("part").applyInArrow(merge, "part long, map binary, n long").collect()
    maps = np.zeros((1 << parts, 1 << (low - 3)), np.uint8)
    for row in rows:
        maps[row.part] = np.frombuffer(row.map, np.uint8)
    return maps.ravel(), sum(r.n for r in rows)


def repeated_anchors(docs: DataFrame, length: int, parts: int) -> tuple[np.ndarray, int]:
    """(bit map of anchors that occur twice or more, number of anchors)."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(data, offsets, length)[1] for _, data, offsets in text_slices(batch)]
            if found:
                lists = _mark_parts(np.concatenate(found) >> np.uint64(64 - FILTER_BITS), parts)
                yield pa.RecordBatch.from_arrays([pa.array(range(1 << parts)), pa.array(lists)], names=["part", "bits"])

    return _bitmap(docs.select("text").mapInArrow(places, "part long, bits binary"), parts, 2)


def _in_map(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return bitmap[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))) & np.uint64(1) > 0


SURROUNDINGS = "bucket long, docs binary, hashes binary, keys binary, bounds binary, sizes binary, bytes binary"


def _place_hash(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.uint64)) + place.astype(np.uint64))


def surroundings(
    docs: DataFrame, length: int, repeated: np.ndarray, buckets: int, wanted: np.ndarray | None = None
) -> DataFrame:
    """Repeated anchors and where they are (``SURROUNDINGS``), packed by bucket.

    With ``wanted``, a bit map of places, only the anchors there, with the bytes around them.
    """
    shared = docs.sparkSession.sparkContext.broadcast((repeated, wanted))  # 2 ** FILTER_BITS bits each

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            found, texts, base = [], [], 0
            for row, data, offsets in text_slices(batch):
                text, low, at, high, hashes, keys = placed_anchors(data, offsets, length)
                some = _in_map(shared.value[0], hashes)
                if shared.value[1] is not None:
                    some &= _in_map(shared.value[1], _place_hash(ids[row + text], at - offsets[text]))
                columns = (ids[row + text], offsets[text] + base, low + base, at + base, high + base, hashes, keys)
                found.append([x[some] for x in columns])
                texts.append(data)
                base += len(data)
            if not found:
                continue
            data = np.concatenate(texts)
            doc, zero, low, at, high, hashes, keys = (np.concatenate(x) for x in zip(*found, strict=True))
            del found, texts
            order = np.lexsort((at - zero, doc, keys, hashes % np.uint64(buckets)))
            doc, zero, low, at, high, hashes, keys = (x[order] for x in (doc, zero, low, at, high, hashes, keys))
            sizes = (high - low) * (shared.value[1] is not None)
            used, cuts = np.unique(hashes % np.uint64(buckets), return_index=True)
            names = [c.split()[0] for c in SURROUNDINGS.split(", ")]
            for bucket, a, b in zip(used.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)], strict=True):
                n = sizes[a:b]
                bounds = np.stack([low[a:b], at[a:b], high[a:b]], axis=1) - zero[a:b][:, None]
                around = data[_ranges(low[a:b], n)]
                columns = (doc[a:b], hashes[a:b], keys[a:b], bounds, n.astype(np.int32), around)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (bucket, *map(_pack, columns))], names=names)

    return docs.select("doc_id", "text").mapInArrow(collect, SURROUNDINGS)


def _earliest(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(one earliest row of every key, rows that start later than it); a string may be listed twice."""
    order = np.lexsort((start, doc, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    lead = order[new][np.cumsum(new) - 1]
    first, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    first[order[new]] = True
    later[order] = (doc[order] != doc[lead]) | (start[order] != start[lead])
    return first, later


def _contested(groups: np.ndarray) -> np.ndarray:
    """Whether each row shares its group with another row."""
    _, which, counts = np.unique(groups, return_inverse=True, return_counts=True)
    return counts[which] > 1


def equal_surroundings(bucket: pa.Table) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """((doc_id, from, to) of surroundings that equal earlier ones, hashed places of those that need their bytes)."""
    doc, hashes, keys = (_unpack(bucket.column(c), k) for c, k in (("docs", "i8"), ("hashes", "u8"), ("keys", "u8")))
    low, at, high = _unpack(bucket.column("bounds"), "i8").reshape(-1, 3).T
    first, later = _earliest(keys, doc, at)
    some = np.flatnonzero(first)
    some = some[_contested(hashes[some])]
    return (doc[later], low[later], high[later]), _place_hash(doc[some], at[some])


def find_copies(bucket: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """(doc_id, from, to) of strings in one bucket that have an earlier copy in other surroundings."""
    doc, hashes, keys = (_unpack(bucket.column(c), k) for c, k in (("docs", "i8"), ("hashes", "u8"), ("keys", "u8")))
    low, at, high = _unpack(bucket.column("bounds"), "i8").reshape(-1, 3).T
    sizes, data = _unpack(bucket.column("sizes"), "i4").astype(np.int64), _unpack(bucket.column("bytes"), "u1")
    begin = np.cumsum(sizes) - sizes
    out = [(doc[:0], low[:0], high[:0])]
    some = np.flatnonzero(_earliest(keys, doc, at)[0])
    some = some[_contested(hashes[some])]
    if len(some):
        data = data[_ranges(begin[some], sizes[some])]
        begin[some] = np.cumsum(sizes[some]) - sizes[some]
        # String starts in steps; all strings of a step share its core, so copies agree in it.
        sums = prefix_hashes(data)
        last = -np.arange(0, length - ANCHOR_BYTES + 1, STEP)
        some, last = np.repeat(some, len(last)), np.tile(last, len(some))
        lowest = at[some] + last - STEP + 1
        start, stop = np.maximum(lowest, low[some]), np.minimum(at[some] + last, high[some] - length)
        fits = start <= stop
        some, lowest, start, stop = (x[fits] for x in (some, lowest, start, stop))
        zero = begin[some] - low[some]  # turns a place in the document into one in ``data``
        core_low, core_high = lowest + STEP - 1 + zero, lowest + length + zero
        core = range_hashes(sums, core_low, core_high)
        before, after = (range_hashes(sums, *ends) for ends in ((start + zero, core_low), (core_high, stop + length + zero)))
        whole = mix(mix(core + before * np.uint64(3)) + after * np.uint64(5))
        lead, later = _earliest(whole, doc[some], start)
        out.append((doc[some][later], start[later], stop[later] + length))

        # Of what still differs, few symbols remain: the bytes on either side of the core, and the core as one.
        left = np.flatnonzero(lead)
        left = left[_contested(core[left])]
        left = left[np.argsort(core[left], kind="stable")]
        cores = core[left]
        pieces = max(1, len(left) * 2 * STEP // SORTED_SYMBOLS)
        cuts = np.unique(np.searchsorted(cores, cores[np.arange(1, pieces) * len(left) // pieces]))
        for part in np.split(left, cuts):
            if len(part):
                symbols = np.zeros((len(part), 2 * STEP), np.int64)
                for k in range(STEP - 1):
                    for column, place in ((k, lowest + k + zero), (STEP + k, core_high + k)):
                        known = (place >= start + zero) & (place < stop + length + zero)
                        symbols[:, column] = np.where(known, data[np.where(known, place, 0)] + np.int64(2), 1)[part]
                symbols[:, STEP - 1] = 300 + np.unique(core[part], return_inverse=True)[1]
                out.append(sorted_copies(symbols, doc[some][part], lowest[part], start[part], stop[part], length))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def sorted_copies(
    symbols: np.ndarray, doc: np.ndarray, lowest: np.ndarray, start: np.ndarray, stop: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_id, from, to) of the strings that an earlier one equals, from the suffix array of all rows.

    Row i describes ``STEP`` strings, ``STEP`` symbols each, that start at
    ``lowest[i]`` and after; those from ``start[i]`` to ``stop[i]`` exist.
    """
    flat = symbols.ravel()
    order = np.array(suffix_array(flat.tolist()), np.int64)
    row, shift = np.divmod(order, 2 * STEP)
    begins = lowest[row] + shift
    real = (shift < STEP) & (begins >= start[row]) & (begins <= stop[row])
    order, row, begins = order[real], row[real], begins[real]
    strings = flat[order[:, None] + np.arange(STEP)]
    new = np.ones(len(order), bool)
    new[1:] = (strings[1:] != strings[:-1]).any(axis=1)
    _, copy = _earliest(np.cumsum(new), doc[row], begins)
    return doc[row][copy], begins[copy], begins[copy] + length


def _doc_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def remove_copies(docs: DataFrame, length: int = 100) -> DataFrame:
    """Bytes left of every document when strings that occur earlier are removed.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. Texts are
    UTF-8, null is empty. A byte goes if a string of ``length`` bytes around it
    also starts earlier: in a document with a smaller id, or earlier in its own.
    Strings may overlap, and removal does not change what counts as a copy.
    Returns doc_id, n_bytes, kept (binary), removed (array of from and to).
    """
    doc_buckets = 1 + docs.count() // BUCKET_DOCS
    parts = min(max(6, doc_buckets.bit_length()), FILTER_BITS - 3)
    repeated, n_anchors = repeated_anchors(docs, length, parts)
    buckets = 1 + n_anchors // BUCKET_ANCHORS

    def by_doc(found: tuple[np.ndarray, ...]) -> list[tuple]:
        place = _doc_bucket(found[0], doc_buckets)
        order = np.lexsort((found[1], found[0], place))
        used, cuts = np.unique(place[order], return_index=True)
        columns = [[_pack(x) for x in np.split(v[order], cuts[1:])] for v in found]
        return list(zip(used.tolist(), *columns, strict=True)) if len(order) else []

    def table(rows: list[tuple]) -> pa.Table:
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.int64(), *[pa.binary()] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["place", "docs", "low", "high"])

    def settle_equal(bucket: pa.Table) -> pa.Table:
        copies, open_places = equal_surroundings(bucket)
        lists = _mark_parts(open_places >> np.uint64(64 - FILTER_BITS), parts)
        # Parts of the map of open places are numbered below zero.
        return table(by_doc(copies) + [(-1 - part, None, bits, None) for part, bits in enumerate(lists)])

    def settle_others(bucket: pa.Table) -> pa.Table:
        return table(by_doc(find_copies(bucket, length)))

    schema = "place long, docs binary, low binary, high binary"
    equal = stored(surroundings(docs, length, repeated, buckets).groupBy("bucket").applyInArrow(settle_equal, schema))
    listed = equal.where("place < 0").select((-1 - F.col("place")).alias("part"), F.col("low").alias("bits"))
    wanted, _ = _bitmap(listed, parts, 1)
    others = surroundings(docs, length, repeated, buckets, wanted).groupBy("bucket").applyInArrow(settle_others, schema)
    copies = equal.where("place >= 0").unionByName(stored(others))

    def place_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = pa.array(_doc_bucket(batch.column("doc_id").to_numpy(), doc_buckets))
            yield pa.RecordBatch.from_arrays([place, *batch.columns], names=["place", "doc_id", "text"])

    def cut(texts: pa.Table, ranges: pa.Table) -> pa.Table:
        doc = low = high = np.zeros(0, np.int64)
        if ranges.num_rows:
            doc, low, high = (_unpack(ranges.column(c), np.int64) for c in ("docs", "low", "high"))
            order = np.argsort(doc, kind="stable")
            doc, low, high = doc[order], low[order], high[order]
        ids = texts.column("doc_id").to_pylist()
        bounds = np.searchsorted(doc, ids, "left"), np.searchsorted(doc, ids, "right")
        rows = []
        for doc_id, text, a, b in zip(ids, texts.column("text"), *bounds, strict=True):
            raw = (text.as_py() or "").encode()
            steps = np.zeros(len(raw) + 1, np.int64)
            np.add.at(steps, low[a:b], 1)
            np.add.at(steps, high[a:b], -1)
            gone = np.zeros(len(raw) + 2, bool)
            gone[1:-1] = np.cumsum(steps)[:-1] > 0
            edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
            kept = np.frombuffer(raw, np.uint8)[~gone[1:-1]].tobytes()
            rows.append((doc_id, len(raw), kept, [{"from": int(x), "to": int(y)} for x, y in edges]))
        span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        types = [pa.int64(), pa.int64(), pa.binary(), span]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_bytes", "kept", "removed"]
        )

    texts = docs.select("doc_id", "text").mapInArrow(place_docs, "place long, doc_id long, text string")
    schema = "doc_id long, n_bytes long, kept binary, removed array<struct<from: long, to: long>>"
    return texts.groupBy("place").cogroup(copies.groupBy("place")).applyInArrow(cut, schema)
