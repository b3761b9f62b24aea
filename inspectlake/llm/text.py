"""Words and hashes of UTF-8 text, computed on whole Arrow columns with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 1 << 21

_HASH_BASE = np.uint64(0x5851F42D4C957F2D)
_BYTE_CODES = np.random.default_rng(20240607).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Maps A-Z to a-z and leaves every other byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows; text i is bytes[offsets[i]:offsets[i+1]], null is empty."""
    values = batch.column(column)
    if pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type):
        kind = np.int64
    else:
        kind = np.int32
    values = values.fill_null("" if "string" in str(values.type) else b"")
    n = len(values)
    if n == 0:
        return
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, kind)[values.offset : values.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, n)
        yield row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        inverse = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))
        steps = np.full(max(n, SLICE_BYTES + 64), _HASH_BASE)
        back = np.full(len(steps), inverse)
        steps[0] = back[0] = 1
        _powers, _inverses = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers[:n], _inverses[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hashes`` hashes any byte range."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    return sums


def sequence_hashes(values: np.ndarray) -> np.ndarray:
    """``prefix_hashes`` of a sequence of 64-bit values in place of bytes."""
    powers, _ = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end); equal bytes give equal hashes."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each text and the total) of separated words; none crosses texts."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    keep = inside[starts] if len(starts) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's ``size``-word shingles; a shorter text's whole word sequence is one."""
    lowered = np.frombuffer(LOWER, np.uint8)[data]
    starts, ends, first = words(lowered, offsets)
    hashes = range_hashes(prefix_hashes(lowered), starts, ends)
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        part = hashes[k:] * np.uint64(2 * k + 3)
        rolled[: n - k] = mix(rolled[: n - k] + part)
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if hi - lo >= size:
            out.append(np.unique(rolled[lo : hi - size + 1]))
        elif hi > lo:
            whole = np.array([hi - lo], np.uint64)
            for i in range(lo, hi):
                whole = mix(whole * np.uint64(31) + hashes[i])
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all ranges [start, start + size), one range after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total)
