"""Token ids of a corpus in compressed binary files.

Ids are 32-bit. A file keeps them in blocks of ``BLOCK_IDS``: each block is
transposed into planes (all first bits or bytes, then all second ones, and so
on), because the high planes of small ids are nearly constant, and each plane is
compressed with zstandard. An index at the end locates every block's planes and
every document, so any document is read without the rest of its file.

File layout: planes; index (zstandard of JSON head, then the arrays named in
it, little-endian 64-bit); length of the index (8 bytes); magic (8 bytes).
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.llm.files import open_input, open_output
from inspectlake.llm.text import LOWER, prefix_hashes, range_hashes, text_slices, words
from inspectlake.workspace import run_dir, stored

BLOCK_IDS = 1 << 16
MAGIC = b"idplane1"
BATCH_DOCS = 5_000
MANIFEST = "part long, path string, n_docs long, n_ids long"


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The 32 / ``bits`` planes of unsigned 32-bit ids; ``bits`` is 1 or 8."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return [plane.tobytes() for plane in raw.T]
    return [np.packbits(plane).tobytes() for plane in np.unpackbits(raw, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    rows = [np.frombuffer(p, np.uint8) for p in planes]
    if bits == 8:
        return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()
    flat = np.stack([np.unpackbits(r, count=n) for r in rows], axis=1)
    return np.packbits(flat, axis=1, bitorder="little").view("<u4").ravel()


class PlaneWriter:
    """Write documents' ids to one file."""

    def __init__(self, out, bits: int = 8, level: int = 1):
        self.out, self.bits, self.codec = out, bits, zstandard.ZstdCompressor(level=level)
        self.waiting: list[np.ndarray] = []
        self.held = self.n_ids = self.at = 0
        self.plane_ends: list[int] = []
        self.doc_ids: list[int] = []
        self.doc_ends: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.n_ids += len(ids)
        self.doc_ids.append(doc_id)
        self.doc_ends.append(self.n_ids)
        if self.held >= BLOCK_IDS:
            joined = np.concatenate(self.waiting)
            full = len(joined) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, full, BLOCK_IDS):
                self._block(joined[i : i + BLOCK_IDS])
            self.waiting, self.held = [joined[full:]], len(joined) - full

    def _block(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self.bits):
            packed = self.codec.compress(plane)
            self.out.write(packed)
            self.at += len(packed)
            self.plane_ends.append(self.at)

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        arrays = {"plane_ends": self.plane_ends, "doc_ids": self.doc_ids, "doc_ends": self.doc_ends}
        head = json.dumps({"bits": self.bits, "n_ids": self.n_ids, "sizes": {k: len(v) for k, v in arrays.items()}})
        body = b"".join(np.array(v, "<i8").tobytes() for v in arrays.values())
        index = self.codec.compress(head.encode() + b"\n" + body)
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)
        self.out.close()


class PlaneReader:
    """Read documents' ids from one file, by document or in order."""

    def __init__(self, source):
        self.source, self.codec = source, zstandard.ZstdDecompressor()
        size = source.size()
        source.seek(size - 16)
        tail = source.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token id file")
        length = int.from_bytes(tail[:8], "little")
        source.seek(size - 16 - length)
        head, _, body = self.codec.decompress(source.read(length)).partition(b"\n")
        self.head, at = json.loads(head), 0
        for name, n in self.head["sizes"].items():
            setattr(self, name, np.frombuffer(body, "<i8", n, at))
            at += 8 * n
        self.cached: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def block(self, k: int) -> np.ndarray:
        if self.cached[0] != k:
            planes = 32 // self.head["bits"]
            ends = self.plane_ends[k * planes : (k + 1) * planes]
            start = int(self.plane_ends[k * planes - 1]) if k else 0
            self.source.seek(start)
            raw = self.source.read(int(ends[-1]) - start)
            cuts = [0, *(int(e) - start for e in ends)]
            parts = [self.codec.decompress(raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            n = min(BLOCK_IDS, self.head["n_ids"] - k * BLOCK_IDS)
            self.cached = (k, from_planes(parts, n, self.head["bits"]))
        return self.cached[1]

    def ids(self, doc: int) -> np.ndarray:
        """Ids of the file's document number ``doc``."""
        start, end = (int(self.doc_ends[doc - 1]) if doc else 0), int(self.doc_ends[doc])
        parts = [
            self.block(k)[max(start - k * BLOCK_IDS, 0) : end - k * BLOCK_IDS]
            for k in range(start // BLOCK_IDS, -(-end // BLOCK_IDS))
        ]
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


#: Punctuation that a byte-level tokenizer splits from the letters before it, as one group.
TAIL = b"""!#$%&()*+,-./:;=?@\"_~|"""


def byte_letters() -> dict[int, int]:
    """Byte values and the characters that stand for them in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes take
    the code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return dict(zip(plain, plain, strict=True)) | {b: 256 + i for i, b in enumerate(others)}


def lowers_alike(text: str) -> bool:
    """Whether the text is composed, stays letters in lower case, and each letter's lower case ignores its place."""
    return (
        text.isalpha() and text.lower().isalpha() and "\u03a3" not in text and unicodedata.is_normalized("NFC", text)
    )


class WordEncoder:
    """Encode texts with a lower-casing byte-level tokenizer that drops white space.

    Such a tokenizer never joins words, so each distinct word of a batch is
    encoded once. Words of letters alone, and the letters before closing
    punctuation, need no normalising beyond lower case and go straight to the
    tokenizer's model; all other words take its whole route.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.tails: dict[bytes, list[int]] = {b"": []}

    def _words(self, new: list[bytes]) -> list[list[int]]:
        found: list[list[int] | None] = []
        rest, tokenize, letters, tails = [], self.model.tokenize, self.letters, self.tails
        for word in new:
            stem = word.rstrip(TAIL)
            if stem.isalpha():  # for bytes: a-z only
                ids = [t.id for t in tokenize(stem.decode())]
            elif lowers_alike(text := stem.decode()):
                plain = text.lower().encode().decode("latin-1").translate(letters)
                ids = [t.id for t in tokenize(plain)]
            else:
                rest.append(word)
                found.append(None)
                continue
            tail = word[len(stem) :]
            if tail not in tails:
                tails[tail] = self.tokenizer.encode(tail.decode(), add_special_tokens=False).ids
            found.append(ids + tails[tail])
        others = iter(self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False))
        return [next(others).ids if ids is None else ids for ids in found]

    def encode(self, texts: pa.RecordBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end of each text's ids), with ``end_id`` after each text."""
        hashes, spans, per_text = [], [], []
        for _, data, offsets in text_slices(texts):
            lowered = np.frombuffer(LOWER, np.uint8)[data]
            starts, ends, first = words(lowered, offsets)
            hashes.append(range_hashes(prefix_hashes(lowered), starts, ends))
            spans.append((lowered.tobytes(), starts, ends))
            per_text.append(np.diff(first))
        sizes = np.array([len(h) for h in hashes])
        distinct, at, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        base = np.concatenate([[0], np.cumsum(sizes)])
        part = np.searchsorted(base, at, "right") - 1
        new = []
        for k, i in zip(part.tolist(), (at - base[part]).tolist(), strict=True):
            raw, starts, ends = spans[k]
            new.append(raw[starts[i] : ends[i]])
        ids = self._words(new)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for word in ids for x in word), np.uint32, int(lengths.sum()))
        # The end id is one more word after each text.
        flat = np.append(flat, np.uint32(end_id))
        begins, lengths = np.append(np.cumsum(lengths) - lengths, len(flat) - 1), np.append(lengths, 1)
        text_words = np.concatenate(per_text)
        which = np.insert(which, np.cumsum(text_words), len(distinct))
        n = lengths[which]
        upto = np.cumsum(n)
        out = flat[np.repeat(begins[which] - upto + n, n) + np.arange(int(upto[-1]))]
        return out, upto[np.cumsum(text_words + 1) - 1]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, bits: int = 8) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) in doc_id order; returns the files (``MANIFEST``) in that order.

    Each document is followed by ``end_id``; null texts are empty. Each task
    writes one file under a name of its own, and only files of finished tasks
    are listed, so repeated tasks do no harm. The caller owns ``folder``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.ids"
        encoder, out = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCS):
                some = batch.slice(start, BATCH_DOCS)
                if out is None:
                    encoder, out = WordEncoder(tokenizer), PlaneWriter(open_output(path), bits)
                ids, ends = encoder.encode(some, end_id)
                begins = [0, *ends[:-1].tolist()]
                for doc_id, begin, end in zip(some.column("doc_id").to_pylist(), begins, ends.tolist(), strict=True):
                    out.add(doc_id, ids[begin:end])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path, "n_docs": len(out.doc_ids), "n_ids": out.n_ids}]
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST))


def token_counts(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs`` (doc_id, text): ids of the whole text and one end mark.

    The counts are stored, so that readers who go over them twice do not encode the texts again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCS):
                some = batch.slice(start, BATCH_DOCS)
                encoder = encoder or WordEncoder(tokenizer)
                _, ends = encoder.encode(some, end_id)
                sizes = pa.array(np.diff(ends, prepend=0), pa.int64())
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), sizes], names=["doc_id", "n_tokens"])

    return stored(docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long"))


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from ``files``.

    ``start`` counts the ids of all documents before; the checksum covers the
    ids as little-endian 32-bit integers.
    """
    listed = sorted(files.collect())  # one row a file
    starts = np.concatenate([[0], np.cumsum([f.n_ids for f in listed])]).tolist()
    rows = [(i, f.path, starts[i]) for i, f in enumerate(listed)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["path"]) as source:
                    reader = PlaneReader(source)
                    ends = reader.doc_ends
                    sizes = np.diff(ends, prepend=0)
                    sums = [zlib.crc32(reader.ids(i).tobytes()) for i in range(len(ends))]
                columns = [reader.doc_ids, row["start"] + ends - sizes, sizes, np.array(sums, np.int64)]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    plan = spark.createDataFrame(rows, "file long, path string, start long")
    plan = plan.repartitionByRange(max(1, len(rows)), F.col("file"))
    return plan.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` to token files in a fresh shared folder and report what they hold."""
    spark = docs.sparkSession
    return read_token_files(spark, write_token_files(docs, run_dir(spark, "token-ids"), tokenizer, end_id))
