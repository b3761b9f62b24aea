"""Find credentials in text by pattern and by how random a string looks.

Three patterns find assigned secrets, access keys and hex strings. Any other
long unbroken string is scored by the log-likelihood ratio per character of two
character Markov models, one of random strings and one of ordinary identifiers.
Both learn from labelled samples: keys drawn from the usual key alphabets, and the
corpus's own words.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(256, len(ALPHABET))
_CODE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))

#: Alphabets that keys are written in: base64, its form for addresses, base36, base32 and hex; the last holds any string.
KEY_ALPHABETS = [
    frozenset(letters)
    for letters in (
        ALPHABET[:64] + "=",
        ALPHABET[:62] + "_=-",
        ALPHABET[26:62],
        ALPHABET[:26] + ALPHABET[52:62],
        ALPHABET[26:52] + "234567",
        ALPHABET[:26] + "234567",
        "0123456789ABCDEF",
        ALPHABET,
    )
]

#: Ordinary words come from this many documents, whatever the size of the corpus, and at most so many from each.
SAMPLE_ROWS = 2_000
SAMPLE_WORDS = 1_000
#: Keys drawn for each alphabet as examples of random strings.
SAMPLE_KEYS = 2_000
#: Words of the corpus, shorter than any candidate.
ORDINARY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{3,19}(?![A-Za-z0-9+/_=-])")
#: Shares of probability kept for pairs and characters that the words do not hold. As shares, they do not depend on the number of words.
UNSEEN = 0.1
#: Every word also counts this much in capitals, so that headings and constants look ordinary.
CAPITALS = 0.1
#: Score from which a string counts as random. With words of 30 to 2,000 documents, 97% of random keys of
#: every alphabet score above 0.95, and 99% of identifiers, constants, paths and compounds below 0.
THRESHOLD = 0.75


def random_keys() -> list[str]:
    """The sample labelled random: keys drawn evenly from each key alphabet, always the same ones."""
    rng = random.Random(1)
    letters = [sorted(alphabet) for alphabet in KEY_ALPHABETS[:-1]]
    return ["".join(rng.choices(some, k=32)) for some in letters for _ in range(SAMPLE_KEYS)]


def transitions(weighted: Iterable[tuple[str, float]]) -> np.ndarray:
    """Log-probability of each character after each other, from texts of words and how much each text counts.

    Without words all pairs are equally likely.
    """
    size = len(ALPHABET)
    pairs = np.zeros((size + 1, size + 1))
    for text, weight in weighted:
        codes = _CODE[np.frombuffer(text.encode(), np.uint8)]
        found = np.bincount(codes[:-1] * (size + 1) + codes[1:], minlength=pairs.size)
        pairs += weight * found.reshape(pairs.shape)
    single = pairs[:, :size].sum(axis=0)
    single = (1 - UNSEEN) * single / single.sum() + UNSEEN / size if single.any() else np.full(size, 1 / size)
    pairs = pairs[:size, :size]  # without the spaces between words
    after = pairs.sum(axis=1, keepdims=True)
    seen = (1 - UNSEEN) * pairs / np.where(after > 0, after, 1) + UNSEEN * single
    return np.log(np.where(after > 0, seen, single))


class RandomnessModel:
    """Log-likelihood ratio of two first-order character Markov models: random strings and ordinary words."""

    def __init__(self, ratios: np.ndarray):
        self.ratios = ratios

    @classmethod
    def train(cls, words: Iterable[str], keys: Iterable[str] | None = None) -> RandomnessModel:
        """Learn from ordinary ``words`` and random ``keys`` (default ``random_keys``)."""
        text = " ".join(words)
        ordinary = transitions([(text, 1.0), (text.upper(), CAPITALS)])
        return cls(transitions([(" ".join(random_keys() if keys is None else keys), 1.0)]) - ordinary)

    def score(self, text: str) -> float:
        """Mean log-likelihood ratio per pair of ``ALPHABET`` characters; above 0 looks random.

        A string without letters scores 0: it is a number, a date or a drawn line.
        """
        codes = _CODE[np.frombuffer(text.encode(), np.uint8)]
        if len(codes) < 2 or codes.min() >= 52:
            return 0.0
        return float(self.ratios[codes[:-1], codes[1:]].mean())


def ordinary_words(docs: DataFrame) -> Iterator[str]:
    """The sample labelled ordinary: words spread over the whole texts of ``SAMPLE_ROWS`` documents, chosen by hash."""
    order = F.xxhash64("doc_id")
    last = docs.select(order.alias("hash")).orderBy("hash").limit(SAMPLE_ROWS).agg(F.max("hash")).first()[0]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                found = ORDINARY.findall(text.as_py() or "")
                some = found[:: max(1, -(-len(found) // SAMPLE_WORDS))]
                yield pa.RecordBatch.from_arrays([pa.array([" ".join(some)])], names=["words"])

    chosen = docs.where(order <= F.lit(last)).select("text") if last is not None else docs.select("text").limit(0)
    for row in chosen.mapInArrow(pick, "words string").toLocalIterator():
        yield from row.words.split()


def train_on(docs: DataFrame) -> RandomnessModel:
    """A model whose ordinary words come from a sample of ``docs`` of fixed size."""
    return RandomnessModel.train(ordinary_words(docs))


def find_secrets(text: str | None, model: RandomnessModel | None = None) -> list[tuple[int, str, int]]:
    """Sorted (start, kind, end) in code points; random strings are reported where no pattern matched."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if model is not None:
        known = list(spans)
        for m in CANDIDATE.finditer(text):
            if any(a < m.end() and m.start() < b for a, _, b in known):
                continue
            if model.score(m.group()) >= THRESHOLD:
                spans.append((m.start(), 3, m.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def scan(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``spans`` is an array of (start, kind, end), empty for null and empty texts.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(text.as_py(), model)]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<start: long, kind: string, end: long>>"
    )


def redact(docs: DataFrame, model: RandomnessModel, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mark``; overlapping spans become one.

    All columns and rows stay; null and empty texts are unchanged.
    """
    place = docs.columns.index("text")
    schema = docs.schema

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in find_secrets(text, model):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            cleaned = pa.array([clean(t.as_py()) for t in texts], texts.type)
            columns = [cleaned if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, schema)


def _joined(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
    return F.array_join(parts, ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def digest_spans(scanned: DataFrame) -> DataFrame:
    """Counts per pattern, and the spans as text ``kind:start:end`` in order, comma-joined."""
    return scanned.select(
        "doc_id",
        *[_count(kind) for kind in KINDS[:3]],
        F.sha2(_joined(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
