"""Byte-level BPE against the tokenizer library, on made-up texts with odd characters."""

import os
import random

import pytest
import tiktoken
from pyspark import cloudpickle

from inspectlake.llm import byte_pairs
from inspectlake.workspace import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "re", "'ll", " ", "  ", "\n", "\x1c", "\x85", "　", "é", "日本", "²", "Z", "%", "!!", "🎉", "the", "ing", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(spark, path):
    return byte_pairs.Vocabulary(spark, path)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [*made, None, "", "'", "'s", " 's", " ", " a", " " * 900 + "x", "a" * 5_000, "日本語" * 500]


@pytest.mark.parametrize("limit,chunk", [(0, 1 << 20), (40, 7), (byte_pairs.KNOWN_WORDS, 100)])
def test_same_ids_as_the_library_and_back(spark, vocabulary, path, texts, limit, chunk, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK_IDS", chunk)
    cloudpickle.register_pickle_by_value(byte_pairs)  # so that tasks see the changed chunk
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, ids string").repartition(3)
    known = byte_pairs.known_words(docs, vocabulary, limit)
    assert len(known.keys) <= limit
    encoded = stored(byte_pairs.encode(docs, vocabulary, known))
    back = {r.doc_id: r for r in byte_pairs.decode(encoded, vocabulary).collect()}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    found = encoded.collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(len(texts)), 3])
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text[:50]
        assert bytes(back[row.doc_id].decoded) == text.encode()
        assert bytes(back[row.doc_id].packed) == b"".join(i.to_bytes(4, "little") for i in row.ids)
        assert back[row.doc_id].n_tokens == len(row.ids)


def test_no_documents(spark, vocabulary):
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
