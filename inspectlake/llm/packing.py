"""Pack documents into padded batches with as little padding as possible.

Batches hold documents of one length bucket, padded to the bucket's length.
``best_buckets`` picks the bucket lengths by dynamic programming over the global
histogram of lengths, which has at most ``max_length`` entries whatever the data
size. Inside a bucket, documents in length order fill batches up to a fixed
token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectlake.operators.numbering import number_rows

MAX_LENGTH = 2_048
BUCKETS = 16
BATCH_TOKENS = 32_768


def best_buckets(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` lengths, ascending, that minimise the padding of all items.

    An item is padded to the least bucket length that holds it. The largest
    length is always a bucket. An empty histogram gives no buckets.
    """
    lengths = np.array(sorted(length for length, n in histogram.items() if n), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(x)] for x in lengths], np.int64)
    items = np.concatenate([[0], np.cumsum(counts)])
    # cost[j] is the least padded size of the first j lengths; one bucket ends at each chosen j.
    cost = np.concatenate([[0], lengths * items[1:]]).astype(np.float64)
    choice = [np.zeros(len(cost), np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        new, chosen = cost.copy(), np.zeros(len(cost), np.int64)
        for j in range(1, len(cost)):
            total = cost[:j] + float(lengths[j - 1]) * (items[j] - items[:j])
            chosen[j] = int(total.argmin())
            new[j] = total[chosen[j]]
        cost = new
        choice.append(chosen)
    ends, j = [], len(lengths)
    for chosen in reversed(choice):
        if j == 0:
            break
        ends.append(int(lengths[j - 1]))
        j = int(chosen[j])
    return ends[::-1]


def split_long(docs: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """(doc_id, piece, first_token, length): documents over ``max_length`` in pieces of at most that length."""
    last = F.greatest(F.ceil(F.col("n_tokens") / max_length), F.lit(1)).cast("long") - 1
    pieces = docs.select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    first = F.col("piece") * max_length
    return pieces.select(
        "doc_id",
        "piece",
        first.alias("first_token"),
        F.least(F.col("n_tokens") - first, F.lit(max_length)).cast("long").alias("length"),
    )


def pack(
    docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Assign every document to a place in a batch.

    ``docs`` needs doc_id and n_tokens (null counts as 0); other columns are
    ignored. Returns doc_id, piece, first_token, length, bucket_length, batch
    and slot. All pieces of a batch share one bucket_length, and a batch holds
    ``batch_tokens // bucket_length`` of them, at least one. Documents without
    tokens get a place of length 0. Repeated rows each get a place.
    """
    sized = docs.select("doc_id", F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"))
    pieces = split_long(sized, max_length)
    numbered = number_rows(pieces, ["length", "doc_id", "piece"], "_number")
    histogram = {r.length: r.n for r in numbered.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = bucket_table(histogram, best_buckets(histogram, buckets), batch_tokens)
    names = "length long, bucket_length long, _before long, _capacity long, _first_batch long"
    places = docs.sparkSession.createDataFrame(table, names)  # one row a length, at most max_length + 1
    rank = F.col("_number") - 1 - F.col("_before")
    return numbered.join(F.broadcast(places), "length").select(
        "doc_id",
        "piece",
        "first_token",
        "length",
        "bucket_length",
        (F.col("_first_batch") + F.floor(rank / F.col("_capacity"))).cast("long").alias("batch"),
        F.pmod(rank, F.col("_capacity")).cast("long").alias("slot"),
    )


def bucket_table(histogram: dict[int, int], ends: Sequence[int], batch_tokens: int) -> list[tuple[int, ...]]:
    """(length, bucket length, items in earlier buckets, items a batch, batches in earlier buckets) per length."""
    rows, before, first_batch, low = [], 0, 0, -1
    for end in ends:
        capacity = max(1, batch_tokens // max(end, 1))
        inside = [length for length in histogram if low < length <= end]
        rows += [(length, end, before, capacity, first_batch) for length in inside]
        held = sum(histogram[length] for length in inside)
        before, first_batch, low = before + held, first_batch + -(-held // capacity), end
    return rows
