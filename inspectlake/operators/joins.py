"""Equi-joins of a large row set to a lookup, safe against size and skew.

A lookup is broadcast only after its row count is measured below a bound.
Otherwise the join shuffles, and keys that carry a large share of the rows
(one permit can hold a third of them) are salted: a hot key's rows are spread
by a hash of the row over as many buckets as it has multiples of
``hot_key_rows``, so no bucket holds more than about ``hot_key_rows`` of them,
and its lookup rows are copied into every one of its buckets. Hot keys are
found by a partial-then-final count of the key columns, so the hot-key list
is bounded by rows / ``hot_key_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
HOT_KEY_ROWS = 1_000_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on equal, non-null ``keys``.

    ``lookup_rows`` is a known upper bound on the lookup's row count (say, the
    count of the stored table it was derived from); when given, the lookup is
    not counted, which saves a run of its whole lineage.
    """
    keys = list(keys)
    size = lookup.count() if lookup_rows is None else lookup_rows
    if size <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), keys, how)
    hot = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= hot_key_rows)
        .select(*keys, F.ceil(F.col("_rows") / F.lit(hot_key_rows)).cast("long").alias("_buckets"))
    )
    hot_keys = hot.count()
    if hot_keys == 0:
        return rows.join(lookup, keys, how)
    # The hot-key list holds at most (row count / hot_key_rows) keys; it is
    # broadcast only when that count is within the broadcast bound.
    tag = F.broadcast(hot) if hot_keys <= max_broadcast_rows else hot
    spread = rows.join(tag, keys, "left").withColumn(
        "_salt",
        F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_buckets")), F.lit(0).cast("long")),
    )
    copies = lookup.join(tag, keys, "left").withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_buckets"), F.lit(1).cast("long")) - 1)),
    )
    joined = spread.drop("_buckets").join(copies.drop("_buckets"), [*keys, "_salt"], how)
    return joined.drop("_salt")
