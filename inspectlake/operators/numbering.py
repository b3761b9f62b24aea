"""Gap-free row numbers 1..n in a total order, without one-partition windows.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-partitioned and sorted by Spark's global sort; each row's
``monotonically_increasing_id`` then holds its partition index (upper bits) and
its position inside the partition (lower 33 bits). A row's number is the
count of rows in earlier partitions plus its position. The per-partition
counts have one row per partition, so broadcasting them is bounded by the
partition count, not by the data. The numbered rows are checkpointed to the
shared folder first: the sort's range bounds are sampled and the ids are only
stable once stored, and a lost executor then recomputes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectlake.workspace import shared_dir

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order_by`` ascending, nulls first."""
    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rowid"), _POSITION_BITS)
    position = F.col("_rowid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.col("_offset") + position + F.lit(1)).cast("bigint").alias(id_col),
        *[F.col(c) for c in df.columns],
    )
