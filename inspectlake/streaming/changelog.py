"""A keyed current table kept by a streaming aggregate in update mode.

Each micro-batch's updated rows are written to ``<table>/batch=<id>``,
replacing that folder, so a batch replayed after a restart rewrites the same
rows. The current table is, per key, the row of the greatest batch: a
grouped max over (batch, values) that Spark runs as a partial-then-final
aggregate. Folding old batches into one is a plain rewrite of that result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")

    return write


def once_writer(table: str, log: str, keys: Sequence[str], due: str) -> Callable[[DataFrame, int], None]:
    """Keep the current table as ``batch_writer`` does, and append each key to ``log`` when ``due`` first holds.

    A replayed batch replaces its own folders and looks only at earlier ones,
    so no key enters the log twice, whatever stops and restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch_writer(table)(batch, batch_id)
            new = batch.where(due)
            if batch_id > 0:
                schema = batch.schema.add("batch", "long")
                logged = batch.sparkSession.read.schema(schema).parquet(log).where(F.col("batch") < batch_id)
                logged = logged.select([F.col(k).alias(f"_{k}") for k in keys])
                same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
                new = new.join(logged, same, "left_anti")
            batch_writer(log)(new, batch_id)
        finally:
            batch.unpersist()

    return write


def current_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    log = spark.read.parquet(table)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
