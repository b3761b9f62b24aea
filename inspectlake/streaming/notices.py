"""Notices for restaurants whose grade has been posted, from the stream of raw records.

Inspections first arrive without a letter grade and get one in a later run. Each batch
of records is folded to one row per run and inspection and stored, with no state in the
stream itself: folding takes minima and maxima, so pages, attempts and batches that
repeat change nothing. What earlier runs held is read back from there, also after a
restart.

A notice is due once an inspection has a letter after an earlier run held it without
one. It is appended to a log that names each inspection once. A run's letters may still
change while its pages arrive, so the newest run waits until the next one begins, unless
the caller knows that it is complete.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectlake.functions.flags import is_inspected
from inspectlake.plans.ingest import TYPED_COLUMNS_SQL
from inspectlake.schema import INSPECTION_KEY, LETTER_GRADES
from inspectlake.sources.records import typed_columns, with_fields
from inspectlake.streaming.changelog import batch_writer
from inspectlake.streaming.jobs import record_stream, run_to_end
from inspectlake.workspace import run_dir

NOTICE = "camis string, inspection_date timestamp_ntz, inspection_type string, grade string, run_id bigint, waited_runs bigint"


def fold_records(records: DataFrame) -> DataFrame:
    """(run_id, inspection, letter, began) of raw records; a row without camis stands for records of no inspection."""
    typed = with_fields(records).select("run_id", "fetched_at", *typed_columns())
    counts = F.col("camis").isNotNull() & F.col("inspection_date").isNotNull() & is_inspected()
    key = [F.when(counts, F.col(c)).alias(c) for c in INSPECTION_KEY]
    letter = F.when(counts & F.col("grade").isin(*LETTER_GRADES), F.col("grade"))
    return typed.groupBy("run_id", *key).agg(F.max(letter).alias("letter"), F.min("fetched_at").alias("began"))


def due_notices(folded: DataFrame, newest_complete: bool = True) -> DataFrame:
    """One row per inspection that some run holds with a letter, after an earlier run held it."""
    runs = folded.groupBy("run_id").agg(F.min("began").alias("began"))
    runs = runs.select("run_id", F.struct("began", "run_id").alias("order"))
    if not newest_complete:
        runs = runs.where(F.col("order") < runs.select(F.max("order")).scalar())
    held = folded.where(F.col("camis").isNotNull()).groupBy("run_id", *INSPECTION_KEY).agg(F.max("letter").alias("letter"))
    inspection = Window.partitionBy(*INSPECTION_KEY)  # a row for each run at most
    first = F.min(F.when(F.col("letter").isNotNull(), F.struct("order", "letter"))).over(inspection)
    ordered = held.join(runs, "run_id").withColumn("first", first).where(F.col("order") < F.col("first.order"))
    return ordered.groupBy(*INSPECTION_KEY).agg(
        F.max("first.letter").alias("grade"),
        F.max("first.order.run_id").alias("run_id"),
        F.count(F.lit(1)).alias("waited_runs"),
    )


def give_notices(spark: SparkSession, held: str, log: str, newest_complete: bool = True) -> DataFrame:
    """Append the notices that the log lacks; returns the whole log."""
    due = due_notices(spark.read.parquet(held), newest_complete)
    try:
        given = spark.read.schema(NOTICE).parquet(log)
        same = reduce(and_, [F.col(f"d.{c}").eqNullSafe(F.col(f"g.{c}")) for c in INSPECTION_KEY])
        due = due.alias("d").join(given.alias("g"), same, "left_anti")
    except AnalysisException:
        pass  # the first notices
    due.write.mode("append").parquet(log)
    return spark.read.schema(NOTICE).parquet(log)


def grade_notices(
    spark: SparkSession, source: str, pattern: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, newest_complete: bool = True,
) -> DataFrame:
    """Read the records that have arrived since the last call and give the notices due by now."""
    held = batch_writer(f"{table}/held")

    def fold(batch: DataFrame, batch_id: int) -> None:
        held(fold_records(batch), batch_id)

    run_to_end(record_stream(spark, source, pattern, files_per_batch), checkpoint, lambda w: w.foreachBatch(fold))
    return give_notices(spark, f"{table}/held", f"{table}/notices", newest_complete)


def stream_grade_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-notices")
    return grade_notices(spark, data_dir, "{api,later}_records.parquet", f"{root}/output", f"{root}/checkpoint")


# A DuckDB statement over views named after the stored tables that states the final result.
STREAM_GRADE_NOTICES_SQL = f"""
WITH raw AS (SELECT * FROM api_records UNION ALL SELECT * FROM later_records),
runs AS (
  SELECT run_id, row_number() OVER (ORDER BY began, run_id) AS place
  FROM (SELECT run_id, min(fetched_at) AS began FROM raw GROUP BY run_id)
), obj AS (
  SELECT run_id, page_offset + row_in_page AS pos, max(record) AS record,
         coalesce(json_valid(max(record)) AND json_type(max(record)) = 'OBJECT', false) AS is_object
  FROM raw GROUP BY ALL
), typed AS (SELECT run_id, {TYPED_COLUMNS_SQL} FROM obj),
held AS (
  SELECT camis, inspection_date, inspection_type, place, run_id, max(grade) FILTER (WHERE grade IN ('A', 'B', 'C')) AS letter
  FROM typed JOIN runs USING (run_id)
  WHERE camis IS NOT NULL AND inspection_date <> TIMESTAMP '1900-01-01' GROUP BY ALL
), first AS (
  SELECT *, min(place) FILTER (WHERE letter IS NOT NULL) OVER (PARTITION BY camis, inspection_date, inspection_type) AS lettered
  FROM held
)
SELECT camis, inspection_date, inspection_type, max(letter) FILTER (WHERE place = lettered) AS grade,
       max(run_id) FILTER (WHERE place = lettered) AS run_id, count(*) FILTER (WHERE place < lettered) AS waited_runs
FROM first WHERE place <= lettered GROUP BY ALL HAVING count(*) FILTER (WHERE place < lettered) > 0
"""
