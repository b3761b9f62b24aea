"""Streaming jobs: raw records and citation rows in, lake rows and keyed tables out.

Every query keeps its progress in a checkpoint folder under the shared
folder, so a restart neither loses nor repeats input. Records are typed as
in the batch extract. Deduplication by (run_id, record_position) is a
streaming ``dropDuplicates`` whose state lives in the state store, one shard
per shuffle partition. Aggregates run without a watermark, so late records
update their groups instead of being dropped; their keys are inspections,
days or restaurants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.functions.flags import is_closure, is_critical, is_inspected
from inspectlake.schema import CITATION_COLUMNS, CITATION_SCHEMA, INSPECTION_KEY, LETTER_GRADES, RAW_RECORD_SCHEMA
from inspectlake.plans.ingest import TYPED_COLUMNS_SQL
from inspectlake.sources.records import position, typed_columns, with_fields
from inspectlake.streaming.changelog import batch_writer, current_rows, once_writer
from inspectlake.workspace import run_dir


def _file_stream(spark: SparkSession, folder: str, schema, pattern: str, files_per_batch: int | None) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``pattern``, or inside folders that match it."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only where its path is a pattern; braces make any name one.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def record_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    return _file_stream(spark, folder, RAW_RECORD_SCHEMA, pattern, files_per_batch)


def citation_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    return _file_stream(spark, folder, CITATION_SCHEMA, pattern, files_per_batch)


def typed_record_stream(records: DataFrame) -> DataFrame:
    """Each (run_id, record_position) once, typed; repeats in later batches are dropped."""
    positioned = records.select("run_id", position().alias("record_position"), "record")
    unique = positioned.dropDuplicates(["run_id", "record_position"])
    return with_fields(unique).select("run_id", "record_position", *typed_columns()).drop("location_point1")


def closure_alert_updates(typed: DataFrame) -> DataFrame:
    """Per inspection: whether a record closed it, the closing name and its critical codes."""
    rows = typed.where(is_inspected())
    return rows.groupBy(*INSPECTION_KEY).agg(
        F.max(is_closure()).alias("_closed"),
        F.max(F.when(is_closure(), F.col("dba"))).alias("dba"),
        F.collect_set(F.when(is_critical(), F.col("violation_code"))).alias("_codes"),
    )


def daily_count_updates(typed: DataFrame) -> DataFrame:
    return typed.groupBy(F.to_date("inspection_date").alias("inspection_day"), "boro").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("violation_code").alias("citations"),
        F.count_if(F.col("violation_code").isNotNull() & is_critical()).alias("critical"),
    )


def latest_grade_updates(citations: DataFrame) -> DataFrame:
    """Per restaurant, the greatest (grade_date, record_date, grade) of its graded rows."""
    graded = citations.where(F.col("grade").isin(*LETTER_GRADES) & F.col("grade_date").isNotNull())
    return graded.groupBy("camis").agg(F.max(F.struct("grade_date", "record_date", "grade")).alias("_latest"))


def run_to_end(stream: DataFrame, checkpoint: str, sink) -> None:
    """Process everything available now, then stop; resumes from the checkpoint."""
    query = sink(stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)).start()
    query.awaitTermination()


def ingest_records(
    spark: SparkSession, source: str, pattern: str, lake: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each new record once to the lake; returns the lake's rows."""
    typed = typed_record_stream(record_stream(spark, source, pattern, files_per_batch))
    run_to_end(typed, checkpoint, lambda w: w.format("parquet").option("path", lake).outputMode("append"))
    return spark.read.parquet(lake).select("run_id", "record_position", *CITATION_COLUMNS)


def closure_alerts(
    spark: SparkSession, source: str, pattern: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Log one alert per closed inspection in ``<table>/alerts``; returns the alerts with all codes known by now.

    Codes that arrive after an alert update ``<table>/inspections`` and raise no further alert.
    """
    inspections = f"{table}/inspections"
    updates = closure_alert_updates(typed_record_stream(record_stream(spark, source, pattern, files_per_batch)))
    sink = once_writer(inspections, f"{table}/alerts", INSPECTION_KEY, "_closed")
    run_to_end(updates, checkpoint, lambda w: w.outputMode("update").foreachBatch(sink))
    current = current_rows(spark, inspections, INSPECTION_KEY)
    return current.where("_closed").select(
        *INSPECTION_KEY, "dba", F.array_sort(F.col("_codes")).alias("critical_codes")
    )


def daily_citation_counts(
    spark: SparkSession, source: str, pattern: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    updates = daily_count_updates(typed_record_stream(record_stream(spark, source, pattern, files_per_batch)))
    run_to_end(updates, checkpoint, lambda w: w.outputMode("update").foreachBatch(batch_writer(table)))
    return current_rows(spark, table, ["inspection_day", "boro"]).select(
        "inspection_day", "boro", "records", "citations", "critical"
    )


def latest_grades(
    spark: SparkSession, source: str, pattern: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    updates = latest_grade_updates(citation_stream(spark, source, pattern, files_per_batch))
    run_to_end(updates, checkpoint, lambda w: w.outputMode("update").foreachBatch(batch_writer(table)))
    return current_rows(spark, table, ["camis"]).select(
        "camis", F.col("_latest.grade").alias("grade"), F.col("_latest.grade_date").alias("grade_date")
    )


# Jobs over the stored tables, each with a fresh checkpoint and output folder.


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return f"{root}/output", f"{root}/checkpoint"


def stream_ingest_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_records(spark, data_dir, "api_records.parquet", *_folders(spark, "stream-ingest"))


def stream_closure_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return closure_alerts(spark, data_dir, "api_records.parquet", *_folders(spark, "stream-alerts"))


def stream_daily_citation_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_citation_counts(spark, data_dir, "api_records.parquet", *_folders(spark, "stream-daily"))


def stream_latest_grade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_grades(spark, data_dir, "citations.parquet", *_folders(spark, "stream-grade"))


# DuckDB statements over views named after the stored tables that state the
# final results, used as independent checks.
_ALL_RECORDS = """
u AS (
  SELECT run_id, page_offset + row_in_page AS pos, max(record) AS record FROM api_records GROUP BY 1, 2
), obj AS (
  SELECT *, coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object FROM u
), typed AS (
  SELECT run_id, pos AS record_position,
  """ + TYPED_COLUMNS_SQL + """
  FROM obj
)
"""

STREAM_INGEST_RECORDS_SQL = "WITH " + _ALL_RECORDS + "SELECT * FROM typed"

STREAM_CLOSURE_ALERTS_SQL = "WITH " + _ALL_RECORDS + """
, closing AS (
  SELECT camis, inspection_date, inspection_type,
         bool_or(coalesce(lower(action) LIKE '%closed%', false)) AS closed,
         max(dba) FILTER (WHERE lower(action) LIKE '%closed%') AS dba,
         coalesce(list_sort(list(DISTINCT violation_code)
           FILTER (WHERE critical_flag = 'Critical' AND violation_code IS NOT NULL)), []::VARCHAR[]) AS critical_codes
  FROM typed WHERE inspection_date <> TIMESTAMP '1900-01-01'
  GROUP BY ALL
)
SELECT camis, inspection_date, inspection_type, dba, critical_codes FROM closing WHERE closed
"""

STREAM_DAILY_CITATION_COUNTS_SQL = "WITH " + _ALL_RECORDS + """
SELECT CAST(inspection_date AS DATE) AS inspection_day, boro, count(*) AS records,
       count(violation_code) AS citations,
       count(*) FILTER (WHERE violation_code IS NOT NULL AND critical_flag = 'Critical') AS critical
FROM typed GROUP BY ALL
"""

STREAM_LATEST_GRADE_SQL = """
SELECT camis, arg_max(grade, (grade_date, record_date, grade)) AS grade, max(grade_date) AS grade_date
FROM citations WHERE grade IN ('A', 'B', 'C') AND grade_date IS NOT NULL GROUP BY camis
"""
