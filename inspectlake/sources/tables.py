"""Read the stored tables with declared schemas, never by inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectlake.schema import CITATION_SCHEMA, RAW_RECORD_SCHEMA, RUN_LOG_SCHEMA

SCHEMAS = {
    "citations": CITATION_SCHEMA,
    "api_records": RAW_RECORD_SCHEMA,
    "extract_runs": RUN_LOG_SCHEMA,
    "posted_citations": CITATION_SCHEMA,
    "later_records": RAW_RECORD_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, typed by its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake: every stored extract's citation rows."""
    return read_table(spark, data_dir, "citations")


def read_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_records")


def read_extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_runs")


def read_posted_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later full extract, kept apart from the lake, whose grades were posted after the inspections."""
    return read_table(spark, data_dir, "posted_citations")


def read_later_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the runs after the one in ``api_records``."""
    return read_table(spark, data_dir, "later_records")
