"""All that the lake ever held on a few restaurants, for a complaint or an appeal.

Each snapshot day keeps a restaurant's rows in few files, and every file says which
restaurants it may hold: in camis' least and greatest value, its dictionary or its Bloom
filter. The condition on camis is pushed down to the scan, which skips all other files'
rows unread.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.plans.catch_up import read_lake, start_lake
from inspectlake.schema import CITATION_COLUMNS
from inspectlake.sources.tables import read_citations
from inspectlake.workspace import run_dir


def restaurant_case_file(lake: DataFrame, camis: Iterable[str]) -> DataFrame:
    """Every stored row of the listed restaurants, repeats kept; one that the lake lacks gives no rows."""
    return lake.where(F.col("camis").isin(sorted(set(camis)))).select(*CITATION_COLUMNS)


def restaurant_case_file_job(spark: SparkSession, data_dir: str, camis: Iterable[str] | None = None) -> DataFrame:
    """Lay the stored extracts out as a lake and look restaurants up in it, by default the one with the least camis."""
    citations = read_citations(spark, data_dir)
    lake = f"{run_dir(spark, 'case-file')}/lake"
    start_lake(citations, lake)
    if camis is None:
        least = citations.select(F.min("camis")).first()[0]
        camis = [] if least is None else [least]
    return restaurant_case_file(read_lake(spark, lake), camis)


# A DuckDB statement over views named after the stored tables that states the same answer.
RESTAURANT_CASE_FILE_SQL = f"""
SELECT {", ".join(CITATION_COLUMNS)} FROM citations WHERE camis = (SELECT min(camis) FROM citations)
"""
