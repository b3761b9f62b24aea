"""Add extracts to a stored star schema without renumbering it.

Reports keep ids, so a dimension's known rows keep theirs, and new rows are numbered
on from the greatest. A fact row depends on both its citation and the dimension rows
that match it, so an extract adds two kinds of fact rows: its own citations, matched
with all dimension rows, and older citations, matched with the new locations and
wordings. A new cuisine matches no older citation, as cuisines are looked up by their
whole text.

The fact table is partitioned by the extract that added its rows, and a log holds how
far each dimension was numbered once an extract was done. An extract that was stopped
half-way is done again from the last logged numbers: the dimensions have its rows by
then and keep their ids, and its fact rows replace what the first try left.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.operators.joins import lookup_join
from inspectlake.operators.numbering import number_rows
from inspectlake.plans import star
from inspectlake.schema import FACT_COLUMNS, LOCATION_COLUMNS, LOCATION_KEYS
from inspectlake.sinks.catalog import Warehouse
from inspectlake.sources.tables import read_citations
from inspectlake.workspace import run_dir

FACT = "fact_inspect_parts"
LOG = "star_extracts"
START = "start"
#: Extracts are few, so a task that writes one partition for each needs no sort.
OPEN_FILES = 8
IDS = ("location_id", "cuisine_id", "violation_id")
#: Each dimension's table, id, columns in numbering order, and distinct rows of staged citations.
DIMENSIONS = [
    ("dim_location", "location_id", LOCATION_COLUMNS, star.distinct_locations),
    ("dim_cuisine", "cuisine_id", ["cuisine_description"], star.distinct_cuisines),
    ("dim_violation", "violation_id", ["violation_code", "violation_description"], star.distinct_violations),
]


def same_row(one: str, two: str, columns: list[str]) -> Column:
    return reduce(and_, [F.col(f"{one}.{c}").eqNullSafe(F.col(f"{two}.{c}")) for c in columns])


def extract_label(record_date: dt.datetime) -> str:
    """Names the partitions that hold an extract's rows."""
    return record_date.strftime("%Y%m%dT%H%M%S%f")


def _part(added_with: dt.datetime | None) -> Column:
    return F.lit(START if added_with is None else extract_label(added_with)).alias("added_with")


def start_star_schema(warehouse: Warehouse, citations: DataFrame) -> None:
    """Store the star schema of ``citations``, which may be empty, ready for ``add_extract``."""
    staged = star.staging(citations)
    built = [f(staged) for f in (star.dim_location, star.dim_cuisine, star.dim_violation)]
    dims = [warehouse.publish_table(dim, table) for (table, *_), dim in zip(DIMENSIONS, built, strict=True)]
    fact = star.fact_inspect(staged, *dims).select("*", _part(None))
    warehouse.publish_table(fact, FACT, partition_by=["added_with"], open_files=OPEN_FILES)
    warehouse.publish_view(f"SELECT {', '.join([*IDS, *FACT_COLUMNS])} FROM {warehouse.name(FACT)}", "fact_inspect")
    warehouse.publish_table(_progress(dims, citations.select("record_date").distinct()), LOG)


def _progress(dims: list[DataFrame], extracts: DataFrame) -> DataFrame:
    """(record_date, greatest ids): one row for each extract done, and one with a null date for the numbers alone."""
    greatest = [dim.select(F.coalesce(F.max(i), F.lit(0).cast("bigint"))).first()[0] for (_, i, *_), dim in zip(DIMENSIONS, dims, strict=True)]
    dates = extracts.unionByName(extracts.sparkSession.range(1).select(F.lit(None).cast("timestamp_ntz").alias("record_date")))
    return dates.select("record_date", *[F.lit(n).cast("bigint").alias(i) for n, (_, i, *_) in zip(greatest, DIMENSIONS, strict=True)])


def extend_dimension(
    warehouse: Warehouse, table: str, id_column: str, columns: list[str], seen: DataFrame, given: int = 0
) -> DataFrame:
    """Number the rows of ``seen`` that the stored dimension lacks on from its greatest id.

    Ids up to ``given`` are never handed out again, also where their rows were withdrawn.
    """
    stored = warehouse.table(table)
    new = seen.alias("s").join(stored.alias("d"), same_row("s", "d", columns), "left_anti")
    numbered = number_rows(new, columns, id_column)
    if numbered.isEmpty():
        return stored
    last = max(given, stored.select(F.coalesce(F.max(id_column), F.lit(0))).first()[0])
    numbered = numbered.withColumn(id_column, F.col(id_column) + F.lit(last))
    return warehouse.publish_table(stored.unionByName(numbered), table)


def add_extract(warehouse: Warehouse, citations: DataFrame, record_date: dt.datetime) -> DataFrame:
    """Add the extract of ``record_date`` to the stored star schema; returns the fact table.

    ``citations`` holds that extract and those added before. Adding one again changes nothing.
    """
    log = warehouse.table(LOG)
    if log.where(F.col("record_date") == F.lit(record_date)).isEmpty():
        before = log.agg(*[F.max(i).alias(i) for i in IDS]).first()
        extract = star.staging(citations.where(F.col("record_date") == F.lit(record_date)))
        dims = [
            extend_dimension(warehouse, t, i, columns, members(extract), before[i]) for t, i, columns, members in DIMENSIONS
        ]
        locations, cuisines, violations = dims
        new_locations = locations.where(F.col("location_id") > before.location_id)
        new_violations = violations.where(F.col("violation_id") > before.violation_id)
        added = [r.record_date for r in log.where("record_date IS NOT NULL").select("record_date").distinct().collect()]
        older = star.staging(citations.where(F.col("record_date").isin(added)))
        at_new_sites = lookup_join(older, new_locations.select(*LOCATION_KEYS).distinct(), LOCATION_KEYS, "left_semi")
        reworded = lookup_join(older, new_violations.select("violation_code").distinct(), ["violation_code"], "left_semi")
        known_locations = locations.where(F.col("location_id") <= before.location_id)
        facts = [
            star.fact_inspect(extract, *dims),
            star.fact_inspect(at_new_sites, new_locations, cuisines, violations),
            star.fact_inspect(reworded, known_locations, cuisines, new_violations),
        ]
        warehouse.replace_partitions(reduce(DataFrame.unionByName, facts).select("*", _part(record_date)), FACT)
        done = citations.where(F.lit(False)).select("record_date").unionByName(
            warehouse.spark.createDataFrame([(record_date,)], "record_date timestamp_ntz")
        )
        _progress(dims, done).write.mode("append").insertInto(warehouse.name(LOG))
    return warehouse.table("fact_inspect")


def add_extract_to_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star schema of all extracts but the newest, then add that one."""
    root = run_dir(spark, "star-upkeep")
    warehouse = Warehouse(spark, root, name=f"inspections_{root[-12:]}")
    citations = read_citations(spark, data_dir)
    newest = citations.select(F.max("record_date")).first()[0]
    if newest is None:
        start_star_schema(warehouse, citations)
        return warehouse.table("fact_inspect")
    start_star_schema(warehouse, citations.where(F.col("record_date") < F.lit(newest)))
    return add_extract(warehouse, citations, newest)


# A DuckDB statement over views named after the stored tables that states the same answer.
def _numbered(columns: list[str], id_column: str, where: str = "true") -> str:
    listed = ", ".join(columns)
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    return f"""(
  SELECT row_number() OVER (ORDER BY later, {order}) AS {id_column}, {listed} FROM (
    SELECT {listed}, min(record_date) = (SELECT max(record_date) FROM citations) AS later
    FROM citations WHERE {where} GROUP BY {listed}))"""


ADD_EXTRACT_TO_STAR_SCHEMA_SQL = f"""
SELECT l.location_id, c.cuisine_id, v.violation_id, {", ".join(f"s.{c}" for c in FACT_COLUMNS)}
FROM citations s
JOIN {_numbered(LOCATION_COLUMNS, "location_id", "boro <> '0'")} l USING ({", ".join(LOCATION_KEYS)})
JOIN {_numbered(["cuisine_description"], "cuisine_id")} c USING (cuisine_description)
JOIN {_numbered(["violation_code", "violation_description"], "violation_id")} v USING (violation_code)
"""
