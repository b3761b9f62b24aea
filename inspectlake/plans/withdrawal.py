"""Take a faulty extract back out of the lake and out of every table built on it.

The lake keeps one partition per extract, so the others' files stay as they are.
Dimension rows that only the faulty extract had go, and so do the fact rows they gave to
other citations. All other rows keep their ids, and no id that went is given out again.

The log of extracts loses its entry last. A withdrawal that was stopped at any step is
done again from the lake's remaining rows, with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.operators.joins import lookup_join
from inspectlake.plans import star, star_upkeep
from inspectlake.plans.star_upkeep import (
    DIMENSIONS,
    FACT,
    LOG,
    OPEN_FILES,
    START,
    extract_label,
    same_row,
    start_star_schema,
)
from inspectlake.plans.warehouse import load_base_table
from inspectlake.schema import CITATION_COLUMNS, FACT_COLUMNS, LOCATION_COLUMNS, LOCATION_KEYS
from inspectlake.sinks.catalog import Warehouse
from inspectlake.sources.tables import read_citations
from inspectlake.workspace import run_dir, stored

LAKE = "lake_extracts"
BASE = "base_table"


def start_tables(warehouse: Warehouse, citations: DataFrame) -> None:
    """Store ``citations`` as a lake of extracts, with the base table and star schema built on it."""
    label = F.date_format("record_date", "yyyyMMdd'T'HHmmssSSSSSS").alias("extract")
    warehouse.publish_table(citations.select(*CITATION_COLUMNS, label), LAKE, partition_by=["extract"], open_files=OPEN_FILES)
    load_base_table(warehouse, [LAKE])
    start_star_schema(warehouse, warehouse.table(LAKE).select(*CITATION_COLUMNS))


def trim_star_schema(warehouse: Warehouse, remaining: DataFrame, record_date: dt.datetime) -> None:
    """Drop the extract's facts, the dimension rows that ``remaining`` lacks, and the facts that those gave."""
    staged = star.staging(remaining)
    facts = warehouse.table(FACT).where(F.col("record_date") != F.lit(record_date))
    trimmed = []
    for table, id_column, columns, members in DIMENSIONS:
        dim = warehouse.table(table)
        gone = stored(dim.alias("d").join(members(staged).alias("m"), same_row("d", "m", columns), "left_anti").select(id_column))
        if not gone.isEmpty():
            facts = lookup_join(facts, gone, [id_column], "left_anti")
            trimmed.append((lookup_join(dim, gone, [id_column], "left_anti"), table))
    # What stays of the extract's partition must outlive a new load of the same extract.
    kept_in = F.when(F.col("added_with") == extract_label(record_date), START).otherwise(F.col("added_with"))
    columns = [*star_upkeep.IDS, *FACT_COLUMNS]
    # Facts first: a second try still finds the dimension rows that must go.
    kept = facts.select(*columns, kept_in.alias("added_with"))
    warehouse.publish_table(kept, FACT, partition_by=["added_with"], open_files=OPEN_FILES)
    for dim, table in trimmed:
        warehouse.publish_table(dim.select(*warehouse.table(table).columns), table)


def withdraw_extract(warehouse: Warehouse, record_date: dt.datetime) -> DataFrame:
    """Remove the extract of ``record_date`` everywhere; returns the fact table. Doing so again changes nothing."""
    label = extract_label(record_date)
    if label in warehouse.partitions(LAKE):
        warehouse.drop_partition(LAKE, "extract", label)
    log = warehouse.table(LOG)
    withdrawn = F.col("record_date").eqNullSafe(F.lit(record_date))
    if not log.where(withdrawn).isEmpty():
        if not warehouse.table(BASE).where(withdrawn).isEmpty():
            load_base_table(warehouse, [LAKE], BASE)
        trim_star_schema(warehouse, warehouse.table(LAKE), record_date)
        warehouse.publish_table(log.where(~withdrawn), LOG)
    return warehouse.table("fact_inspect")


def withdraw_extract_job(spark: SparkSession, data_dir: str, record_date: dt.datetime | None = None) -> DataFrame:
    """Build all tables from the stored extracts, then withdraw one, the newest by default."""
    root = run_dir(spark, "withdrawal")
    warehouse = Warehouse(spark, root, name=f"inspections_{root[-12:]}")
    citations = read_citations(spark, data_dir)
    start_tables(warehouse, citations)
    faulty = record_date or citations.select(F.max("record_date")).first()[0]
    return withdraw_extract(warehouse, faulty) if faulty else warehouse.table("fact_inspect")


# A DuckDB statement over views named after the stored tables that states the same answer.
def _kept(columns: list[str], id_column: str, where: str = "true") -> str:
    listed, order = ", ".join(columns), ", ".join(f"{c} NULLS FIRST" for c in columns)
    return f"""(SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {order}) AS {id_column}, * FROM (
    SELECT {listed}, min(record_date) < (SELECT max(record_date) FROM citations) AS stays
    FROM citations WHERE {where} GROUP BY {listed})) WHERE stays)"""


WITHDRAW_EXTRACT_SQL = f"""
SELECT l.location_id, c.cuisine_id, v.violation_id, {", ".join(f"s.{c}" for c in FACT_COLUMNS)}
FROM (SELECT * FROM citations WHERE record_date < (SELECT max(record_date) FROM citations)) s
JOIN {_kept(LOCATION_COLUMNS, "location_id", "boro <> '0'")} l USING ({", ".join(LOCATION_KEYS)})
JOIN {_kept(["cuisine_description"], "cuisine_id")} c USING (cuisine_description)
JOIN {_kept(["violation_code", "violation_description"], "violation_id")} v USING (violation_code)
"""
