"""The star schema: staging view, three numbered dimensions and the fact table.

Dimensions are the distinct values of their columns, numbered 1..n without
gaps in ascending order (nulls first, text by UTF-8 bytes). The fact table
looks every staged citation up in the three dimensions with inner equi-joins:
locations by five address columns, cuisines by text, violations by code alone.
Those keys are narrower than the dimensions' own, so a citation can match
several dimension rows and is then repeated once per match; a null key or
borough '0' matches nothing and the citation is dropped. This keeps the
warehouse model's behaviour; ``fact_fanout_audit`` measures it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.operators.joins import lookup_join
from inspectlake.operators.numbering import number_rows
from inspectlake.operators.quality import check_not_null, check_unique
from inspectlake.schema import CITATION_COLUMNS, FACT_COLUMNS, LOCATION_COLUMNS, LOCATION_KEYS
from inspectlake.sinks.catalog import Warehouse
from inspectlake.sources.tables import read_citations, table_path
from inspectlake.workspace import run_dir

DIMENSIONS = ("dim_cuisine", "dim_violation", "dim_location")


def staging(base: DataFrame) -> DataFrame:
    """The 26 citation columns in staging order; no filter, rename or dedup."""
    return base.select(*CITATION_COLUMNS)


def distinct_cuisines(staged: DataFrame) -> DataFrame:
    return staged.select("cuisine_description").distinct()


def distinct_violations(staged: DataFrame) -> DataFrame:
    return staged.select("violation_code", "violation_description").distinct()


def distinct_locations(staged: DataFrame) -> DataFrame:
    """Distinct 14-column locations whose borough is known and not '0'."""
    return staged.select(*LOCATION_COLUMNS).distinct().where(F.col("boro") != F.lit("0"))


def dim_cuisine(staged: DataFrame) -> DataFrame:
    return number_rows(distinct_cuisines(staged), ["cuisine_description"], "cuisine_id")


def dim_violation(staged: DataFrame) -> DataFrame:
    return number_rows(
        distinct_violations(staged), ["violation_code", "violation_description"], "violation_id"
    )


def dim_location(staged: DataFrame) -> DataFrame:
    return number_rows(distinct_locations(staged), LOCATION_COLUMNS, "location_id")


def _location_ids(dim_loc: DataFrame) -> DataFrame:
    return dim_loc.select(*LOCATION_KEYS, "location_id")


def _cuisine_ids(dim_cui: DataFrame) -> DataFrame:
    return dim_cui.select("cuisine_description", "cuisine_id")


def _violation_ids(dim_vio: DataFrame) -> DataFrame:
    return dim_vio.select("violation_code", "violation_id")


def fact_inspect(staged: DataFrame, dim_loc: DataFrame, dim_cui: DataFrame, dim_vio: DataFrame) -> DataFrame:
    """Each staged citation once per (location, cuisine, violation) match."""
    rows = staged.select(*LOCATION_KEYS, "cuisine_description", "violation_code", *FACT_COLUMNS)
    # Location first: its shuffle moves rows before the other lookups multiply them.
    with_location = lookup_join(rows, _location_ids(dim_loc), LOCATION_KEYS)
    with_cuisine = lookup_join(with_location, _cuisine_ids(dim_cui), ["cuisine_description"])
    with_violation = lookup_join(with_cuisine, _violation_ids(dim_vio), ["violation_code"])
    return with_violation.select("location_id", "cuisine_id", "violation_id", *FACT_COLUMNS)


def fact_fanout_audit(staged: DataFrame, dim_loc: DataFrame, dim_cui: DataFrame, dim_vio: DataFrame) -> DataFrame:
    """How many citations the fact table drops, keeps once or multiplies.

    Citations are first counted per distinct (lookup keys) combination, so the
    joins see one row per combination instead of one per citation.
    """
    keys = [*LOCATION_KEYS, "cuisine_description", "violation_code"]
    combos = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    loc_n = dim_loc.groupBy(*LOCATION_KEYS).agg(F.count(F.lit(1)).alias("_loc"))
    cui_n = dim_cui.groupBy("cuisine_description").agg(F.count(F.lit(1)).alias("_cui"))
    vio_n = dim_vio.groupBy("violation_code").agg(F.count(F.lit(1)).alias("_vio"))
    matched = lookup_join(combos, loc_n, LOCATION_KEYS, how="left")
    matched = lookup_join(matched, cui_n, ["cuisine_description"], how="left")
    matched = lookup_join(matched, vio_n, ["violation_code"], how="left")
    m = F.coalesce(F.col("_loc"), F.lit(0)) * F.coalesce(F.col("_cui"), F.lit(0)) * F.coalesce(F.col("_vio"), F.lit(0))
    outcome = F.when(m == 0, "dropped").when(m == 1, "single").otherwise("multiplied")
    return (
        matched.select(outcome.alias("outcome"), F.col("_rows"), (F.col("_rows") * m).alias("_fact"))
        .groupBy("outcome")
        .agg(F.sum("_rows").cast("bigint").alias("input_rows"), F.sum("_fact").cast("bigint").alias("fact_rows"))
    )


def _contiguity(dim: DataFrame, table: str, id_col: str) -> DataFrame:
    """Ids outside 1..n plus extra copies of repeated ids."""
    n = dim.count()
    in_range = F.col(id_col).between(1, n)
    return dim.agg(
        (
            F.count_if(~F.coalesce(in_range, F.lit(False)))
            + F.count_if(in_range)
            - F.count_distinct(F.when(in_range, F.col(id_col)))
        ).alias("offending")
    ).select(F.lit(table).alias("table_name"), F.lit("ids_contiguous").alias("check_name"), "offending")


def _existence(fact: DataFrame, dim: DataFrame, id_col: str) -> DataFrame:
    """Fact rows whose id is null or absent from the dimension."""
    per_id = fact.groupBy(id_col).agg(F.count(F.lit(1)).alias("_rows"))
    missing = lookup_join(per_id, dim.select(id_col).distinct(), [id_col], how="left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("offending")).select(
        F.lit("fact_inspect").alias("table_name"), F.lit(f"{id_col}_exists").alias("check_name"), "offending"
    )


def star_schema_integrity(dim_loc: DataFrame, dim_cui: DataFrame, dim_vio: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension ids are exactly 1..n and every fact id exists in its dimension."""
    parts = [
        _contiguity(dim_cui, "dim_cuisine", "cuisine_id"),
        _contiguity(dim_vio, "dim_violation", "violation_id"),
        _contiguity(dim_loc, "dim_location", "location_id"),
        _existence(fact, dim_loc, "location_id"),
        _existence(fact, dim_cui, "cuisine_id"),
        _existence(fact, dim_vio, "violation_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("offending", F.col("offending").cast("bigint"))


def build_star_schema(warehouse: Warehouse, base_table: str = "base_table", severity: str = "warn") -> DataFrame:
    """Publish the staging view, the dimensions, then the fact; run the camis checks.

    Returns one row per written table with its row count, read back from the
    stored tables.
    """
    stg_columns = ", ".join(CITATION_COLUMNS)
    staged = warehouse.publish_view(f"SELECT {stg_columns} FROM {warehouse.name(base_table)}", "stg_inspections")
    check_unique(staged, "camis", severity)
    check_not_null(staged, "camis", severity)
    dim_cui = warehouse.publish_table(dim_cuisine(staged), "dim_cuisine")
    dim_vio = warehouse.publish_table(dim_violation(staged), "dim_violation")
    dim_loc = warehouse.publish_table(dim_location(staged), "dim_location")
    warehouse.publish_table(fact_inspect(staged, dim_loc, dim_cui, dim_vio), "fact_inspect")
    return table_counts(warehouse, [*DIMENSIONS, "fact_inspect"])


def table_counts(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    counts = [
        warehouse.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Jobs over the stored tables.


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(read_citations(spark, data_dir))


def _dimensions(staged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return dim_location(staged), dim_cuisine(staged), dim_violation(staged)


def dim_cuisine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_cuisine(_staged(spark, data_dir))


def dim_violation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_violation(_staged(spark, data_dir))


def dim_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_location(_staged(spark, data_dir))


def fact_inspect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return fact_inspect(staged, *_dimensions(staged))


def fact_fanout_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return fact_fanout_audit(staged, *_dimensions(staged))


def star_schema_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = _fresh_warehouse(spark, data_dir, "integrity")
    build_star_schema(warehouse)
    t = warehouse.table
    return star_schema_integrity(t("dim_location"), t("dim_cuisine"), t("dim_violation"), t("fact_inspect"))


def build_star_schema_job(spark: SparkSession, data_dir: str, target: str = "prod") -> DataFrame:
    return build_star_schema(_fresh_warehouse(spark, data_dir, "star", target))


def stage_inspections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir)


def distinct_cuisines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_cuisines(_staged(spark, data_dir))


def distinct_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_violations(_staged(spark, data_dir))


def distinct_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_locations(_staged(spark, data_dir))


def join_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged citations with the id of every location they match."""
    staged = _staged(spark, data_dir)
    return lookup_join(staged, _location_ids(dim_location(staged)), LOCATION_KEYS).select(
        "location_id", *CITATION_COLUMNS
    )


def join_cuisine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return lookup_join(staged, _cuisine_ids(dim_cuisine(staged)), ["cuisine_description"]).select(
        "cuisine_id", *CITATION_COLUMNS
    )


def join_violation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return lookup_join(staged, _violation_ids(dim_violation(staged)), ["violation_code"]).select(
        "violation_id", *CITATION_COLUMNS
    )


def check_unique_camis_job(spark: SparkSession, data_dir: str, severity: str = "warn") -> DataFrame:
    return check_unique(_staged(spark, data_dir), "camis", severity)


def check_not_null_camis_job(spark: SparkSession, data_dir: str, severity: str = "warn") -> DataFrame:
    return check_not_null(_staged(spark, data_dir), "camis", severity)


def _fresh_warehouse(spark: SparkSession, data_dir: str, job: str, target: str = "prod") -> Warehouse:
    """A new warehouse whose base table is defined over the stored citations."""
    root = run_dir(spark, job)
    warehouse = Warehouse(spark, root, target, name=f"inspections_{uuid.uuid4().hex[:8]}")
    warehouse.external_table("base_table", table_path(data_dir, "citations"))
    return warehouse


# DuckDB statements over views named after the stored tables that state the
# same answers, used as independent checks.
_DIMENSIONS_SQL = """
dc AS (
  SELECT row_number() OVER (ORDER BY cuisine_description NULLS FIRST) AS cuisine_id, cuisine_description
  FROM (SELECT DISTINCT cuisine_description FROM citations)
), dv AS (
  SELECT row_number() OVER (ORDER BY violation_code NULLS FIRST, violation_description NULLS FIRST) AS violation_id,
         violation_code, violation_description
  FROM (SELECT DISTINCT violation_code, violation_description FROM citations)
), dl AS (
  SELECT row_number() OVER (ORDER BY boro NULLS FIRST, building NULLS FIRST, street NULLS FIRST,
           zipcode NULLS FIRST, phone NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
           community_board NULLS FIRST, council_district NULLS FIRST, census_tract NULLS FIRST,
           bin NULLS FIRST, bbl NULLS FIRST, nta NULLS FIRST, dba NULLS FIRST) AS location_id, *
  FROM (SELECT DISTINCT boro, building, street, zipcode, phone, latitude, longitude, community_board,
               council_district, census_tract, bin, bbl, nta, dba FROM citations)
  WHERE boro <> '0'
), fact AS (
  SELECT l.location_id, c.cuisine_id, v.violation_id, s.camis, s.inspection_date, s.record_date, s.action,
         s.inspection_type, s.critical_flag, s.grade, s.grade_date, s.score
  FROM citations s
  JOIN dl l ON s.boro = l.boro AND s.building = l.building AND s.street = l.street
           AND s.zipcode = l.zipcode AND s.phone = l.phone
  JOIN dc c ON s.cuisine_description = c.cuisine_description
  JOIN dv v ON s.violation_code = v.violation_code
)
"""

DIM_CUISINE_SQL = "WITH " + _DIMENSIONS_SQL + "SELECT * FROM dc"
DIM_VIOLATION_SQL = "WITH " + _DIMENSIONS_SQL + "SELECT * FROM dv"
DIM_LOCATION_SQL = "WITH " + _DIMENSIONS_SQL + "SELECT * FROM dl"
FACT_INSPECT_SQL = "WITH " + _DIMENSIONS_SQL + "SELECT * FROM fact"

FACT_FANOUT_AUDIT_SQL = "WITH " + _DIMENSIONS_SQL + """
, matches AS (
  SELECT s.*,
    (SELECT count(*) FROM dl l WHERE s.boro = l.boro AND s.building = l.building AND s.street = l.street
       AND s.zipcode = l.zipcode AND s.phone = l.phone)
    * (SELECT count(*) FROM dc c WHERE s.cuisine_description = c.cuisine_description)
    * (SELECT count(*) FROM dv v WHERE s.violation_code = v.violation_code) AS m
  FROM citations s
)
SELECT CASE WHEN m = 0 THEN 'dropped' WHEN m = 1 THEN 'single' ELSE 'multiplied' END AS outcome,
       CAST(count(*) AS BIGINT) AS input_rows, CAST(sum(m) AS BIGINT) AS fact_rows
FROM matches GROUP BY 1
"""

BUILD_STAR_SCHEMA_SQL = "WITH " + _DIMENSIONS_SQL + """
SELECT 'dim_cuisine' AS table_name, count(*) AS row_count FROM dc
UNION ALL SELECT 'dim_violation', count(*) FROM dv
UNION ALL SELECT 'dim_location', count(*) FROM dl
UNION ALL SELECT 'fact_inspect', count(*) FROM fact
"""

STAR_SCHEMA_INTEGRITY_SQL = "WITH " + _DIMENSIONS_SQL + """
SELECT 'dim_cuisine' AS table_name, 'ids_contiguous' AS check_name,
       count(*) FILTER (WHERE cuisine_id NOT BETWEEN 1 AND (SELECT count(*) FROM dc))
       + count(cuisine_id) - count(DISTINCT cuisine_id) AS offending FROM dc
UNION ALL SELECT 'dim_violation', 'ids_contiguous',
       count(*) FILTER (WHERE violation_id NOT BETWEEN 1 AND (SELECT count(*) FROM dv))
       + count(violation_id) - count(DISTINCT violation_id) FROM dv
UNION ALL SELECT 'dim_location', 'ids_contiguous',
       count(*) FILTER (WHERE location_id NOT BETWEEN 1 AND (SELECT count(*) FROM dl))
       + count(location_id) - count(DISTINCT location_id) FROM dl
UNION ALL SELECT 'fact_inspect', 'location_id_exists',
       count(*) FILTER (WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM dl)) FROM fact
UNION ALL SELECT 'fact_inspect', 'cuisine_id_exists',
       count(*) FILTER (WHERE cuisine_id IS NULL OR cuisine_id NOT IN (SELECT cuisine_id FROM dc)) FROM fact
UNION ALL SELECT 'fact_inspect', 'violation_id_exists',
       count(*) FILTER (WHERE violation_id IS NULL OR violation_id NOT IN (SELECT violation_id FROM dv)) FROM fact
"""

_STAGED_COLUMNS = ", ".join(f"s.{c}" for c in CITATION_COLUMNS)

STAGE_INSPECTIONS_SQL = "SELECT " + ", ".join(CITATION_COLUMNS) + " FROM citations"
DISTINCT_CUISINES_SQL = "SELECT DISTINCT cuisine_description FROM citations"
DISTINCT_VIOLATIONS_SQL = "SELECT DISTINCT violation_code, violation_description FROM citations"
DISTINCT_LOCATIONS_SQL = "WITH " + _DIMENSIONS_SQL + "SELECT * EXCLUDE (location_id) FROM dl"
JOIN_LOCATION_SQL = "WITH " + _DIMENSIONS_SQL + f"""
SELECT l.location_id, {_STAGED_COLUMNS} FROM citations s
JOIN dl l ON s.boro = l.boro AND s.building = l.building AND s.street = l.street
         AND s.zipcode = l.zipcode AND s.phone = l.phone
"""
JOIN_CUISINE_SQL = "WITH " + _DIMENSIONS_SQL + f"""
SELECT c.cuisine_id, {_STAGED_COLUMNS} FROM citations s JOIN dc c ON s.cuisine_description = c.cuisine_description
"""
JOIN_VIOLATION_SQL = "WITH " + _DIMENSIONS_SQL + f"""
SELECT v.violation_id, {_STAGED_COLUMNS} FROM citations s JOIN dv v ON s.violation_code = v.violation_code
"""

CHECK_UNIQUE_CAMIS_SQL = """
SELECT camis, count(*) AS rows FROM citations WHERE camis IS NOT NULL GROUP BY camis HAVING count(*) > 1
"""

CHECK_NOT_NULL_CAMIS_SQL = """
SELECT camis, dba, boro, building, street, zipcode, phone, cuisine_description, latitude, longitude,
       inspection_date, grade_date, record_date, violation_code, violation_description, critical_flag,
       score, grade, inspection_type, action, community_board, council_district, census_tract, bin, bbl, nta
FROM citations WHERE camis IS NULL
"""
