"""The three dashboard questions and the other top-k rankings.

Restaurants are grouped by permit (camis), never by name, since names change;
the name shown is the one on the row with the greatest (inspection_date, dba).
Ranking uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectlake.operators.extracts import inspections, latest_extract, latest_inspected
from inspectlake.sources.tables import read_citations


def _per_restaurant(citations: DataFrame, codes: bool = True) -> DataFrame:
    """Inspections of the newest extract, then one row per camis."""
    per_inspection = inspections(latest_inspected(citations), codes)
    measures = [
        F.max("name_marker").getField("name").alias("dba"),
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(F.col("closed")).alias("closures"),
        F.avg("score").alias("avg_score"),
        F.count("score").alias("scored_inspections"),
    ]
    if codes:
        measures += [F.sum("violations").alias("violations"), F.sum("critical").alias("critical")]
    return per_inspection.groupBy("camis").agg(*measures)


def most_violations(citations: DataFrame, k: int = 20) -> DataFrame:
    """Restaurants with the most distinct violation codes summed over inspections."""
    return (
        _per_restaurant(citations)
        .select("camis", "dba", F.col("violations").cast("bigint").alias("violations"))
        .orderBy(F.desc("violations"), F.asc("camis"))
        .limit(k)
    )


def best_scores(citations: DataFrame, k: int = 20) -> DataFrame:
    """Restaurants with the lowest mean inspection score, among scored ones."""
    return (
        _per_restaurant(citations, codes=False)
        .where(F.col("scored_inspections") > 0)
        .select("camis", "dba", "avg_score", F.col("scored_inspections").cast("bigint"))
        .orderBy(F.asc("avg_score"), F.desc("scored_inspections"), F.asc("camis"))
        .limit(k)
    )


def outbreak_risk(citations: DataFrame, k: int = 20) -> DataFrame:
    """Restaurants with the most critical codes per inspection, then the most closures.

    A ranking of past findings, not a prediction.
    """
    return (
        _per_restaurant(citations)
        .select(
            "camis",
            "dba",
            (F.col("critical") / F.col("inspections")).cast("double").alias("critical_per_inspection"),
            F.col("closures").cast("bigint").alias("closures"),
        )
        .orderBy(F.desc("critical_per_inspection"), F.desc("closures"), F.asc("camis"))
        .limit(k)
    )


def worst_zipcodes(citations: DataFrame, min_scored: int = 5) -> DataFrame:
    """Zip codes by mean inspection score, over zip codes with enough scored inspections."""
    scored = inspections(latest_inspected(citations), codes=False).where(
        F.col("score").isNotNull() & F.col("zipcode").isNotNull()
    )
    return (
        scored.groupBy("zipcode")
        .agg(
            F.count(F.lit(1)).alias("scored_inspections"),
            F.avg("score").alias("avg_score"),
            F.count_distinct("camis").alias("restaurants"),
        )
        .where(F.col("scored_inspections") >= min_scored)
    )


def top_violations_by_boro(citations: DataFrame, k: int = 5) -> DataFrame:
    """The k most cited codes per borough, ties kept (dense rank)."""
    counts = (
        latest_extract(citations)
        .where(F.col("violation_code").isNotNull())
        .groupBy("boro", "violation_code")
        .agg(F.count(F.lit(1)).alias("citations"))
    )
    # Partitioned by borough: after the aggregate there is one row per
    # (borough, code), a count bounded by the code vocabulary.
    rank = F.dense_rank().over(Window.partitionBy("boro").orderBy(F.desc("citations")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


def most_violations_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return most_violations(read_citations(spark, data_dir), k)


def best_scores_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return best_scores(read_citations(spark, data_dir), k)


def outbreak_risk_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return outbreak_risk(read_citations(spark, data_dir), k)


def worst_zipcodes_job(spark: SparkSession, data_dir: str, min_scored: int = 5) -> DataFrame:
    return worst_zipcodes(read_citations(spark, data_dir), min_scored)


def top_violations_by_boro_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_violations_by_boro(read_citations(spark, data_dir), k)


# DuckDB statements over views named after the stored tables that state the
# same answers, used as independent checks of the rankings.
MOST_VIOLATIONS_SQL = """
WITH latest AS (
  SELECT * FROM citations
  WHERE record_date = (SELECT max(record_date) FROM citations)
    AND inspection_date <> TIMESTAMP '1900-01-01'
), per_inspection AS (
  SELECT camis, inspection_date, inspection_type, count(DISTINCT violation_code) AS violations
  FROM latest GROUP BY camis, inspection_date, inspection_type
), names AS (
  SELECT camis, (array_agg(dba ORDER BY inspection_date DESC, dba DESC NULLS LAST))[1] AS dba
  FROM latest GROUP BY camis
)
SELECT p.camis, n.dba, CAST(sum(p.violations) AS BIGINT) AS violations
FROM per_inspection p JOIN names n USING (camis)
GROUP BY p.camis, n.dba
ORDER BY violations DESC, camis
LIMIT 20
"""

BEST_SCORES_SQL = """
WITH latest AS (
  SELECT * FROM citations
  WHERE record_date = (SELECT max(record_date) FROM citations)
    AND inspection_date <> TIMESTAMP '1900-01-01'
), per_inspection AS (
  SELECT camis, inspection_date, inspection_type, max(score) AS score
  FROM latest GROUP BY camis, inspection_date, inspection_type
), names AS (
  SELECT camis, (array_agg(dba ORDER BY inspection_date DESC, dba DESC NULLS LAST))[1] AS dba
  FROM latest GROUP BY camis
)
SELECT p.camis, n.dba, avg(p.score) AS avg_score, count(p.score) AS scored_inspections
FROM per_inspection p JOIN names n USING (camis)
GROUP BY p.camis, n.dba
HAVING count(p.score) > 0
ORDER BY avg_score, scored_inspections DESC, camis
LIMIT 20
"""

OUTBREAK_RISK_SQL = """
WITH latest AS (
  SELECT * FROM citations
  WHERE record_date = (SELECT max(record_date) FROM citations)
    AND inspection_date <> TIMESTAMP '1900-01-01'
), per_inspection AS (
  SELECT camis, inspection_date, inspection_type,
         count(DISTINCT CASE WHEN critical_flag = 'Critical' THEN violation_code END) AS critical,
         bool_or(coalesce(lower(action) LIKE '%closed%', false)) AS closed
  FROM latest GROUP BY camis, inspection_date, inspection_type
), names AS (
  SELECT camis, (array_agg(dba ORDER BY inspection_date DESC, dba DESC NULLS LAST))[1] AS dba
  FROM latest GROUP BY camis
)
SELECT p.camis, n.dba, CAST(sum(p.critical) AS DOUBLE) / count(*) AS critical_per_inspection,
       CAST(count(*) FILTER (WHERE p.closed) AS BIGINT) AS closures
FROM per_inspection p JOIN names n USING (camis)
GROUP BY p.camis, n.dba
ORDER BY critical_per_inspection DESC, closures DESC, camis
LIMIT 20
"""

WORST_ZIPCODES_SQL = """
WITH latest AS (
  SELECT * FROM citations
  WHERE record_date = (SELECT max(record_date) FROM citations)
    AND inspection_date <> TIMESTAMP '1900-01-01'
), per_inspection AS (
  SELECT camis, max(score) AS score, max(zipcode) AS zipcode
  FROM latest GROUP BY camis, inspection_date, inspection_type
)
SELECT zipcode, count(*) AS scored_inspections, avg(score) AS avg_score,
       count(DISTINCT camis) AS restaurants
FROM per_inspection
WHERE score IS NOT NULL AND zipcode IS NOT NULL
GROUP BY zipcode
HAVING count(*) >= 5
"""

TOP_VIOLATIONS_BY_BORO_SQL = """
WITH counts AS (
  SELECT boro, violation_code, count(*) AS citations
  FROM citations
  WHERE record_date = (SELECT max(record_date) FROM citations) AND violation_code IS NOT NULL
  GROUP BY boro, violation_code
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY boro ORDER BY citations DESC) AS INTEGER) AS rank
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 5
"""
