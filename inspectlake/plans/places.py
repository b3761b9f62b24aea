"""Addresses, phones and wordings that the star schema's lookups trip over.

The fact table looks locations up by address and phone and violations by
code alone; these jobs find the shared addresses, linked permits and
reworded codes behind the rows it multiplies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.operators.graph import connected_components
from inspectlake.operators.similarity import jaccard_pairs
from inspectlake.schema import LOCATION_KEYS
from inspectlake.sources.tables import read_citations

ADDRESS = ["boro", "building", "street", "zipcode"]


def code_wording_conflicts(citations: DataFrame) -> DataFrame:
    """Codes cited with two or more descriptions, each with the day it first appeared."""
    wordings = (
        citations.where(F.col("violation_code").isNotNull() & F.col("violation_description").isNotNull())
        .groupBy("violation_code", "violation_description")
        .agg(F.min("inspection_date").alias("_first"))
    )
    per_code = wordings.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("wordings"),
        F.array_sort(F.collect_list(F.struct("violation_description", "_first"))).alias("_w"),
    )
    return per_code.where(F.col("wordings") >= 2).select(
        "violation_code",
        "wordings",
        F.transform("_w", lambda w: w["violation_description"]).alias("descriptions"),
        F.transform("_w", lambda w: w["_first"]).alias("first_dates"),
    )


def shared_site_permits(citations: DataFrame) -> DataFrame:
    """Full addresses with phone used by two or more permits."""
    known = citations.where(
        F.col("boro").isNotNull() & F.col("building").isNotNull() & F.col("street").isNotNull()
        & F.col("zipcode").isNotNull() & F.col("phone").isNotNull() & (F.col("boro") != "0")
    )
    per_permit = known.groupBy(*LOCATION_KEYS, "camis").agg(F.collect_set("dba").alias("_names"))
    return (
        per_permit.groupBy(*LOCATION_KEYS)
        .agg(
            F.count(F.lit(1)).alias("permits"),
            F.array_sort(F.collect_list("camis")).alias("camis_list"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_names")))).alias("names"),
        )
        .where(F.col("permits") >= 2)
    )


def site_clusters(citations: DataFrame) -> DataFrame:
    """Permits grouped into sites: components linked by a shared phone or full address."""
    nodes = citations.select(F.col("camis").alias("node"))
    by_phone = citations.where(F.col("phone").rlike("[0-9]")).select(
        F.col("camis").alias("node"), F.concat(F.lit("phone\u0001"), "phone").alias("group")
    )
    by_address = citations.where(
        F.col("boro").isNotNull() & F.col("building").isNotNull() & F.col("street").isNotNull()
        & F.col("zipcode").isNotNull()
    ).select(
        F.col("camis").alias("node"),
        F.concat_ws("\u0001", F.lit("address"), *ADDRESS).alias("group"),
    )
    components = connected_components(nodes, by_phone.unionByName(by_address))
    return components.select(
        F.col("node").alias("camis"), F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def description_near_duplicates(citations: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of descriptions whose word sets have Jaccard similarity >= ``threshold``."""
    described = citations.where(F.col("violation_description").isNotNull())
    per_text = described.groupBy("violation_description").agg(
        F.collect_set("violation_code").alias("_codes")
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower("violation_description"), F.lit(r"[\p{L}\p{N}]+"), 0))
    sets = per_text.select(F.col("violation_description").alias("id"), words.alias("tokens"))
    pairs = jaccard_pairs(sets, threshold)
    codes_a = per_text.select(F.col("violation_description").alias("id_a"), F.col("_codes").alias("_ca"))
    codes_b = per_text.select(F.col("violation_description").alias("id_b"), F.col("_codes").alias("_cb"))
    return (
        pairs.join(codes_a, "id_a")
        .join(codes_b, "id_b")
        .select(
            F.col("id_a").alias("desc_a"),
            F.col("id_b").alias("desc_b"),
            "similarity",
            F.coalesce(F.arrays_overlap("_ca", "_cb"), F.lit(False)).alias("same_code"),
        )
    )


def _job(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(read_citations(spark, data_dir), **params)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


code_wording_conflicts_job = _job(code_wording_conflicts)
shared_site_permits_job = _job(shared_site_permits)
site_clusters_job = _job(site_clusters)
description_near_duplicates_job = _job(description_near_duplicates)


# DuckDB statements over views named after the stored tables that state the
# same answers, used as independent checks.
CODE_WORDING_CONFLICTS_SQL = """
WITH w AS (
  SELECT violation_code, violation_description, min(inspection_date) AS first FROM citations
  WHERE violation_code IS NOT NULL AND violation_description IS NOT NULL GROUP BY 1, 2
)
SELECT violation_code, count(*) AS wordings,
       list(violation_description ORDER BY violation_description) AS descriptions,
       list(first ORDER BY violation_description) AS first_dates
FROM w GROUP BY violation_code HAVING count(*) >= 2
"""

SHARED_SITE_PERMITS_SQL = """
WITH k AS (
  SELECT * FROM citations WHERE boro IS NOT NULL AND building IS NOT NULL AND street IS NOT NULL
    AND zipcode IS NOT NULL AND phone IS NOT NULL AND boro <> '0'
)
SELECT boro, building, street, zipcode, phone, count(DISTINCT camis) AS permits,
       list_sort(list(DISTINCT camis)) AS camis_list,
       coalesce(list_sort(list(DISTINCT dba) FILTER (WHERE dba IS NOT NULL)), []::VARCHAR[]) AS names
FROM k GROUP BY ALL HAVING count(DISTINCT camis) >= 2
"""

SITE_CLUSTERS_SQL = """
WITH RECURSIVE grp AS (
  SELECT DISTINCT camis, 'phone' || chr(1) || phone AS g FROM citations WHERE regexp_matches(phone, '[0-9]')
  UNION
  SELECT DISTINCT camis, concat_ws(chr(1), 'address', boro, building, street, zipcode) FROM citations
  WHERE boro IS NOT NULL AND building IS NOT NULL AND street IS NOT NULL AND zipcode IS NOT NULL
), edges AS (
  SELECT DISTINCT a.camis AS a, b.camis AS b FROM grp a JOIN grp b ON a.g = b.g AND a.camis <> b.camis
), reach(camis, other) AS (
  SELECT DISTINCT camis, camis FROM citations
  UNION
  SELECT r.camis, e.b FROM reach r JOIN edges e ON r.other = e.a
)
SELECT camis, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY camis
"""

DESCRIPTION_NEAR_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT violation_description AS t,
         list_distinct(regexp_extract_all(lower(violation_description), '[\p{L}\p{N}]+')) AS w,
         list(DISTINCT violation_code) FILTER (WHERE violation_code IS NOT NULL) AS codes
  FROM citations WHERE violation_description IS NOT NULL GROUP BY 1
), pairs AS (
  SELECT a.t AS desc_a, b.t AS desc_b,
         len(list_intersect(a.w, b.w)) / (len(a.w) + len(b.w) - len(list_intersect(a.w, b.w))) AS similarity,
         coalesce(len(list_intersect(a.codes, b.codes)) > 0, false) AS same_code
  FROM d a JOIN d b ON a.t < b.t
)
SELECT * FROM pairs WHERE similarity >= 0.8
"""
