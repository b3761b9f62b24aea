"""Counts, shares and distributions over inspections and citations.

Most questions read the newest extract, reduce it to one row per inspection
(see ``operators.extracts.inspections``) and aggregate again. Windows here
only run over already-aggregated rows whose count is bounded by the fixed
vocabularies (boroughs, months, years, codes), never over raw citations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectlake.functions.flags import is_critical, is_inspected, month_start, whole_days
from inspectlake.functions.text import cuisine_key, name_key
from inspectlake.operators.extracts import (
    inspections,
    latest_extract,
    latest_inspected,
)
from inspectlake.schema import CITATION_COLUMNS, INSPECTION_KEY, LETTER_GRADES
from inspectlake.sources.tables import read_citations

GRADE_COLUMNS = ["A", "B", "C", "N", "Z", "P"]


def inspection_summary(citations: DataFrame) -> DataFrame:
    """One row per inspection of the newest extract."""
    return inspections(latest_inspected(citations)).select(
        *INSPECTION_KEY,
        "dba",
        "score",
        F.col("citations").cast("bigint"),
        F.col("violations").cast("bigint"),
        F.col("critical").cast("bigint"),
        "closed",
        "grade",
    )


def boro_cuisine_rollup(citations: DataFrame) -> DataFrame:
    """Inspections and mean score by (borough, cuisine), borough, and overall."""
    per_inspection = inspections(latest_inspected(citations), codes=False)
    rolled = per_inspection.rollup("boro", "cuisine_description").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("inspections"),
        F.count("score").alias("scored"),
        F.avg("score").alias("avg_score"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"),
        "boro",
        "cuisine_description",
        F.col("inspections").cast("bigint"),
        F.col("scored").cast("bigint"),
        "avg_score",
    )


def grade_pivot_by_boro(citations: DataFrame) -> DataFrame:
    """Inspections per borough, one column per grade, plus ungraded and other."""
    per_inspection = inspections(latest_inspected(citations), codes=False)
    bucket = (
        F.when(F.col("grade").isNull(), "ungraded")
        .when(F.col("grade").isin(*GRADE_COLUMNS), F.lower("grade"))
        .otherwise("other")
    )
    names = [g.lower() for g in GRADE_COLUMNS] + ["ungraded", "other"]
    pivoted = per_inspection.withColumn("_bucket", bucket).groupBy("boro").pivot("_bucket", names).count()
    return pivoted.select("boro", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def grade_distribution_by_boro_month(citations: DataFrame) -> DataFrame:
    per_inspection = inspections(latest_inspected(citations), codes=False).where(F.col("grade").isNotNull())
    return per_inspection.groupBy("boro", month_start().alias("month"), "grade").agg(
        F.count(F.lit(1)).alias("inspections")
    )


def closures_by_month(citations: DataFrame) -> DataFrame:
    per_inspection = inspections(latest_inspected(citations), codes=False)
    return (
        per_inspection.groupBy("boro", month_start().alias("month"))
        .agg(F.count(F.lit(1)).alias("inspections"), F.count_if("closed").alias("closures"))
        .withColumn("closure_rate", F.col("closures") / F.col("inspections"))
    )


def inspection_type_split(citations: DataFrame) -> DataFrame:
    """Inspection types split into programme and kind at the first ' / '."""
    per_inspection = inspections(latest_inspected(citations), codes=False)
    t = F.col("inspection_type")
    cut = F.instr(t, " / ")
    programme = F.when(cut > 0, F.trim(F.substring_index(t, " / ", 1))).otherwise(F.trim(t))
    kind = F.when(cut > 0, F.trim(F.expr("substring(inspection_type, instr(inspection_type, ' / ') + 3)")))
    return per_inspection.groupBy(programme.alias("programme"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("inspections"), F.count_if("closed").alias("closures")
    )


def critical_share_trend(citations: DataFrame) -> DataFrame:
    """Monthly share of critical citations and its three-calendar-month average."""
    rows = latest_inspected(citations).where(F.col("violation_code").isNotNull())
    monthly = rows.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("citations"), F.count_if(is_critical()).alias("critical")
    )
    # One row per month: the window's single partition is bounded by the time span.
    index = F.year("month") * 12 + F.month("month")
    last3 = Window.orderBy(index).rangeBetween(-2, 0)
    return monthly.select(
        "month",
        "citations",
        "critical",
        (F.col("critical") / F.col("citations")).alias("share"),
        (F.sum("critical").over(last3) / F.sum("citations").over(last3)).alias("share_3m"),
    )


def violation_code_frequency_by_year(citations: DataFrame) -> DataFrame:
    rows = latest_inspected(citations).where(F.col("violation_code").isNotNull())
    per_code = rows.groupBy(F.year("inspection_date").alias("year"), "violation_code").agg(
        F.count(F.lit(1)).alias("citations"), F.count_distinct("camis").alias("restaurants")
    )
    year_total = F.sum("citations").over(Window.partitionBy("year"))
    return per_code.select(
        F.col("year").cast("int"), "violation_code", "citations",
        (F.col("citations") / year_total).alias("share"), "restaurants",
    )


def critical_rate_by_cuisine(citations: DataFrame) -> DataFrame:
    """Critical share per normalised cuisine (case, spacing and Unicode form ignored)."""
    rows = latest_extract(citations).where(F.col("violation_code").isNotNull())
    per_spelling = rows.groupBy("cuisine_description", "camis").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(is_critical()).alias("_critical")
    )
    keyed = per_spelling.withColumn("cuisine_key", cuisine_key("cuisine_description"))
    return (
        keyed.groupBy("cuisine_key")
        .agg(
            F.sum("_rows").alias("citations"),
            F.sum("_critical").alias("critical"),
            F.count_distinct("camis").alias("restaurants"),
        )
        .select(
            "cuisine_key", F.col("citations").cast("bigint"), F.col("critical").cast("bigint"),
            (F.col("critical") / F.col("citations")).alias("critical_rate"), "restaurants",
        )
    )


def cuisine_normalization(citations: DataFrame) -> DataFrame:
    """Each raw cuisine spelling with its normalised key and restaurant count."""
    spellings = (
        citations.where(F.col("cuisine_description").isNotNull())
        .groupBy("cuisine_description")
        .agg(F.count_distinct("camis").alias("restaurants"))
        .withColumn("cuisine_key", cuisine_key("cuisine_description"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("cuisine_key"))
    return spellings.select("cuisine_description", "cuisine_key", "restaurants", variants.alias("variants"))


def chain_summary(citations: DataFrame, min_permits: int = 3) -> DataFrame:
    """Trading names used by at least ``min_permits`` permits, compared."""
    per_inspection = inspections(latest_inspected(citations), codes=False).withColumn("name_key", name_key("dba"))
    return (
        per_inspection.where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(
            F.count_distinct("camis").alias("permits"),
            F.count(F.lit(1)).alias("inspections"),
            F.avg("score").alias("avg_score"),
        )
        .where(F.col("permits") >= min_permits)
    )


def citations_per_extract(citations: DataFrame) -> DataFrame:
    """Rows, restaurants, inspections and date range of each stored extract."""
    inspected = is_inspected()
    per_inspection = citations.groupBy("record_date", *INSPECTION_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    per_camis = per_inspection.groupBy("record_date", "camis").agg(
        F.sum("_rows").alias("_rows"),
        F.count_if(inspected).alias("_inspections"),
        F.max(~inspected).alias("_never"),
        F.min(F.when(inspected, F.col("inspection_date"))).alias("_first"),
        F.max(F.when(inspected, F.col("inspection_date"))).alias("_last"),
    )
    return per_camis.groupBy("record_date").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("restaurants"),
        F.sum("_inspections").cast("bigint").alias("inspections"),
        F.count_if("_never").alias("never_inspected"),
        F.min("_first").alias("first_inspection"),
        F.max("_last").alias("last_inspection"),
    )


def rows_per_inspection_day(citations: DataFrame) -> DataFrame:
    """Rows per inspection-day partition of the base table, sentinel day included."""
    day = F.to_date("inspection_date").alias("inspection_day")
    per_day = citations.groupBy(day, "record_date", "camis").agg(F.count(F.lit(1)).alias("_rows"))
    return per_day.groupBy("inspection_day").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count_distinct("record_date").alias("extracts"),
        F.count_distinct("camis").alias("restaurants"),
    )


def latest_extract_rows(citations: DataFrame) -> DataFrame:
    """Every row of the newest extract, 26 columns, repeats kept."""
    return latest_extract(citations).select(*CITATION_COLUMNS)


def never_inspected(citations: DataFrame) -> DataFrame:
    """Restaurants of the newest extract whose every row is the 1900 sentinel."""
    return (
        latest_extract(citations)
        .groupBy("camis")
        .agg(F.max(is_inspected()).alias("_seen"), F.max("dba").alias("dba"), F.max("boro").alias("boro"))
        .where(~F.col("_seen"))
        .select("camis", "dba", "boro")
    )


def stale_restaurants(citations: DataFrame, days: int = 365) -> DataFrame:
    """Restaurants whose last inspection is more than ``days`` before the extract."""
    latest = latest_inspected(citations)
    per_camis = latest.groupBy("camis").agg(
        F.max("inspection_date").alias("last_inspection"), F.max("record_date").alias("_extract")
    )
    old = F.col("last_inspection") < F.col("_extract") - F.make_dt_interval(F.lit(days))
    return per_camis.where(old).select(
        "camis", "last_inspection", whole_days("last_inspection", "_extract").alias("days_since")
    )


def restaurant_profile(citations: DataFrame) -> DataFrame:
    """Current name, address, cuisine, inspection span, counts and last grade per restaurant.

    Each attribute comes from the row with the greatest (inspection_date, dba),
    ties by the attribute itself: a max over structs, which folds partially
    per inspection and again per restaurant.
    """
    attrs = ["dba", "boro", "building", "street", "zipcode", "cuisine_description"]

    def latest(c: str):
        order = F.struct(
            F.col("inspection_date").alias("d"), F.col("dba").alias("n"), F.col(c).alias("v")
        )
        return F.max(order).getField("v").alias(c)

    per_inspection = latest_extract(citations).groupBy(*INSPECTION_KEY).agg(
        *[latest(c) for c in attrs],
        F.max(F.when(F.col("grade").isin(*LETTER_GRADES), F.struct("grade_date", "grade"))).alias("_grade"),
    )
    inspected_date = F.when(is_inspected(), F.col("inspection_date"))
    return per_inspection.groupBy("camis").agg(
        *[latest(c) for c in attrs],
        F.min(inspected_date).alias("first_inspection"),
        F.max(inspected_date).alias("last_inspection"),
        F.count(inspected_date).alias("inspections"),
        F.max("_grade").getField("grade").alias("last_grade"),
    )


def grade_score_mismatch(citations: DataFrame, b_from: float = 14, c_from: float = 28) -> DataFrame:
    """Inspections whose letter grade disagrees with the band holding their score.

    Bands: A from 0 up to ``b_from``, B up to ``c_from``, C from ``c_from``.
    """
    per_inspection = inspections(latest_inspected(citations), codes=False)
    s = F.col("score")
    expected = F.when(s < 0, None).when(s < b_from, "A").when(s < c_from, "B").otherwise("C")
    return (
        per_inspection.where(F.col("grade").isin(*LETTER_GRADES) & s.isNotNull())
        .withColumn("expected_grade", expected)
        .where(~F.col("expected_grade").eqNullSafe(F.col("grade")))
        .select(*INSPECTION_KEY, "grade", "score", "expected_grade")
    )


def invalid_coordinates(
    citations: DataFrame,
    lat_min: float = 40.45,
    lat_max: float = 40.95,
    lon_min: float = -74.30,
    lon_max: float = -73.65,
) -> DataFrame:
    """Each (camis, coordinates) of the newest extract outside the city's box."""
    pairs = latest_extract(citations).select("camis", "latitude", "longitude").distinct()
    lat, lon = F.col("latitude"), F.col("longitude")
    inside = lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)
    reason = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when((lat == 0.0) & (lon == 0.0), "zero")
        .when(~inside, "outside")
    )
    return pairs.withColumn("reason", reason).where(F.col("reason").isNotNull())


def boro_zip_discrepancy(citations: DataFrame) -> DataFrame:
    """Zip codes seen under more than one borough in the newest extract."""
    rows = latest_extract(citations).where(
        F.col("zipcode").isNotNull() & F.col("boro").isNotNull() & (F.col("boro") != "0")
    )
    return (
        rows.groupBy("zipcode")
        .agg(F.array_sort(F.collect_set("boro")).alias("boros"), F.count_distinct("camis").alias("restaurants"))
        .where(F.size("boros") >= 2)
    )


def approx_distinct_restaurants_by_zip(citations: DataFrame) -> DataFrame:
    """Distinct restaurants and inspections per zip code.

    Sketches err by more than 5% on small zip codes, so the counts are exact.
    They are taken in steps, inspections then restaurants, so that no task holds
    the distinct values of a whole zip code.
    """
    per_inspection = citations.where(F.col("zipcode").isNotNull()).select("zipcode", *INSPECTION_KEY).distinct()
    per_restaurant = per_inspection.groupBy("zipcode", "camis").agg(F.count_if(is_inspected()).alias("_inspections"))
    return per_restaurant.groupBy("zipcode").agg(
        F.count("camis").alias("restaurants"), F.sum("_inspections").alias("inspections")
    )


def approx_score_percentiles_by_boro(citations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of inspection scores per borough.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group size.
    """
    scored = inspections(latest_inspected(citations), codes=False).where(F.col("score").isNotNull())
    return scored.groupBy("boro").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.percentile_approx("score", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("score", 0.9, accuracy).cast("double").alias("p90"),
    )


def heavy_hitter_codes(citations: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes making up at least ``share`` of all citation rows, with their counts.

    Counts are exact: a partial-then-final count per code shuffles one row
    per code per task, which is as cheap as a sketch would be.
    """
    rows = citations.where(F.col("violation_code").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy("violation_code")
        .agg(F.count(F.lit(1)).alias("citations"))
        .where(F.col("citations") >= F.lit(share) * total)
    )


def _job(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(read_citations(spark, data_dir), **params)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


inspection_summary_job = _job(inspection_summary)
boro_cuisine_rollup_job = _job(boro_cuisine_rollup)
grade_pivot_by_boro_job = _job(grade_pivot_by_boro)
grade_distribution_by_boro_month_job = _job(grade_distribution_by_boro_month)
closures_by_month_job = _job(closures_by_month)
inspection_type_split_job = _job(inspection_type_split)
critical_share_trend_job = _job(critical_share_trend)
violation_code_frequency_by_year_job = _job(violation_code_frequency_by_year)
critical_rate_by_cuisine_job = _job(critical_rate_by_cuisine)
cuisine_normalization_job = _job(cuisine_normalization)
chain_summary_job = _job(chain_summary)
citations_per_extract_job = _job(citations_per_extract)
rows_per_inspection_day_job = _job(rows_per_inspection_day)
latest_extract_job = _job(latest_extract_rows)
never_inspected_job = _job(never_inspected)
stale_restaurants_job = _job(stale_restaurants)
restaurant_profile_job = _job(restaurant_profile)
grade_score_mismatch_job = _job(grade_score_mismatch)
invalid_coordinates_job = _job(invalid_coordinates)
boro_zip_discrepancy_job = _job(boro_zip_discrepancy)
approx_distinct_restaurants_by_zip_job = _job(approx_distinct_restaurants_by_zip)
approx_score_percentiles_by_boro_job = _job(approx_score_percentiles_by_boro)
heavy_hitter_codes_job = _job(heavy_hitter_codes)


# DuckDB statements over views named after the stored tables that state the
# same answers, used as independent checks.
_LATEST = """
latest_all AS (
  SELECT * FROM citations WHERE record_date = (SELECT max(record_date) FROM citations)
), latest AS (
  SELECT * FROM latest_all WHERE inspection_date <> TIMESTAMP '1900-01-01'
), insp AS (
  SELECT camis, inspection_date, inspection_type, max(score) AS score, max(grade) AS grade,
         max(boro) AS boro, max(zipcode) AS zipcode, max(cuisine_description) AS cuisine_description,
         max(dba) AS dba, count(*) AS citations, count(DISTINCT violation_code) AS violations,
         count(DISTINCT CASE WHEN critical_flag = 'Critical' THEN violation_code END) AS critical,
         bool_or(coalesce(lower(action) LIKE '%closed%', false)) AS closed
  FROM latest GROUP BY camis, inspection_date, inspection_type
)
"""

INSPECTION_SUMMARY_SQL = "WITH " + _LATEST + """
SELECT camis, inspection_date, inspection_type, dba, score, citations, violations, critical, closed, grade
FROM insp
"""

BORO_CUISINE_ROLLUP_SQL = "WITH " + _LATEST + """
SELECT CAST(2 - grouping(boro) - grouping(cuisine_description) AS INTEGER) AS level, boro, cuisine_description,
       count(*) AS inspections, count(score) AS scored, avg(score) AS avg_score
FROM insp GROUP BY ROLLUP (boro, cuisine_description)
"""

GRADE_PIVOT_BY_BORO_SQL = "WITH " + _LATEST + """
SELECT boro,
  count(*) FILTER (WHERE grade = 'A') AS a, count(*) FILTER (WHERE grade = 'B') AS b,
  count(*) FILTER (WHERE grade = 'C') AS c, count(*) FILTER (WHERE grade = 'N') AS n,
  count(*) FILTER (WHERE grade = 'Z') AS z, count(*) FILTER (WHERE grade = 'P') AS p,
  count(*) FILTER (WHERE grade IS NULL) AS ungraded,
  count(*) FILTER (WHERE grade NOT IN ('A', 'B', 'C', 'N', 'Z', 'P')) AS other
FROM insp GROUP BY boro
"""

GRADE_DISTRIBUTION_BY_BORO_MONTH_SQL = "WITH " + _LATEST + """
SELECT boro, CAST(date_trunc('month', inspection_date) AS DATE) AS month, grade, count(*) AS inspections
FROM insp WHERE grade IS NOT NULL GROUP BY ALL
"""

CLOSURES_BY_MONTH_SQL = "WITH " + _LATEST + """
SELECT boro, CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS inspections,
       count(*) FILTER (WHERE closed) AS closures,
       count(*) FILTER (WHERE closed) / count(*) AS closure_rate
FROM insp GROUP BY ALL
"""

INSPECTION_TYPE_SPLIT_SQL = "WITH " + _LATEST + """
SELECT CASE WHEN strpos(inspection_type, ' / ') > 0 THEN trim(split_part(inspection_type, ' / ', 1))
            ELSE trim(inspection_type) END AS programme,
       CASE WHEN strpos(inspection_type, ' / ') > 0
            THEN trim(substr(inspection_type, strpos(inspection_type, ' / ') + 3)) END AS kind,
       count(*) AS inspections, count(*) FILTER (WHERE closed) AS closures
FROM insp GROUP BY ALL
"""

CRITICAL_SHARE_TREND_SQL = "WITH " + _LATEST + """
, monthly AS (
  SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS citations,
         count(*) FILTER (WHERE critical_flag = 'Critical') AS critical
  FROM latest WHERE violation_code IS NOT NULL GROUP BY 1
)
SELECT m.month, m.citations, m.critical, m.critical / m.citations AS share,
       (SELECT sum(p.critical) FROM monthly p WHERE p.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month)
       / (SELECT sum(p.citations) FROM monthly p WHERE p.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month)
       AS share_3m
FROM monthly m
"""

VIOLATION_CODE_FREQUENCY_BY_YEAR_SQL = "WITH " + _LATEST + """
SELECT CAST(year(inspection_date) AS INTEGER) AS year, violation_code, count(*) AS citations,
       count(*) / sum(count(*)) OVER (PARTITION BY year(inspection_date)) AS share,
       count(DISTINCT camis) AS restaurants
FROM latest WHERE violation_code IS NOT NULL GROUP BY year(inspection_date), violation_code
"""

CRITICAL_RATE_BY_CUISINE_SQL = "WITH " + _LATEST + """
SELECT lower(nfc_normalize(trim(cuisine_description))) AS cuisine_key, count(*) AS citations,
       count(*) FILTER (WHERE critical_flag = 'Critical') AS critical,
       count(*) FILTER (WHERE critical_flag = 'Critical') / count(*) AS critical_rate,
       count(DISTINCT camis) AS restaurants
FROM latest_all WHERE violation_code IS NOT NULL GROUP BY 1
"""

CUISINE_NORMALIZATION_SQL = """
WITH spellings AS (
  SELECT cuisine_description, lower(nfc_normalize(trim(cuisine_description))) AS cuisine_key,
         count(DISTINCT camis) AS restaurants
  FROM citations WHERE cuisine_description IS NOT NULL GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY cuisine_key) AS variants FROM spellings
"""

CHAIN_SUMMARY_SQL = "WITH " + _LATEST + """
, keyed AS (
  SELECT camis, upper(nfc_normalize(regexp_replace(trim(dba), '\\s+', ' ', 'g'))) AS name_key, score FROM insp
)
SELECT name_key, count(DISTINCT camis) AS permits, count(*) AS inspections, avg(score) AS avg_score
FROM keyed WHERE name_key IS NOT NULL GROUP BY name_key HAVING count(DISTINCT camis) >= 3
"""

CITATIONS_PER_EXTRACT_SQL = """
WITH base AS (
  SELECT record_date, count(*) AS rows, count(DISTINCT camis) AS restaurants,
         count(DISTINCT camis) FILTER (WHERE inspection_date = TIMESTAMP '1900-01-01') AS never_inspected,
         min(inspection_date) FILTER (WHERE inspection_date <> TIMESTAMP '1900-01-01') AS first_inspection,
         max(inspection_date) FILTER (WHERE inspection_date <> TIMESTAMP '1900-01-01') AS last_inspection
  FROM citations GROUP BY record_date
), insp AS (
  SELECT record_date, count(*) AS inspections FROM (
    SELECT DISTINCT record_date, camis, inspection_date, inspection_type FROM citations
    WHERE inspection_date <> TIMESTAMP '1900-01-01') GROUP BY record_date
)
SELECT b.record_date, b.rows, b.restaurants, coalesce(i.inspections, 0) AS inspections, b.never_inspected,
       b.first_inspection, b.last_inspection
FROM base b LEFT JOIN insp i USING (record_date)
"""

ROWS_PER_INSPECTION_DAY_SQL = """
SELECT CAST(inspection_date AS DATE) AS inspection_day, count(*) AS rows,
       count(DISTINCT record_date) AS extracts, count(DISTINCT camis) AS restaurants
FROM citations GROUP BY 1
"""

LATEST_EXTRACT_SQL = """
SELECT camis, dba, boro, building, street, zipcode, phone, cuisine_description, latitude, longitude,
       inspection_date, grade_date, record_date, violation_code, violation_description, critical_flag,
       score, grade, inspection_type, action, community_board, council_district, census_tract, bin, bbl, nta
FROM citations WHERE record_date = (SELECT max(record_date) FROM citations)
"""

NEVER_INSPECTED_SQL = "WITH " + _LATEST + """
SELECT camis, max(dba) AS dba, max(boro) AS boro FROM latest_all GROUP BY camis
HAVING bool_and(inspection_date = TIMESTAMP '1900-01-01')
"""

STALE_RESTAURANTS_SQL = "WITH " + _LATEST + """
SELECT camis, max(inspection_date) AS last_inspection,
       CAST(date_diff('day', CAST(max(inspection_date) AS DATE), CAST(max(record_date) AS DATE)) AS INTEGER)
         AS days_since
FROM latest GROUP BY camis
HAVING max(inspection_date) < max(record_date) - INTERVAL 365 DAY
"""

RESTAURANT_PROFILE_SQL = "WITH " + _LATEST + """
, counts AS (
  SELECT camis, count(*) AS inspections FROM (
    SELECT DISTINCT camis, inspection_date, inspection_type FROM latest) GROUP BY camis
), profile AS (
  SELECT camis,
    (array_agg(dba ORDER BY inspection_date DESC, dba DESC NULLS LAST))[1] AS dba,
    (array_agg(boro ORDER BY inspection_date DESC, dba DESC NULLS LAST, boro DESC NULLS LAST))[1] AS boro,
    (array_agg(building ORDER BY inspection_date DESC, dba DESC NULLS LAST, building DESC NULLS LAST))[1]
      AS building,
    (array_agg(street ORDER BY inspection_date DESC, dba DESC NULLS LAST, street DESC NULLS LAST))[1] AS street,
    (array_agg(zipcode ORDER BY inspection_date DESC, dba DESC NULLS LAST, zipcode DESC NULLS LAST))[1]
      AS zipcode,
    (array_agg(cuisine_description ORDER BY inspection_date DESC, dba DESC NULLS LAST,
       cuisine_description DESC NULLS LAST))[1] AS cuisine_description,
    min(inspection_date) FILTER (WHERE inspection_date <> TIMESTAMP '1900-01-01') AS first_inspection,
    max(inspection_date) FILTER (WHERE inspection_date <> TIMESTAMP '1900-01-01') AS last_inspection,
    (array_agg(grade ORDER BY grade_date DESC NULLS LAST, grade DESC)
       FILTER (WHERE grade IN ('A', 'B', 'C')))[1] AS last_grade
  FROM latest_all GROUP BY camis
)
SELECT p.camis, p.dba, p.boro, p.building, p.street, p.zipcode, p.cuisine_description, p.first_inspection,
       p.last_inspection, coalesce(c.inspections, 0) AS inspections, p.last_grade
FROM profile p LEFT JOIN counts c USING (camis)
"""

GRADE_SCORE_MISMATCH_SQL = "WITH " + _LATEST + """
, banded AS (
  SELECT camis, inspection_date, inspection_type, grade, score,
         CASE WHEN score < 0 THEN NULL WHEN score < 14 THEN 'A' WHEN score < 28 THEN 'B' ELSE 'C' END
           AS expected_grade
  FROM insp WHERE grade IN ('A', 'B', 'C') AND score IS NOT NULL
)
SELECT * FROM banded WHERE expected_grade IS DISTINCT FROM grade
"""

INVALID_COORDINATES_SQL = "WITH " + _LATEST + """
, pairs AS (
  SELECT DISTINCT camis, latitude, longitude,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
         WHEN latitude = 0.0 AND longitude = 0.0 THEN 'zero'
         WHEN NOT (latitude BETWEEN 40.45 AND 40.95 AND longitude BETWEEN -74.30 AND -73.65) THEN 'outside'
    END AS reason
  FROM latest_all
)
SELECT * FROM pairs WHERE reason IS NOT NULL
"""

BORO_ZIP_DISCREPANCY_SQL = "WITH " + _LATEST + """
SELECT zipcode, list_sort(list(DISTINCT boro)) AS boros, count(DISTINCT camis) AS restaurants
FROM latest_all WHERE zipcode IS NOT NULL AND boro IS NOT NULL AND boro <> '0'
GROUP BY zipcode HAVING count(DISTINCT boro) >= 2
"""

HEAVY_HITTER_CODES_SQL = """
SELECT violation_code, count(*) AS citations FROM citations WHERE violation_code IS NOT NULL
GROUP BY violation_code
HAVING count(*) >= 0.01 * (SELECT count(*) FROM citations WHERE violation_code IS NOT NULL)
"""

# Exact answers the estimates are checked against.
EXACT_DISTINCT_BY_ZIP_SQL = """
SELECT zipcode, count(DISTINCT camis) AS restaurants,
       (SELECT count(*) FROM (SELECT DISTINCT camis, inspection_date, inspection_type FROM citations c2
          WHERE c2.zipcode = c.zipcode AND inspection_date <> TIMESTAMP '1900-01-01')) AS inspections
FROM citations c WHERE zipcode IS NOT NULL GROUP BY zipcode
"""

EXACT_SCORES_BY_BORO_SQL = "WITH " + _LATEST + """
SELECT boro, list_sort(list(score)) AS scores FROM insp WHERE score IS NOT NULL GROUP BY boro
"""
