"""How the lake's extracts differ from one another.

Each stored extract is a full copy of the source on its day, so comparing
extracts shows revised scores, late rows, history leaving the three-year
window, and rows that repeat. The list of extract dates is tiny (one per run
day) and is used as a scalar array inside expressions instead of being joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectlake.functions.flags import is_inspected, whole_days
from inspectlake.operators.extracts import inspected_rows
from inspectlake.operators.joins import lookup_join
from inspectlake.schema import CITATION_COLUMNS, CITATION_KEY, INSPECTION_KEY
from inspectlake.sources.tables import read_citations
from inspectlake.workspace import stored

WINDOW_DAYS = 1095


def extract_dates(citations: DataFrame) -> Column:
    """Scalar subquery: the sorted distinct record_date values, one per stored extract."""
    return citations.select(F.array_sort(F.collect_set("record_date"))).scalar()


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def location_changes(citations: DataFrame) -> DataFrame:
    """Restaurants seen at more than one (building, street, zipcode) across all extracts."""
    inspected_day = F.when(is_inspected(), F.col("inspection_date"))
    per_address = citations.groupBy("camis", "building", "street", "zipcode").agg(
        F.min(inspected_day).alias("_first"), F.max(inspected_day).alias("_last")
    )
    return (
        per_address.groupBy("camis")
        .agg(
            F.count(F.lit(1)).alias("addresses"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .where(F.col("addresses") >= 2)
    )


def score_revisions(citations: DataFrame) -> DataFrame:
    """Inspections whose score differs between consecutive extracts holding them."""
    per_extract = inspected_rows(citations).groupBy("record_date", *INSPECTION_KEY).agg(F.max("score").alias("score"))
    # One row per extract holding the inspection: bounded by the number of extracts.
    w = Window.partitionBy(*INSPECTION_KEY).orderBy("record_date")
    paired = per_extract.select(
        *INSPECTION_KEY,
        F.lag("record_date").over(w).alias("earlier_record_date"),
        F.col("record_date").alias("later_record_date"),
        F.lag("score").over(w).alias("earlier_score"),
        F.col("score").alias("later_score"),
    )
    return paired.where(
        F.col("earlier_record_date").isNotNull() & ~F.col("earlier_score").eqNullSafe(F.col("later_score"))
    ).select(*INSPECTION_KEY, "earlier_record_date", "later_record_date", "earlier_score", "later_score")


def snapshot_diff(citations: DataFrame) -> DataFrame:
    """Citations added, removed, changed or unchanged between the two newest extracts.

    Both extracts are tagged and grouped once by citation key (nulls equal),
    so there is no join: each side's rows and (score, grade, action) set are
    conditional aggregates of the same group.
    """
    newest = citations.select(F.max("record_date")).scalar()
    older = citations.where(F.col("record_date") < newest).select(F.max("record_date")).scalar()
    rows = citations.where((F.col("record_date") == newest) | (F.col("record_date") == older)).withColumn(
        "_is_new", F.col("record_date") == newest
    )
    is_new = F.col("_is_new")
    values = F.struct("score", "grade", "action")
    grouped = rows.groupBy(*CITATION_KEY).agg(
        F.count_if(~is_new).alias("old_rows"),
        F.count_if(is_new).alias("new_rows"),
        F.array_sort(F.collect_set(F.when(~is_new, values))).alias("_old"),
        F.array_sort(F.collect_set(F.when(is_new, values))).alias("_new"),
    )
    change = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
        .otherwise("same")
    )
    return grouped.select(*CITATION_KEY, change.alias("change"), "old_rows", "new_rows")


def late_arrivals(citations: DataFrame) -> DataFrame:
    """Inspections first stored by a later extract although an earlier one was taken after them."""
    dates = extract_dates(citations)
    first = (
        inspected_rows(citations)
        .groupBy(*INSPECTION_KEY)
        .agg(F.min("record_date").alias("first_record_date"))
        .withColumn("_dates", dates)
    )
    missed = F.size(
        F.filter("_dates", lambda d: (d > F.col("inspection_date")) & (d < F.col("first_record_date")))
    ).cast("bigint")
    return (
        first.withColumn("missed", missed)
        .drop("_dates")
        .where(F.col("missed") >= 1)
        .withColumn("delay_days", whole_days("inspection_date", "first_record_date"))
    )


def dropped_inspections(citations: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Inspections held by an extract but not by the next one."""
    dates = extract_dates(citations)
    held = inspected_rows(citations).select("record_date", *INSPECTION_KEY).distinct()
    following = F.try_element_at(F.filter("_dates", lambda d: d > F.col("record_date")), F.lit(1))
    candidates = (
        held.withColumn("_dates", dates).withColumn("_next", following).where(F.col("_next").isNotNull())
        .drop("_dates")
    )
    later = held.select(F.col("record_date").alias("_next"), *INSPECTION_KEY)
    gone = _null_safe_join(candidates, later, ["_next", *INSPECTION_KEY], "left_anti")
    newest_day = held.groupBy(F.col("record_date").alias("_next"), "camis").agg(
        F.max("inspection_date").alias("_latest")
    )
    return gone.join(newest_day, ["_next", "camis"], "left").select(
        *INSPECTION_KEY,
        F.col("record_date").alias("last_record_date"),
        F.coalesce(whole_days("inspection_date", "_latest").between(0, window_days), F.lit(False)).alias("in_window"),
    )


def three_year_window_check(citations: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """(extract, restaurant) pairs holding rows older than the window before the latest inspection."""
    per_day = inspected_rows(citations).groupBy("record_date", "camis", "inspection_date").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    # (extract, restaurant, day) grain: bounded per restaurant by the days an extract spans.
    latest = F.max("inspection_date").over(Window.partitionBy("record_date", "camis"))
    old = per_day.withColumn("latest", latest).where(whole_days("inspection_date", "latest") > window_days)
    return old.groupBy("record_date", "camis", "latest").agg(
        F.sum("_rows").cast("bigint").alias("old_rows"), F.min("inspection_date").alias("oldest")
    )


def duplicate_citations(citations: DataFrame) -> DataFrame:
    """Rows occurring two or more times within one extract, with their copy count.

    Few rows repeat. Their hashes are found first, so that only rows with such a hash are held and compared whole.
    """
    hashed = citations.withColumn("_row", F.xxhash64(*CITATION_COLUMNS))
    repeated = stored(hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2").select("_row"))
    return (
        lookup_join(hashed, repeated, ["_row"], "left_semi")
        .groupBy(*CITATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _job(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(read_citations(spark, data_dir), **params)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


location_changes_job = _job(location_changes)
score_revisions_job = _job(score_revisions)
snapshot_diff_job = _job(snapshot_diff)
late_arrivals_job = _job(late_arrivals)
dropped_inspections_job = _job(dropped_inspections)
three_year_window_check_job = _job(three_year_window_check)
duplicate_citations_job = _job(duplicate_citations)


# DuckDB statements over views named after the stored tables that state the
# same answers, used as independent checks.
LOCATION_CHANGES_SQL = """
WITH addr AS (SELECT DISTINCT camis, building, street, zipcode FROM citations),
n AS (SELECT camis, count(*) AS addresses FROM addr GROUP BY camis HAVING count(*) >= 2),
span AS (
  SELECT camis, min(inspection_date) FILTER (WHERE inspection_date <> TIMESTAMP '1900-01-01') AS first_seen,
         max(inspection_date) FILTER (WHERE inspection_date <> TIMESTAMP '1900-01-01') AS last_seen
  FROM citations GROUP BY camis
)
SELECT camis, addresses, first_seen, last_seen FROM n JOIN span USING (camis)
"""

SCORE_REVISIONS_SQL = """
WITH per AS (
  SELECT record_date, camis, inspection_date, inspection_type, max(score) AS score FROM citations
  WHERE inspection_date <> TIMESTAMP '1900-01-01' GROUP BY ALL
), paired AS (
  SELECT camis, inspection_date, inspection_type,
         lag(record_date) OVER w AS earlier_record_date, record_date AS later_record_date,
         lag(score) OVER w AS earlier_score, score AS later_score
  FROM per WINDOW w AS (PARTITION BY camis, inspection_date, inspection_type ORDER BY record_date)
)
SELECT * FROM paired WHERE earlier_record_date IS NOT NULL AND earlier_score IS DISTINCT FROM later_score
"""

SNAPSHOT_DIFF_SQL = """
WITH d AS (SELECT DISTINCT record_date FROM citations ORDER BY record_date DESC LIMIT 2),
new_d AS (SELECT max(record_date) AS n FROM d), old_d AS (SELECT min(record_date) AS o FROM d),
tagged AS (
  SELECT c.*, c.record_date = (SELECT n FROM new_d) AS is_new FROM citations c
  WHERE c.record_date IN (SELECT record_date FROM d)
), g AS (
  SELECT camis, inspection_date, inspection_type, violation_code,
         count(*) FILTER (WHERE NOT is_new) AS old_rows, count(*) FILTER (WHERE is_new) AS new_rows,
         list_sort(list(DISTINCT {'s': score, 'g': grade, 'a': action}) FILTER (WHERE NOT is_new)) AS o,
         list_sort(list(DISTINCT {'s': score, 'g': grade, 'a': action}) FILTER (WHERE is_new)) AS n
  FROM tagged GROUP BY ALL
)
SELECT camis, inspection_date, inspection_type, violation_code,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            WHEN o IS DISTINCT FROM n THEN 'changed' ELSE 'same' END AS change, old_rows, new_rows
FROM g
"""

LATE_ARRIVALS_SQL = """
WITH first AS (
  SELECT camis, inspection_date, inspection_type, min(record_date) AS first_record_date FROM citations
  WHERE inspection_date <> TIMESTAMP '1900-01-01' GROUP BY ALL
), extracts AS (SELECT DISTINCT record_date FROM citations),
counted AS (
  SELECT f.*, (SELECT count(*) FROM extracts e
               WHERE e.record_date > f.inspection_date AND e.record_date < f.first_record_date) AS missed
  FROM first f
)
SELECT camis, inspection_date, inspection_type, first_record_date, missed,
       CAST(date_diff('day', CAST(inspection_date AS DATE), CAST(first_record_date AS DATE)) AS INTEGER) AS delay_days
FROM counted WHERE missed >= 1
"""

DROPPED_INSPECTIONS_SQL = """
WITH held AS (
  SELECT DISTINCT record_date, camis, inspection_date, inspection_type FROM citations
  WHERE inspection_date <> TIMESTAMP '1900-01-01'
), extracts AS (
  SELECT record_date, lead(record_date) OVER (ORDER BY record_date) AS next_date
  FROM (SELECT DISTINCT record_date FROM citations)
), gone AS (
  SELECT h.*, e.next_date FROM held h JOIN extracts e USING (record_date)
  WHERE e.next_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM held l WHERE l.record_date = e.next_date AND l.camis = h.camis
      AND l.inspection_date = h.inspection_date AND l.inspection_type IS NOT DISTINCT FROM h.inspection_type)
), latest AS (SELECT record_date, camis, max(inspection_date) AS latest FROM held GROUP BY 1, 2)
SELECT g.camis, g.inspection_date, g.inspection_type, g.record_date AS last_record_date,
       coalesce(date_diff('day', CAST(g.inspection_date AS DATE), CAST(l.latest AS DATE)) BETWEEN 0 AND 1095, false)
         AS in_window
FROM gone g LEFT JOIN latest l ON l.record_date = g.next_date AND l.camis = g.camis
"""

THREE_YEAR_WINDOW_CHECK_SQL = """
WITH r AS (
  SELECT record_date, camis, inspection_date,
         max(inspection_date) OVER (PARTITION BY record_date, camis) AS latest
  FROM citations WHERE inspection_date <> TIMESTAMP '1900-01-01'
)
SELECT record_date, camis, latest, count(*) AS old_rows, min(inspection_date) AS oldest FROM r
WHERE date_diff('day', CAST(inspection_date AS DATE), CAST(latest AS DATE)) > 1095
GROUP BY record_date, camis, latest
"""

DUPLICATE_CITATIONS_SQL = """
SELECT camis, dba, boro, building, street, zipcode, phone, cuisine_description, latitude, longitude,
       inspection_date, grade_date, record_date, violation_code, violation_description, critical_flag,
       score, grade, inspection_type, action, community_board, council_district, census_tract, bin, bbl, nta,
       count(*) AS copies
FROM citations GROUP BY ALL HAVING count(*) >= 2
"""
