"""Follow restaurants, grades and the source itself over time.

The monthly panel and the posting lag reduce citation rows to inspections
before anything else. The two lake jobs compare whole extracts: how far each
column drifted from the extract before, and a history table that stores every
unchanged citation once. Windows run over months of one restaurant or over the
extracts that hold one row, never over raw citations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectlake.functions.flags import is_closure, month_start, whole_days
from inspectlake.operators.extracts import latest_inspected
from inspectlake.schema import CITATION_COLUMNS, CITATION_KEY, DOUBLE_COLUMNS, INSPECTION_KEY, LETTER_GRADES
from inspectlake.sources.tables import read_citations, read_posted_citations
from inspectlake.workspace import run_dir

VERSION_COLUMNS = [c for c in CITATION_COLUMNS if c != "record_date"]


def grade_posting_lag(citations: DataFrame) -> DataFrame:
    """Days from an inspection to the day its letter grade was issued, per borough and month."""
    letter = F.col("grade").isin(*LETTER_GRADES) & (F.col("grade_date") >= F.col("inspection_date"))
    issued = (
        latest_inspected(citations)
        .groupBy(*INSPECTION_KEY)
        .agg(F.max("boro").alias("boro"), F.max(F.when(letter, F.col("grade_date"))).alias("_issued"))
        .where(F.col("_issued").isNotNull())
        .select("boro", month_start("inspection_date").alias("month"), whole_days("inspection_date", "_issued").alias("_days"))
    )
    return issued.groupBy("boro", "month").agg(
        F.count(F.lit(1)).alias("graded"),
        F.avg("_days").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _days)").cast("int").alias("median_days"),
        F.max("_days").cast("int").alias("max_days"),
    )


def restaurant_monthly_status(citations: DataFrame) -> DataFrame:
    """One row per restaurant and month since its first inspection: activity, recency and the grade in force."""
    rows = latest_inspected(citations)
    inspected = (
        rows.groupBy(*INSPECTION_KEY)
        .agg(F.max(is_closure()).alias("_closed"), F.max("record_date").alias("_taken"))
        .groupBy("camis", month_start("inspection_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("inspections"),
            F.count_if("_closed").alias("closures"),
            F.max("inspection_date").alias("_inspected"),
            F.max("_taken").alias("_taken"),
        )
    )
    graded = (
        rows.where(F.col("grade").isin(*LETTER_GRADES) & F.col("grade_date").isNotNull())
        .groupBy("camis", month_start("grade_date").alias("month"))
        .agg(F.max(F.struct("grade_date", "grade")).alias("_grade"))
    )
    spans = inspected.groupBy("camis").agg(F.min("month").alias("_first"), month_start(F.max("_taken")).alias("_last"))
    months = F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH")))
    panel = spans.where("_first <= _last").select("camis", months.alias("month"), F.lit(True).alias("_listed"))
    # Grades older than the first inspection still count, so events join the panel's months before the window.
    events = inspected.drop("_taken").unionByName(graded, True).unionByName(panel, True)
    merged = events.groupBy("camis", "month").agg(
        F.coalesce(F.sum("inspections"), F.lit(0)).alias("inspections"),
        F.coalesce(F.sum("closures"), F.lit(0)).alias("closures"),
        F.max("_inspected").alias("_inspected"),
        F.max("_grade").alias("_grade"),
        F.max("_listed").alias("_listed"),
    )
    so_far = Window.partitionBy("camis").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.select(
        "camis",
        "month",
        "inspections",
        "closures",
        F.datediff(F.last_day("month"), F.max("_inspected").over(so_far)).alias("days_since_inspection"),
        F.max("_grade").over(so_far)["grade"].alias("grade"),
        "_listed",
    ).where("_listed").drop("_listed")


def extract_sizes(citations: DataFrame) -> DataFrame:
    """(record_date, rows, previous_rows, next_date): one row per stored extract."""
    by_date = Window.orderBy("record_date")  # one row per run day
    return (
        citations.groupBy("record_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "record_date",
            "rows",
            F.lag("rows").over(by_date).alias("previous_rows"),
            F.lead("record_date").over(by_date).alias("next_date"),
        )
    )


def extract_drift_report(citations: DataFrame) -> DataFrame:
    """Per extract and column: null shares, new and gone values, and how far the distribution moved."""
    sizes = extract_sizes(citations.where(F.col("record_date").isNotNull()))
    # Adding 0.0 makes the two zeros one value.
    texts = [(F.col(c) + 0.0 if c in DOUBLE_COLUMNS else F.col(c)).cast("string").alias(c) for c in VERSION_COLUMNS]
    counts = (
        citations.select("record_date", *texts)
        .unpivot("record_date", VERSION_COLUMNS, "column_name", "value")
        .groupBy("record_date", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(sizes.select("record_date", "next_date")), "record_date")
    )
    # Each count is compared twice: with the extract before, and by the extract after.
    nothing = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("record_date").alias("at"), F.col("n").alias("now"), nothing.alias("before")),
        F.struct(F.col("next_date").alias("at"), nothing.alias("now"), F.col("n").alias("before")),
    )
    compared = (
        counts.select("column_name", "value", F.explode(sides).alias("side"))
        .groupBy(F.col("side.at").alias("record_date"), "column_name", "value")
        .agg(F.sum("side.now").alias("now"), F.sum("side.before").alias("before"))
        .join(F.broadcast(sizes.where("previous_rows IS NOT NULL").drop("next_date")), "record_date")
        .withColumn("now_share", F.col("now") / F.col("rows"))
        .withColumn("before_share", F.col("before") / F.col("previous_rows"))
    )
    is_null = F.col("value").isNull()
    return compared.groupBy("record_date", "column_name").agg(
        F.coalesce(F.max(F.when(is_null, F.col("now_share"))), F.lit(0.0)).alias("null_share"),
        F.coalesce(F.max(F.when(is_null, F.col("before_share"))), F.lit(0.0)).alias("previous_null_share"),
        F.count_if(~is_null & (F.col("before") == 0)).alias("new_values"),
        F.count_if(~is_null & (F.col("now") == 0)).alias("gone_values"),
        (F.sum(F.abs(F.col("now_share") - F.col("before_share"))) / 2).alias("drift"),
    )


def compact_history(citations: DataFrame) -> DataFrame:
    """Every distinct row once per unbroken series of extracts that hold it in the same number of copies.

    All steps group by the citation key and more, so rows are shuffled once, by that key.
    """
    dates = citations.select(F.array_sort(F.collect_set("record_date"))).scalar()
    held = (
        citations.repartition(*CITATION_KEY)
        .groupBy(*VERSION_COLUMNS, "record_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("_dates", dates)
        .withColumn("_place", F.array_position("_dates", F.col("record_date")))
    )
    series = Window.partitionBy(*VERSION_COLUMNS).orderBy("_place")
    goes_on = (F.lag("_place").over(series) == F.col("_place") - 1) & (F.lag("copies").over(series) == F.col("copies"))
    return (
        held.withColumn("_begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("_series", F.sum("_begins").over(series))
        .groupBy(*VERSION_COLUMNS, "_series")
        .agg(
            F.first("copies").alias("copies"),
            F.min("record_date").alias("valid_from"),
            F.max(F.struct("_place", F.try_element_at("_dates", (F.col("_place") + 1).cast("int")).alias("next")))["next"].alias("valid_to"),
        )
        .drop("_series")
    )


def check_rebuilds(history: DataFrame, citations: DataFrame) -> None:
    """Raise unless ``history`` gives back every extract: same row counts and same sums of row hashes."""
    digest = F.xxhash64(*VERSION_COLUMNS).cast("decimal(20,0)")
    stored = citations.groupBy("record_date").agg(F.count(F.lit(1)).alias("n"), F.sum(digest).alias("digest"))
    dates = citations.select(F.array_sort(F.collect_set("record_date"))).scalar()
    valid = F.filter("_dates", lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    rebuilt = (
        history.select("copies", (digest * F.col("copies")).alias("_digest"), "valid_from", "valid_to", dates.alias("_dates"))
        .select("copies", "_digest", F.explode(valid).alias("record_date"))
        .groupBy("record_date")
        .agg(F.sum("copies").alias("n"), F.sum("_digest").alias("digest"))
    )
    wrong = stored.join(rebuilt.withColumnsRenamed({"n": "n2", "digest": "digest2"}), "record_date", "full")
    wrong = wrong.where("NOT (n <=> n2 AND digest <=> digest2)").select("record_date").take(5)
    if wrong:
        raise ValueError(f"history does not rebuild the extracts of {[str(r.record_date) for r in wrong]}")


def compact_lake_history(citations: DataFrame, path: str) -> DataFrame:
    """Write the compact history of all extracts to ``path``, check it against them and return it."""
    compact_history(citations).write.parquet(path)
    history = citations.sparkSession.read.parquet(path)
    check_rebuilds(history, citations)
    return history


# Jobs over the stored tables.


def grade_posting_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_posting_lag(read_posted_citations(spark, data_dir))


def restaurant_monthly_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurant_monthly_status(read_citations(spark, data_dir))


def extract_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_drift_report(read_citations(spark, data_dir))


def compact_lake_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_lake_history(read_citations(spark, data_dir), f"{run_dir(spark, 'lake-history')}/history")


# DuckDB statements over views named after the stored tables that state the
# same answers, used as independent checks.
GRADE_POSTING_LAG_SQL = """
WITH newest AS (
  SELECT * FROM posted_citations
  WHERE record_date = (SELECT max(record_date) FROM posted_citations) AND inspection_date <> TIMESTAMP '1900-01-01'
), issued AS (
  SELECT camis, inspection_date, inspection_type, max(boro) AS boro,
         max(grade_date) FILTER (WHERE grade IN ('A', 'B', 'C') AND grade_date >= inspection_date) AS issue_date
  FROM newest GROUP BY ALL
), lags AS (
  SELECT boro, CAST(date_trunc('month', inspection_date) AS DATE) AS month,
         datesub('day', inspection_date, issue_date) AS days
  FROM issued WHERE issue_date IS NOT NULL
)
SELECT boro, month, count(*) AS graded, avg(days) AS mean_days,
       CAST(quantile_disc(days, 0.5) AS INT) AS median_days, CAST(max(days) AS INT) AS max_days
FROM lags GROUP BY boro, month
"""

RESTAURANT_MONTHLY_STATUS_SQL = """
WITH newest AS (
  SELECT * FROM citations
  WHERE record_date = (SELECT max(record_date) FROM citations) AND inspection_date <> TIMESTAMP '1900-01-01'
), done AS (
  SELECT camis, inspection_date, inspection_type, bool_or(coalesce(lower(action) LIKE '%closed%', false)) AS closed
  FROM newest GROUP BY ALL
), spans AS (
  SELECT camis, date_trunc('month', min(inspection_date)) AS first, date_trunc('month', max(record_date)) AS last
  FROM newest GROUP BY camis
), panel AS (
  SELECT camis, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
), counts AS (
  SELECT p.camis, p.month,
         count(*) FILTER (WHERE date_trunc('month', d.inspection_date) = p.month) AS inspections,
         count(*) FILTER (WHERE d.closed AND date_trunc('month', d.inspection_date) = p.month) AS closures,
         CAST(datediff('day', max(d.inspection_date), last_day(p.month)) AS INT) AS days_since_inspection
  FROM panel p JOIN done d ON p.camis IS NOT DISTINCT FROM d.camis AND d.inspection_date < p.month + INTERVAL 1 MONTH
  GROUP BY p.camis, p.month
), grades AS (
  SELECT p.camis, p.month, arg_max(n.grade, (n.grade_date, n.grade)) AS grade
  FROM panel p JOIN newest n ON p.camis IS NOT DISTINCT FROM n.camis AND n.grade_date < p.month + INTERVAL 1 MONTH
  WHERE n.grade IN ('A', 'B', 'C') GROUP BY ALL
)
SELECT c.*, g.grade FROM counts c
LEFT JOIN grades g ON c.camis IS NOT DISTINCT FROM g.camis AND c.month = g.month
"""

EXTRACT_DRIFT_REPORT_SQL = """
WITH dates AS (
  SELECT record_date, count(*) AS n, lag(record_date) OVER w AS previous, lag(count(*)) OVER w AS previous_n
  FROM citations GROUP BY record_date WINDOW w AS (ORDER BY record_date)
), long AS (
  """ + " UNION ALL ".join(
    f"SELECT record_date, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM citations" for c in VERSION_COLUMNS
) + """
), counts AS (SELECT *, count(*) AS n FROM long GROUP BY ALL),
both_sides AS (
  SELECT d.record_date, column_name, value, d.n AS total, d.previous_n AS previous_total,
         coalesce(sum(c.n) FILTER (WHERE c.record_date = d.record_date), 0) AS now,
         coalesce(sum(c.n) FILTER (WHERE c.record_date = d.previous), 0) AS before
  FROM dates d JOIN counts c ON c.record_date IN (d.record_date, d.previous)
  WHERE d.previous IS NOT NULL GROUP BY ALL
)
SELECT record_date, column_name,
       coalesce(sum(now / total) FILTER (WHERE value IS NULL), 0) AS null_share,
       coalesce(sum(before / previous_total) FILTER (WHERE value IS NULL), 0) AS previous_null_share,
       count(*) FILTER (WHERE value IS NOT NULL AND before = 0) AS new_values,
       count(*) FILTER (WHERE value IS NOT NULL AND now = 0) AS gone_values,
       sum(abs(now / total - before / previous_total)) / 2 AS drift
FROM both_sides GROUP BY ALL
"""

COMPACT_LAKE_HISTORY_SQL = """
WITH dates AS (
  SELECT record_date, row_number() OVER (ORDER BY record_date) AS place FROM (SELECT DISTINCT record_date FROM citations)
), held AS (
  SELECT * FROM (SELECT *, count(*) AS copies FROM citations GROUP BY ALL) JOIN dates USING (record_date)
), series AS (
  SELECT *, place - row_number() OVER (PARTITION BY """ + ", ".join(VERSION_COLUMNS) + """, copies ORDER BY place) AS run
  FROM held
), folded AS (
  SELECT """ + ", ".join(VERSION_COLUMNS) + """, copies, run, min(record_date) AS valid_from, max(place) AS last_place
  FROM series GROUP BY ALL
)
SELECT folded.* EXCLUDE (run, last_place), dates.record_date AS valid_to
FROM folded LEFT JOIN dates ON dates.place = last_place + 1
"""
