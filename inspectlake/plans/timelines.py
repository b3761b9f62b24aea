"""Per-restaurant histories: lags, gaps, streaks and trailing windows.

Windows partitioned by restaurant never see raw citation rows. Rows are first
reduced to inspection or (restaurant, day) grain, which is bounded per
restaurant by the fixed span of history an extract holds (about three years
of days times a small set of inspection types), so even a permit with a third
of all rows gives a window partition of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectlake.functions.flags import is_closure, is_critical, is_reopening, whole_days
from inspectlake.operators.extracts import inspections, latest_inspected
from inspectlake.operators.joins import lookup_join
from inspectlake.schema import INSPECTION_KEY, LETTER_GRADES
from inspectlake.sources.tables import read_citations
from inspectlake.workspace import stored


def day_number(ts: str = "inspection_date") -> Column:
    """Days since 1970-01-01, for range frames measured in days."""
    return F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date"))


def _in_order(*extra: str) -> Window:
    return Window.partitionBy("camis").orderBy(
        F.col("inspection_date").asc(), F.col("inspection_type").asc_nulls_first(), *extra
    )


def score_change_between_inspections(citations: DataFrame) -> DataFrame:
    scored = inspections(latest_inspected(citations), codes=False).where(F.col("score").isNotNull())
    previous = F.lag("score").over(_in_order())
    return scored.select(*INSPECTION_KEY, "score", previous.alias("previous_score")).withColumn(
        "change", F.col("score") - F.col("previous_score")
    )


def grade_changes(citations: DataFrame) -> DataFrame:
    """Graded inspections whose letter is worse than the previous graded one's."""
    graded = inspections(latest_inspected(citations), codes=False).where(F.col("grade").isin(*LETTER_GRADES))
    w = _in_order()
    return (
        graded.select(
            *INSPECTION_KEY, "grade",
            F.lag("grade").over(w).alias("previous_grade"),
            F.lag("inspection_date").over(w).alias("previous_date"),
        )
        .where(F.col("grade") > F.col("previous_grade"))
    )


def _inspection_days(citations: DataFrame) -> DataFrame:
    return latest_inspected(citations).select("camis", "inspection_date").distinct()


def inspection_intervals(citations: DataFrame) -> DataFrame:
    days = _inspection_days(citations)
    gap = whole_days(F.lag("inspection_date").over(Window.partitionBy("camis").orderBy("inspection_date")),
                     F.col("inspection_date"))
    return (
        days.withColumn("_gap", gap)
        .groupBy("camis")
        .agg(
            F.count(F.lit(1)).alias("inspection_days"),
            F.avg("_gap").alias("mean_gap_days"),
            F.max("_gap").cast("int").alias("max_gap_days"),
        )
    )


def reopen_after_closure(citations: DataFrame) -> DataFrame:
    """Days from each closure to the restaurant's next re-opening inspection."""
    rows = latest_inspected(citations)
    per_inspection = rows.groupBy(*INSPECTION_KEY).agg(
        F.max(is_closure()).alias("_closed"), F.max(is_reopening()).alias("_reopened")
    )
    later = Window.partitionBy("camis").orderBy(day_number()).rangeBetween(1, Window.unboundedFollowing)
    next_reopen = F.min(F.when(F.col("_reopened"), F.col("inspection_date"))).over(later)
    return (
        per_inspection.withColumn("reopen_date", next_reopen)
        .where(F.col("_closed"))
        .select(*INSPECTION_KEY, "reopen_date", whole_days("inspection_date", "reopen_date").alias("days_closed"))
    )


def restaurant_closure_streaks(citations: DataFrame) -> DataFrame:
    """Closure spells: the closures a restaurant had in a row until it re-opened.

    Closures belong to one spell when the same re-opening inspection ends them,
    or, for a restaurant not yet re-opened, when none does. ``days_closed`` runs
    from the spell's first closure to that re-opening. The closures come from
    ``reopen_after_closure``, already partitioned by restaurant, so grouping by
    (restaurant, re-opening) needs no further shuffle.
    """
    spells = reopen_after_closure(citations).groupBy("camis", "reopen_date").agg(
        F.min("inspection_date").alias("closed_from"),
        F.max("inspection_date").alias("last_closure"),
        F.count(F.lit(1)).alias("closures"),
    )
    return spells.select(
        "camis",
        "closed_from",
        "last_closure",
        "closures",
        "reopen_date",
        whole_days("closed_from", "reopen_date").alias("days_closed"),
    )


def repeat_violations(citations: DataFrame) -> DataFrame:
    """Codes cited again at a restaurant's next inspection day, with the run length."""
    rows = latest_inspected(citations)
    by_day = Window.partitionBy("camis").orderBy("inspection_date")
    days = (
        rows.select("camis", "inspection_date").distinct()
        .withColumn("_day", F.row_number().over(by_day))
        .withColumn("previous_date", F.lag("inspection_date").over(by_day))
    )
    cited = (
        rows.where(F.col("violation_code").isNotNull())
        .select("camis", "violation_code", "inspection_date")
        .distinct()
    )
    indexed = cited.join(days, ["camis", "inspection_date"])
    run = Window.partitionBy("camis", "violation_code").orderBy("_day")
    island = F.col("_day") - F.row_number().over(run)
    streaks = indexed.withColumn("_island", island).withColumn(
        "streak",
        F.row_number().over(Window.partitionBy("camis", "violation_code", "_island").orderBy("_day")).cast("bigint"),
    )
    return streaks.where(F.col("streak") >= 2).select(
        "camis", "violation_code", "inspection_date", "previous_date", "streak"
    )


def rolling_12m_critical(citations: DataFrame, days: int = 365) -> DataFrame:
    """Critical citations and inspections of the restaurant over the trailing ``days``."""
    per_inspection = latest_inspected(citations).groupBy(*INSPECTION_KEY).agg(
        F.count_if(is_critical()).alias("_critical")
    )
    trailing = Window.partitionBy("camis").orderBy(day_number()).rangeBetween(-days, 0)
    return per_inspection.select(
        *INSPECTION_KEY,
        F.sum("_critical").over(trailing).cast("bigint").alias("critical_365d"),
        F.count(F.lit(1)).over(trailing).cast("bigint").alias("inspections_365d"),
    )


def grade_as_of_inspection(citations: DataFrame) -> DataFrame:
    """The letter grade in force on each inspection day (an as-of lookup).

    Issued grades and inspections are merged into one time line per
    restaurant; a running max over (grade_date, grade) up to each inspection,
    with same-day grades ordered after it, is the grade issued strictly before.
    """
    rows = latest_inspected(citations)
    issued = (
        rows.where(F.col("grade").isin(*LETTER_GRADES) & F.col("grade_date").isNotNull())
        .select("camis", F.col("grade_date").alias("_at"), F.struct("grade_date", "grade").alias("_issued"))
        .distinct()
        .select("camis", F.lit(None).cast("timestamp_ntz").alias("inspection_date"),
                F.lit(None).cast("string").alias("inspection_type"), "_at", "_issued", F.lit(1).alias("_kind"))
    )
    seen = rows.select(*INSPECTION_KEY).distinct().select(
        *INSPECTION_KEY, F.col("inspection_date").alias("_at"),
        F.lit(None).cast(issued.schema["_issued"].dataType).alias("_issued"), F.lit(0).alias("_kind"),
    )
    timeline = seen.unionByName(issued)
    upto = Window.partitionBy("camis").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    in_force = F.max("_issued").over(upto)
    return (
        timeline.withColumn("_in_force", in_force)
        .where(F.col("_kind") == 0)
        .select(
            *INSPECTION_KEY,
            F.col("_in_force.grade").alias("grade_in_force"),
            F.col("_in_force.grade_date").alias("grade_date_in_force"),
        )
    )


def score_outliers(citations: DataFrame, min_scored: int = 5, sigmas: float = 3.0) -> DataFrame:
    scored = inspections(latest_inspected(citations), codes=False).where(F.col("score").isNotNull())
    w = Window.partitionBy("camis")
    stats = scored.select(
        *INSPECTION_KEY, "score",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("score").over(w).alias("mean_score"),
        F.stddev_pop("score").over(w).alias("_dev"),
    )
    return stats.where(
        (F.col("_n") >= min_scored) & (F.col("_dev") > 0)
        & (F.col("score") > F.col("mean_score") + sigmas * F.col("_dev"))
    ).select(
        *INSPECTION_KEY, "score", "mean_score", ((F.col("score") - F.col("mean_score")) / F.col("_dev")).alias("z")
    )


def dba_history(citations: DataFrame) -> DataFrame:
    """Each restaurant's names as validity intervals (a type-2 slowly changing dimension)."""
    named = latest_inspected(citations).groupBy("camis", "inspection_date").agg(F.max("dba").alias("dba"))
    by_day = Window.partitionBy("camis").orderBy("inspection_date")
    first = F.row_number().over(by_day) == 1
    changed = ~F.lag("dba").over(by_day).eqNullSafe(F.col("dba"))
    starts = named.withColumn("_start", first | changed).where("_start")
    by_start = Window.partitionBy("camis").orderBy("inspection_date")
    return starts.select(
        "camis",
        F.col("inspection_date").alias("valid_from"),
        "dba",
        F.lead("inspection_date").over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def frequent_violation_pairs(citations: DataFrame, min_support: int = 50) -> DataFrame:
    """Pairs of codes cited together in at least ``min_support`` inspections.

    Each inspection's distinct codes (bounded by the code vocabulary) are
    gathered and sorted; pairs are generated inside that array, so no join is
    needed, and counted with a partial-then-final aggregate. Pairs holding a code
    below the support threshold are dropped before counting, since a pair is
    never more frequent than either of its codes.
    """
    rows = latest_inspected(citations)
    # Stored once: the inspection total, the code counts and the pairs all
    # read it instead of rescanning the citations.
    per_inspection = stored(
        rows.groupBy(*INSPECTION_KEY).agg(F.array_sort(F.collect_set("violation_code")).alias("_codes"))
    )
    total = per_inspection.count()
    singles = per_inspection.select(F.explode("_codes").alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("_n")
    )
    frequent = stored(singles.where(F.col("_n") >= min_support))
    pairs = per_inspection.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_codes",
                    lambda a, i: F.transform(
                        F.slice("_codes", i + 2, F.greatest(F.size("_codes") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("code_a"), b.alias("code_b")),
                    ),
                )
            )
        ).alias("_pair")
    ).select("_pair.code_a", "_pair.code_b")
    a = frequent.select(F.col("code").alias("code_a"), F.col("_n").alias("_na"))
    b = frequent.select(F.col("code").alias("code_b"), F.col("_n").alias("_nb"))
    # The frequent codes are a subset of the code vocabulary; once their count
    # is checked they are broadcast, so pairs with an infrequent code are
    # dropped on the map side, before the pair counts shuffle.
    pairs = lookup_join(pairs, a.select("code_a"), ["code_a"], "left_semi")
    pairs = lookup_join(pairs, b.select("code_b"), ["code_b"], "left_semi")
    counted = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("together")).where(
        F.col("together") >= min_support
    )
    return (
        lookup_join(lookup_join(counted, a, ["code_a"]), b, ["code_b"])
        .select(
            "code_a", "code_b", "together",
            (F.col("together") / F.lit(total)).alias("support"),
            (F.col("together") / F.col("_na")).alias("confidence_ab"),
            (F.col("together") / F.col("_nb")).alias("confidence_ba"),
        )
    )


def _job(fn):
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(read_citations(spark, data_dir), **params)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


score_change_between_inspections_job = _job(score_change_between_inspections)
grade_changes_job = _job(grade_changes)
inspection_intervals_job = _job(inspection_intervals)
reopen_after_closure_job = _job(reopen_after_closure)
restaurant_closure_streaks_job = _job(restaurant_closure_streaks)
repeat_violations_job = _job(repeat_violations)
rolling_12m_critical_job = _job(rolling_12m_critical)
grade_as_of_inspection_job = _job(grade_as_of_inspection)
score_outliers_job = _job(score_outliers)
dba_history_job = _job(dba_history)
frequent_violation_pairs_job = _job(frequent_violation_pairs)


# DuckDB statements over views named after the stored tables that state the
# same answers, used as independent checks.
_LATEST = """
latest AS (
  SELECT * FROM citations WHERE record_date = (SELECT max(record_date) FROM citations)
    AND inspection_date <> TIMESTAMP '1900-01-01'
), insp AS (
  SELECT camis, inspection_date, inspection_type, max(score) AS score, max(grade) AS grade
  FROM latest GROUP BY camis, inspection_date, inspection_type
)
"""

SCORE_CHANGE_BETWEEN_INSPECTIONS_SQL = "WITH " + _LATEST + """
SELECT camis, inspection_date, inspection_type, score, lag(score) OVER w AS previous_score,
       score - lag(score) OVER w AS change
FROM insp WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY camis ORDER BY inspection_date, inspection_type NULLS FIRST)
"""

GRADE_CHANGES_SQL = "WITH " + _LATEST + """
, g AS (
  SELECT camis, inspection_date, inspection_type, grade, lag(grade) OVER w AS previous_grade,
         lag(inspection_date) OVER w AS previous_date
  FROM insp WHERE grade IN ('A', 'B', 'C')
  WINDOW w AS (PARTITION BY camis ORDER BY inspection_date, inspection_type NULLS FIRST)
)
SELECT * FROM g WHERE grade > previous_grade
"""

INSPECTION_INTERVALS_SQL = "WITH " + _LATEST + """
, gaps AS (
  SELECT camis, date_diff('day', CAST(lag(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS DATE),
                          CAST(inspection_date AS DATE)) AS gap
  FROM (SELECT DISTINCT camis, inspection_date FROM latest)
)
SELECT camis, count(*) AS inspection_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY camis
"""

_CLOSURES = """
, flags AS (
  SELECT camis, inspection_date, inspection_type,
         bool_or(coalesce(lower(action) LIKE '%closed%', false)) AS closed,
         bool_or(coalesce(lower(action) LIKE '%re-opened%', false)) AS reopened
  FROM latest GROUP BY ALL
), found AS (
  SELECT c.camis, c.inspection_date, c.inspection_type,
         (SELECT min(r.inspection_date) FROM flags r
          WHERE r.camis = c.camis AND r.reopened AND r.inspection_date > c.inspection_date) AS reopen_date
  FROM flags c WHERE c.closed
)
"""

REOPEN_AFTER_CLOSURE_SQL = "WITH " + _LATEST + _CLOSURES + """
SELECT *, CAST(date_diff('day', CAST(inspection_date AS DATE), CAST(reopen_date AS DATE)) AS INTEGER) AS days_closed
FROM found
"""

RESTAURANT_CLOSURE_STREAKS_SQL = "WITH " + _LATEST + _CLOSURES + """
SELECT camis, min(inspection_date) AS closed_from, max(inspection_date) AS last_closure, count(*) AS closures,
       reopen_date,
       CAST(date_diff('day', CAST(min(inspection_date) AS DATE), CAST(reopen_date AS DATE)) AS INTEGER) AS days_closed
FROM found GROUP BY camis, reopen_date
"""

REPEAT_VIOLATIONS_SQL = "WITH " + _LATEST + """
, days AS (
  SELECT camis, inspection_date, row_number() OVER (PARTITION BY camis ORDER BY inspection_date) AS d,
         lag(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS previous_date
  FROM (SELECT DISTINCT camis, inspection_date FROM latest)
), cited AS (
  SELECT DISTINCT camis, violation_code, inspection_date FROM latest WHERE violation_code IS NOT NULL
), islands AS (
  SELECT c.camis, c.violation_code, c.inspection_date, days.previous_date, days.d,
         days.d - row_number() OVER (PARTITION BY c.camis, c.violation_code ORDER BY days.d) AS island
  FROM cited c JOIN days USING (camis, inspection_date)
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY camis, violation_code, island ORDER BY d) AS streak FROM islands
)
SELECT camis, violation_code, inspection_date, previous_date, streak FROM runs WHERE streak >= 2
"""

ROLLING_12M_CRITICAL_SQL = "WITH " + _LATEST + """
SELECT i.camis, i.inspection_date, i.inspection_type,
  (SELECT count(*) FROM latest r WHERE r.camis = i.camis AND r.critical_flag = 'Critical'
     AND r.inspection_date BETWEEN i.inspection_date - INTERVAL 365 DAY AND i.inspection_date) AS critical_365d,
  (SELECT count(*) FROM insp j WHERE j.camis = i.camis
     AND j.inspection_date BETWEEN i.inspection_date - INTERVAL 365 DAY AND i.inspection_date) AS inspections_365d
FROM insp i
"""

GRADE_AS_OF_INSPECTION_SQL = "WITH " + _LATEST + """
SELECT i.camis, i.inspection_date, i.inspection_type, g.grade AS grade_in_force, g.grade_date AS grade_date_in_force
FROM insp i LEFT JOIN LATERAL (
  SELECT grade, grade_date FROM latest r
  WHERE r.camis = i.camis AND r.grade IN ('A', 'B', 'C') AND r.grade_date IS NOT NULL
    AND r.grade_date < i.inspection_date
  ORDER BY grade_date DESC, grade DESC LIMIT 1
) g ON true
"""

SCORE_OUTLIERS_SQL = "WITH " + _LATEST + """
, s AS (
  SELECT camis, inspection_date, inspection_type, score, count(*) OVER (PARTITION BY camis) AS n,
         avg(score) OVER (PARTITION BY camis) AS mean_score, stddev_pop(score) OVER (PARTITION BY camis) AS dev
  FROM insp WHERE score IS NOT NULL
)
SELECT camis, inspection_date, inspection_type, score, mean_score, (score - mean_score) / dev AS z
FROM s WHERE n >= 5 AND dev > 0 AND score > mean_score + 3 * dev
"""

DBA_HISTORY_SQL = "WITH " + _LATEST + """
, named AS (SELECT camis, inspection_date, max(dba) AS dba FROM latest GROUP BY 1, 2)
, marked AS (
  SELECT *, lag(dba) OVER (PARTITION BY camis ORDER BY inspection_date) AS prev,
         row_number() OVER (PARTITION BY camis ORDER BY inspection_date) AS rn
  FROM named
), starts AS (
  SELECT camis, inspection_date AS valid_from, dba FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM dba
)
SELECT camis, valid_from, dba, lead(valid_from) OVER (PARTITION BY camis ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY camis ORDER BY valid_from) IS NULL AS is_current
FROM starts
"""

FREQUENT_VIOLATION_PAIRS_SQL = "WITH " + _LATEST + """
, items AS (
  SELECT DISTINCT camis, inspection_date, inspection_type, violation_code FROM latest
  WHERE violation_code IS NOT NULL
), single AS (SELECT violation_code AS code, count(*) AS n FROM items GROUP BY 1)
, pairs AS (
  SELECT a.violation_code AS code_a, b.violation_code AS code_b, count(*) AS together
  FROM items a JOIN items b ON a.camis = b.camis AND a.inspection_date = b.inspection_date
    AND a.inspection_type IS NOT DISTINCT FROM b.inspection_type AND a.violation_code < b.violation_code
  GROUP BY 1, 2 HAVING count(*) >= 50
)
SELECT code_a, code_b, together, together / (SELECT count(*) FROM insp) AS support,
       together / sa.n AS confidence_ab, together / sb.n AS confidence_ba
FROM pairs JOIN single sa ON sa.code = code_a JOIN single sb ON sb.code = code_b
"""
