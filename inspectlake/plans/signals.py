"""Early signs in the newest extract: violations that surge, closures nearby, and how long A grades last.

Each job folds citation rows to inspections, places or spells first. What follows runs
on those: windows over the months of one borough or the gradings of one restaurant, and
a join of places by grid cell, never of restaurants with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectlake.functions.flags import is_closure, month_start, whole_days
from inspectlake.operators.extracts import latest_extract, latest_inspected
from inspectlake.schema import INSPECTION_KEY, LETTER_GRADES
from inspectlake.sources.tables import read_citations

EARTH_RADIUS_M = 6_371_000.0
#: Least and greatest latitude, then longitude, of places in the city.
CITY_BOX = (40.45, 40.95, -74.30, -73.65)


def chance_of_at_least(found: int, drawn: int, marked: int, total: int) -> float:
    """Probability that ``drawn`` of ``total`` items, taken at random, hold ``found`` or more of the ``marked`` ones.

    The terms are summed away from the expected count, where they shrink fast, so a
    few standard deviations of them are enough at any size.
    """
    least, most = max(0, drawn + marked - total), min(drawn, marked)
    if found <= least:
        return 1.0
    if found > most:
        return 0.0
    mean = drawn * marked / total
    upward = found > mean
    start = found if upward else found - 1
    reach = int(40 * math.sqrt(mean + 1)) + 50

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    first = math.exp(log_choose(marked, start) + log_choose(total - marked, drawn - start) - log_choose(total, drawn))
    if upward:
        k = np.arange(start, min(most, start + reach), dtype=float)
        ratios = (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))
    else:
        k = np.arange(start, max(least, start - reach), -1, dtype=float)
        ratios = k * (total - marked - drawn + k) / ((marked - k + 1) * (drawn - k + 1))
    tail = first * (1 + np.cumprod(ratios).sum())
    return float(min(1.0, tail) if upward else max(0.0, 1 - tail))


@F.pandas_udf(T.DoubleType())
def _surge_chance(found: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
    columns = (found.tolist(), drawn.tolist(), marked.tolist(), total.tolist())
    return pd.Series([chance_of_at_least(*row) for row in zip(*columns, strict=True)], dtype=float)


def violation_surges(citations: DataFrame) -> DataFrame:
    """Per borough, month and code: how many inspections cited it, and how likely so many are by chance.

    The month is compared with itself and the 12 months before (a one-sided Fisher
    test). Only counts per borough, month and code reach the windows and the test.
    """
    inspections = latest_inspected(citations).groupBy(*INSPECTION_KEY).agg(
        F.max("boro").alias("boro"), F.collect_set("violation_code").alias("codes")
    )
    # A null code stands for the inspection itself, so one pass counts both.
    counted = (
        inspections.select("boro", month_start().alias("month"), F.explode(F.array_append("codes", F.lit(None))).alias("violation_code"))
        .groupBy("boro", "month", "violation_code")
        .agg(F.count(F.lit(1)).alias("cited"))
        .withColumn("_at", F.year("month") * 12 + F.month("month"))
    )
    whole = F.when(F.col("violation_code").isNull(), F.col("cited"))
    year_before = Window.partitionBy("boro").orderBy("_at").rangeBetween(-12, -1)
    code_before = Window.partitionBy("boro", "violation_code").orderBy("_at").rangeBetween(-12, -1)
    compared = counted.select(
        "boro", "month", "violation_code", "cited",
        F.sum(whole).over(Window.partitionBy("boro", "_at")).alias("inspections"),
        F.coalesce(F.sum(whole).over(year_before), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("cited").over(code_before), F.lit(0)).alias("_cited_before"),
    ).where(F.col("violation_code").isNotNull())
    return compared.select(
        "boro", "month", "violation_code", "inspections", "cited",
        F.try_divide("_cited_before", "_before").alias("usual_share"),
        _surge_chance(
            "cited", "inspections", F.col("cited") + F.col("_cited_before"), F.col("inspections") + F.col("_before")
        ).alias("chance"),
    )


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres along the great circle between two places given in degrees."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    along = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2) * F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    return F.asin(F.sqrt(F.least(across + along, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def nearby_closures(
    citations: DataFrame, metres: float = 250.0, days: int = 365, box: tuple[float, float, float, float] = CITY_BOX
) -> DataFrame:
    """Per restaurant with a place: its neighbours within ``metres``, and those closed in the past ``days``.

    Restaurants at one place are counted once for all, so a food court adds one row to
    the join. Places meet in grid cells that are as wide as the distance.
    """
    lat_min, lat_max, lon_min, lon_max = box
    lat, lon = F.col("latitude"), F.col("longitude")
    inside = lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)
    recent = whole_days("inspection_date", "record_date").between(0, days)
    restaurants = (
        latest_extract(citations)
        .groupBy("camis")
        .agg(F.max(F.when(inside, F.struct("latitude", "longitude"))).alias("_p"), F.max((is_closure() & recent).cast("int")).alias("_closed"))
        .where(F.col("_p").isNotNull())
        .select("camis", "_p.latitude", "_p.longitude", "_closed")
    )
    places = restaurants.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("_here"), F.sum("_closed").alias("_closed_here"))
    half = math.sin(metres / (2 * EARTH_RADIUS_M))
    high = math.degrees(2 * math.asin(half)) * 1.0001
    wide = math.degrees(2 * math.asin(half / math.cos(math.radians(max(abs(lat_min), abs(lat_max)))))) * 1.0001
    row, column = F.floor(lat / high), F.floor(lon / wide)
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = places.select(lat.alias("_lat"), lon.alias("_lon"), "_here", "_closed_here", row.alias("_row"), column.alias("_column"))
    from_here = (
        places.select("latitude", "longitude", row.alias("_r"), column.alias("_c"))
        .withColumn("_i", F.explode(steps))
        .withColumn("_j", F.explode(steps))
        .select("latitude", "longitude", (F.col("_r") + F.col("_i")).alias("_row"), (F.col("_c") + F.col("_j")).alias("_column"))
    )
    others = (
        from_here.join(around, ["_row", "_column"])
        .where((lat != F.col("_lat")) | (lon != F.col("_lon")))
        .withColumn("_m", distance_m(lat, lon, F.col("_lat"), F.col("_lon")))
        .where(F.col("_m") <= metres)
        .groupBy("latitude", "longitude")
        .agg(
            F.sum("_here").alias("_near"),
            F.sum("_closed_here").alias("_closed_near"),
            F.min(F.when(F.col("_closed_here") > 0, F.col("_m"))).alias("_nearest"),
        )
    )
    at_place = places.join(others, ["latitude", "longitude"], "left")
    beside = F.col("_closed_here") - F.col("_closed")
    return restaurants.join(at_place, ["latitude", "longitude"]).select(
        "camis",
        (F.coalesce("_near", F.lit(0)) + F.col("_here") - 1).alias("neighbours"),
        (F.coalesce("_closed_near", F.lit(0)) + beside).alias("closed_neighbours"),
        F.when(beside > 0, 0.0).otherwise(F.col("_nearest")).alias("nearest_closed_m"),
    )


def grade_a_survival(citations: DataFrame) -> DataFrame:
    """Per borough, the share of A grades still held after so many days (Kaplan-Meier).

    A grade that is still held counts as at risk up to the extract's day, and is
    never taken as lost. Several grades of one day count as the worst of them.
    """
    graded = F.col("grade").isin(*LETTER_GRADES) & (F.col("grade_date") <= F.col("record_date"))
    rows = latest_extract(citations)
    gradings = rows.where(graded).groupBy("camis", "grade_date").agg(F.max("grade").alias("grade"), F.max("record_date").alias("_end"))
    boros = rows.groupBy("camis").agg(F.max("boro").alias("boro"))
    in_order = Window.partitionBy("camis").orderBy("grade_date")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    spells = (
        gradings.withColumn("_last", F.lag("grade").over(in_order))
        .withColumn("_lost", F.min(F.when(F.col("grade") != "A", F.col("grade_date"))).over(later))
        .where((F.col("grade") == "A") & (F.col("_last").isNull() | (F.col("_last") != "A")))
        .join(boros, "camis")
        .select("boro", whole_days("grade_date", F.coalesce("_lost", "_end")).alias("days"), F.col("_lost").isNotNull().alias("_lost"))
    )
    lengths = spells.groupBy("boro", "days").agg(F.count(F.lit(1)).alias("_spells"), F.count_if("_lost").alias("lost"))
    longest_first = Window.partitionBy("boro").orderBy(F.desc("days"))  # a row for each length
    at_risk = lengths.withColumn("at_risk", F.sum("_spells").over(longest_first)).where(F.col("lost") > 0)
    kept = F.product(1 - F.col("lost") / F.col("at_risk")).over(Window.partitionBy("boro").orderBy("days"))
    return at_risk.select("boro", "days", "at_risk", "lost", kept.alias("surviving"))


def violation_surges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return violation_surges(read_citations(spark, data_dir))


def nearby_closures_job(spark: SparkSession, data_dir: str, metres: float = 250.0) -> DataFrame:
    return nearby_closures(read_citations(spark, data_dir), metres)


def grade_a_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_a_survival(read_citations(spark, data_dir))


# DuckDB statements over views named after the stored tables that state the same answers.
_LATEST = "latest AS (SELECT * FROM citations WHERE record_date = (SELECT max(record_date) FROM citations))"

VIOLATION_SURGES_SQL = f"""
WITH {_LATEST}, insp AS (
  SELECT camis, inspection_date, inspection_type, max(boro) AS boro, CAST(date_trunc('month', inspection_date) AS DATE) AS month,
         list(DISTINCT violation_code) FILTER (WHERE violation_code IS NOT NULL) AS codes
  FROM latest WHERE inspection_date <> TIMESTAMP '1900-01-01' GROUP BY ALL
), months AS (SELECT boro, month, count(*) AS n FROM insp GROUP BY ALL
), cites AS (SELECT boro, month, code, count(*) AS n FROM (SELECT boro, month, unnest(codes) AS code FROM insp) GROUP BY ALL
), compared AS (
  SELECT c.boro, c.month, c.code, m.n AS drawn, c.n AS found,
    (SELECT coalesce(sum(b.n), 0) FROM months b WHERE b.boro IS NOT DISTINCT FROM c.boro
       AND b.month < c.month AND b.month >= c.month - INTERVAL 12 MONTH) AS before,
    (SELECT coalesce(sum(b.n), 0) FROM cites b WHERE b.boro IS NOT DISTINCT FROM c.boro AND b.code = c.code
       AND b.month < c.month AND b.month >= c.month - INTERVAL 12 MONTH) AS cited_before
  FROM cites c JOIN months m ON m.boro IS NOT DISTINCT FROM c.boro AND m.month = c.month
), sizes AS (SELECT *, found + cited_before AS marked, drawn + before AS total FROM compared
), terms AS (
  SELECT *, unnest(range(greatest(found, drawn + marked - total)::BIGINT, least(drawn, marked)::BIGINT + 1)) AS k FROM sizes
)
SELECT boro, month, code AS violation_code, drawn AS inspections, found AS cited,
       CASE WHEN before > 0 THEN cited_before / before END AS usual_share,
       sum(exp(lgamma(marked + 1) - lgamma(k + 1) - lgamma(marked - k + 1)
             + lgamma(total - marked + 1) - lgamma(drawn - k + 1) - lgamma(total - marked - drawn + k + 1)
             - lgamma(total + 1) + lgamma(drawn + 1) + lgamma(total - drawn + 1))) AS chance
FROM terms GROUP BY ALL
"""

NEARBY_CLOSURES_SQL = f"""
WITH {_LATEST}, r AS (
  SELECT camis,
    max(CASE WHEN latitude BETWEEN 40.45 AND 40.95 AND longitude BETWEEN -74.30 AND -73.65
             THEN {{'lat': latitude, 'lon': longitude}} END) AS p,
    bool_or(coalesce(lower(action) LIKE '%closed%', false)
            AND date_diff('day', inspection_date::DATE, record_date::DATE) BETWEEN 0 AND 365) AS closed
  FROM latest GROUP BY camis
), placed AS (SELECT camis, p.lat AS lat, p.lon AS lon, closed FROM r WHERE p IS NOT NULL
), near AS (
  SELECT a.camis, b.closed, 2 * 6371000.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS m
  FROM placed a JOIN placed b ON a.camis <> b.camis AND abs(a.lat - b.lat) < 0.003
)
SELECT camis, count(m) AS neighbours, count(m) FILTER (WHERE near_closed) AS closed_neighbours,
       min(m) FILTER (WHERE near_closed) AS nearest_closed_m
FROM placed p LEFT JOIN (SELECT camis, closed AS near_closed, m FROM near WHERE m <= 250) n USING (camis)
GROUP BY camis
"""

GRADE_A_SURVIVAL_SQL = f"""
WITH {_LATEST}, g AS (
  SELECT camis, grade_date, max(grade) AS grade, max(record_date) AS ends FROM latest
  WHERE grade IN ('A', 'B', 'C') AND grade_date <= record_date GROUP BY ALL
), starts AS (
  SELECT * FROM (SELECT *, lag(grade) OVER (PARTITION BY camis ORDER BY grade_date) AS last FROM g)
  WHERE grade = 'A' AND last IS DISTINCT FROM 'A'
), spells AS (
  SELECT s.camis, (SELECT max(boro) FROM latest l WHERE l.camis = s.camis) AS boro, s.grade_date, s.ends,
         (SELECT min(g.grade_date) FROM g WHERE g.camis = s.camis AND g.grade <> 'A' AND g.grade_date > s.grade_date) AS lost
  FROM starts s
), lengths AS (
  SELECT boro, date_diff('day', grade_date::DATE, coalesce(lost, ends)::DATE) AS days, lost IS NOT NULL AS lost FROM spells
), risk AS (
  SELECT a.boro, a.days, count(*) AS at_risk, count(*) FILTER (WHERE b.lost AND b.days = a.days) AS lost
  FROM (SELECT DISTINCT boro, days FROM lengths WHERE lost) a
  JOIN lengths b ON a.boro IS NOT DISTINCT FROM b.boro AND b.days >= a.days GROUP BY ALL
)
SELECT boro, CAST(days AS INTEGER) AS days, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY boro ORDER BY days) AS surviving
FROM risk
"""
