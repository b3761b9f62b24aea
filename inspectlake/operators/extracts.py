"""Pick extracts out of the lake and reduce citation rows to inspections.

Every dashboard question starts from the newest full extract and reduces its
citation rows to one row per inspection. Both steps are declarative so the
newest-extract predicate reaches the Parquet scan (as a scalar subquery in
``PushedFilters``) and the reduction runs as two-phase hash aggregates: a
restaurant with a tenth of all rows is folded on the map side before anything
is shuffled, and every key below is at inspection grain or coarser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectlake.functions.flags import is_closure, is_critical, is_inspected
from inspectlake.schema import INSPECTION_KEY


def newest_record_date(citations: DataFrame) -> Column:
    """Scalar subquery: the greatest record_date in the table."""
    return citations.select(F.max("record_date")).scalar()


def latest_extract(citations: DataFrame) -> DataFrame:
    """Rows of the newest extract, chosen by record_date value, repeats kept."""
    return citations.where(F.col("record_date") == newest_record_date(citations))


def inspected_rows(citations: DataFrame) -> DataFrame:
    """Drop the 1900-01-01 rows of never-inspected restaurants."""
    return citations.where(is_inspected())


def latest_inspected(citations: DataFrame) -> DataFrame:
    """The newest extract without never-inspected rows."""
    return inspected_rows(latest_extract(citations))


def name_marker(date_col: str = "inspection_date", name_col: str = "dba") -> Column:
    """Aggregate: the greatest (date, name) pair; its name is the latest name."""
    return F.max(F.struct(F.col(date_col).alias("d"), F.col(name_col).alias("name")))


def inspections(rows: DataFrame, codes: bool = True) -> DataFrame:
    """One row per inspection with the measures the questions share.

    score, grade, boro, zipcode, cuisine_description and dba are the greatest
    non-null value of the inspection's rows; ``citations`` counts its rows,
    ``closed`` tells whether some row's action closed the restaurant, and
    ``name_marker`` is its greatest (inspection_date, dba) for picking latest
    names. With ``codes``, ``violations`` counts its distinct codes and
    ``critical`` its distinct critical codes.

    Without ``codes`` this is one two-phase aggregate. With them it is two
    aggregates instead of ``count(distinct)``: the first folds rows to
    (inspection, code), the second to the inspection, so no row is expanded.
    """
    if not codes:
        return rows.groupBy(*INSPECTION_KEY).agg(
            F.max("score").alias("score"),
            F.max("grade").alias("grade"),
            F.max("boro").alias("boro"),
            F.max("zipcode").alias("zipcode"),
            F.max("cuisine_description").alias("cuisine_description"),
            F.max("dba").alias("dba"),
            F.count(F.lit(1)).alias("citations"),
            F.max(is_closure()).alias("closed"),
            name_marker().alias("name_marker"),
        )
    per_code = rows.groupBy(*INSPECTION_KEY, "violation_code").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(is_critical()).alias("_critical"),
        F.max(is_closure()).alias("_closed"),
        F.max("score").alias("score"),
        F.max("grade").alias("grade"),
        F.max("boro").alias("boro"),
        F.max("zipcode").alias("zipcode"),
        F.max("cuisine_description").alias("cuisine_description"),
        F.max("dba").alias("dba"),
    )
    return per_code.groupBy(*INSPECTION_KEY).agg(
        F.max("score").alias("score"),
        F.max("grade").alias("grade"),
        F.max("boro").alias("boro"),
        F.max("zipcode").alias("zipcode"),
        F.max("cuisine_description").alias("cuisine_description"),
        F.max("dba").alias("dba"),
        F.sum("_rows").alias("citations"),
        F.count("violation_code").alias("violations"),
        F.count_if(F.col("_critical") & F.col("violation_code").isNotNull()).alias("critical"),
        F.max("_closed").alias("closed"),
        F.max(F.struct(F.col("inspection_date").alias("d"), F.col("dba").alias("name"))).alias("name_marker"),
    )
