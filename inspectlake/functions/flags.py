"""Expressions that read meaning out of citation text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inspectlake.schema import NEVER_INSPECTED_DAY


def is_closure(action: str | Column = "action") -> Column:
    """The action closed the restaurant: 'closed' or 're-closed', any case."""
    return F.coalesce(F.lower(_col(action)).contains("closed"), F.lit(False))


def is_reopening(action: str | Column = "action") -> Column:
    return F.coalesce(F.lower(_col(action)).contains("re-opened"), F.lit(False))


def is_critical(flag: str | Column = "critical_flag") -> Column:
    """The citation is flagged exactly 'Critical'."""
    return F.coalesce(_col(flag) == F.lit("Critical"), F.lit(False))


def is_inspected(day: str | Column = "inspection_date") -> Column:
    """False on the 1900-01-01 rows of never-inspected restaurants."""
    return _col(day) != F.lit(NEVER_INSPECTED_DAY).cast("timestamp_ntz")


def month_start(ts: str | Column = "inspection_date") -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from one timestamp to a later one."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
