import pytest

from inspectlake.plans import timelines as m
from tests.compare import assert_matches_sql

CASES = [
    (m.score_change_between_inspections_job, m.SCORE_CHANGE_BETWEEN_INSPECTIONS_SQL),
    (m.grade_changes_job, m.GRADE_CHANGES_SQL),
    (m.inspection_intervals_job, m.INSPECTION_INTERVALS_SQL),
    (m.reopen_after_closure_job, m.REOPEN_AFTER_CLOSURE_SQL),
    (m.restaurant_closure_streaks_job, m.RESTAURANT_CLOSURE_STREAKS_SQL),
    (m.repeat_violations_job, m.REPEAT_VIOLATIONS_SQL),
    (m.rolling_12m_critical_job, m.ROLLING_12M_CRITICAL_SQL),
    (m.grade_as_of_inspection_job, m.GRADE_AS_OF_INSPECTION_SQL),
    (m.score_outliers_job, m.SCORE_OUTLIERS_SQL),
    (m.dba_history_job, m.DBA_HISTORY_SQL),
    (m.frequent_violation_pairs_job, m.FREQUENT_VIOLATION_PAIRS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_timeline_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_timeline_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def test_frequent_pairs_lower_support(spark, sf_dir):
    pairs = m.frequent_violation_pairs_job(spark, sf_dir, min_support=5).collect()
    assert pairs and all(p.code_a < p.code_b and p.together >= 5 for p in pairs)


def test_closure_streaks_group_closures_until_reopening(spark):
    import datetime as dt

    from pyspark.sql import Row

    from inspectlake.schema import CITATION_SCHEMA

    def row(camis, day, action, record=dt.datetime(2023, 6, 1)):
        base = {f.name: None for f in CITATION_SCHEMA.fields}
        base.update(camis=camis, inspection_date=day, record_date=record, action=action, violation_code="04L")
        return Row(**base)

    d = dt.datetime
    closed, reclosed, reopened = (
        "Establishment Closed by the inspector.",
        "Establishment re-closed by the inspector.",
        "Establishment re-opened by the inspector.",
    )
    rows = [
        row("1", d(2023, 1, 5), closed),
        row("1", d(2023, 1, 5), closed),  # the same citation twice
        row("1", d(2023, 1, 6), reclosed),
        row("1", d(2023, 1, 9), reopened),
        row("1", d(2023, 2, 1), None),
        row("1", d(2023, 3, 1), closed),  # not re-opened yet
        row("2", d(2023, 1, 10), None),
        row("3", d(2023, 1, 10), closed, record=d(2023, 5, 1)),  # only in an older extract
    ]
    got = m.restaurant_closure_streaks(spark.createDataFrame(rows, CITATION_SCHEMA))
    assert got.columns == ["camis", "closed_from", "last_closure", "closures", "reopen_date", "days_closed"]
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", d(2023, 1, 5), d(2023, 1, 6), 2, d(2023, 1, 9), 4),
        ("1", d(2023, 3, 1), d(2023, 3, 1), 1, None, None),
    ]
