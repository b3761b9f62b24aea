import pytest

from inspectlake.plans import history as m
from tests.compare import assert_matches_sql

CASES = [
    (m.location_changes_job, m.LOCATION_CHANGES_SQL),
    (m.score_revisions_job, m.SCORE_REVISIONS_SQL),
    (m.snapshot_diff_job, m.SNAPSHOT_DIFF_SQL),
    (m.late_arrivals_job, m.LATE_ARRIVALS_SQL),
    (m.dropped_inspections_job, m.DROPPED_INSPECTIONS_SQL),
    (m.three_year_window_check_job, m.THREE_YEAR_WINDOW_CHECK_SQL),
    (m.duplicate_citations_job, m.DUPLICATE_CITATIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_history_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_history_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def test_only_rows_that_may_repeat_are_grouped_whole(spark, sf_dir):
    plan = m.duplicate_citations_job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan
