import pytest

from inspectlake.plans import monitoring as m
from inspectlake.sources.tables import read_citations
from tests.compare import assert_matches_sql

CASES = [
    (m.grade_posting_lag_job, m.GRADE_POSTING_LAG_SQL),
    (m.restaurant_monthly_status_job, m.RESTAURANT_MONTHLY_STATUS_SQL),
    (m.extract_drift_report_job, m.EXTRACT_DRIFT_REPORT_SQL),
    (m.compact_lake_history_job, m.COMPACT_LAKE_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_monitoring_matches_sql(spark, data_root, job, sql, folder):
    assert_matches_sql(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_history_that_lost_rows_is_refused(spark, data_root):
    citations = read_citations(spark, f"{data_root}/sf0.001")
    history = m.compact_history(citations)
    m.check_rebuilds(history, citations)
    with pytest.raises(ValueError, match="does not rebuild"):
        m.check_rebuilds(history.where("boro <> 'QUEENS'"), citations)


def test_history_shuffles_rows_once(spark, data_root):
    history = m.compact_history(read_citations(spark, f"{data_root}/sf0.001"))
    assert history._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(") == 1
