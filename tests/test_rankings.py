import pytest

from inspectlake.plans import rankings
from tests.compare import assert_matches_sql

CASES = [
    (rankings.most_violations_job, rankings.MOST_VIOLATIONS_SQL),
    (rankings.best_scores_job, rankings.BEST_SCORES_SQL),
    (rankings.outbreak_risk_job, rankings.OUTBREAK_RISK_SQL),
    (rankings.worst_zipcodes_job, rankings.WORST_ZIPCODES_SQL),
    (rankings.top_violations_by_boro_job, rankings.TOP_VIOLATIONS_BY_BORO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ranking_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


def test_rankings_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in CASES:
        assert_matches_sql(job(spark, odd), sql, odd)


def test_ranking_keeps_k_rows(spark, sf_dir):
    assert rankings.most_violations_job(spark, sf_dir, k=3).count() == 3
