"""Surges, nearby closures and lasting grades, against SQL and exact small cases."""

import math

import pytest

from inspectlake.plans import signals as m
from tests.compare import assert_matches_sql

CASES = [
    (m.violation_surges_job, m.VIOLATION_SURGES_SQL),
    (m.nearby_closures_job, m.NEARBY_CLOSURES_SQL),
    (m.grade_a_survival_job, m.GRADE_A_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql, folder):
    assert_matches_sql(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("job", [c[0] for c in CASES])
def test_empty_table(spark, data_root, tmp_path, job):
    spark.read.parquet(f"{data_root}/odd/citations.parquet").where("false").write.parquet(f"{tmp_path}/citations.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_chance_equals_counted_draws():
    for total, marked, drawn in [(12, 5, 4), (30, 29, 7), (9, 0, 3), (40, 12, 40), (300, 40, 90)]:
        ways = [math.comb(marked, k) * math.comb(total - marked, drawn - k) if k <= drawn else 0 for k in range(marked + 1)]
        for found in range(marked + 2):
            expected = sum(ways[found:]) / math.comb(total, drawn)
            assert m.chance_of_at_least(found, drawn, marked, total) == pytest.approx(expected, rel=1e-9, abs=1e-14)
