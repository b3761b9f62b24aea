import datetime as dt
import math

import pytest

from inspectlake.plans import history
from inspectlake.plans import summaries as m
from inspectlake.schema import CITATION_COLUMNS, CITATION_SCHEMA
from tests.compare import assert_matches_sql, duckdb_rows

CASES = [
    (m.inspection_summary_job, m.INSPECTION_SUMMARY_SQL),
    (m.boro_cuisine_rollup_job, m.BORO_CUISINE_ROLLUP_SQL),
    (m.grade_pivot_by_boro_job, m.GRADE_PIVOT_BY_BORO_SQL),
    (m.grade_distribution_by_boro_month_job, m.GRADE_DISTRIBUTION_BY_BORO_MONTH_SQL),
    (m.closures_by_month_job, m.CLOSURES_BY_MONTH_SQL),
    (m.inspection_type_split_job, m.INSPECTION_TYPE_SPLIT_SQL),
    (m.critical_share_trend_job, m.CRITICAL_SHARE_TREND_SQL),
    (m.violation_code_frequency_by_year_job, m.VIOLATION_CODE_FREQUENCY_BY_YEAR_SQL),
    (m.critical_rate_by_cuisine_job, m.CRITICAL_RATE_BY_CUISINE_SQL),
    (m.cuisine_normalization_job, m.CUISINE_NORMALIZATION_SQL),
    (m.chain_summary_job, m.CHAIN_SUMMARY_SQL),
    (m.citations_per_extract_job, m.CITATIONS_PER_EXTRACT_SQL),
    (m.rows_per_inspection_day_job, m.ROWS_PER_INSPECTION_DAY_SQL),
    (m.latest_extract_job, m.LATEST_EXTRACT_SQL),
    (m.never_inspected_job, m.NEVER_INSPECTED_SQL),
    (m.stale_restaurants_job, m.STALE_RESTAURANTS_SQL),
    (m.restaurant_profile_job, m.RESTAURANT_PROFILE_SQL),
    (m.grade_score_mismatch_job, m.GRADE_SCORE_MISMATCH_SQL),
    (m.invalid_coordinates_job, m.INVALID_COORDINATES_SQL),
    (m.boro_zip_discrepancy_job, m.BORO_ZIP_DISCREPANCY_SQL),
    (m.heavy_hitter_codes_job, m.HEAVY_HITTER_CODES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_summary_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_summary_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_distinct_counts_by_zip(spark, data_root, scale):
    assert_matches_sql(
        m.approx_distinct_restaurants_by_zip_job(spark, f"{data_root}/{scale}"), m.EXACT_DISTINCT_BY_ZIP_SQL, f"{data_root}/{scale}"
    )


def test_percentiles_within_one_percent_of_rank(spark, sf_dir):
    _, exact = duckdb_rows(m.EXACT_SCORES_BY_BORO_SQL, sf_dir)
    scores = {b: s for b, s in exact}
    for row in m.approx_score_percentiles_by_boro_job(spark, sf_dir).collect():
        values = scores[row.boro]
        n = len(values)
        assert row.inspections == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _citation(camis, inspected, extract):
    return {"camis": camis, "inspection_date": dt.datetime(*inspected), "record_date": dt.datetime(*extract), "score": 1.0}


def test_stale_by_the_hour(spark):
    extract = (2023, 10, 1, 6)
    rows = [_citation("a", (2022, 10, 1), extract), _citation("b", (2022, 10, 1, 6), extract), _citation("c", (2022, 9, 1), extract)]
    citations = spark.createDataFrame([tuple(r.get(c) for c in CITATION_COLUMNS) for r in rows], CITATION_SCHEMA)
    found = {r.camis: r.days_since for r in m.stale_restaurants(citations).collect()}
    assert found == {"a": 365, "c": 395}


def test_inspections_after_the_latest_are_outside_the_window(spark):
    first, second = (2023, 1, 1, 6), (2023, 6, 1, 6)
    rows = [_citation("a", day, first) for day in ((2022, 12, 1), (2022, 10, 1), (2019, 1, 1))] + [_citation("a", (2022, 11, 1), second)]
    citations = spark.createDataFrame([tuple(r.get(c) for c in CITATION_COLUMNS) for r in rows], CITATION_SCHEMA)
    found = {r.inspection_date.date().isoformat(): r.in_window for r in history.dropped_inspections(citations).collect()}
    assert found == {"2022-12-01": False, "2022-10-01": True, "2019-01-01": False}
