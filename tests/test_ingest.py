import pytest
from pyspark.sql import Row

from inspectlake.plans import ingest as m
from inspectlake.schema import RAW_RECORD_SCHEMA
from tests.compare import assert_matches_sql

CASES = [
    (m.extract_to_lake_job, m.EXTRACT_TO_LAKE_SQL),
    (m.capped_extract_job, m.CAPPED_EXTRACT_SQL),
    (m.conform_report_job, m.CONFORM_REPORT_SQL),
    (m.quarantine_bad_records_job, m.QUARANTINE_BAD_RECORDS_SQL),
    (m.run_page_audit_job, m.RUN_PAGE_AUDIT_SQL),
    (m.snapshot_ledger_job, m.SNAPSHOT_LEDGER_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_ingest_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_ingest_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def _raw(spark, records):
    import datetime as dt

    at = dt.datetime(2024, 1, 5, 6, 0)
    rows = [Row(run_id=1, attempt=1, page_offset=(i // 10) * 10, row_in_page=i % 10, fetched_at=at, record=r)
            for i, r in enumerate(records)]
    return spark.createDataFrame(rows, RAW_RECORD_SCHEMA)


def test_same_day_rerun_replaces_snapshot(spark, sf_dir, tmp_path):
    from inspectlake.sources.tables import read_api_records, read_extract_runs

    raw, runs = read_api_records(spark, sf_dir), read_extract_runs(spark, sf_dir)
    first = m.extract_to_lake(spark, raw, runs, str(tmp_path)).count()
    second = m.extract_to_lake(spark, raw, runs, str(tmp_path)).count()
    snapshots = [p.name for p in tmp_path.iterdir() if p.name.endswith(".parquet")]
    assert first == second and snapshots == ["2024-1-5-restaurant_inspection_extract.parquet"]
    files = list((tmp_path / snapshots[0]).glob("*.parquet"))
    assert files and all(".gz." in f.name for f in files)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
