import pytest

from inspectlake.sources.tables import read_api_records, read_later_records
from inspectlake.streaming import notices as m
from tests.compare import assert_matches_sql, duckdb_rows, normalized


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_notices_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_matches_sql(m.stream_grade_notices_job(spark, folder), m.STREAM_GRADE_NOTICES_SQL, folder)


def test_each_notice_once_across_restarts(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    raw = read_api_records(spark, folder).unionByName(read_later_records(spark, folder))
    landing, out, checkpoint = (str(tmp_path / p) for p in ("landing", "out", "checkpoint"))
    runs = [r[0] for r in raw.groupBy("run_id").agg({"fetched_at": "min"}).orderBy("min(fetched_at)").collect()]
    counts = []
    for run in (*runs, None):
        if run is not None:
            raw.where(f"run_id = {run}").repartition(3).write.mode("append").parquet(landing)
        given = m.grade_notices(spark, landing, "*.parquet", out, checkpoint, files_per_batch=2, newest_complete=run is None)
        counts.append(given.count())
    assert counts == sorted(counts) and counts[0] == 0 < counts[-1]
    _, expected = duckdb_rows(m.STREAM_GRADE_NOTICES_SQL, folder)
    assert normalized(given.collect()) == normalized(expected)
