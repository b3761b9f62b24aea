import pytest
from pyspark.sql import functions as F

from inspectlake.streaming import jobs as m
from inspectlake.streaming import notices
from inspectlake.sources.tables import read_api_records, read_table
from tests.compare import assert_matches_sql

CASES = [
    (m.stream_ingest_records_job, m.STREAM_INGEST_RECORDS_SQL),
    (m.stream_closure_alerts_job, m.STREAM_CLOSURE_ALERTS_SQL),
    (m.stream_daily_citation_counts_job, m.STREAM_DAILY_CITATION_COUNTS_SQL),
    (m.stream_latest_grade_job, m.STREAM_LATEST_GRADE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stream_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stream_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


@pytest.mark.parametrize("job,sql", [
    (m.stream_closure_alerts_job, m.STREAM_CLOSURE_ALERTS_SQL),
    (m.stream_daily_citation_counts_job, m.STREAM_DAILY_CITATION_COUNTS_SQL),
    (notices.stream_grade_notices_job, notices.STREAM_GRADE_NOTICES_SQL),
    (m.stream_ingest_records_job, m.STREAM_INGEST_RECORDS_SQL),
    (m.stream_latest_grade_job, m.STREAM_LATEST_GRADE_SQL),
])
def test_stream_over_a_table_of_many_files(spark, sf_dir, tmp_path, job, sql):
    for name in ("api_records", "later_records", "citations"):
        read_table(spark, sf_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_matches_sql(job(spark, str(tmp_path)), sql, sf_dir)


def test_restart_neither_loses_nor_repeats(spark, sf_dir, tmp_path):
    raw = read_api_records(spark, sf_dir)
    landing, lake, checkpoint = (str(tmp_path / p) for p in ("landing", "lake", "checkpoint"))
    # Pages arrive in two files; the second attempt repeats every page of the first.
    raw.where("attempt = 1").write.parquet(f"{landing}/first")
    first = m.ingest_records(spark, f"{landing}/first", "*.parquet", lake, checkpoint).count()
    again = m.ingest_records(spark, f"{landing}/first", "*.parquet", lake, checkpoint).count()
    assert first == again
    expected = raw.select("run_id", (F.col("page_offset") + F.col("row_in_page")).alias("p")).distinct().count()
    raw.where("attempt = 2").write.parquet(f"{landing}/second")
    both = m.ingest_records(spark, f"{landing}/*", "*.parquet", lake, checkpoint)
    assert both.count() == expected
    assert both.select("run_id", "record_position").distinct().count() == expected


def _feed(frames, folder):
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.parquet(f"{folder}/part{i}")


def test_latest_grade_ignores_arrival_order(spark, sf_dir, tmp_path):
    from inspectlake.sources.tables import read_citations

    citations = read_citations(spark, sf_dir)
    days = [r[0] for r in citations.select("record_date").distinct().orderBy(F.desc("record_date")).collect()]
    # Newest extract first, then older ones: later batches carry older rows.
    _feed([citations.where(F.col("record_date") == d) for d in days], str(tmp_path / "in"))
    stream = m.citation_stream(spark, str(tmp_path / "in" / "*"), files_per_batch=1)
    updates = m.latest_grade_updates(stream)
    m.run_to_end(updates, str(tmp_path / "ck"), lambda w: w.outputMode("update").foreachBatch(
        m.batch_writer(str(tmp_path / "table"))))
    assert spark.read.parquet(str(tmp_path / "table")).select("batch").distinct().count() == len(days)
    assert_matches_sql(
        m.current_rows(spark, str(tmp_path / "table"), ["camis"]).select(
            "camis", F.col("_latest.grade").alias("grade"), F.col("_latest.grade_date").alias("grade_date")),
        m.STREAM_LATEST_GRADE_SQL, sf_dir)


def test_daily_counts_across_batches_count_each_record_once(spark, sf_dir, tmp_path):
    raw = read_api_records(spark, sf_dir)
    # The retry's pages arrive after the first attempt's and repeat its positions.
    _feed([raw.where("attempt = 1"), raw.where("attempt = 2")], str(tmp_path / "in"))
    got = m.daily_citation_counts(spark, str(tmp_path / "in" / "*"), "*.parquet",
                                  str(tmp_path / "table"), str(tmp_path / "ck"), files_per_batch=1)
    assert spark.read.parquet(str(tmp_path / "table")).select("batch").distinct().count() == 2
    assert_matches_sql(got, m.STREAM_DAILY_CITATION_COUNTS_SQL, sf_dir)


def test_each_closure_alerts_once(spark, sf_dir, tmp_path):
    raw = read_api_records(spark, sf_dir).where("attempt = 2")
    # Records of one inspection arrive in different batches, and the job stops and restarts in between.
    odd = F.pmod(F.col("row_in_page"), F.lit(2)) == 1
    raw.where(~odd).coalesce(1).write.parquet(f"{tmp_path}/in/part0")
    args = (f"{tmp_path}/in/*", "*.parquet", f"{tmp_path}/table", f"{tmp_path}/ck")
    m.closure_alerts(spark, *args)
    raw.where(odd).coalesce(1).write.parquet(f"{tmp_path}/in/part1")
    final = m.closure_alerts(spark, *args)
    alerts = spark.read.parquet(f"{tmp_path}/table/alerts")
    keys = ["camis", "inspection_date", "inspection_type"]
    seen = spark.read.parquet(f"{tmp_path}/table/inspections").groupBy("batch").agg(F.count_if("_closed")).collect()
    assert len(seen) == 2 and all(closed for _, closed in seen), seen
    assert alerts.count() == alerts.select(keys).distinct().count() == final.count() > 0
    assert_matches_sql(final, m.STREAM_CLOSURE_ALERTS_SQL, sf_dir)
