import datetime as dt
import io
import json
import urllib.parse

import pytest
from pyspark.sql.datasource import GreaterThan, IsNotNull
from inspectlake.sources import rest


def _write_pages(folder, records, page_size):
    folder.mkdir(parents=True, exist_ok=True)
    for offset in range(0, len(records), page_size):
        with open(rest.page_file(str(folder), offset), "w", encoding="utf-8") as handle:
            for r in records[offset:offset + page_size]:
                handle.write(json.dumps(r, ensure_ascii=False) + "\n")


def _records(n):
    # Made-up records for the test.
    return [{"camis": f"{4000000000 + i}", "dba": f"CAFÉ {i}", "score": str(i % 30),
             "inspection_date": "2023-01-10T00:00:00.000"} for i in range(n)]


def test_source_with_fewer_records_than_limit(spark, tmp_path):
    rest.register(spark)
    _write_pages(tmp_path / "pages", _records(7), 5)
    df = (spark.read.format("inspection_api").option("path", str(tmp_path / "pages"))
          .option("page_size", "5").option("limit", "20").load())
    assert df.count() == 7


def test_missing_page_fails_after_retries(spark, tmp_path):
    rest.register(spark)
    records = _records(30)
    _write_pages(tmp_path / "pages", records, 10)
    (tmp_path / "pages" / "page-000000000010.jsonl").unlink()
    df = (spark.read.format("inspection_api").option("path", str(tmp_path / "pages"))
          .option("page_size", "10").option("limit", "30").option("backoff_seconds", "0").load())
    with pytest.raises(Exception):
        df.collect()


def test_gaps_between_pages_take_no_partitions(spark, tmp_path):
    rest.register(spark)
    records = _records(5)
    _write_pages(tmp_path / "pages", records[:2], 10)
    with open(rest.page_file(str(tmp_path / "pages"), 10**11), "w", encoding="utf-8") as handle:
        handle.writelines(json.dumps(r) + "\n" for r in records[2:])
    source = spark.read.format("inspection_api").option("path", str(tmp_path / "pages")).option("gaps", "true")
    df = source.load()
    assert df.rdd.getNumPartitions() == 2
    assert {r.record_position: json.loads(r.record)["camis"] for r in df.collect()} == {
        p: r["camis"] for p, r in zip([0, 1, 10**11, 10**11 + 1, 10**11 + 2], records, strict=True)}
    assert source.option("limit", str(10**11 + 1)).load().count() == 3


def test_retry_three_times_then_succeed():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) <= 3:
            raise OSError("made-up transient failure")
        return ["ok"]

    assert rest.with_retries(flaky, retries=3, backoff=0) == ["ok"] and len(calls) == 4
    calls.clear()

    def broken():
        calls.append(1)
        raise OSError("made-up permanent failure")

    with pytest.raises(OSError):
        rest.with_retries(broken, retries=3, backoff=0)
    assert len(calls) == 4


def test_reads_to_the_end_without_a_limit(spark, tmp_path):
    rest.register(spark)
    _write_pages(tmp_path / "pages", _records(25), 10)
    df = spark.read.format("inspection_api").option("path", str(tmp_path / "pages")).option("page_size", "10").load()
    assert df.count() == 25


def _server(records, most, sent):
    """A made-up API that answers with at most ``most`` records, whatever is asked for."""

    def answer(request, timeout):
        sent.append(request)
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlparse(request.full_url).query))
        if "$select" in query:
            return io.BytesIO(json.dumps([{"n": str(len(records))}]).encode())
        first = int(query["$offset"])
        return io.BytesIO(json.dumps(records[first : first + min(most, int(query["$limit"]))]).encode())

    return answer


def test_http_requests_log_in_and_warn_at_the_limit(monkeypatch):
    sent = []
    monkeypatch.setattr(rest.urllib.request, "urlopen", _server(_records(25), 100, sent))
    # The login is made up for the test.
    options = {"url": "http://api.invalid/r", "app_token": "t", "username": "ann", "password": "pw", "page_size": "10"}
    reader = rest.InspectionApiReader(options)
    pages = reader.partitions()
    assert [p.size for p in pages] == [10, 10, 5]
    assert [position for position, _ in reader.read(pages[1])] == [*range(10, 20)]
    assert all(r.get_header("Authorization") == "Basic YW5uOnB3" and r.get_header("X-app-token") == "t" for r in sent)
    with pytest.warns(UserWarning, match="leaves out 15 of 25"):
        assert len(rest.InspectionApiReader({**options, "limit": "10"}).partitions()) == 1


def test_short_answers_lose_no_records(monkeypatch):
    records = _records(250)
    monkeypatch.setattr(rest.urllib.request, "urlopen", _server(records, 30, []))
    reader = rest.InspectionApiReader({"url": "http://api.invalid/r", "page_size": "100", "backoff_seconds": "0"})
    pages = reader.partitions()
    read = [(position, json.loads(record)["camis"]) for page in pages for position, record in reader.read(page)]
    assert read == [(i, r["camis"]) for i, r in enumerate(records)]
    monkeypatch.setattr(rest.urllib.request, "urlopen", _server(records[:240], 30, []))
    with pytest.raises(RuntimeError, match="no record at position 240"):
        list(reader.read(pages[2]))


def test_date_condition_is_sent_to_the_source(monkeypatch):
    sent = []
    monkeypatch.setattr(rest.urllib.request, "urlopen", _server(_records(3), 10, sent))
    reader = rest.InspectionsByDateReader({"url": "http://api.invalid/r"})
    conditions = [GreaterThan(("inspection_date",), dt.datetime(2023, 1, 9)), IsNotNull(("inspection_date",))]
    assert list(reader.pushFilters(conditions)) == conditions  # Spark checks them again
    (page,) = reader.partitions()
    assert [day for _, day, _ in reader.read(page)] == [dt.datetime(2023, 1, 10)] * 3
    queries = [urllib.parse.parse_qs(urllib.parse.urlparse(r.full_url).query) for r in sent]
    assert len(queries) == 2 and all(q["$where"] == ["inspection_date > '2023-01-09T00:00:00.000'"] for q in queries)
