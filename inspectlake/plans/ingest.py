"""From raw API records to a typed, dated lake snapshot, with its audits.

A run's records are deduplicated by position, capped at the run's row limit
in the source's stable order, typed against the declared 26-column schema
and written as one gzip Parquet snapshot named after the run day. The
conformance report, the quarantine of untypable records and the page audit
explain what the typing and the fetch left out.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.operators.numbering import number_rows
from inspectlake.schema import CITATION_COLUMNS, CITATION_FIELDS
from inspectlake.sinks.lake import snapshot_label, write_parquet, write_snapshot
from inspectlake.sources.records import (
    newest_run,
    typed_records,
    unconvertible_flags,
    unique_records,
    with_fields,
)
from inspectlake.sources.tables import read_api_records, read_extract_runs
from inspectlake.workspace import run_dir

log = logging.getLogger("inspectlake.ingest")

DEFAULT_ROW_LIMIT = 1_000_000
NUMERIC_AND_DATE = [n for n, t in CITATION_FIELDS if t.typeName() in ("double", "timestamp_ntz")]


def quarantine_path(lake: str, label: str) -> str:
    """Untypable records of a snapshot, in a folder beside the lake."""
    return f"{lake.rstrip('/')}_quarantine/{label}"


def capped_records(records: DataFrame, limit: int | None) -> DataFrame:
    """The ``limit`` smallest positions (all without a limit) with their record, and whether the cap cut any.

    The records are counted first; only a run with more than ``limit``
    positions is numbered, by a distributed range sort, so the cap never
    gathers records into one task and an uncapped run is not sorted at all.
    """
    kept = records.select("record_position", "record")
    if limit is None or records.count() <= limit:
        return kept.withColumn("cap_reached", F.lit(False))
    ranked = number_rows(kept, ["record_position"], "_rank")
    return ranked.where(F.col("_rank") <= limit).select("record_position", "record", F.lit(True).alias("cap_reached"))


def row_limit_of(runs: DataFrame, run: Column) -> int | None:
    """The row cap that the run log gives for a run; None, no cap, where it gives none."""
    return runs.where(F.col("run_id") == run).select(F.max("row_limit").cast("long")).first()[0]


def conform_report(records: DataFrame) -> DataFrame:
    """Per declared column and per undeclared key: status, present and bad counts."""
    fields = with_fields(records)
    # A plain explode would parse each record several times more, to filter out those without keys beforehand.
    entries = fields.select(F.explode_outer("_fields").alias("column_name", "_value"))
    per_key = entries.where(F.col("column_name").isNotNull()).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_occurs"), F.count("_value").alias("present")
    )
    bad = fields.select(*unconvertible_flags()).agg(*[F.count_if(c).alias(c) for c in CITATION_COLUMNS])
    bad_long = bad.unpivot([], CITATION_COLUMNS, "column_name", "bad")
    status = F.when(F.col("bad").isNull(), "extra").when(F.col("_occurs") > 0, "typed").otherwise("missing")
    return bad_long.join(per_key, "column_name", "full").select(
        "column_name",
        status.alias("status"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
    )


def quarantine(records: DataFrame) -> DataFrame:
    """One row per bad record and failing column, with the reason."""
    fields = with_fields(records)
    not_object = F.col("_fields").isNull()
    checks = [
        F.when(not_object, F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("not_json").alias("reason")))
    ]
    checks.append(
        F.when(~not_object & F.col("_fields").getItem("camis").isNull(),
               F.struct(F.lit("camis").alias("column_name"), F.lit("no_camis").alias("reason")))
    )
    for name, flag in zip(CITATION_COLUMNS, unconvertible_flags()):
        if name in NUMERIC_AND_DATE:
            failing = F.struct(F.lit(name).alias("column_name"), F.lit("unparsable").alias("reason"))
            checks.append(F.when(~not_object & flag, failing))
    found = F.filter(F.array(*checks), lambda c: c.isNotNull())
    failures = fields.select("record_position", "record", F.explode(found).alias("_f"))
    return failures.select("record_position", "_f.column_name", "_f.reason", "record")


def run_page_audit(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages and records each attempt fetched, repeated pages, and pages it missed."""
    pages = raw.groupBy("run_id", "attempt", "page_offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.col("page_offset") + F.col("row_in_page")).alias("_positions"),
    )
    per_attempt = raw.groupBy("run_id", "attempt").agg(
        F.count_distinct(F.col("page_offset") + F.col("row_in_page")).alias("records")
    )
    page_stats = pages.groupBy("run_id", "attempt").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("_rows") > F.col("_positions")).alias("repeated_pages")
    )
    run_pages = raw.groupBy("run_id").agg(F.count_distinct("page_offset").alias("_run_pages"))
    status = runs.groupBy("run_id", "attempt").agg(F.max("status").alias("status"))
    return (
        page_stats.join(per_attempt, ["run_id", "attempt"])
        .join(run_pages, "run_id")
        .join(status, ["run_id", "attempt"], "left")
        .select(
            "run_id", "attempt", "status", "pages", "records", "repeated_pages",
            (F.col("_run_pages") - F.col("pages")).alias("missing_pages"),
        )
    )


def snapshot_ledger(runs: DataFrame) -> DataFrame:
    """Per run day: snapshot label, attempts, outcome, and which day is the latest snapshot."""
    per_day = runs.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("run_id").alias("runs"),
        F.max(F.col("status") == "Completed").alias("succeeded"),
        F.max(F.struct("started_at", "status")).getField("status").alias("last_status"),
    )
    newest_ok = runs.where(F.col("status") == "Completed").select(F.max("run_day")).scalar()
    return per_day.select(
        "run_day",
        snapshot_label(F.col("run_day")).alias("snapshot_label"),
        "attempts", "runs", "succeeded", "last_status",
        (~F.col("succeeded")).alias("needs_rerun"),
        F.coalesce(F.col("run_day") == newest_ok, F.lit(False)).alias("is_latest"),
    )


def extract_to_lake(spark: SparkSession, raw: DataFrame, runs: DataFrame, lake: str,
                    run_id: int | None = None) -> DataFrame:
    """Write one run's typed snapshot into the lake and return it read back.

    The snapshot replaces any earlier one of the same run day, so a rerun or a
    restart after a crash leaves the same single snapshot.
    """
    run = newest_run(runs) if run_id is None else F.lit(run_id)
    label = runs.where(F.col("run_id") == run).select(snapshot_label(F.col("run_day"))).first()[0]
    unique = unique_records(raw, run)
    kept = capped_records(unique, row_limit_of(runs, run)).checkpoint(eager=True)
    if kept.where("cap_reached").limit(1).count():
        log.warning("snapshot %s: row limit reached, later records were not extracted", label)
    for row in conform_report(kept).where("status <> 'typed' OR bad > 0").collect():
        log.warning(
            "snapshot %s: column %s is %s with %d unconvertible values", label, row.column_name, row.status, row.bad
        )
    write_parquet(quarantine(kept), quarantine_path(lake, label))
    path = write_snapshot(typed_records(kept).sortWithinPartitions("record_position"), lake, label)
    return spark.read.parquet(path)


# Jobs over the stored tables.


def extract_to_lake_job(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    lake = run_dir(spark, "lake")
    return extract_to_lake(spark, read_api_records(spark, data_dir), read_extract_runs(spark, data_dir), lake, run_id)


def capped_extract_job(spark: SparkSession, data_dir: str, run_id: int | None = None,
                       limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    runs = read_extract_runs(spark, data_dir)
    run = newest_run(runs) if run_id is None else F.lit(run_id)
    return capped_records(unique_records(read_api_records(spark, data_dir), run), limit)


def conform_report_job(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    runs = read_extract_runs(spark, data_dir)
    run = newest_run(runs) if run_id is None else F.lit(run_id)
    return conform_report(unique_records(read_api_records(spark, data_dir), run))


def quarantine_bad_records_job(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    runs = read_extract_runs(spark, data_dir)
    run = newest_run(runs) if run_id is None else F.lit(run_id)
    label = runs.where(F.col("run_id") == run).select(snapshot_label(F.col("run_day"))).first()[0]
    path = quarantine_path(run_dir(spark, "lake"), label)
    write_parquet(quarantine(unique_records(read_api_records(spark, data_dir), run)), path)
    return spark.read.parquet(path)


def run_page_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_page_audit(read_api_records(spark, data_dir), read_extract_runs(spark, data_dir))


def snapshot_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_ledger(read_extract_runs(spark, data_dir))



# DuckDB statements over views named after the stored tables that state the
# same answers, used as independent checks.
_RUN_RECORDS = """
run AS (SELECT arg_max(run_id, (run_day, started_at)) AS r FROM extract_runs),
lim AS (SELECT max(row_limit) AS n FROM extract_runs WHERE run_id = (SELECT r FROM run)),
u AS (
  SELECT page_offset + row_in_page AS pos, max(record) AS record FROM api_records
  WHERE run_id = (SELECT r FROM run) GROUP BY 1
), obj AS (
  SELECT *, coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object FROM u
)
"""


def _text(name: str) -> str:
    return f"CASE WHEN is_object THEN json_extract_string(record, '$.{name}') END"


def _typed(name: str, kind: str) -> str:
    text = _text(name)
    if kind == "double":
        return f"CASE WHEN isnan(TRY_CAST({text} AS DOUBLE)) THEN NULL ELSE TRY_CAST({text} AS DOUBLE) END"
    if kind == "timestamp_ntz":
        pattern = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
        return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END"
    return text


def _bad(name: str, kind: str) -> str:
    if kind == "double":
        return f"{_text(name)} IS NOT NULL AND TRY_CAST({_text(name)} AS DOUBLE) IS NULL"
    return f"{_text(name)} IS NOT NULL AND ({_typed(name, kind)}) IS NULL"


TYPED_COLUMNS_SQL = ",\n  ".join(f"{_typed(n, t.typeName())} AS {n}" for n, t in CITATION_FIELDS)

EXTRACT_TO_LAKE_SQL = "WITH " + _RUN_RECORDS + f"""
, kept AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY pos) AS rn FROM obj) WHERE rn <= (SELECT n FROM lim))
SELECT pos AS record_position,
  {TYPED_COLUMNS_SQL},
  CASE WHEN is_object THEN CAST(json_extract(record, '$.location_point1') AS VARCHAR) END AS location_point1
FROM kept
"""

CAPPED_EXTRACT_SQL = "WITH " + _RUN_RECORDS + """
SELECT pos AS record_position, record, (SELECT count(*) FROM u) > 1000000 AS cap_reached
FROM (SELECT *, row_number() OVER (ORDER BY pos) AS rn FROM u) WHERE rn <= 1000000
"""

CONFORM_REPORT_SQL = "WITH " + _RUN_RECORDS + """
, entries AS (
  SELECT k AS column_name, json_extract_string(record, '$."' || k || '"') AS v
  FROM (SELECT record, unnest(json_keys(record)) AS k FROM obj WHERE is_object)
), per_key AS (SELECT column_name, count(*) AS occurs, count(v) AS present FROM entries GROUP BY 1)
, declared(column_name, bad) AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{n}', count(*) FILTER (WHERE {_bad(n, t.typeName()) if t.typeName() != 'string' else 'false'}) FROM obj"
    for n, t in CITATION_FIELDS
) + """
)
SELECT d.column_name, CASE WHEN coalesce(p.occurs, 0) > 0 THEN 'typed' ELSE 'missing' END AS status,
       coalesce(p.present, 0) AS present, d.bad
FROM declared d LEFT JOIN per_key p USING (column_name)
UNION ALL
SELECT column_name, 'extra', present, 0 FROM per_key WHERE column_name NOT IN (SELECT column_name FROM declared)
"""

QUARANTINE_BAD_RECORDS_SQL = "WITH " + _RUN_RECORDS + """
SELECT pos AS record_position, CAST(NULL AS VARCHAR) AS column_name, 'not_json' AS reason, record FROM obj
WHERE NOT is_object
UNION ALL
SELECT pos, 'camis', 'no_camis', record FROM obj WHERE is_object AND json_extract_string(record, '$.camis') IS NULL
""" + "".join(
    f"UNION ALL\nSELECT pos, '{n}', 'unparsable', record FROM obj WHERE is_object AND {_bad(n, t.typeName())}\n"
    for n, t in CITATION_FIELDS if n in NUMERIC_AND_DATE
)

RUN_PAGE_AUDIT_SQL = """
WITH pages AS (
  SELECT run_id, attempt, page_offset, count(*) AS n_rows, count(DISTINCT page_offset + row_in_page) AS n_pos
  FROM api_records GROUP BY ALL
), att AS (
  SELECT run_id, attempt, count(*) AS pages, count(*) FILTER (WHERE n_rows > n_pos) AS repeated_pages
  FROM pages GROUP BY ALL
), recs AS (
  SELECT run_id, attempt, count(DISTINCT page_offset + row_in_page) AS records FROM api_records GROUP BY ALL
), run_pages AS (SELECT run_id, count(DISTINCT page_offset) AS n FROM api_records GROUP BY 1),
st AS (SELECT run_id, attempt, max(status) AS status FROM extract_runs GROUP BY ALL)
SELECT a.run_id, a.attempt, st.status, a.pages, r.records, a.repeated_pages, rp.n - a.pages AS missing_pages
FROM att a JOIN recs r USING (run_id, attempt) JOIN run_pages rp USING (run_id)
LEFT JOIN st USING (run_id, attempt)
"""

SNAPSHOT_LEDGER_SQL = """
WITH d AS (
  SELECT run_day, count(*) AS attempts, count(DISTINCT run_id) AS runs, bool_or(status = 'Completed') AS succeeded,
         arg_max(status, started_at) AS last_status
  FROM extract_runs GROUP BY run_day
)
SELECT run_day,
       concat_ws('-', year(run_day), month(run_day), day(run_day), 'restaurant_inspection_extract') AS snapshot_label,
       attempts, runs, succeeded, last_status, NOT succeeded AS needs_rerun,
       coalesce(run_day = (SELECT max(run_day) FROM extract_runs WHERE status = 'Completed'), false) AS is_latest
FROM d
"""
