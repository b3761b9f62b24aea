import pytest
from pyspark.sql import Row
from inspectlake.plans import star
from inspectlake.schema import CITATION_SCHEMA
from tests.compare import assert_matches_sql, normalized

CASES = [
    (star.dim_cuisine_job, star.DIM_CUISINE_SQL),
    (star.dim_violation_job, star.DIM_VIOLATION_SQL),
    (star.dim_location_job, star.DIM_LOCATION_SQL),
    (star.fact_inspect_job, star.FACT_INSPECT_SQL),
    (star.fact_fanout_audit_job, star.FACT_FANOUT_AUDIT_SQL),
    (star.build_star_schema_job, star.BUILD_STAR_SCHEMA_SQL),
    (star.star_schema_integrity_job, star.STAR_SCHEMA_INTEGRITY_SQL),
    (star.check_unique_camis_job, star.CHECK_UNIQUE_CAMIS_SQL),
    (star.check_not_null_camis_job, star.CHECK_NOT_NULL_CAMIS_SQL),
    (star.stage_inspections_job, star.STAGE_INSPECTIONS_SQL),
    (star.distinct_cuisines_job, star.DISTINCT_CUISINES_SQL),
    (star.distinct_violations_job, star.DISTINCT_VIOLATIONS_SQL),
    (star.distinct_locations_job, star.DISTINCT_LOCATIONS_SQL),
    (star.join_location_job, star.JOIN_LOCATION_SQL),
    (star.join_cuisine_job, star.JOIN_CUISINE_SQL),
    (star.join_violation_job, star.JOIN_VIOLATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_star_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def _row(**values):
    base = {f.name: None for f in CITATION_SCHEMA.fields}
    base.update(values)
    return Row(**base)


def _hand_rows(spark):
    import datetime as dt

    day = dt.datetime(2023, 1, 10)
    common = dict(street="MAIN ST", zipcode="10001", inspection_date=day, record_date=day)
    rows = [
        _row(camis="1", dba="ALPHA", boro="BRONX", building="1", phone="111", cuisine_description="Pizza",
             violation_code="02A", violation_description="Cold food", **common),
        _row(camis="1", dba="ALPHA", boro="BRONX", building="1", phone="111", cuisine_description="Pizza",
             violation_code="04B", violation_description="Mice", **common),
        _row(camis="2", dba="BETA", boro="QUEENS", building="2", phone="222", cuisine_description="Thai",
             violation_code="04B", violation_description="Evidence of mice", **common),
        _row(camis="3", dba="GAMMA", boro="QUEENS", building="2", phone="222", cuisine_description="Thai",
             violation_code="02A", violation_description="Cold food", **common),
        _row(camis="4", dba="DELTA", boro="0", building="3", phone="333", cuisine_description="Pizza",
             violation_code="02A", violation_description="Cold food", **common),
        _row(camis="5", dba="EPSILON", boro=None, building="4", phone="444", cuisine_description="Greek",
             violation_code="02A", violation_description="Cold food", **common),
        _row(camis="6", dba="ZETA", boro="BRONX", building="5", phone=None, cuisine_description="Pizza",
             violation_code="02A", violation_description="Cold food", **common),
        _row(camis="7", dba="ETA", boro="BRONX", building="6", phone="666", **common),
    ]
    return spark.createDataFrame(rows, CITATION_SCHEMA)


def test_fact_fans_out_and_drops(spark):
    staged = star.staging(_hand_rows(spark))
    loc, cui, vio = star.dim_location(staged), star.dim_cuisine(staged), star.dim_violation(staged)
    assert [r.cuisine_description for r in cui.orderBy("cuisine_id").collect()] == [None, "Greek", "Pizza", "Thai"]
    assert [(r.violation_code, r.violation_description) for r in vio.orderBy("violation_id").collect()] == [
        (None, None), ("02A", "Cold food"), ("04B", "Evidence of mice"), ("04B", "Mice")]
    assert [r.dba for r in loc.orderBy("location_id").collect()] == ["ALPHA", "ZETA", "ETA", "BETA", "GAMMA"]
    fact = star.fact_inspect(staged, loc, cui, vio)
    per_camis = {r.camis: r["count"] for r in fact.groupBy("camis").count().collect()}
    # camis 1: 02A once, 04B twice (two wordings); 2: two wordings x two names at its address;
    # 3: one code x two names at its address; 4-7 dropped.
    assert per_camis == {"1": 3, "2": 4, "3": 2}


def test_ids_do_not_depend_on_partitioning(spark, sf_dir):
    staged = star._staged(spark, sf_dir)
    one = star.dim_location(staged.coalesce(1)).collect()
    many = star.dim_location(staged.repartition(13)).collect()
    assert normalized(one) == normalized(many)


def test_build_twice_gives_identical_tables(spark, sf_dir):
    warehouse = star._fresh_warehouse(spark, sf_dir, "twice")
    star.build_star_schema(warehouse)
    first = {t: normalized(warehouse.table(t).collect()) for t in ("dim_location", "dim_violation")}
    star.build_star_schema(warehouse)
    second = {t: normalized(warehouse.table(t).collect()) for t in ("dim_location", "dim_violation")}
    assert first == second


def test_dev_and_prod_are_separate(spark, sf_dir):
    dev = star._fresh_warehouse(spark, sf_dir, "targets", "dev")
    prod = star._fresh_warehouse(spark, sf_dir, "targets", "prod")
    assert dev.database != prod.database and dev.database.endswith("_dev")
