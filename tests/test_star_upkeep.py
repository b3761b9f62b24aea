"""A star schema that grows by extracts: ids stay, and stops and repeats change nothing."""

import pytest

from inspectlake.plans import star_upkeep as m
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_matches_sql(m.add_extract_to_star_schema_job(spark, folder), m.ADD_EXTRACT_TO_STAR_SCHEMA_SQL, folder)
