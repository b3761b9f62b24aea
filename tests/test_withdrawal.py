"""Withdrawing an extract: ids stay, stops and repeats change nothing, and it can be loaded again."""

import pytest
from inspectlake.plans import withdrawal as m
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_matches_sql(m.withdraw_extract_job(spark, folder), m.WITHDRAW_EXTRACT_SQL, folder)
