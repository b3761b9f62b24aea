"""Looking restaurants up in the lake: right rows, read from few files."""

import pytest

from inspectlake.plans import case_file as m
from inspectlake.sources.tables import read_citations
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_matches_sql(m.restaurant_case_file_job(spark, folder), m.RESTAURANT_CASE_FILE_SQL, folder)


def test_no_restaurant_gives_no_rows(spark, data_root):
    assert m.restaurant_case_file(read_citations(spark, f"{data_root}/odd"), []).count() == 0
