import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from inspectlake.operators.joins import lookup_join
from inspectlake.operators.numbering import number_rows
from inspectlake.operators.similarity import jaccard_pairs
from inspectlake.schema import LOCATION_KEYS
from inspectlake.sources.tables import read_citations
from tests.compare import normalized


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_plain_join(spark, sf_dir, how):
    rows = read_citations(spark, sf_dir).select(*LOCATION_KEYS, "camis", "violation_code")
    lookup = rows.select(*LOCATION_KEYS, "camis").distinct().withColumnRenamed("camis", "owner")
    # Tiny bounds force the shuffle path and make the busiest addresses hot.
    salted = lookup_join(rows, lookup, LOCATION_KEYS, how, max_broadcast_rows=0, hot_key_rows=50)
    plain = rows.join(lookup, LOCATION_KEYS, how)
    assert normalized(salted.select(*plain.columns).collect()) == normalized(plain.collect())


def test_numbering_is_gap_free_with_ties_and_nulls(spark):
    values = [None, "b", "a", None, "c", "a"] * 50
    df = spark.createDataFrame([Row(v=v, n=i) for i, v in enumerate(values)]).repartition(7)
    ids = [r.id for r in number_rows(df, ["v", "n"], "id").orderBy("id").collect()]
    assert ids == list(range(1, len(values) + 1))
    first = number_rows(df, ["v", "n"], "id").orderBy("id").first()
    assert first.v is None and first.n == 0
    assert number_rows(df.where(F.lit(False)), ["v"], "id").count() == 0


def test_pairs_exactly_at_the_threshold_are_kept(spark):
    rows = [(1, list(range(100))), (2, list(range(55))), (3, list(range(54)))]
    pairs = jaccard_pairs(spark.createDataFrame(rows, "id long, tokens array<int>"), 0.55).collect()
    assert {(r.id_a, r.id_b, r.similarity) for r in pairs} == {(1, 2, 0.55), (2, 3, 54 / 55)}
