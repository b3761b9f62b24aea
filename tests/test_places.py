import pytest
from pyspark.sql import Row

from inspectlake.operators.graph import connected_components
from inspectlake.operators.similarity import jaccard_pairs
from inspectlake.plans import places as m
from tests.compare import assert_matches_sql

CASES = [
    (m.code_wording_conflicts_job, m.CODE_WORDING_CONFLICTS_SQL),
    (m.shared_site_permits_job, m.SHARED_SITE_PERMITS_SQL),
    (m.site_clusters_job, m.SITE_CLUSTERS_SQL),
    (m.description_near_duplicates_job, m.DESCRIPTION_NEAR_DUPLICATES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_place_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_place_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def test_components_follow_long_chains(spark):
    # A chain 0-1-2-...-29 through pairwise groups, plus an isolated node.
    n = 30
    nodes = spark.createDataFrame([Row(node=f"n{i:02d}") for i in range(n + 1)])
    links = spark.createDataFrame(
        [Row(node=f"n{i:02d}", group=f"g{i}") for i in range(n - 1)]
        + [Row(node=f"n{i + 1:02d}", group=f"g{i}") for i in range(n - 1)]
    )
    got = {r.node: (r.component, r.component_size) for r in connected_components(nodes, links).collect()}
    assert all(got[f"n{i:02d}"] == ("n00", n) for i in range(n))
    assert got[f"n{n:02d}"] == (f"n{n:02d}", 1)


def test_jaccard_pairs_equal_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(12)]
    sets = [sorted(set(rnd.sample(vocab, rnd.randint(0, 6)))) for _ in range(60)]
    df = spark.createDataFrame([Row(id=f"s{i:02d}", tokens=s) for i, s in enumerate(sets)])
    got = {(r.id_a, r.id_b): r.similarity for r in jaccard_pairs(df, 0.5).collect()}
    want = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        union = set(a) | set(b)
        if union and len(set(a) & set(b)) / len(union) >= 0.5:
            want[(f"s{i:02d}", f"s{j:02d}")] = len(set(a) & set(b)) / len(union)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
