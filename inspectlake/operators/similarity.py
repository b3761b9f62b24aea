"""All pairs of token sets with Jaccard similarity at or above a threshold.

Exact, without comparing every pair: tokens are ordered from rarest to
commonest, and two sets with similarity >= t must share a token among the
first ``n - ceil(t * n) + 1`` tokens of each (prefix filtering). Sets are
paired only through such prefix tokens, and only when their sizes allow the
threshold; every candidate is then verified exactly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectlake.operators.joins import lookup_join
from inspectlake.workspace import stored


def jaccard_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """(id_a, id_b, similarity) for id_a < id_b; ``sets`` has ``id`` and ``tokens`` (distinct)."""
    # As a fraction of whole numbers, so that no bound is rounded.
    part, whole = Fraction(str(threshold)).as_integer_ratio()
    # The sets are stored once: the token counts, the prefixes and both sides
    # of the verification read them without re-running the source.
    sized = stored(
        sets.select("id", F.array_distinct("tokens").alias("tokens")).withColumn("_n", F.size("tokens"))
    )
    set_count = sized.count()
    occurrences = sized.select("id", F.explode("tokens").alias("token"))
    frequency = stored(occurrences.groupBy("token").agg(F.count(F.lit(1)).alias("_df")))
    ranked = lookup_join(occurrences, frequency, ["token"]).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("_df", "token"))).alias("_ordered")
    )
    prefix_len = F.expr(f"_n - ({part}L * _n + {whole - 1}L) div {whole}L + 1")
    prefixes = (
        sized.join(ranked, "id")
        .select("id", "_n", F.explode(F.slice("_ordered", 1, prefix_len.cast("int"))).alias("_p"))
        .select("id", "_n", F.col("_p.token").alias("token"))
    )
    a = prefixes.select(F.col("id").alias("id_a"), F.col("_n").alias("_na"), "token")
    b = prefixes.select(F.col("id").alias("id_b"), F.col("_n").alias("_nb"), "token")
    size_ok = F.expr(f"{whole}L * _na >= {part}L * _nb AND {whole}L * _nb >= {part}L * _na")
    candidates = a.join(b, "token").where((F.col("id_a") < F.col("id_b")) & size_ok).select("id_a", "id_b").distinct()
    left = sized.select(F.col("id").alias("id_a"), F.col("tokens").alias("_ta"))
    right = sized.select(F.col("id").alias("id_b"), F.col("tokens").alias("_tb"))
    with_left = lookup_join(candidates, left, ["id_a"], lookup_rows=set_count)
    scored = lookup_join(with_left, right, ["id_b"], lookup_rows=set_count).select(
        "id_a",
        "id_b",
        F.size(F.array_intersect("_ta", "_tb")).alias("_shared"),
        F.size(F.array_union("_ta", "_tb")).alias("_all"),
    )
    return scored.where(F.expr(f"{whole}L * _shared >= {part}L * _all")).select(
        "id_a", "id_b", (F.col("_shared") / F.col("_all")).alias("similarity")
    )
