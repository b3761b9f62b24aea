"""Connected components of nodes linked through shared groups.

Input is a membership list (node, group): nodes in one group are linked,
so no pairwise edge list is ever built. Labels start as the node itself and
each round sends the least label of every group to all its members, then
jumps each label to its own label's label. Groups with very many members are
handled by the salted lookup join. Each round's labels are checkpointed to the
shared folder, so lineage stays one round long and lost executors recompute
only that round. Rounds stop when no label changes; only that count reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectlake.operators.joins import lookup_join
from inspectlake.workspace import stored


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(node, component, component_size); component is the least node in it.

    ``nodes`` has one column ``node``; ``memberships`` has ``node`` and ``group``.
    """
    links = stored(memberships.select("node", "group").distinct())
    labels = stored(nodes.select("node").distinct().withColumn("label", F.col("node")))
    # Every per-round lookup has one row per group or per node, so these two
    # counts bound them all and no round counts a lookup again.
    node_count = labels.count()
    group_count = links.select("group").distinct().count()
    while True:
        group_min = lookup_join(links, labels, ["node"], lookup_rows=node_count).groupBy("group").agg(
            F.min("label").alias("_g")
        )
        offered = lookup_join(links, group_min, ["group"], lookup_rows=group_count).groupBy("node").agg(
            F.min("_g").alias("_offer")
        )
        merged = lookup_join(labels, offered, ["node"], how="left", lookup_rows=node_count).select(
            "node", F.least("label", F.coalesce("_offer", "label")).alias("label")
        )
        parents = merged.select(F.col("node").alias("label"), F.col("label").alias("_parent"))
        jumped = stored(
            lookup_join(merged, parents, ["label"], how="left", lookup_rows=node_count).select(
                "node", F.least("label", F.coalesce("_parent", "label")).alias("label")
            )
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_before"), "node")
            .where(F.col("label") != F.col("_before"))
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return lookup_join(labels, sizes, ["label"], lookup_rows=node_count).select(
        "node", F.col("label").alias("component"), "component_size"
    )
