"""Connected components on DataFrames, and merchant companies built from them.

Components come from two alternating steps over the set of links.  The large-star step links
every larger neighbour of a node to the smallest node next to it, the small-star step does
the same for the node itself and its smaller neighbours.  Both keep components intact and
never add links, and the longest path shrinks by a constant factor each time, so the number
of rounds grows with the logarithm of a chain's length.  At the end every node is linked
directly to the smallest node of its component.

Each round ends with a checkpoint in the cluster's shared folder, so lineage stays short and
a lost executor repeats only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import HOT_SHARE, heavy_keys, salted_left_join
from ledgerline.session import shared_root


#: In fewer links than this no node is large enough to burden one task.
FEW_LINKS = 1_000_000


def _join_smallest(links: DataFrame, hot: list) -> DataFrame:
    """Adds ``low``, the smallest ``far`` of each ``near``, to links ``near, far``."""
    smallest = links.groupBy("near").agg(F.min("far").alias("low"))
    return salted_left_join(links, smallest, "near", hot, ["far"], how="inner")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label``: every linked node with the smallest node of its component.

    ``links`` has two columns of node ids of one type.  Repeated links are fine; a row whose
    two ids are equal makes a component of one; rows with a NULL are ignored.  Nodes without any
    row are not in the result.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("far"), F.least(a, b).alias("near"), F.isnull(a).alias("_a"), F.isnull(b).alias("_b"))
    pairs = pairs.where("NOT _a AND NOT _b").select("near", "far").distinct().checkpoint()
    alone = pairs.where("near = far").select(F.col("near").alias("node"), F.col("near").alias("label"))
    edges, before = pairs.where("near < far"), (pairs.count(), None)
    while True:
        # Hubs are the smaller ends: their list is bounded, see heavy_keys.
        hubs = heavy_keys(edges, "near") if before[0] > FEW_LINKS else []
        both = edges.unionByName(edges.select(F.col("far").alias("near"), F.col("near").alias("far")))
        large = (
            _join_smallest(both, hubs)
            .where("near < far")
            .select(F.col("far").alias("near"), F.least("near", "low").alias("far"))
            .distinct()
        )
        small = _join_smallest(large, []).select(
            F.explode(F.array(F.struct("near", "low"), F.struct(F.col("far").alias("near"), "low"))).alias("link")
        )
        edges = (
            small.select(F.col("link.low").alias("near"), F.col("link.near").alias("far"))
            .where("near < far")
            .distinct()
            .checkpoint()
        )
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("near", "far"))).first())
        if state == before:
            break
        before = state
    members = edges.select(F.col("far").alias("node"), F.col("near").alias("label"))
    roots = edges.select(F.col("near").alias("node"), F.col("near").alias("label"))
    return members.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("label").alias("label"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``code, label``: the smallest code reachable from each code through shared tax ids.

    ``edges`` has non-NULL columns ``code`` and ``tax``; duplicates are fine.  Codes of one
    tax id are linked through its smallest code, so the links are as many as the edges.
    """
    shared_root(edges.sparkSession)
    links = edges.select("code", "tax").distinct().checkpoint()
    first = links.groupBy("tax").agg(F.min("code").alias("first_code"))
    through = salted_left_join(links, first, "tax", heavy_keys(links, "tax"), ["code"], how="inner")
    return connected_components(through.select("code", "first_code")).withColumnRenamed("node", "code")


def component_sizes(labels: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """``merchant, cluster, cluster_size`` from ``code, label``.

    Components larger than ``share`` of all codes (at most ``1 / share`` of
    them, read off the sizes themselves) are spread over several partitions
    when the sizes are joined back.
    """
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    total = sizes.agg(F.sum("cluster_size")).first()[0] or 0
    hot = [r[0] for r in sizes.where(F.col("cluster_size") > max(1, int(total * share))).select("label").collect()]
    return salted_left_join(labels, sizes, "label", hot, ["code"], how="inner").select(
        F.col("code").alias("merchant"), F.col("label").alias("cluster"), F.col("cluster_size").cast("bigint")
    )
