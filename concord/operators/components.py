"""Connected components by star contraction.

Each round hangs every node's larger neighbours on its smallest one, then
does the same for its smaller neighbours.  Components shrink to stars around
their least node in a number of rounds that grows with the logarithm of
their size, however long their chains are.  Minima are aggregated before
their shuffles, and the edges are checkpointed once a round so that lineage
stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.session import ensure_checkpoint_dir


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that a link joins to another one.

    ``component`` is the least node reachable.  Links with a null end, and
    links of a node to itself, join nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("near")).distinct()
    edges, state = _settled(edges)
    while True:
        both = edges.union(edges.select("near", "node"))
        hung = _hang(both).where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), "least").distinct()
        hung = _hang(hung.withColumnRenamed("least", "near"))
        edges = hung.select("node", F.col("least").alias("near")).union(
            hung.where(F.col("near") != F.col("least")).select(F.col("near"), F.col("least"))).distinct()
        before = state
        edges, state = _settled(edges)
        if state == before:
            roots = edges.select(F.col("near").alias("node")).distinct()
            return edges.select("node", F.col("near").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))


def _hang(edges: DataFrame) -> DataFrame:
    """Every edge with the least of its node and the node's neighbours."""
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("node", "least"))


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written to the checkpoint folder, and a digest of the set."""
    edges = edges.checkpoint(eager=True)
    return edges, tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first())


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """(node, component) where component is the least node reachable through shared links."""
    e = edges.select(node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull()).distinct()
    hubs = e.groupBy(link).agg(F.min(node).alias("hub"))
    linked = linked_components(e.join(hubs, link).select(node, "hub"), node, "hub").withColumnRenamed("node", node)
    return e.select(node).distinct().join(linked, node, "left") \
        .select(node, F.coalesce("component", node).alias("component"))


def component_summary(edges: DataFrame, components: DataFrame, node: str, link: str) -> DataFrame:
    """Per node: its component, the component's node count and its distinct link count."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    links = (edges.select(node, link).where(F.col(link).isNotNull()).join(components, node)
             .groupBy("component").agg(F.count_distinct(link).alias("stays")))
    return (components.join(sizes, "component").join(links, "component", "left")
            .select(node, "component", F.col("size").cast("long"),
                    F.coalesce("stays", F.lit(0)).cast("long").alias("stays")))
