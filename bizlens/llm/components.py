"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns of ids, taken as undirected; NULL ends and loops are ignored.
    Returns ``node`` and ``component``, one row per node.

    Alternates two steps until nothing changes: every node passes its larger neighbours on to its
    smallest one, then its smaller neighbours. Edges only ever move towards the smallest node, so
    their number never grows and a few passes suffice, also for long chains. Both join sides are
    stored tables, so adaptive execution can split a node with very many neighbours. They are merged,
    not broadcast, since the driver may not have room for all nodes.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = store(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy("node").agg(F.min("near").alias("component")).union(
                links.select("near", "near").distinct()
            )
        before = state
        both = links.union(links.select("near", "node"))
        least = store(both.groupBy("node").agg(F.min("near").alias("least")), "least")
        larger = store(
            both.join(least.hint("merge"), "node")
            .where("near > node")
            .select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
            .distinct(),
            "larger",
        )
        least = store(larger.groupBy("node").agg(F.min("near").alias("least")), "least")
        moved = F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near"))
        links = store(
            larger.join(least.hint("merge"), "node").select(moved.alias("node"), F.col("least").alias("near")).distinct(),
            "links",
        )
