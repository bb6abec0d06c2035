"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.llm.scratch import Store


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``links`` is an edge list with two columns of node ids. In each iteration, a node takes its
    smallest neighbour as its parent, connects its other smaller neighbours to that parent, and
    shortcuts to its grandparent (pointer jumping). Path lengths halve, the edge count never grows,
    and no component is collected into a single task.
    """
    endpoints = F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias(
        "peer"
    )
    edges = store(links.select(*endpoints).filter("node > peer"))
    while True:
        parents = store(edges.groupBy("node").agg(F.min("peer").alias("parent")))
        rewired = edges.join(parents, "node").filter("peer > parent")
        grandparents = parents.toDF("parent", "grandparent")
        shortcuts = parents.join(grandparents, "parent", "left").select(
            "node",
            F.coalesce("grandparent", "parent").alias("peer"),
            F.col("grandparent").isNotNull().alias("is_new"),
        )
        edges = store(shortcuts.union(rewired.select("peer", "parent", F.lit(True))))
        if edges.filter("is_new").isEmpty():
            return parents.toDF("node", "root")
