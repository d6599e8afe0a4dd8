"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatetrack.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of edges (a, b).

    Every round a node takes the smallest label around it and then its label's
    label, so the rounds grow with the logarithm of the longest path. Each round's
    labels are written to the shared folder, which cuts the lineage. Nodes with
    very many edges are summed up where their edges lie, before the shuffle.
    """
    both = stage(edges.select("a", "b").unionAll(edges.select("b", "a")).distinct().toDF("node", "next"), "graph-edges")
    labels = stage(both.groupBy("node").agg(F.least(F.col("node"), F.min("next")).alias("component")), "graph-labels")
    while True:
        around = (both.join(labels.toDF("next", "offer"), "next").groupBy("node").agg(F.min("offer").alias("offer")))
        nearer = labels.join(around, "node").select("node", "component", F.least("component", "offer").alias("offer"))
        jump = labels.toDF("offer", "beyond")
        found = stage(nearer.join(jump, "offer").select("node", F.least("offer", "beyond").alias("component"),
                                                        (F.least("offer", "beyond") < F.col("component")).alias("changed")), "graph-labels")
        labels = found.drop("changed")
        if not found.where("changed").limit(1).count():
            return labels
