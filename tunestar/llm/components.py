"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: every node of `links` (a, b) with the smallest node that
    it can reach, itself included.

    Each step gives a node the smallest label among its neighbours' labels and
    its own, then replaces that label by the label's own label, so distances
    halve; it ends when a step changes nothing.  A node's neighbours are only
    ever aggregated, never gathered.  Links to or from NULL are ignored.
    """
    links = links.where("a <> b").select("a", "b")
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    nearest = both.groupBy("a").agg(F.min("b").alias("b"))
    labels = stored(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        heard = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        lower = labels.join(heard, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("label")
        )
        roots = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        step = stored(
            lower.join(roots, "label").select("node", "before", F.least("label", "root").alias("component")), "labels"
        )
        labels = step.select("node", "component")
        if step.where("component <> before").isEmpty():
            return labels
