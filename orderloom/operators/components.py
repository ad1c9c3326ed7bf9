"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. Each step is a `min` and a join, so the neighbours of a high-degree
node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import checkpoint


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no row of their own in the result.
    """
    columns = edge_list.columns
    edges = edge_list.select(
        greatest(*columns).alias("node"), least(*columns).alias("parent")
    )
    edges = checkpoint(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return skew_aware_join(edges, grandparents, "parent").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    return (
        skew_aware_join(edges, _min_parents(edges), "node", "inner")
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    nodes = edges.select(posexplode(array("parent", "node")).alias("is_child", "end"))
    degrees = nodes.groupBy("end").agg(
        F.sum("is_child").alias("parents"), count("*").alias("links")
    )
    return degrees.filter("parents > 0 AND links > 1").isEmpty()
