"""Distributed connected components; the graph does not need to fit on one machine."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtone.operators.skew import join_salted
from reviewtone.sources.storage import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in a two-column edge list, ignoring self-loops.

    ``root`` is the smallest node of the component. Large-star and small-star steps alternate
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until each component is
    a star. The edge count never grows, and each pair of steps halves the length of a long chain.
    """
    for use_large_star in cycle((True, False)):
        oriented = raw_edges.toDF("a", "b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges = materialize(oriented.where("high > low").distinct())
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("low").alias("root"), F.count("*").alias("degree")
            )
        )
        if not nodes.where("root < node AND degree > 1").count():
            return nodes.select("node", "root")
        raw_edges = (
            _large_star(edges, nodes) if use_large_star else _small_star(edges, nodes)
        )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_salted(
        edges, nodes.withColumnRenamed("node", "low"), ["low"], "degree", "high"
    )
    return joined.select("high", "root")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_salted(
        edges, nodes.withColumnRenamed("node", "high"), ["high"], "degree", "low"
    )
    return joined.selectExpr("if(low = root, high, low) AS handed", "root")
