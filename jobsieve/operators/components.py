"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, and the number of iterations is polylogarithmic in component size, even for a chain.
Neighbourhoods are aggregated with min and never collected, so high-degree nodes don't cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from jobsieve.operators.joins import lookup_join
from jobsieve.workspace import materialize, observe_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges ``(a, b)`` with the smallest node of their component.

    Returns ``(node, component)`` for every node except the smallest in each component.
    """
    links = edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("lower")
    )
    stars, links = _split_off_stars(materialize(links.distinct()))
    while True:
        links, metrics = observe_metrics(
            _small_star(_large_star(links)), moved=count_if("moved")
        )
        links = materialize(links).drop("moved")
        if not metrics.get["moved"]:
            return links.unionByName(stars).withColumnRenamed("lower", "component")


def _split_off_stars(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into converged components (stars centred on their smallest node) and the rest.

    Most components are already stars and can skip the iterations that the longest chain needs.
    """
    upper_endpoints = edges.select("node", lit(True).alias("upper"))
    endpoints = upper_endpoints.union(edges.select("lower", lit(False)))
    # An internal node has an edge to a smaller node and at least one other edge.
    is_internal = bool_or("upper") & (count("*") > 1)
    internal_nodes = (
        endpoints.groupBy("node")
        .agg(is_internal.alias("knot"))
        .filter("knot")
        .select("node")
    )
    internal_edges = lookup_join(edges, internal_nodes, ["node"], "left_semi")
    active_nodes = internal_edges.select(explode(array("node", "lower")).alias("lower"))
    active_nodes = materialize(active_nodes.distinct())
    return tuple(
        lookup_join(edges, active_nodes, ["lower"], how)
        for how in ("left_anti", "left_semi")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("lower").alias("lowest")
    )
    return lookup_join(
        edges.withColumnRenamed("lower", "via"), min_neighbours, ["via"]
    ).select(
        "node",
        coalesce("lowest", "via").alias("lower"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Rewire each node and its other smaller neighbours to the node's minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    is_min_edge = col("lower") == col("lowest")
    rewired = lookup_join(edges, min_neighbours, ["node"], "inner").select(
        when(is_min_edge, col("node")).otherwise(col("lower")).alias("node"),
        col("lowest").alias("lower"),
        (col("moved") | ~is_min_edge).alias("moved"),
    )
    return rewired.groupBy("node", "lower").agg(bool_or("moved").alias("moved"))
