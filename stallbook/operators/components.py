"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another node by an edge (``a``, ``b``).

    Each iteration maps every node to a representative, the minimum of itself and its neighbours,
    and contracts the graph to the edges between representatives. Iterations alternate between
    natural node order, which collapses stars in one step, and hash order, which shrinks any graph
    by a constant factor on average. Even a long chain therefore takes a logarithmic number of
    progressively smaller iterations. Adjacency lists are never collected, and each component is
    labelled with an arbitrary one of its nodes.
    """
    mappings: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        representatives = materialise(_choose_representatives(edges, len(mappings)))
        mappings.append(representatives)
        for end in ("a", "b"):
            edges = edges.join(representatives.withColumnRenamed("node", end), end)
            edges = edges.drop(end).withColumnRenamed("component", end)
        edges = _deduplicate_edges(edges)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for representatives in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = representatives.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialise(undirected.filter(F.col("a") != F.col("b")).distinct())


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        priority = F.xxhash64(node_col, F.lit(iteration)) if iteration % 2 else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(node_col).alias("node"))

    symmetric_edges = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    min_key = F.least(build_sort_key("node"), F.min(build_sort_key("neighbour")))
    return symmetric_edges.groupBy("node").agg(min_key["node"].alias("component"))
