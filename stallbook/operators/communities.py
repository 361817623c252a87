"""Community detection in bipartite graphs by modularity maximisation (Barber, 2007)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.session import materialise

# Convergence tolerance: smaller modularity gains are treated as rounding error.
_MIN_MODULARITY_GAIN = 1e-9


def bipartite_communities(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``community`` of each left and right ``node``, given (left, right, weight) edges.

    Each right node starts in its own community. The two sides alternate, moving each node to the
    community with the highest modularity gain; there are no edges within a side, so all its nodes
    can move at once. Single-node moves leave many tiny communities, so these are merged with their
    closest neighbours between steps. Iteration stops when modularity no longer improves. Integer
    weights make the result deterministic.
    """
    edges = materialise(edges.toDF("left", "right", "weight"))
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    right = _degrees(edges, "right").withColumn("community", F.col("node"))
    left = _assign_best_communities(edges, "left", "right", right, total_weight)
    best_modularity = _modularity(edges, left, right, total_weight)
    while True:
        reassigned = _assign_best_communities(
            edges, "right", "left", left, total_weight
        )
        next_right = _merge_neighbours(edges, left, reassigned, total_weight)
        next_left = _assign_best_communities(
            edges, "left", "right", next_right, total_weight
        )
        modularity = _modularity(edges, next_left, next_right, total_weight)
        if modularity < best_modularity + _MIN_MODULARITY_GAIN:
            return left.drop("degree"), right.drop("degree")
        left = next_left
        right = next_right
        best_modularity = modularity


def _without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that ``df`` is not broadcast.

    Each iteration runs over a dozen joins, and each broadcast would collect nodes to the driver.
    """
    return df.hint("merge")


def _modularity(
    edges: DataFrame, left: DataFrame, right: DataFrame, total_weight: float
) -> float:
    """Return the intra-community share of edge weight minus its null-model expectation."""
    internal_weights = (
        _with_endpoint_communities(edges, left, right)
        .filter(F.col("a") == F.col("b"))
        .select("weight")
    )
    null_model_terms = _community_weights(left, right, total_weight).select(
        -F.col("left") * F.col("right")
    )
    return (
        internal_weights.union(null_model_terms).agg(F.sum("weight")).first()[0] or 0
    ) / total_weight


def _with_endpoint_communities(
    edges: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Add the communities of each edge's left and right endpoints as ``a`` and ``b``."""
    with_left = edges.join(
        _without_broadcast(left.select("node", "community").toDF("left", "a")), "left"
    )
    return with_left.join(
        _without_broadcast(right.select("node", "community").toDF("right", "b")),
        "right",
    )


def _community_weights(
    left: DataFrame, right: DataFrame, total_weight: float
) -> DataFrame:
    """Return each community's ``left`` share of the total weight and its raw ``right`` weight."""
    nodes = left.withColumn("on_left", F.lit(True)).union(
        right.withColumn("on_left", F.lit(False))
    )
    return nodes.groupBy("community").agg(
        (
            F.sum(F.when(F.col("on_left"), F.col("degree")).otherwise(0)) / total_weight
        ).alias("left"),
        F.sum(F.when(F.col("on_left"), 0).otherwise(F.col("degree"))).alias("right"),
    )


def _degrees(edges: DataFrame, side: str) -> DataFrame:
    return edges.groupBy(side).agg(F.sum("weight")).toDF("node", "degree")


def _argmax(candidate_col: str, gain: Column) -> Column:
    """Return the ``candidate_col`` value with the highest gain; ties go to the smallest value."""
    return F.min(F.struct(-gain, candidate_col))[candidate_col]


def _assign_best_communities(
    edges: DataFrame,
    side: str,
    other_side: str,
    other_nodes: DataFrame,
    total_weight: float,
) -> DataFrame:
    """Assign each node on one side to its best community, holding the other side fixed."""
    degree_shares = other_nodes.groupBy("community").agg(
        (F.sum("degree") / total_weight).alias("mass")
    )
    candidates = (
        edges.join(
            _without_broadcast(other_nodes.withColumnRenamed("node", other_side)),
            other_side,
        )
        .groupBy(F.col(side).alias("node"), "community")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = lookup_join(
        candidates, _without_broadcast(degree_shares), ["community"]
    )
    candidates = lookup_join(
        candidates, _without_broadcast(_degrees(edges, side)), ["node"]
    )
    best_community = _argmax(
        "community", F.col("weight") - F.col("degree") * F.col("mass")
    )
    return materialise(
        candidates.groupBy("node", "degree").agg(best_community.alias("community"))
    )


def _merge_neighbours(
    edges: DataFrame, left: DataFrame, right: DataFrame, total_weight: float
) -> DataFrame:
    """Relabel ``right`` by merging communities with their highest-gain neighbours.

    Mutual best neighbours are merged. A community that no other selects joins its best neighbour.
    """
    community_weights = _community_weights(left, right, total_weight)
    community_edges = (
        _with_endpoint_communities(edges, left, right)
        .filter(F.col("a") != F.col("b"))
        .selectExpr("stack(2, a, b, b, a) as (a, b)", "weight")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )
    for end in ("a", "b"):
        endpoint_weights = community_weights.toDF(end, f"{end}_left", f"{end}_right")
        community_edges = lookup_join(
            community_edges, _without_broadcast(endpoint_weights), [end]
        )
    gain = F.expr("weight - (a_left * b_right + b_left * a_right)")
    best_neighbours = materialise(
        community_edges.filter(gain > 0).groupBy("a").agg(_argmax("b", gain).alias("b"))
    )

    merge_targets = best_neighbours.select(
        F.col("b").alias("a"), F.lit(True).alias("is_chosen")
    ).distinct()
    a, b, c, d = map(F.col, "abcd")
    # Follow best neighbours for three hops from a. If b and c are mutual, use the smaller label.
    target = F.when(b == d, F.least(b, c)).otherwise(b)
    label_mapping = (
        best_neighbours.join(_without_broadcast(best_neighbours.toDF("b", "c")), "b")
        .join(_without_broadcast(best_neighbours.toDF("c", "d")), "c")
        .join(_without_broadcast(merge_targets), "a", "left")
        .filter((a == c) | F.col("is_chosen").isNull())
        .select(a.alias("community"), target.alias("target"))
    )
    with_targets = lookup_join(
        right, _without_broadcast(label_mapping), ["community"], "left"
    )
    return materialise(
        with_targets.select(
            "node", "degree", F.coalesce("target", "community").alias("community")
        )
    )
