"""Weighted PageRank with one join and one aggregation per iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.session import materialise

# Number of iterations between checkpoints. These iterations reuse one shuffle of the edges.
CHECKPOINT_INTERVAL = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a ``score`` per distinct ``node`` from edges (``sender``, ``receiver``, ``weight``).

    Dangling nodes (those with no outgoing edges) distribute their score evenly over all nodes.
    Their total is tracked by a virtual node with a null id, which receives whatever they receive
    and links to every node. This avoids a separate action to sum that total in each iteration.
    """
    out_weights = edges.groupBy("sender").agg(F.sum("weight").alias("sent"))
    nodes = materialise(
        nodes.join(
            out_weights.withColumnRenamed("sender", "node"), "node", "left"
        ).select("node", F.col("sent").isNull().alias("idle"))
    )
    node_count, dangling_count = nodes.agg(F.count("*"), F.count_if("idle")).first()
    uniform_share = 1 / max(node_count, 1)
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)

    def get_base_score(node_col: str) -> Column:
        return F.when(
            F.col(node_col).isNull(), dangling_count * uniform_share
        ).otherwise(uniform_share)

    normalised_edges = (
        lookup_join(edges, out_weights, ["sender"])
        .join(nodes.withColumnRenamed("node", "receiver"), "receiver")
        .select(
            "sender",
            "receiver",
            "idle",
            (F.col("weight") / F.col("sent")).alias("share"),
        )
        .union(nodes.select(virtual_node, "node", "idle", F.lit(uniform_share)))
    )
    receivers = F.when(F.col("idle"), F.array("receiver", virtual_node)).otherwise(
        F.array("receiver")
    )
    transitions = materialise(
        normalised_edges.select(
            "sender", F.explode(receivers).alias("receiver"), "share"
        )
    )

    all_nodes = nodes.select("node").union(
        nodes.sparkSession.range(1).select(virtual_node)
    )
    scores = all_nodes.withColumn("score", get_base_score("node"))
    incoming_score = F.sum(F.col("share") * F.coalesce("score", F.lit(0.0)))
    score = (1 - damping) * get_base_score("receiver") + damping * incoming_score
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialise(scores)
        contributions = transitions.join(
            scores, F.col("sender").eqNullSafe(F.col("node")), "left"
        )
        scores = contributions.groupBy("receiver").agg(score).toDF("node", "score")
    return scores.filter(F.col("node").isNotNull())
