"""Reference implementations of calculations that are hard to express in SQL."""

from collections import Counter
from functools import cache

import pandas as pd


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def reference_pagerank(nodes, edges: dict, iterations: int) -> dict:
    out_weights = Counter()
    for (src, _), weight in edges.items():
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (src, dst), weight in edges.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def modularity(edges: dict, left_labels: dict, right_labels: dict) -> float:
    """Return bipartite modularity: observed minus expected share of intra-community edge weight."""
    total = sum(edges.values())
    internal = 0
    left_degree = Counter()
    right_degree = Counter()
    for (src, dst), weight in edges.items():
        internal += weight * (left_labels[src] == right_labels[dst])
        left_degree[left_labels[src]] += weight
        right_degree[right_labels[dst]] += weight
    return (
        internal / total
        - sum(left_degree[c] * right_degree[c] for c in left_degree) / total**2
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outranks a negative, ties counting half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
