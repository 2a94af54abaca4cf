"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.skew import skew_aware_join
from crowdgauge.sources.files import materialize


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Set each `node`'s `label` to the node with the lowest hash among itself and its neighbours."""
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS lower"
    )
    return endpoints.groupBy("node").agg(F.expr("min(lower).node AS label"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `node_col` with their labels, leaving unlabelled nodes unchanged."""
    joined = skew_aware_join(df, labels.toDF(node_col, "_label"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def connected_components(
    edges: DataFrame,
    choose_labels: Callable[[DataFrame, int], DataFrame] = _choose_representatives,
) -> DataFrame:
    """Assign each `node` of the edges (`a`, `b`) a `label` identifying its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each pass merges every
    node into the one with the lowest hash in its neighbourhood. That shrinks even a long chain by
    a constant factor, so the number of passes is logarithmic and their total cost is a small
    multiple of the first. No step collects a component or a node's neighbours in a single task.

    `choose_labels` computes each pass's labels. It may assign a node any label from its component.
    """
    labels_by_pass = []
    while True:
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        labels = materialize(choose_labels(edges, len(labels_by_pass)))
        labels_by_pass.append(labels)
        edges = _relabel(_relabel(edges, "a", labels), "b", labels)

    result = labels_by_pass.pop() if labels_by_pass else edges.toDF("node", "label")
    for labels in reversed(labels_by_pass):
        result = _relabel(labels, "label", result)
    return result
