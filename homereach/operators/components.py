"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the smallest hash. The graph shrinks by a
constant factor regardless of its shape, so even a long chain needs only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homereach.operators.joins import skew_join
from homereach.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``(node, other)`` edges with its ``component``.

    The label is an arbitrary node in the component. Nodes with only self-loops are excluded.
    """
    edges = materialize(_symmetrize_edges(input_edges))
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        mapping = materialize(_select_merge_targets(edges, seed))
        mappings.append(mapping)
        edges = materialize(
            _symmetrize_edges(
                _relabel(_relabel(edges, mapping, "node"), mapping, "other")
            )
        )

    if not mappings:
        return edges.select("node", F.col("node").alias("component"))
    # Compose the mappings from the smallest graph back to the original, so each is joined once.
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), labels, "component")
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "other")
    backward = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    return non_loop_edges.select(F.inline(F.array(forward, backward))).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in ("node", "other")
    ]
    return edges.groupBy("node").agg(
        F.min(F.least(*candidates))["label"].alias("component")
    )


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
