"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from nightbook.llm.frames import stored


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Map each ``node`` in the edge list (columns ``a`` and ``b``) to its component's ``root``.

    Each iteration draws a new pseudo-random node order, labels every node with the minimum of its
    neighbourhood, and merges nodes with the same label. This shrinks even a path graph
    geometrically, and needs only aggregations and joins even for high-degree nodes. Scheduling
    overhead would dominate the last few iterations, so a single-task union-find takes over once at
    most ``max_local_edges`` edges remain.
    """
    edges = stored(edges.select("a", "b").filter("a <> b"))
    label_history = []
    while edges.count() > max_local_edges:
        seed = lit(len(label_history))
        endpoints = [
            struct(xxhash64(seed, side), col(side).alias("node")) for side in "ab"
        ]
        candidates = edges.select(explode(array("a", "b")), least(*endpoints)).toDF(
            "node", "first"
        )
        labels = stored(
            candidates.groupBy("node").agg(F.min("first").node.alias("root"))
        )
        label_history.append(labels)
        contracted = rename(rename(edges, "a", labels), "b", labels).filter("a <> b")
        normalized = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = stored(normalized.distinct())
    roots = edges.coalesce(1).mapInArrow(_union_find, "node long, root long")
    for labels in reversed(label_history):
        roots = rename(labels, "root", roots)
    return roots


def rename(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their roots, leaving ids not in ``roots`` unchanged."""
    joined = df.join(
        roots.select("node", "root").toDF(column, "new_name"), column, "left"
    )
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if nodes := list(parents):
        yield pa.record_batch({"node": nodes, "root": list(map(find_root, nodes))})
