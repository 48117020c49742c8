"""Connected components of a distributed edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.session import join_counted, stored_copy

FOREST_MAX_NODES = 500_000


def _root(parent: dict[int, int], x: int) -> int:
    top = x
    while parent[top] != top:
        top = parent[top]
    while parent[x] != top:
        parent[x], x = top, parent[x]
    return top


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one task by a spanning forest of stars."""
    parent: dict[int, int] = {}

    def stars() -> pa.RecordBatch:
        found = [(x, _root(parent, x)) for x in parent]
        found = [(x, top) for x, top in found if x != top]
        return pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in found], pa.int64()), pa.array([top for _, top in found], pa.int64())],
            names=["hi", "lo"],
        )

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a = _root(parent, parent.setdefault(a, a))
            b = _root(parent, parent.setdefault(b, b))
            parent[max(a, b)] = min(a, b)
        if len(parent) > FOREST_MAX_NODES:
            yield stars()
            parent.clear()
    yield stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it reaches.

    ``edges`` has two non-null BIGINT columns; direction, repeats and loops do
    not matter.  Returns ``(node, component)`` for the nodes that have an edge
    to another node; an empty table gives an empty result.

    Each task first shrinks its edges to a spanning forest, so dense groups
    never cross the network.  Then every node's neighbours are linked to its
    smallest neighbour, from the larger and the smaller side in turn, until only
    stars are left: a number of rounds logarithmic in the longest path.
    """
    a, b = edges.columns
    edges = stored_copy(
        edges.select(F.col(a).alias("a"), F.col(b).alias("b")).mapInArrow(_forest, "hi bigint, lo bigint"), "edges"
    )
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
        # In a star, every node but the smallest has one edge, and that leads to the smallest.
        links = both.groupBy("node").agg(
            F.count_if(F.col("other") < F.col("node")).alias("down"), F.count_if(F.col("other") > F.col("node")).alias("up")
        )
        if links.where("down > 1 OR (down = 1 AND up > 0)").isEmpty():
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        # The centre of a large group has most of its edges: such nodes must not be shuffled to one task.
        least = both.groupBy("node").agg(F.min("other").alias("m"), F.count("*").alias("n"))
        least = stored_copy(least.select("node", F.least("node", "m").alias("m"), "n"), "least")
        larger = (
            join_counted(both, least, "node")
            .where("other > node")
            .select(F.col("other").alias("hi"), F.col("m").alias("lo"))
            .distinct()
        )
        larger = stored_copy(larger, "edges")
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"), F.count("*").alias("n"))
        smaller = join_counted(larger, stored_copy(least, "least"), "hi").where("lo != m")
        smaller = smaller.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = stored_copy(smaller.union(least.select("hi", "m")).distinct(), "edges")
