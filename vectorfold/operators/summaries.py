"""Cluster summaries ``(N, SUM, SUMSQ)``: the compact form BFR keeps.

Summaries of disjoint member sets add element-wise, so they are built with
map-side partial aggregation and merged by a second aggregation.  A routing
model of up to ``MODEL_MAX_SUMMARIES`` summaries is collected to the driver and
folded into the plan; more are joined as a table (``gate_index``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import VARIANCE_FLOOR

Summary = tuple[int, list[float], list[float]]

# Up to this many summaries become a model folded into the plan; more are joined as a table.
MODEL_MAX_SUMMARIES = 10_000


def summarize(members: DataFrame, keys: Sequence[str], dim: int,
              features: str = "features") -> DataFrame:
    """N, per-dimension SUM and SUMSQ per group: ``keys..., n, sum, sumsq``."""
    x = F.col(features)
    return members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x.getItem(j)) for j in range(dim)]).alias("sum"),
        F.array(*[F.sum(x.getItem(j) * x.getItem(j)) for j in range(dim)]).alias("sumsq"),
    )


def merge_summaries(base: DataFrame, delta: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Add two summary tables element-wise by key."""
    return add_summaries(base.select(*keys, "n", "sum", "sumsq").unionByName(
        delta.select(*keys, "n", "sum", "sumsq")), keys, dim)


def add_summaries(parts: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Add up the summaries of disjoint member sets by key."""
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.array(*[F.sum(F.col("sum").getItem(j)) for j in range(dim)]).alias("sum"),
        F.array(*[F.sum(F.col("sumsq").getItem(j)) for j in range(dim)]).alias("sumsq"),
    )


def describe(summaries: DataFrame, var_floor: float = VARIANCE_FLOOR) -> DataFrame:
    """Mean and floored population deviation per dimension, next to the keys.

    ``std_j = sqrt(max(var_floor, SUMSQ_j / N - (SUM_j / N)^2))``.
    """
    n = F.col("n")
    centroid = F.transform("sum", lambda s: s / n)
    std = F.zip_with(
        "sum", "sumsq",
        lambda s, q: F.sqrt(F.greatest(F.lit(var_floor), q / n - (s / n) * (s / n))),
    )
    keys = [c for c in summaries.columns if c not in ("n", "sum", "sumsq")]
    return summaries.select(*keys, "n", centroid.alias("centroid"), std.alias("std"))


def collect_summaries(summaries: DataFrame, key: str = "cluster_id") -> dict[int, Summary]:
    """A summary table as ``{cluster_id: (N, SUM, SUMSQ)}`` on the driver."""
    rows = summaries.select(key, "n", "sum", "sumsq").collect()
    return {
        int(r[key]): (int(r.n), [float(v) for v in r["sum"]], [float(v) for v in r.sumsq])
        for r in rows
    }


def add_summary(a: Summary, b: Summary) -> Summary:
    return (a[0] + b[0], [x + y for x, y in zip(a[1], b[1])], [x + y for x, y in zip(a[2], b[2])])
