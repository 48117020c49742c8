"""Vector kernels written as plain Spark column expressions.

Models (centroids, cluster summaries) are small and live on the driver as
Python lists.  They are folded into the plan as literals, so a distance is an
unrolled arithmetic expression that whole-stage code generation compiles
together with the scan: points are never shuffled to meet their model.

Every sum runs over the dimensions in index order, and distances are compared
after the square root, so ties resolve the same way on every engine.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Beyond this many (summary, dimension) terms the gate runs as an Arrow kernel
# instead of an unrolled expression, whose generated code would grow with it.
GATE_MAX_TERMS = 64

# Smallest variance a cluster summary may report; the deviation floor is its
# square root, 1e-5.
VARIANCE_FLOOR = 1e-10


def is_finite_number(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def valid_vector(features: Column, dim: int) -> Column:
    """A vector can be clustered: not null, ``dim`` long, every element finite."""
    return (
        features.isNotNull()
        & (F.size(features) == dim)
        & F.forall(features, is_finite_number)
    )


def invalid_vector_reason(features: Column, dim: int) -> Column:
    """The first reason a vector cannot be clustered, or null when it can."""
    return (
        F.when(features.isNull(), F.lit("null_vector"))
        .when(F.size(features) != dim, F.lit("wrong_length"))
        .when(F.exists(features, lambda e: e.isNull()), F.lit("null_element"))
        .when(~F.forall(features, is_finite_number), F.lit("not_finite"))
    )


def seed_hash(seed, point_id: Column) -> Column:
    """Seeded, partition-independent hash of an id.

    The first 8 hex digits of ``md5('<seed>:<id>')`` read as an unsigned
    32-bit integer; for seed 42 and id 7 it is 1409445407.
    """
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), point_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def _num(v: float) -> str:
    """A double as Spark SQL literal text (exact: shortest round-trip form)."""
    v = float(v)
    if not math.isfinite(v):
        raise ValueError("model values must be finite")
    return f"({v!r}D)"


def _ref(features: str) -> str:
    """SQL text naming a column; dotted paths are quoted part by part."""
    return ".".join(f"`{part}`" for part in features.split("."))


def squared_distance_sql(features: str, centre: Sequence[float]) -> str:
    """SQL text: sum over dimensions, in index order, of squared differences."""
    x = _ref(features)
    terms = [f"(({x}[{j}] - {_num(c)}) * ({x}[{j}] - {_num(c)}))" for j, c in enumerate(centre)]
    return "(" + " + ".join(terms) + ")"


def distance_sql(features: str, centre: Sequence[float]) -> str:
    return f"sqrt({squared_distance_sql(features, centre)})"


def distance_to(features: str, centre: Sequence[float]) -> Column:
    """Euclidean distance from the vector column ``features`` to a literal centre.

    Kernels are built as SQL text and parsed once, which keeps plan
    construction cheap however many centres and dimensions there are.
    """
    return F.expr(distance_sql(features, centre))


def _least_sql(items: list[str]) -> str:
    return items[0] if len(items) == 1 else "least(" + ", ".join(items) + ")"


def nearest_centroid_sql(features: str, centroids: Mapping[int, Sequence[float]]) -> str:
    if not centroids:
        raise ValueError("a model needs at least one centre")
    items = [
        f"named_struct('distance', {distance_sql(features, vec)}, 'cluster_id', {int(cid)})"
        for cid, vec in sorted(centroids.items())
    ]
    return _least_sql(items)


def nearest_centroid(features: str, centroids: Mapping[int, Sequence[float]]) -> Column:
    """``struct(distance, cluster_id)`` of the nearest centre.

    Equal distances go to the lowest cluster id, because the struct orders by
    distance first and cluster id second.
    """
    return F.expr(nearest_centroid_sql(features, centroids))


def describe_summary(n: int, total: Sequence[float], total_sq: Sequence[float],
                     var_floor: float = VARIANCE_FLOOR) -> tuple[list[float], list[float]]:
    """Mean and floored population deviation of a summary ``(N, SUM, SUMSQ)``."""
    mean = [s / n for s in total]
    std = [math.sqrt(max(var_floor, q / n - m * m)) for q, m in zip(total_sq, mean)]
    return mean, std


def mahalanobis_sql(features: str, mean: Sequence[float], std: Sequence[float]) -> str:
    """SQL text of the diagonal Mahalanobis distance to a summary's mean."""
    x = _ref(features)
    terms = []
    for j, (m, s) in enumerate(zip(mean, std)):
        z = f"(({x}[{j}] - {_num(m)}) / {_num(s)})"
        terms.append(f"({z} * {z})")
    return "sqrt(" + " + ".join(terms) + ")"


def gate_nearest_sql(features: str, summaries: Mapping[int, tuple], dim: int,
                     alpha: float = 2.0, var_floor: float = VARIANCE_FLOOR) -> str:
    bound = alpha * math.sqrt(dim)
    items = []
    for cid, (n, total, total_sq) in sorted(summaries.items()):
        if n <= 1:
            continue
        mean, std = describe_summary(n, total, total_sq, var_floor)
        dist = mahalanobis_sql(features, mean, std)
        items.append(
            f"CASE WHEN {dist} < {_num(bound)} THEN "
            f"named_struct('distance', {dist}, 'cluster_id', {int(cid)}) END"
        )
    if not items:
        return "CAST(NULL AS STRUCT<distance: DOUBLE, cluster_id: INT>)"
    return _least_sql(items)


def gate_nearest(features: str, summaries: Mapping[int, tuple], dim: int,
                 alpha: float = 2.0, var_floor: float = VARIANCE_FLOOR) -> Column:
    """``struct(distance, cluster_id)`` of the nearest admitting summary, or null.

    ``summaries`` maps a cluster id to ``(N, SUM, SUMSQ)``.  A summary admits a
    point when N is not 1 and the Mahalanobis distance is strictly below
    ``alpha * sqrt(dim)``; the smallest distance wins, then the lowest id.
    For many summaries prefer :func:`with_gate`, which computes each distance
    once.
    """
    return F.expr(gate_nearest_sql(features, summaries, dim, alpha, var_floor))


def with_gate(df, features: str, summaries: Mapping[int, tuple], dim: int, name: str,
              alpha: float = 2.0, var_floor: float = VARIANCE_FLOOR):
    """Add column ``name``: the nearest admitting summary as in :func:`gate_nearest`.

    The distances are first projected as their own columns and the gate reads
    them, so each distance is computed once and the generated code stays small
    however many summaries there are.
    """
    bound = alpha * math.sqrt(dim)
    usable = [(cid, s) for cid, s in sorted(summaries.items()) if s[0] > 1]
    if not usable:
        return df.withColumn(name, F.expr("CAST(NULL AS STRUCT<distance: DOUBLE, cluster_id: INT>)"))
    if len(usable) * dim > GATE_MAX_TERMS:
        from vectorfold.operators.arrow_kernels import NEAREST_TYPE, gate_batches

        ids = np.array([cid for cid, _ in usable], dtype=np.int32)
        described = [describe_summary(n, t, q, var_floor) for _, (n, t, q) in usable]
        means = np.array([m for m, _ in described], dtype=np.float64)
        stds = np.array([s for _, s in described], dtype=np.float64)
        fn = gate_batches(features, name, ids, means, stds, bound, dim)
        schema = df.schema.simpleString()[len("struct<"):-1]
        return df.mapInArrow(fn, f"struct<{schema},{name}:{NEAREST_TYPE}>")
    cols = []
    for i, (cid, (n, total, total_sq)) in enumerate(usable):
        mean, std = describe_summary(n, total, total_sq, var_floor)
        cols.append(F.expr(mahalanobis_sql(features, mean, std)).alias(f"_{name}_d{i}"))
    staged = df.select("*", *cols)
    items = [
        f"CASE WHEN `_{name}_d{i}` < {_num(bound)} THEN "
        f"named_struct('distance', `_{name}_d{i}`, 'cluster_id', {int(cid)}) END"
        for i, (cid, _) in enumerate(usable)
    ]
    gate = F.expr(_least_sql(items))
    return staged.withColumn(name, gate).drop(*[f"_{name}_d{i}" for i in range(len(usable))])


def hof_distance(features: Column, centre: Column) -> Column:
    """Euclidean distance between two array columns (a model read from a table).

    Used where the centre differs per row, such as per-group models joined in;
    the sum runs in index order like the literal kernel.
    """
    squares = F.zip_with(features, centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))
