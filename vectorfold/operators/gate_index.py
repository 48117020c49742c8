"""Route points against any number of cluster summaries, through an index of boxes.

A summary admits only points within ``alpha * sqrt(dim)`` deviations of its mean
in every dimension.  Along one dimension that is an interval.  Each interval is
filed on a grid whose cells are about as wide as itself, so it touches at most
three cells, and a point looks up one cell for each width in use.  The exact
gate then judges the few summaries found there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import VARIANCE_FLOOR, with_gate
from vectorfold.operators.summaries import MODEL_MAX_SUMMARIES, describe
from vectorfold.session import join_small, stored_copy


def best_dimension(described: DataFrame, dim: int) -> int:
    """The dimension in which the means lie widest apart for the clusters' own width."""
    spread = [
        (F.stddev_pop(F.col("centroid")[j]) / F.avg(F.col("std")[j])).alias(f"d{j}") for j in range(dim)
    ]
    found = described.agg(*spread).first()
    return max(range(dim), key=lambda j: found[j] or 0.0)


def gate_join(points: DataFrame, summaries: DataFrame, dim: int, name: str, alpha: float = 2.0,
              var_floor: float = VARIANCE_FLOOR) -> DataFrame:
    """Add column ``name``: the nearest summary that admits the point, or null.

    The result is that of :func:`vectorfold.functions.vectors.with_gate`, but
    ``summaries`` (``cluster_id, n, sum, sumsq``) is a table of any size that
    never reaches the driver.  ``points`` has one row per ``point_id``; both
    tables are read more than once.
    """
    bound = alpha * math.sqrt(dim)
    described = describe(summaries.filter("n > 1"), var_floor).select("cluster_id", "centroid", "std")
    axis = best_dimension(described, dim)
    # A little wider than the gate, so that rounding loses nothing at its edge.
    reach = F.col("std")[axis] * bound * (1 + 1e-9) + F.abs(F.col("centroid")[axis]) * 1e-12
    filed = described.withColumn("reach", reach).withColumn("width", F.pow(F.lit(2.0), F.ceil(F.log2(2 * F.col("reach")))))
    edge = lambda side: F.floor((F.col("centroid")[axis] + side * F.col("reach")) / F.col("width")).cast("double")
    cells = F.transform(F.sequence(F.lit(0), (edge(1) - edge(-1)).cast("int")), lambda i: edge(-1) + i)
    filed = filed.select("cluster_id", "centroid", "std", "width", F.explode(cells).alias("cell"))
    widths = [r.width for r in filed.select("width").distinct().collect()]
    if not widths:
        return points.withColumn(name, F.lit(None).cast("struct<distance:double,cluster_id:int>"))
    looked_up = points.select("point_id", "features", F.explode(F.array(*map(F.lit, widths))).alias("width"))
    looked_up = looked_up.withColumn("cell", F.floor(F.col("features")[axis] / F.col("width")).cast("double"))
    away = F.zip_with(F.zip_with("features", "centroid", lambda x, m: x - m), "std", lambda d, s: d / s)
    distance = F.sqrt(F.aggregate(away, F.lit(0.0), lambda total, z: total + z * z))
    admitted = (
        join_small(looked_up, filed, ["width", "cell"])
        .select("point_id", distance.alias("distance"), F.col("cluster_id").cast("int").alias("cluster_id"))
        .filter(F.col("distance") < bound)
    )
    nearest = admitted.groupBy("point_id").agg(F.min(F.struct("distance", "cluster_id")).alias(name))
    return points.join(nearest, "point_id", "left").select(*points.columns, name)


def with_summaries(points: DataFrame, summaries: DataFrame, dim: int, name: str, alpha: float = 2.0,
                   most: int = MODEL_MAX_SUMMARIES) -> DataFrame:
    """The gate by whichever way suits the number of summaries, at most ``most`` of them on the driver."""
    few = summaries.select("cluster_id", "n", "sum", "sumsq").limit(most + 1).collect()
    if len(few) > most:
        return gate_join(stored_copy(points, "points"), summaries, dim, name, alpha)
    return with_gate(points, "features", {r.cluster_id: (r.n, r["sum"], r.sumsq) for r in few}, dim, name, alpha)
