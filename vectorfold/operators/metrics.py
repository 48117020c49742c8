"""Quality measures of a clustering and agreement between clusterings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import distance_to, seed_hash
from vectorfold.operators.kmeans import KMeansResult

# Members per cluster that stand in for the whole cluster when estimating
# mean distances; clusters no larger than this are used whole (exact).
SILHOUETTE_SAMPLE = 2000
# Sampled rows that one pass ships to the tasks; more clusters take more passes.
SILHOUETTE_BLOCK_ROWS = 200_000


def centroid_silhouette(pts: DataFrame, result: KMeansResult) -> DataFrame:
    """Simplified silhouette per cluster.

    For a point, ``a`` is the distance to its own cluster's mean and ``b`` the
    distance to the nearest other mean; ``s = (b - a) / max(a, b)`` (0 when
    both are 0).  One scan with the means as literals, then an aggregate by
    cluster.
    """
    means = result.member_means()
    own = result.assign("features")["cluster_id"]
    dist = {c: distance_to("features", m) for c, m in means.items()}
    a = None
    for c, d in dist.items():
        a = F.when(own == F.lit(c), d) if a is None else a.when(own == F.lit(c), d)
    others = [F.when(own != F.lit(c), d) for c, d in dist.items()]
    b = others[0] if len(others) == 1 else F.least(*others)
    s = (
        F.when(b.isNull(), F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return (
        pts.select(own.alias("cluster_id"), s.alias("s"))
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n_points"), F.avg("s").alias("silhouette"))
    )


def _silhouette_batches(sample_ids, sample_x, sample_c):
    """Update each point's mean distance ``a`` to its own cluster and ``b`` to
    the nearest other one by the clusters of this sample."""
    groups = [(c, np.flatnonzero(sample_c == c)) for c in np.unique(sample_c)]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            ids, own = pdf["point_id"].to_numpy(), pdf["cluster_id"].to_numpy()
            a, b = pdf["a"].to_numpy().copy(), pdf["b"].to_numpy().copy()
            xsq = (x * x).sum(axis=1)
            for c, rows in groups:
                y = sample_x[rows]
                d = np.sqrt(np.maximum(xsq[:, None] + (y * y).sum(axis=1) - 2.0 * (x @ y.T), 0.0))
                # A point is not its own neighbour.
                same = ids[:, None] == sample_ids[rows]
                others = len(rows) - same.sum(axis=1)
                mean = np.where(others > 0, np.where(same, 0.0, d).sum(axis=1) / np.maximum(others, 1), np.nan)
                a = np.where(own == c, mean, a)
                b = np.where(own == c, b, np.fmin(b, mean))
            yield pdf.assign(a=a, b=b)

    return run


def approximate_silhouette(pts: DataFrame, result: KMeansResult, dim: int,
                           sample_size: int = SILHOUETTE_SAMPLE, seed: int = 42,
                           block_rows: int = SILHOUETTE_BLOCK_ROWS) -> DataFrame:
    """Estimated full (pairwise) silhouette per cluster.

    Mean distances to a cluster are taken over a seeded hash sample of about
    ``sample_size`` of its members (the whole cluster when it is smaller), so
    each point costs ``k * sample_size`` distances instead of ``n``.  The
    sample is shipped to the tasks in blocks of whole clusters with about
    ``block_rows`` rows each, so there may be any number of clusters.  The tasks
    compute the distances with NumPy; no pairs are materialised as rows.
    """
    labelled = pts.select("point_id", "features",
                          result.assign("features")["cluster_id"].alias("cluster_id"))
    sizes = {cid: st.n for cid, _, _, st in result.published()}
    thresholds = None
    for c, n in sizes.items():
        frac = min(1.0, sample_size / n)
        cond = F.col("cluster_id") == F.lit(c)
        t = F.lit(frac * 2**32)
        thresholds = F.when(cond, t) if thresholds is None else thresholds.when(cond, t)
    sample = labelled.filter(seed_hash(seed, F.col("point_id")) < thresholds)
    blocks: list[list[int]] = []
    room = 0
    for c, n in sorted(sizes.items()):
        if room < min(n, sample_size) or not blocks:
            blocks.append([])
            room = block_rows
        blocks[-1].append(c)
        room -= min(n, sample_size)
    scored = labelled.select("*", F.lit(float("nan")).alias("a"), F.lit(float("inf")).alias("b"))
    for block in blocks:
        rows = sample.filter(F.col("cluster_id").isin(block)).collect()
        fn = _silhouette_batches(
            np.array([r.point_id for r in rows], dtype=np.int64),
            np.array([list(r.features) for r in rows], dtype=float).reshape(len(rows), dim),
            np.array([r.cluster_id for r in rows], dtype=np.int64),
        )
        scored = scored.mapInPandas(fn, "point_id bigint, features array<double>, cluster_id int, a double, b double")
    a, b = F.col("a"), F.col("b")
    # Points alone in their cluster, and points of an only cluster, score 0.
    alone = a.isNull() | F.isnan(a) | (b == float("inf"))
    s = F.when(alone | ((a == 0) & (b == 0)), 0.0).otherwise((b - a) / F.greatest(a, b))
    scored = scored.select("cluster_id", s.alias("s"))
    per = scored.groupBy("cluster_id").agg(F.avg("s").alias("silhouette"))
    counts = pts.sparkSession.createDataFrame(list(sizes.items()), "cluster_id int, n_points bigint")
    return counts.join(F.broadcast(per), "cluster_id", "left").select(
        "cluster_id", "n_points", "silhouette")
