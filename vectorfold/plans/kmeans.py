"""k-means jobs over the current points of the typed vector table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfold.operators.kmeans import (
    BFR_KMEANS_RULE, KMeansResult, farthest_first, kmeans, lloyd, with_nearest,
)
from vectorfold.operators.metrics import approximate_silhouette, centroid_silhouette
from vectorfold.operators.quantiles import coordinate_quantiles
from vectorfold.operators.sampling import in_hash_sample
from vectorfold.plans.common import DIM, LATE_CUTOFF, current_model, points, wall_time
from vectorfold.session import join_small, scratch_path, stored_copy
from vectorfold.sources.feature_vectors import normalise_source

K = 7
QUARTILES = [0.25, 0.75]


def fit(spark: SparkSession, folder: str, k: int = K, **rule) -> tuple[DataFrame, KMeansResult]:
    """k-means on the current points: ``(points, result)``.

    The points are stored first, so that labelling them later does not choose
    the latest vectors anew.
    """
    pts = stored_copy(points(spark, folder).select("point_id", "features"), "current_points")
    return pts, kmeans(pts, k, DIM, **rule)[0]


def fit_model(spark: SparkSession, folder: str) -> KMeansResult:
    """The k = 7 model alone, for jobs that do not need the points again."""
    return kmeans(points(spark, folder).select("point_id", "features"), K, DIM)[0]


def labels_of(pts: DataFrame, result: KMeansResult) -> DataFrame:
    """``(point_id, cluster_id)`` of the final assignment: a map, no shuffle."""
    return pts.select("point_id", result.assign("features")["cluster_id"].alias("cluster_id"))


def model_table(spark: SparkSession, result: KMeansResult) -> DataFrame:
    """The fitted model: cluster_id, n_points, centroid, iterations."""
    rows = [(cid, st.n, [float(v) for v in centre], result.iterations)
            for cid, _, centre, st in result.published()]
    return spark.createDataFrame(
        rows, "cluster_id int, n_points bigint, centroid array<double>, iterations int")


def farthest_first_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """The k = 7 farthest-first seeds of the current points."""
    pts = points(spark, folder)
    seeds = farthest_first(pts, K, 42)[None]
    return spark.createDataFrame(
        [(s.seed_no, s.point_id, s.features) for s in seeds],
        "seed_no int, point_id bigint, features array<double>")


def kmeans_vector_labels(spark: SparkSession, folder: str) -> DataFrame:
    """k = 7 labels of the current points, written as a table keyed by point_id."""
    pts, result = fit(spark, folder)
    path = scratch_path(spark, "kmeans_labels")
    labels_of(pts, result).write.parquet(path)
    return spark.read.parquet(path)


def is_extreme(pts: DataFrame, fence: float = 3.0) -> Column:
    """True for points with a coordinate more than ``fence`` interquartile ranges outside the quartiles of ``pts``."""
    return beyond_fences(coordinate_quantiles(pts, DIM, QUARTILES), fence)


def beyond_fences(quartiles: list[list[float]], fence: float = 3.0) -> Column:
    """True for points with a coordinate more than ``fence`` interquartile ranges outside its ``quartiles``."""
    extreme = F.lit(False)
    for j, (q1, q3) in enumerate(quartiles):
        x, reach = F.col("features")[j], fence * (q3 - q1)
        extreme = extreme | (x < q1 - reach) | (x > q3 + reach)
    return extreme


def kmeans_without_extremes(spark: SparkSession, folder: str, k: int = K, fence: float = 3.0) -> DataFrame:
    """k = 7 labels after setting extreme points aside, written as a table.

    Farthest-first seeding picks outliers first, which leaves nearly all points
    in one cluster.  So extreme points get -1 and take no part.
    """
    pts = stored_copy(points(spark, folder).select("point_id", "features"), "current_points")
    extreme = is_extreme(pts, fence)
    kept = pts.filter(~extreme)
    label = F.lit(-1)
    if not kept.isEmpty():
        result, _ = kmeans(kept, k, DIM)
        label = F.when(extreme, label).otherwise(result.assign("features")["cluster_id"])
    return stored_copy(pts.select("point_id", label.cast("int").alias("cluster_id")), "kmeans_labels")


def kmeans_vector_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The k = 7 model: centres, sizes and iterations run."""
    result = fit_model(spark, folder)
    return model_table(spark, result)


def kmeans_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many current points each of the 7 clusters holds."""
    result = fit_model(spark, folder)
    return model_table(spark, result).select("cluster_id", "n_points")


def kmeans_sse_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squared distances to the member mean, per cluster.

    It comes from the last pass's N, SUM and SUMSQ, so no extra scan is needed.
    """
    result = fit_model(spark, folder)
    rows = [(cid, st.n, st.sse()) for cid, _, _, st in result.published()]
    return spark.createDataFrame(rows, "cluster_id int, n_points bigint, sse double")


def kmeans_bfr_stop_rule(spark: SparkSession, folder: str) -> DataFrame:
    """k = 7 labels under the early stop of the one-pass method's inner runs."""
    pts, result = fit(spark, folder, **BFR_KMEANS_RULE)
    return labels_of(pts, result)


def kmeans_elbow(spark: SparkSession, folder: str, ks=range(2, 11)) -> DataFrame:
    """Total within-cluster error for k = 2..10 to choose k.

    Farthest-first seeds of a smaller k are a prefix of those of a larger k,
    so one traversal serves every k; the nine Lloyd runs then share each pass
    over the points (a row per point and run inside the scanning stage).
    """
    ks = list(ks)
    pts = points(spark, folder).select("point_id", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeds = farthest_first(pts, max(ks), 42)[None]
        init = {k: {s.seed_no: s.features for s in seeds[:k]} for k in ks}
        runs = pts.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
        results = lloyd(runs, init, DIM, run_col="k")
    finally:
        pts.unpersist()
    rows = [(k, len(r.stats), r.iterations, r.total_sse()) for k, r in sorted(results.items())]
    return spark.createDataFrame(rows, "k int, n_clusters int, iterations int, total_sse double")


def kmeans_seed_restarts(spark: SparkSession, folder: str, seeds=range(1, 6)) -> DataFrame:
    """k = 7 from five differently seeded first centres; the lowest error wins.

    The five runs share every pass over the points.  Runs that end in the same
    clusters tie, whatever the last digits of their errors; the smallest seed
    of them is chosen.
    """
    seeds = list(seeds)
    pts = points(spark, folder).select("point_id", "features")
    runs = pts.withColumn("seed", F.explode(F.array(*[F.lit(s) for s in seeds])))
    runs = runs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        picked = farthest_first(runs, K, {s: s for s in seeds}, run_col="seed")
        init = {s: {x.seed_no: x.features for x in picked[s]} for s in seeds}
        results = lloyd(runs, init, DIM, run_col="seed", persist=False)
    finally:
        runs.unpersist()
    sse = {s: results[s].total_sse() for s in seeds}
    clusters = {s: sorted((c.min_id, c.n) for c in results[s].stats.values()) for s in seeds}
    lowest = min(seeds, key=sse.get)
    best = min(s for s in seeds if clusters[s] == clusters[lowest])
    rows = [(s, sse[s], s == best) for s in seeds]
    return spark.createDataFrame(rows, "seed int, total_sse double, chosen boolean")


def kmeans_per_source(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """A separate k = 3 clustering per normalised producer, all in one job.

    Every pass serves all producers at once: each producer's model is joined
    in by a broadcast of a table with one row per producer, and the statistics
    are aggregated by (producer, cluster).  A producer holding a large share
    of the rows is aggregated map-side like any other.
    """
    pts = (
        points(spark, folder)
        .filter(F.col("source").isNotNull())
        .select(normalise_source(F.col("source")).alias("source"), "point_id", "features")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        seeds = farthest_first(pts, k, 42, run_col="source")
        init = {src: {s.seed_no: s.features for s in ss} for src, ss in seeds.items()}
        results = lloyd(pts, init, DIM, run_col="source", persist=False)
    finally:
        pts.unpersist()
    model = {"_near": {src: r.centroids for src, r in results.items()}}
    scored = with_nearest(pts, "features", model, "source")
    mapping = spark.createDataFrame(
        [(src, old, new) for src, r in results.items() for old, new in r.renumber.items()],
        "source string, _old int, cluster_id int")
    return join_small(
        scored.select("source", "point_id", F.col("_near.cluster_id").alias("_old")),
        mapping, ["source", "_old"], "left",
    ).select("source", "point_id", "cluster_id")


def kmeans_per_source_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many current points each cluster of each producer holds."""
    return kmeans_per_source(spark, folder).groupBy("source", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"))


def kmeans_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the current saved model on the current points, keeping its numbers."""
    pts = points(spark, folder).select("point_id", "features")
    start = current_model(spark, folder)
    result = lloyd(pts, {None: start}, DIM, renumber=False)[None]
    return model_table(spark, result)


def kmeans_sample_fit_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k = 7 on the seeded 10% sample, then label every current point."""
    pts = stored_copy(points(spark, folder).select("point_id", "features"), "current_points")
    sample = pts.filter(in_hash_sample(F.col("point_id")))
    result, _ = kmeans(sample, K, DIM)
    return labels_of(pts, result)


def kmeans_fit_early_score_late(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k = 7 on points measured before the cut-off; score the later ones."""
    pts = stored_copy(points(spark, folder).select("point_id", "sent_at", "features"), "current_points")
    early = pts.filter(F.col("sent_at") < wall_time(LATE_CUTOFF)).select("point_id", "features")
    result, _ = kmeans(early, K, DIM)
    near = result.assign("features")
    return pts.filter(F.col("sent_at") >= wall_time(LATE_CUTOFF)).select(
        "point_id", near["cluster_id"].alias("cluster_id"), near["distance"].alias("distance"))


def simplified_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Centroid-based silhouette per cluster of the k = 7 clustering."""
    pts, result = fit(spark, folder)
    return centroid_silhouette(pts, result)


def approx_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated pairwise silhouette per cluster of the k = 7 clustering."""
    pts, result = fit(spark, folder)
    return approximate_silhouette(pts, result, DIM)
