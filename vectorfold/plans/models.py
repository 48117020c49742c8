"""Jobs that score the current points against saved centroid models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorfold.functions.vectors import distance_to, nearest_centroid
from vectorfold.operators.assign import assign_model
from vectorfold.operators.kmeans import with_nearest
from vectorfold.operators.assign import centroid_distances as distances_to_centres
from vectorfold.plans.vectors import LATEST_VALID_VECTORS_SQL as _POINTS_SQL
from vectorfold.plans.common import (
    CURRENT_MODEL, DIM, PREVIOUS_MODEL, current_model, points, saved, vectors,
)
from vectorfold.sources.feature_vectors import normalise_source, valid_rows
from vectorfold.sources.models import latest_centres, load_model, load_usable_models, usable_model_names


def centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every current point to every centre of the current model."""
    return distances_to_centres(points(spark, folder), current_model(spark, folder))


def assign_current(rows: DataFrame, spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """``point_id, *more, cluster_id, distance`` by the current model, however many centres it has."""
    centres = latest_centres(saved(spark, folder).filter(F.col("model_name") == CURRENT_MODEL))
    return assign_model(rows, centres, DIM, keep=["point_id", *more])


def nearest_saved_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Every current point with its nearest centre of the current model."""
    return assign_current(points(spark, folder), spark, folder)


def assign_every_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest centre of every usable saved model, for every current point.

    All models are scored in the single scan of the points: each row carries
    one ``(model, cluster, distance)`` per model, then is exploded.
    """
    models = load_usable_models(saved(spark, folder), DIM)
    names = sorted(models)
    cols = {f"_m{i}": {None: models[n]} for i, n in enumerate(names)}
    scored = with_nearest(points(spark, folder).select("point_id", "features"), "features", cols, None)
    per_model = [
        F.struct(F.lit(n).alias("model_name"), F.col(f"_m{i}.cluster_id").alias("cluster_id"),
                 F.col(f"_m{i}.distance").alias("distance"))
        for i, n in enumerate(names)
    ]
    return (
        scored.select("point_id", F.inline(F.array(*per_model)))
        .select("model_name", "point_id", "cluster_id", "distance")
    )


def model_drift_match(spark: SparkSession, folder: str) -> DataFrame:
    """For each current-model centre, the nearest previous-model centre and
    how far it moved."""
    tbl = saved(spark, folder)
    previous = load_model(tbl, PREVIOUS_MODEL)
    near = nearest_centroid("centroid", previous)
    return (
        latest_centres(tbl.filter(F.col("model_name") == CURRENT_MODEL))
        .select(
            F.col("cluster_id"),
            near["cluster_id"].alias("match_id"),
            near["distance"].alias("distance"),
        )
    )


def centroid_separation(spark: SparkSession, folder: str) -> DataFrame:
    """All pairwise centre distances within each usable saved model.

    Each centre row carries the distances to the higher-numbered centres of
    its own model, which are literals: k(k-1)/2 rows per model, no join.
    """
    tbl = saved(spark, folder)
    models = load_usable_models(tbl, DIM)
    pairs = None
    for name, centres in sorted(models.items()):
        for a in sorted(centres):
            items = [
                F.struct(F.lit(int(b)).alias("cluster_b"), distance_to("centroid", centres[b]).alias("distance"))
                for b in sorted(centres) if b > a
            ]
            if not items:
                continue
            cond = (F.col("model_name") == F.lit(name)) & (F.col("cluster_id") == F.lit(int(a)))
            pairs = F.when(cond, F.array(*items)) if pairs is None else pairs.when(cond, F.array(*items))
    rows = latest_centres(tbl).join(usable_model_names(tbl, DIM), "model_name", "left_semi")
    if pairs is None:
        return rows.select("model_name", F.col("cluster_id").alias("cluster_a"),
                           F.lit(None).cast("int").alias("cluster_b"),
                           F.lit(None).cast("double").alias("distance")).limit(0)
    return (
        rows.select("model_name", F.col("cluster_id").alias("cluster_a"), pairs.alias("p"))
        .select("model_name", "cluster_a", F.inline(F.coalesce("p", F.array().cast(
            "array<struct<cluster_b:int,distance:double>>"))))
    )


def distance_outliers_top100(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The points farthest from every centre of the current model.

    A top-k: each partition keeps its own best ``top`` rows before the final
    merge, so no full sort happens.
    """
    scored = assign_current(points(spark, folder), spark, folder).withColumnRenamed("distance", "d_min")
    best = scored.orderBy(F.col("d_min").desc(), F.col("point_id").asc()).limit(top)
    w = Window.orderBy(F.col("d_min").desc(), F.col("point_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "point_id", "cluster_id", "d_min")


def approx_cluster_radius_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of distance to the nearest centre, per centre,
    from mergeable quantile sketches in one pass."""
    scored = assign_current(points(spark, folder), spark, folder)
    q = F.percentile_approx("distance", F.array(F.lit(0.5), F.lit(0.95)), 10000)
    return (
        scored.groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n_points"), q.alias("q"))
        .select("cluster_id", "n_points", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def approx_distinct_points_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct point ids per centre over every valid row, from
    HyperLogLog sketches merged across partitions."""
    rows = valid_rows(vectors(spark, folder), DIM)
    scored = assign_current(rows, spark, folder)
    return scored.groupBy("cluster_id").agg(
        F.approx_count_distinct("point_id", 0.005).cast("bigint").alias("n_points"))


def moved_between_models(spark: SparkSession, folder: str) -> DataFrame:
    """How many current points change cluster between the previous and the
    current model (which share cluster numbers); one scan, two kernels."""
    tbl = saved(spark, folder)
    old = nearest_centroid("features", load_model(tbl, PREVIOUS_MODEL))["cluster_id"]
    new = nearest_centroid("features", load_model(tbl, CURRENT_MODEL))["cluster_id"]
    return points(spark, folder).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(old != new).alias("n_moved"),
    )


def source_cluster_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Current points per normalised producer and nearest current-model centre,
    with each pair's share of the producer's points."""
    scored = assign_current(points(spark, folder), spark, folder, "source")
    counts = (
        scored.groupBy(normalise_source(F.col("source")).alias("source"), "cluster_id")
        .agg(F.count(F.lit(1)).alias("n_points"))
    )
    w = Window.partitionBy("source")
    return counts.withColumn("share", F.col("n_points") / F.sum("n_points").over(w))


# Expected result in DuckDB SQL over the same tables (views named after them).

NEAREST_SAVED_CENTROID_SQL = """
WITH v AS (
  SELECT * FROM feature_vectors
  WHERE features IS NOT NULL AND len(features) = 8
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))),
m AS (SELECT point_id, max(arrived_at) AS t FROM v GROUP BY point_id),
p AS (SELECT v.point_id, min(v.features) AS features FROM v JOIN m
        ON v.point_id = m.point_id AND v.arrived_at = m.t
      GROUP BY v.point_id HAVING min(v.features) = max(v.features)),
c AS (SELECT cluster_id, arg_max(centroid, trained_at) AS centroid FROM saved_centroids
      WHERE model_name = 'fleet-2026-03' GROUP BY cluster_id),
d AS (SELECT p.point_id, c.cluster_id,
             sqrt(list_reduce(list_transform(list_zip(p.features, c.centroid),
                                             lambda z: (z[1] - z[2]) * (z[1] - z[2])),
                              lambda a, b: a + b)) AS distance
      FROM p, c)
SELECT point_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id, min(distance) AS distance
FROM d GROUP BY point_id
"""

# The latest row per centre of a saved model and the Euclidean distance, as
# DuckDB fragments; the jobs' statements below build on them.
_MODEL_SQL = """SELECT cluster_id, arg_max(centroid, trained_at) AS centroid
FROM saved_centroids WHERE model_name = '{name}' GROUP BY cluster_id"""

_DIST_SQL = ("sqrt(list_reduce(list_transform(list_zip({a}, {b}), "
             "lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b))")

CENTROID_DISTANCES_SQL = f"""
WITH p AS ({_POINTS_SQL}), c AS ({_MODEL_SQL.format(name='fleet-2026-03')})
SELECT p.point_id, c.cluster_id, {_DIST_SQL.format(a='p.features', b='c.centroid')} AS distance
FROM p, c
"""

MOVED_BETWEEN_MODELS_SQL = f"""
WITH p AS ({_POINTS_SQL}),
a AS ({_MODEL_SQL.format(name='fleet-2026-02')}),
b AS ({_MODEL_SQL.format(name='fleet-2026-03')}),
na AS (SELECT p.point_id, arg_min(a.cluster_id, ({_DIST_SQL.format(a='p.features', b='a.centroid')}, a.cluster_id)) AS c
       FROM p, a GROUP BY p.point_id),
nb AS (SELECT p.point_id, arg_min(b.cluster_id, ({_DIST_SQL.format(a='p.features', b='b.centroid')}, b.cluster_id)) AS c
       FROM p, b GROUP BY p.point_id)
SELECT count(*) AS n_points, count(*) FILTER (WHERE na.c <> nb.c) AS n_moved
FROM na JOIN nb USING (point_id)
"""

MODEL_DRIFT_MATCH_SQL = f"""
WITH a AS ({_MODEL_SQL.format(name='fleet-2026-02')}),
b AS ({_MODEL_SQL.format(name='fleet-2026-03')}),
d AS (SELECT b.cluster_id, a.cluster_id AS match_id,
             {_DIST_SQL.format(a='b.centroid', b='a.centroid')} AS distance FROM a, b)
SELECT cluster_id, arg_min(match_id, (distance, match_id)) AS match_id, min(distance) AS distance
FROM d GROUP BY cluster_id
"""

SOURCE_CLUSTER_MIX_SQL = f"""
WITH p AS ({_POINTS_SQL}), c AS ({_MODEL_SQL.format(name='fleet-2026-03')}),
n AS (SELECT p.point_id, any_value(lower(trim(p.source))) AS source,
             arg_min(c.cluster_id, ({_DIST_SQL.format(a='p.features', b='c.centroid')}, c.cluster_id)) AS cluster_id
      FROM p, c GROUP BY p.point_id),
g AS (SELECT source, cluster_id, count(*) AS n_points FROM n GROUP BY ALL)
SELECT source, cluster_id, n_points, n_points / sum(n_points) OVER (PARTITION BY source) AS share FROM g
"""

DISTANCE_OUTLIERS_TOP100_SQL = f"""
WITH p AS ({_POINTS_SQL}), c AS ({_MODEL_SQL.format(name='fleet-2026-03')}),
n AS (SELECT p.point_id,
             arg_min(c.cluster_id, ({_DIST_SQL.format(a='p.features', b='c.centroid')}, c.cluster_id)) AS cluster_id,
             min({_DIST_SQL.format(a='p.features', b='c.centroid')}) AS d_min
      FROM p, c GROUP BY p.point_id)
SELECT CAST(row_number() OVER (ORDER BY d_min DESC, point_id) AS INTEGER) AS rank, point_id, cluster_id, d_min
FROM n ORDER BY d_min DESC, point_id LIMIT 100
"""
