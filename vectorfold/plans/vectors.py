"""Jobs that prepare and profile the typed vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfold.operators.sampling import in_hash_sample
from vectorfold.plans.common import DIM, points, vectors
from vectorfold.sources.feature_vectors import invalid_rows


def latest_valid_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed point table: per point id the latest-arrived valid row."""
    return points(spark, folder)


def invalid_vector_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot be clustered, with the reason, for quarantine."""
    return invalid_rows(vectors(spark, folder), DIM)


def hash_sample_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each current point and whether it falls in the seeded 10% sample."""
    pts = points(spark, folder)
    return pts.select("point_id", in_hash_sample(F.col("point_id")).alias("in_sample"))


def dimension_stats(pts: DataFrame) -> DataFrame:
    """Count, mean, population deviation, min and max per coordinate.

    The vectors are exploded inside the scanning stage and aggregated by
    dimension with partial aggregation, so only dim-many rows are shuffled.
    """
    return (
        pts.select(F.posexplode("features").alias("dim", "value"))
        .groupBy("dim")
        .agg(
            F.count("value").alias("n_points"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select(F.col("dim").cast("int"), "n_points", "mean", "std", "min_value", "max_value")
    )


def dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-coordinate profile of the current points, to decide on centring."""
    return dimension_stats(points(spark, folder))


def standardize(pts: DataFrame, dim: int = DIM) -> DataFrame:
    """Centre and scale each coordinate to zero mean and unit population deviation.

    The per-dimension moments are one global aggregate; the scaling is then a
    map over the points with the moments as literals.  A coordinate without
    spread becomes 0.
    """
    moments = pts.agg(
        *[F.avg(F.col("features").getItem(j)).alias(f"m{j}") for j in range(dim)],
        *[F.stddev_pop(F.col("features").getItem(j)).alias(f"s{j}") for j in range(dim)],
    ).collect()[0]
    x = F.col("features")
    scaled = []
    for j in range(dim):
        m, s = moments[f"m{j}"], moments[f"s{j}"]
        if not s:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((x.getItem(j) - F.lit(float(m))) / F.lit(float(s)))
    return pts.select("point_id", F.array(*scaled).alias("features"))


def standardize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The current points with every coordinate standardised."""
    return standardize(points(spark, folder))


# Expected results in DuckDB SQL over the same tables (views named after them).

# A vector is valid when it has exactly 8 elements, all non-null and finite.
_VALID_DUCKDB = (
    "features IS NOT NULL AND len(features) = 8 "
    "AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))"
)

LATEST_VALID_VECTORS_SQL = f"""
WITH v AS (SELECT * FROM feature_vectors WHERE {_VALID_DUCKDB}),
m AS (SELECT point_id, max(arrived_at) AS t FROM v GROUP BY point_id),
l AS (SELECT v.* FROM v JOIN m ON v.point_id = m.point_id AND v.arrived_at = m.t)
SELECT point_id, max(source) AS source, max(sent_at) AS sent_at, max(arrived_at) AS arrived_at,
       min(features) AS features
FROM l GROUP BY point_id HAVING min(features) = max(features)
"""

INVALID_VECTOR_ROWS_SQL = """
SELECT point_id, arrived_at,
       CASE WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> 8 THEN 'wrong_length'
            WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
            ELSE 'not_finite' END AS reason
FROM feature_vectors
WHERE features IS NULL OR len(features) <> 8
   OR NOT list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

HASH_SAMPLE_SPLIT_SQL = f"""
SELECT point_id,
       CAST(concat('0x', substr(md5(concat('42:', CAST(point_id AS VARCHAR))), 1, 8)) AS BIGINT)
         < 0.1 * 4294967296 AS in_sample
FROM ({LATEST_VALID_VECTORS_SQL})
"""

DIMENSION_PROFILE_SQL = f"""
WITH p AS ({LATEST_VALID_VECTORS_SQL}),
e AS (SELECT CAST(g.i - 1 AS INTEGER) AS dim, p.features[g.i] AS value
      FROM p, range(1, 9) AS g(i))
SELECT dim, count(value) AS n_points, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min_value, max(value) AS max_value
FROM e GROUP BY dim
"""
