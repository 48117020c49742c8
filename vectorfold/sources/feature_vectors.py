"""Typed vectors sent by many producers: validation and the current-point table.

Every clustering job on ``feature_vectors`` starts from the *current points*:
per ``point_id`` the valid row that arrived last.  A point whose latest valid
rows tie on ``arrived_at`` but disagree on the vector is ambiguous and left
out.  The table is built with a single aggregation keyed by ``point_id``
(partial aggregation first, so re-deliveries collapse before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import invalid_vector_reason, valid_vector

# Length of a well-formed vector in feature_vectors.
VECTOR_DIM = 8


def normalise_source(source: Column) -> Column:
    """Producer name trimmed of spaces and lower-cased; null stays null."""
    return F.lower(F.trim(source))


def valid_rows(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Rows whose vector can be clustered."""
    return vectors.filter(valid_vector(F.col("features"), dim))


def invalid_rows(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Rows that cannot be clustered, with the first reason that applies."""
    reason = invalid_vector_reason(F.col("features"), dim)
    return (
        vectors.select("point_id", "arrived_at", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def latest_per_point(rows: DataFrame, key: str | list[str] = "point_id") -> DataFrame:
    """Keep, per key, the row with the latest ``arrived_at``.

    Rows tied on that time must carry the same vector, otherwise the key is
    dropped.  The greatest and the smallest vector among the latest rows are
    found in one aggregation; the key survives when they are equal.
    """
    late = F.struct(
        F.col("arrived_at"), F.col("features"), F.col("source"), F.col("sent_at")
    )
    # With every element negated, the greatest vector among the latest rows
    # is the negation of the smallest one.
    negated = F.struct(
        F.col("arrived_at"), F.transform("features", lambda x: -x).alias("features")
    )
    keys = [key] if isinstance(key, str) else list(key)
    agg = rows.groupBy(*keys).agg(F.max(late).alias("hi"), F.max(negated).alias("lo"))
    return (
        agg.filter(F.col("hi.features") == F.transform("lo.features", lambda x: -x))
        .select(
            *keys,
            F.col("hi.source").alias("source"),
            F.col("hi.sent_at").alias("sent_at"),
            F.col("hi.arrived_at").alias("arrived_at"),
            F.col("hi.features").alias("features"),
        )
    )


def current_points(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """One latest valid vector per point: the input of every clustering job.

    Columns: point_id, source (as stored), sent_at, arrived_at, features.
    """
    return latest_per_point(valid_rows(vectors.select(
        "point_id", "source", "sent_at", "arrived_at", "features"), dim))
