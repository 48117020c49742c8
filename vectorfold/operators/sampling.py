"""Seeded hash sampling that depends on nothing but the id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import seed_hash

HASH_RANGE = 2**32


def in_hash_sample(point_id: Column, fraction: float = 0.1, seed: int = 42) -> Column:
    """True when ``hash(seed, id) < fraction * 2^32``: a Bernoulli sample that
    is the same whatever the partitioning, row order or other points."""
    return seed_hash(seed, point_id) < F.lit(fraction * HASH_RANGE)


def split_sample(points: DataFrame, fraction: float = 0.1, seed: int = 42,
                 id_col: str = "point_id") -> tuple[DataFrame, DataFrame]:
    """The sample and its complement, as two filters over one scan plan."""
    cond = in_hash_sample(F.col(id_col), fraction, seed)
    return points.filter(cond), points.filter(~cond)
