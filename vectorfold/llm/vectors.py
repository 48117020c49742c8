"""Checks and sampling that the jobs on embeddings share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import is_finite_number
from vectorfold.llm.common import save


def numbered_vectors(rows: DataFrame, key: str, vector: str, *more: Column) -> DataFrame:
    """Store ``(at, key, vector, *more)`` once; ``at`` numbers the rows, since keys may repeat."""
    return save(
        rows.select(
            F.monotonically_increasing_id().alias("at"),
            F.col(key).cast("bigint").alias("key"),
            F.col(vector).cast("array<double>").alias("vector"),
            *more,
        ),
        "vectors",
    )


def usable_vectors(numbered: DataFrame) -> DataFrame:
    """The rows whose vector can be compared.

    Left out are vectors that are null, empty or zero, or hold a null or
    non-finite number.
    """
    return numbered.where(F.forall("vector", is_finite_number) & F.exists("vector", lambda x: x != 0))


def by_length(vectors: DataFrame, column: str = "vector") -> list[DataFrame]:
    """The vectors of each length, which can only be compared with each other."""
    length = F.size(column)
    return [vectors.where(length == n) for (n,) in vectors.select(length).distinct().orderBy(length).collect()]


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bounded_sample(vectors: DataFrame, most: int, seed: int = 42) -> np.ndarray:
    """About ``most`` vectors at random (all, if fewer), for fitting on the driver."""
    n = vectors.count()
    share = F.xxhash64(F.lit(seed), "at") / 2.0**64 + 0.5 < most / max(n, 1)
    found = vectors.where(share).orderBy("at").select("vector").toArrow().column(0)
    return matrix(found) if len(found) else np.zeros((0, 1))
