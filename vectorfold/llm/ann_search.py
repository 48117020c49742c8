"""Nearest neighbours through binary codes and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorfold.llm.common import save
from vectorfold.llm.vectors import bounded_sample, by_length, matrix, numbered_vectors, usable_vectors

SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 300
ROTATION_STEPS = 20
TARGET_RECALL = 0.98
QUERIES_AT_ONCE = 8192
ROWS_AT_ONCE = 1 << 15
FOUND = "query_at bigint, query_id bigint, key bigint, score double"
DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class BinaryCodes:
    """A learned rotation whose signs are the code, and the radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes; each byte is one substring of the index."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def fit_codes(sample: np.ndarray, k: int, seed: int = 42) -> BinaryCodes:
    """Rotate the principal axes so that signs lose least, and choose the radius.

    The radius covers ``TARGET_RECALL`` of the true ``k`` nearest neighbours of
    some sampled vectors within the sample.  In the whole table neighbours are
    nearer still, so recall there is no lower.
    """
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    axes = axes.T
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    flat = (sample - centre) @ axes
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    codes = BinaryCodes(centre, axes @ rotation)
    packed = codes.encode(sample)
    needed = []
    for i in range(min(SAMPLE_QUERIES, len(sample))):
        far = np.linalg.norm(sample - sample[i], axis=1)
        far[i] = np.inf
        near = np.argsort(far)[: min(k, len(sample) - 1)]
        needed.extend(DISTANCE[packed[i], packed[near]].sum(axis=1))
    codes.radius = int(np.quantile(needed, TARGET_RECALL, method="higher")) if needed else 8 * packed.shape[1]
    return codes


class MultiIndex:
    """Tables from each substring's value to the codes that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        counts = [np.bincount(column, minlength=256) for column in codes.T]
        self.ends = [np.concatenate([[0], np.cumsum(c)]) for c in counts]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits.

        Some substring of such a code differs in at most radius / substrings
        bits, so looking up those values finds all of them.
        """
        hit = np.zeros(len(self.codes), bool)
        for i, part in enumerate(code):
            for value in np.flatnonzero(DISTANCE[part] <= radius // len(code)):
                hit[self.order[self.ends[i][value] : self.ends[i][value + 1], i]] = True
        rows = np.flatnonzero(hit)
        return rows[DISTANCE[code, self.codes[rows]].sum(axis=1) <= radius]


def nearest_neighbours(
    rows: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the Euclidean
    distance between the original vectors in double precision; ties go to the
    smaller key.  Queries find all candidates if these are fewer than ``k``.
    Vectors that ``usable_vectors`` leaves out take no part, and each length is
    searched by itself.  Of rows with equal
    keys each is its own candidate (and query).  An empty table gives no rows.

    The codes are fitted on at most ``SAMPLE_ROWS`` vectors; every row is
    indexed.  Queries go to the tasks in groups of about ``QUERIES_AT_ONCE``, so
    neither the driver nor a task holds more than one group.  Each task indexes
    its rows in blocks, looks up every query and returns k rows a query.
    """
    numbered = numbered_vectors(rows, key, vector, F.coalesce(queries, F.lit(False)).alias("asks"))
    parts = [part for own in by_length(usable_vectors(numbered)) for part in _search(own, k)]
    empty = rows.sparkSession.createDataFrame([], FOUND)
    found = reduce(DataFrame.union, parts, empty)
    nearest = Window.partitionBy("query_at").orderBy("score", F.col("key").asc_nulls_last())
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("key").alias(key), "score")
    )


def _search(vectors: DataFrame, k: int) -> list[DataFrame]:
    """Candidates for all queries among vectors of one length, a table for each group of queries."""
    sample = bounded_sample(vectors, SAMPLE_ROWS)
    asking = vectors.where("asks")
    total = asking.count()
    if len(sample) < 2 or not total:
        return []
    codes = fit_codes(sample, k)
    groups = -(-total // QUERIES_AT_ONCE)
    parts = []
    for group in range(groups):
        own = asking.where(F.pmod(F.xxhash64("at"), F.lit(groups)) == group).toArrow()
        shared = vectors.sparkSession.sparkContext.broadcast(
            (codes, own.column("at").to_numpy(), own.column("key").to_pylist(), matrix(own.column("vector")))
        )
        parts.append(vectors.select("at", "key", "vector").mapInArrow(_searcher(shared, k), FOUND))
    return parts


def _searcher(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, query_at, query_key, queries = shared.value
        asked = codes.encode(queries) if len(queries) else []
        waiting: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            at = np.concatenate([b.column("at").to_numpy() for b in waiting])
            keys = np.concatenate([b.column("key").to_numpy(zero_copy_only=False) for b in waiting])
            own = np.concatenate([matrix(b.column("vector")) for b in waiting])
            index = MultiIndex(codes.encode(own))
            out: list[tuple] = []
            for q, code in enumerate(asked):
                near = index.within(code, codes.radius)
                if len(near) <= k:  # too few in reach: the block's other rows must fill up
                    near = np.arange(len(own))
                near = near[at[near] != query_at[q]]
                far = np.sqrt(((own[near] - queries[q]) ** 2).sum(axis=1))
                best = np.lexsort((keys[near], far))[:k]
                out.extend(zip([q] * len(best), keys[near[best]].tolist(), far[best].tolist(), strict=True))
            which = [o[0] for o in out]
            columns = [
                pa.array(query_at[which], pa.int64()),
                pa.array([query_key[q] for q in which], pa.int64()),
                pa.array([o[1] for o in out], pa.int64(), from_pandas=True),
                pa.array([o[2] for o in out], pa.float64()),
            ]
            waiting.clear()
            return pa.RecordBatch.from_arrays(columns, names=["query_at", "query_id", "key", "score"])

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= ROWS_AT_ONCE:
                yield block()
        if waiting:
            yield block()

    return search
