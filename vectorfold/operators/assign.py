"""Distance joins between points and models: small ones as literals, others as tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import distance_to, nearest_centroid
from vectorfold.operators.arrow_kernels import NEAREST_TYPE, nearest_distances
from vectorfold.session import stored_copy

# Up to so many centre coordinates are compiled into the scan.
LITERAL_MAX_TERMS = 64
# A task holds one block of a stored model at a time, of about so many numbers ...
BLOCK_NUMBERS = 1 << 24
# ... and compares so many pairs of points and centres at once.
PAIRS_AT_ONCE = 1 << 21

Centres = Mapping[int, list]


def centroid_distances(points: DataFrame, centres: Centres, id_col: str = "point_id",
                       features: str = "features") -> DataFrame:
    """One row per (point, centre) with the Euclidean distance.

    The centres are literals, so each point emits its k distances in the same
    stage that scans it; nothing is shuffled.
    """
    pairs = F.array(*[
        F.struct(F.lit(int(c)).alias("cluster_id"), distance_to(features, v).alias("distance"))
        for c, v in sorted(centres.items())
    ])
    return points.select(F.col(id_col), F.inline(pairs))


def assign_nearest(points: DataFrame, centres: Centres, features: str = "features",
                   keep: list[str] | None = None) -> DataFrame:
    """Top-1 distance join: every point with its nearest centre and distance.

    Equal distances go to the lowest cluster id.
    """
    near = nearest_centroid(features, centres)
    cols = list(keep) if keep is not None else list(points.columns)
    return points.select(*cols, near["cluster_id"].alias("cluster_id"),
                         near["distance"].alias("distance"))


def assign_stored(points: DataFrame, centres: DataFrame, dim: int, features: str = "features",
                  keep: list[str] | None = None, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """:func:`assign_nearest` for a model of any size, given as a table.

    ``centres`` has ``cluster_id`` and ``centroid``.  A model within
    ``block_numbers`` coordinates takes one pass over the points.  A larger one is
    dealt into blocks: each pass compares the points with one block and keeps
    the nearest centre so far, so neither the driver nor a task holds more.
    """
    cols = list(keep) if keep is not None else list(points.columns)
    kept = list(dict.fromkeys([*cols, features]))
    blocks = max(1, -(-centres.count() * dim // block_numbers))
    found = points.select(*kept, F.lit(None).cast(NEAREST_TYPE).alias("_near"))
    for block in range(blocks):
        own = centres.filter(F.pmod(F.xxhash64("cluster_id"), F.lit(blocks)) == block)
        own = own.select("cluster_id", "centroid").orderBy("cluster_id").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        if block:
            found = stored_copy(found, "nearest_so_far")
        ids = own.column("cluster_id").to_numpy()
        matrix = own.column("centroid").combine_chunks().flatten().to_numpy().reshape(-1, dim)
        shared = points.sparkSession.sparkContext.broadcast((ids, matrix))
        found = found.mapInArrow(_nearer(shared, features, dim), found.schema)
    return found.select(*cols, F.col("_near.cluster_id").alias("cluster_id"), F.col("_near.distance").alias("distance"))


def assign_model(points: DataFrame, centres: DataFrame, dim: int, keep: list[str] | None = None,
                 most_terms: int = LITERAL_MAX_TERMS) -> DataFrame:
    """:func:`assign_nearest` or :func:`assign_stored`, whichever suits the size of the model.

    A model of up to ``most_terms`` coordinates is folded into the plan.
    """
    few = centres.select("cluster_id", "centroid").limit(most_terms // dim + 1).collect()
    if not few:
        raise ValueError("the model has no centres")
    if len(few) * dim > most_terms:
        return assign_stored(points, centres, dim, keep=keep)
    return assign_nearest(points, {r.cluster_id: r.centroid for r in few}, keep=keep)


def _nearer(shared, features: str, dim: int):
    """Replaces ``_near`` where the shared block holds a nearer centre, or an equally near one with a lower id."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = shared.value
        step = max(1, PAIRS_AT_ONCE // len(ids))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(features).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            near = [nearest_distances(x[at : at + step], ids, matrix) for at in range(0, len(x), step)]
            distance, cluster = (np.concatenate(part) for part in zip(*near, strict=True))
            before = batch.column("_near")
            old = before.field("distance").fill_null(np.inf).to_numpy(zero_copy_only=False)
            old_id = before.field("cluster_id").fill_null(0).to_numpy(zero_copy_only=False)
            new = (distance < old) | (distance == old) & (cluster < old_id)
            best = pa.StructArray.from_arrays(
                [pa.array(np.where(new, distance, old)), pa.array(np.where(new, cluster, old_id).astype(np.int32))],
                names=["distance", "cluster_id"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], best], names=batch.schema.names)

    return compare
