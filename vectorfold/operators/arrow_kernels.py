"""Nearest-centre kernel over Arrow batches, for models too large to unroll.

An unrolled SQL expression is compiled into the scan and is fastest for a few
centres, but its generated code grows with ``k * d``; past a few dozen terms
compilation dominates every pass.  This kernel runs in the executors' Python
workers on Arrow batches with NumPy, so its cost does not depend on the model
size beyond the arithmetic.  It computes exactly what the SQL kernel computes:
squared differences summed over dimensions in index order, the square root,
then the smallest distance with ties to the lowest cluster id.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping

import numpy as np
import pyarrow as pa

NEAREST_TYPE = "struct<distance:double,cluster_id:int>"


def _prepared(models: Mapping[str, Mapping[Hashable, Mapping[int, list] | None]]):
    out = {}
    for name, per_run in models.items():
        out[name] = {}
        for run, centres in per_run.items():
            if not centres:
                continue
            ids = np.array(sorted(centres), dtype=np.int32)
            mat = np.array([centres[c] for c in sorted(centres)], dtype=np.float64)
            out[name][run] = (ids, mat)
    return out


def nearest_distances(x: np.ndarray, ids: np.ndarray, mat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance to and id of the nearest centre for every row of ``x``."""
    acc = np.zeros((x.shape[0], mat.shape[0]))
    for j in range(mat.shape[1]):
        t = x[:, j:j + 1] - mat[None, :, j]
        acc += t * t
    dist = np.sqrt(acc)
    best = np.argmin(dist, axis=1)
    return dist[np.arange(len(best)), best], ids[best]


def row_groups(keys: pa.Array) -> dict:
    """Row positions per distinct key of a batch, without a per-row Python loop."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    values = encoded.dictionary.to_pylist()
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], np.arange(len(values) + 1))
    return {values[j]: order[bounds[j]:bounds[j + 1]] for j in range(len(values))}


def matrix_of(column: pa.Array, dim: int) -> np.ndarray:
    """An Arrow column of vectors, all ``dim`` long, as a two-dimensional array."""
    if column.null_count or not np.all(np.diff(column.offsets.to_numpy()) == dim):
        raise ValueError(f"every vector must have exactly {dim} elements")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dim)


def cluster_sums(features: str, run_col: str | None, run_name: str, id_col: str, models, dim: int):
    """A ``mapInArrow`` function summing up each batch by run and nearest centre.

    ``models`` has ``_cur`` and ``_prev`` per run.  A row holds the run, the
    cluster, the number of points, their smallest id, how many were in another
    cluster under ``_prev``, and the sums and sums of squares by dimension.
    """
    prepared = _prepared(models)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x, keys, ids = matrix_of(batch.column(features), dim), batch.column(run_name), batch.column(id_col)
            groups = {None: np.arange(len(x))} if run_col is None else row_groups(keys)
            for key, rows in groups.items():
                own = x[rows]
                _, cluster = nearest_distances(own, *prepared["_cur"][key])
                before = prepared["_prev"].get(key)
                moved = np.zeros(len(own), bool) if before is None else nearest_distances(own, *before)[1] != cluster
                order = np.argsort(cluster, kind="stable")
                found, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
                smallest = pa.table({"c": cluster, "id": ids.take(pa.array(rows))}).group_by("c", use_threads=False)
                smallest = smallest.aggregate([("id", "min")]).sort_by("c").column("id_min").combine_chunks()
                sums = np.concatenate([np.add.reduceat(v[order], starts, axis=0) for v in (own, own * own)], axis=1)
                columns = [
                    keys.take(pa.array(np.repeat(rows[:1], len(found)))), pa.array(found.astype(np.int32)), pa.array(counts),
                    smallest, pa.array(np.add.reduceat(moved[order].astype(np.int64), starts)), *map(pa.array, sums.T),
                ]
                names = [run_name, "_a", "n", "min_id", "moved", *(f"{k}{j}" for k in "sq" for j in range(dim))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def nearest_batches(features: str, run_col: str | None, models, dim: int):
    """A ``mapInArrow`` function adding one nearest-centre struct per model name."""
    prepared = _prepared(models)
    names = list(models)

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            x = matrix_of(batch.column(features), dim)
            groups = {None: np.arange(n)} if run_col is None else row_groups(batch.column(run_col))
            arrays = list(batch.columns)
            for name in names:
                dist = np.zeros(n)
                cid = np.zeros(n, dtype=np.int32)
                valid = np.zeros(n, dtype=bool)
                for key, rows in groups.items():
                    model = prepared[name].get(key)
                    if model is None or len(rows) == 0:
                        continue
                    d, c = nearest_distances(x[rows], *model)
                    dist[rows], cid[rows], valid[rows] = d, c, True
                mask = pa.array(~valid)
                arrays.append(pa.StructArray.from_arrays(
                    [pa.array(dist), pa.array(cid)], names=["distance", "cluster_id"], mask=mask))
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names + names)

    return run


def nearest_admitting(x: np.ndarray, ids: np.ndarray, means: np.ndarray, stds: np.ndarray,
                      bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Distance to and id of the nearest admitting summary; infinite and -1 where none admits a row.

    Per summary the diagonal Mahalanobis distance is accumulated over the
    dimensions in index order, exactly as the SQL kernel does; a summary admits
    a point below ``bound``; the smallest distance wins, then the lowest id.
    """
    if not len(ids):
        return np.full(len(x), np.inf), np.full(len(x), -1, np.int32)
    acc = np.zeros((len(x), len(ids)))
    for j in range(x.shape[1]):
        z = (x[:, j:j + 1] - means[None, :, j]) / stds[None, :, j]
        acc += z * z
    dist = np.sqrt(acc)
    dist = np.where(dist < bound, dist, np.inf)
    best = np.argmin(dist, axis=1)
    d = dist[np.arange(len(x)), best]
    return d, np.where(np.isfinite(d), ids[best], np.int32(-1)).astype(np.int32)


def gate_batches(features: str, name: str, ids: np.ndarray, means: np.ndarray,
                 stds: np.ndarray, bound: float, dim: int):
    """A ``mapInArrow`` function adding the nearest admitting summary (or null)."""

    def run(batches):
        for batch in batches:
            d, cluster = nearest_admitting(matrix_of(batch.column(features), dim), ids, means, stds, bound)
            ok = np.isfinite(d)
            arr = pa.StructArray.from_arrays(
                [pa.array(np.where(ok, d, 0.0)), pa.array(cluster)], names=["distance", "cluster_id"], mask=pa.array(~ok))
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [arr], names=batch.schema.names + [name])

    return run
