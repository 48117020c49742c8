"""Which model was in force when, and what it makes of a vector.

Models are saved centre by centre.  A moment sees, of each cluster, the centre
saved last by then.  A model is ready once each of its clusters has been saved,
and the model that became ready last is in force; if several did at once, the
one whose name sorts last.  A label therefore depends on the vector and its time
alone: centres saved later leave it as it is, and so do batches and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import valid_vector
from vectorfold.operators.arrow_kernels import nearest_distances

FOREVER = np.iinfo(np.int64).max


@dataclass
class ModelHistory:
    """Consecutive versions: each has its first moment (microseconds), a model's name and its centres."""

    starts: np.ndarray
    names: list[str]
    centres: list[dict[int, list[float]]]

    def at(self, moments: np.ndarray) -> np.ndarray:
        """Number of the version in force at each moment, or -1 before the first."""
        return np.searchsorted(self.starts, moments, side="right") - 1

    def label(self, version: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance to and number of the nearest centre, given each vector's version."""
        distance, cluster = np.full(len(version), np.nan), np.full(len(version), -1, np.int32)
        for v in np.unique(version[version >= 0]):
            own, centres = version == v, self.centres[v]
            ids = np.array(sorted(centres), np.int32)
            distance[own], cluster[own] = nearest_distances(vectors[own], ids, np.array([centres[c] for c in ids]))
        return distance, cluster


def model_history(saved: DataFrame, names: Sequence[str], dim: int) -> ModelHistory:
    """The history of the models ``names``; saved rows without a finite centre of length ``dim`` do not count."""
    rows = (
        saved.filter(F.col("model_name").isin(*names) & valid_vector(F.col("centroid"), dim))
        .select(F.col("trained_at").alias("moment"), "model_name", "cluster_id", "centroid").toArrow().to_pylist()
    )
    return history_of(rows)


def history_of(saves: list[dict]) -> ModelHistory:
    """Replay saves, each with ``moment, model_name, cluster_id, centroid``."""
    saves = sorted(saves, key=lambda s: (s["moment"], s["centroid"]))
    missing: dict[str, set[int]] = {}
    for s in saves:
        missing.setdefault(s["model_name"], set()).add(s["cluster_id"])
    known: dict[str, dict[int, list[float]]] = {name: {} for name in missing}
    ready: dict[str, object] = {}
    history = ModelHistory(np.zeros(0, np.int64), [], [])
    starts = []
    for i, s in enumerate(saves):
        name = s["model_name"]
        known[name] = known[name] | {s["cluster_id"]: s["centroid"]}
        missing[name].discard(s["cluster_id"])
        if not missing[name]:
            ready.setdefault(name, s["moment"])
        if i + 1 < len(saves) and saves[i + 1]["moment"] == s["moment"] or not ready:
            continue
        best = max(ready, key=lambda n: (ready[n], n))
        if not history.names or history.names[-1] != best or history.centres[-1] != known[best]:
            starts.append(s["moment"])
            history.names.append(best)
            history.centres.append(known[best])
    history.starts = np.array(starts, "datetime64[us]").astype(np.int64)
    return history


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(column: pa.Array) -> np.ndarray:
    return column.cast(pa.timestamp("us")).cast(pa.int64()).fill_null(FOREVER).to_numpy(zero_copy_only=False)


def label_in_force(rows: DataFrame, history: ModelHistory, moment: str = "arrived_at") -> DataFrame:
    """Add ``model_name, cluster_id, distance`` of the nearest centre of the model in force at ``moment``.

    All three are null if no model was ready.  ``rows`` may be a stream; every
    vector in ``features`` must have the models' length.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*history.names, None], pa.string())
        for batch in batches:
            if not batch.num_rows:
                continue
            version = history.at(_moments(batch.column(moment)))
            distance, cluster = history.label(version, _vectors(batch.column("features")))
            none = version < 0
            new = [names.take(pa.array(version % len(names))), pa.array(cluster, mask=none), pa.array(distance, mask=none)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "model_name", "cluster_id", "distance"])

    columns = rows.schema.simpleString()[len("struct<") : -1]
    return rows.mapInArrow(label, f"struct<{columns},model_name:string,cluster_id:int,distance:double>")


def label_periods(rows: DataFrame, history: ModelHistory) -> DataFrame:
    """Label every vector under each version in force between ``valid_from`` and ``valid_to``.

    ``rows`` has ``point_id, valid_from, valid_to`` (exclusive, null for no end)
    and ``features``.  Returns ``point_id, valid_from, model_name, cluster_id``,
    a row for each change of label within a vector's time.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(history.names, pa.string())
        number = {name: i for i, name in enumerate(dict.fromkeys(history.names))}
        model = np.array([number[name] for name in history.names], np.int64)
        for batch in batches:
            since, until = _moments(batch.column("valid_from")), _moments(batch.column("valid_to"))
            first = np.maximum(history.at(since), 0)
            count = np.maximum(history.at(until - 1) + 1 - first, 0)
            row = np.repeat(np.arange(len(since)), count)
            version = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
            if not len(row):
                continue
            _, cluster = history.label(version, _vectors(batch.column("features"))[row])
            same = (row[1:] == row[:-1]) & (cluster[1:] == cluster[:-1]) & (model[version][1:] == model[version][:-1])
            kept = np.flatnonzero(np.append(True, ~same))
            row, version, cluster = row[kept], version[kept], cluster[kept]
            start = np.maximum(since[row], history.starts[version])
            yield pa.RecordBatch.from_arrays(
                [batch.column("point_id").take(pa.array(row)), pa.array(start).cast(pa.timestamp("us")),
                 names.take(pa.array(version)), pa.array(cluster)],
                names=["point_id", "valid_from", "model_name", "cluster_id"],
            )

    return rows.select("point_id", "valid_from", "valid_to", "features").mapInArrow(
        label, "point_id bigint, valid_from timestamp_ntz, model_name string, cluster_id int")
