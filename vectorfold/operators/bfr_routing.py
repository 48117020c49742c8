"""Routing many rounds of the one-pass method together.

A round's model depends on where the points of all rounds before it went.  Still,
rounds need not wait for each other: their points are cut into slices, each with
a few whole steps in order, or with a part of one large step.  A task routes a
slice step by step, growing the summaries as it goes, from a start that is at
first a guess.  What the slices before it found gives each slice a better start,
and those whose start has changed are routed again.  Once no start changes, every
point went where routing step by step sends it.  Each pass settles at least one
more slice, and mostly many, since few points lie at the edge of a gate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.functions.vectors import describe_summary
from vectorfold.operators.arrow_kernels import matrix_of, nearest_admitting
from vectorfold.operators.summaries import Summary, add_summary
from vectorfold.session import join_small

SLICE_ROWS = 250_000
# Slices are routed again and again until their starts settle, so only so many go together.
SLICES_AT_ONCE = 12

# What a point joins in a round: a main cluster, a mini-cluster or the retained set.
KINDS = ("DS", "CS", "RS")

Sums = dict[tuple[str, int], Summary]
Clusters = tuple[dict[int, Summary], dict[int, Summary]]


def rounds_at_once(rows: Sequence[int]) -> int:
    """How many of the next rounds, with so many rows each, to route together: one or more."""
    total = 0
    for i, n in enumerate(rows):
        total += n
        if i and total > SLICES_AT_ONCE * SLICE_ROWS:
            return i
    return len(rows)


def grown(clusters: Clusters, found: Sums) -> Clusters:
    """Main and mini-clusters with their new members."""
    ds, cs = map(dict, clusters)
    for (kind, c), new in sorted(found.items()):
        if kind != "RS":
            own = ds if kind == "DS" else cs
            own[c] = add_summary(own[c], new)
    return ds, cs


def _gates(clusters: Clusters) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    out = []
    for summaries in clusters:
        usable = [(c, *describe_summary(*s)) for c, s in sorted(summaries.items()) if s[0] > 1]
        out.append((np.array([u[0] for u in usable], np.int32), np.array([u[1] for u in usable]), np.array([u[2] for u in usable])))
    return out


def _route(x: np.ndarray, gates: list, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Kind (a place in ``KINDS``) and cluster of every row: main clusters first, then mini-clusters."""
    _, cluster = nearest_admitting(x, *gates[0], bound)
    kind = np.where(cluster >= 0, 0, 2)
    left = np.flatnonzero(cluster < 0)
    _, cluster[left] = nearest_admitting(x[left], *gates[1], bound)
    kind[left] = np.where(cluster[left] >= 0, 1, 2)
    return kind, cluster


def _sums(x: np.ndarray, kind: np.ndarray, cluster: np.ndarray) -> Sums:
    order = np.lexsort((cluster, kind))
    kind, cluster, x = kind[order], cluster[order], x[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(kind) != 0) | (np.diff(cluster) != 0)])
    counts = np.diff(np.r_[starts, len(x)])
    total, total_sq = (np.add.reduceat(v, starts, axis=0).tolist() for v in (x, x * x))
    return {(KINDS[kind[s]], int(cluster[s])): (int(n), t, q) for s, n, t, q in zip(starts, counts, total, total_sq, strict=True)}


def _slice_kernel(starts: Mapping[int, Clusters], bound: float, dim: int, list_rows: bool):
    """A ``mapInArrow`` function routing sorted slices; gives the points' places, or sums by step."""

    def summed(at: tuple[int, int], sums: Sums) -> pa.RecordBatch:
        rows = [(*at, kind, c, *s) for (kind, c), s in sums.items()]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(zip(*rows), types, strict=True)],
            names=["slice", "step", "kind", "cluster_id", "n", "sum", "sumsq"])

    def run(batches):
        at, clusters, gates, placed = None, None, None, []
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = matrix_of(batch.column("features"), dim)
            slices, steps = batch.column("slice").to_numpy(), batch.column("step").to_numpy()
            edges = np.flatnonzero(np.r_[True, (np.diff(slices) != 0) | (np.diff(steps) != 0), True])
            kind, cluster = np.empty(n, np.int64), np.empty(n, np.int32)
            for lo, hi in zip(edges[:-1], edges[1:], strict=True):
                here = int(slices[lo]), int(steps[lo])
                if here != at:
                    sums = _sums(*map(np.concatenate, zip(*placed, strict=True))) if at else {}
                    if at and not list_rows:
                        yield summed(at, sums)
                    clusters = grown(clusters, sums) if at and at[0] == here[0] else starts[here[0]]
                    at, gates, placed = here, _gates(clusters), []
                kind[lo:hi], cluster[lo:hi] = _route(x[lo:hi], gates, bound)
                # A step is summed up at once: how its rows are dealt into batches must not change the last digits,
                # or the slices after it would seem to have a new start.
                placed.append((x[lo:hi], kind[lo:hi], cluster[lo:hi]))
            if list_rows:
                # Coordinates are kept only for retained points; the others live on in their cluster's summary.
                kept = pa.array(np.arange(n), mask=kind != 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("point_id"), batch.column("version"), pa.array(KINDS).take(pa.array(kind)),
                     pa.array(cluster), batch.column("features").take(kept)],
                    names=["point_id", "version", "kind", "cluster_id", "features"])
        if at and not list_rows:
            yield summed(at, _sums(*map(np.concatenate, zip(*placed, strict=True))))

    return run


class RoutedSteps:
    """The points of some steps, routed from ``clusters`` on as if step by step.

    ``data`` has ``point_id, version, features`` and an integer ``step``;
    ``sizes`` gives the number of points of every step that has any.  ``sums``
    holds, per step, the summaries of what joined each cluster.
    """

    def __init__(self, data: DataFrame, sizes: Mapping[int, int], clusters: Clusters, alpha: float, dim: int):
        self.bound, self.dim = alpha * math.sqrt(dim), dim
        places, self.groups, room = [], [], 0
        n_slices = 0
        for step, n in sorted(sizes.items()):
            if n > room:
                parts = -(-n // SLICE_ROWS)
                self.groups.append(range(n_slices, n_slices + parts))
                n_slices += parts
                room = SLICE_ROWS if parts == 1 else 0
            room -= min(n, room)
            places.append((step, self.groups[-1][0], len(self.groups[-1])))
        table = data.sparkSession.createDataFrame(places, "step bigint, first int, parts int")
        part = F.pmod(F.xxhash64("point_id"), F.col("parts"))
        self.data = (
            join_small(data, table, "step")
            .select("point_id", "version", "features", "step", (F.col("first") + part).cast("bigint").alias("slice"))
            .repartition(max(1, n_slices), "slice").sortWithinPartitions("slice", "step", "point_id", "version")
            .persist(StorageLevel.MEMORY_AND_DISK))
        self.starts: dict[int, Clusters] = {}
        found: dict[int, dict[int, Sums]] = {}
        while stale := self._changed_starts(clusters, found):
            self.starts |= stale
            found |= self._found(stale)
        self.sums: dict[int, Sums] = {}
        for steps in found.values():
            for step, sums in steps.items():
                own = self.sums.setdefault(step, {})
                for key, new in sums.items():
                    own[key] = add_summary(own[key], new) if key in own else new

    def _changed_starts(self, clusters: Clusters, found: Mapping[int, Mapping[int, Sums]]) -> dict[int, Clusters]:
        changed = {}
        for group in self.groups:
            changed |= {s: clusters for s in group if self.starts.get(s) != clusters}
            for s in group:
                for _, sums in sorted(found.get(s, {}).items()):
                    clusters = grown(clusters, sums)
        return changed

    def _found(self, starts: Mapping[int, Clusters]) -> dict[int, dict[int, Sums]]:
        schema = "slice bigint, step bigint, kind string, cluster_id int, n bigint, sum array<double>, sumsq array<double>"
        rows = self.data.filter(F.col("slice").isin(list(starts))).mapInArrow(
            _slice_kernel(starts, self.bound, self.dim, False), schema).collect()
        out: dict[int, dict[int, Sums]] = {s: {} for s in starts}
        for r in rows:
            out[r.slice].setdefault(r.step, {})[r.kind, r.cluster_id] = (r.n, list(r["sum"]), list(r.sumsq))
        return out

    def rows(self, last: int, schema: str) -> DataFrame:
        """Where every point of the steps up to ``last`` went."""
        return self.data.filter(F.col("step") <= last).mapInArrow(
            _slice_kernel(self.starts, self.bound, self.dim, True), schema)
