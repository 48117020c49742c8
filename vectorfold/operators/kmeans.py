"""Farthest-first seeding and Lloyd's k-means, many runs per scan.

Points stay distributed; only models travel.  Each pass over the points is
one aggregation keyed by ``(run, cluster)`` that returns at most ``k`` rows
per run: counts, smallest member id, per-dimension sums and sums of squares,
and the number of points whose cluster changed.  The driver turns those rows
into the next model, so an iteration costs one scan and one tiny shuffle
after map-side partial aggregation, whatever the size of the data.

Several runs (different k, different seeds, or one run per group of points)
share the passes: a ``run`` column says which run a row belongs to, and the
assignment expression picks that run's model.  Up to ``LITERAL_MAX_RUNS``
models are folded into the plan as literals; beyond that the models become a
small table that is broadcast-joined by run.

Rules (the classic formulation of the standalone job):

* seeds: first the point with the smallest ``(hash(seed, id), id)``, then
  repeatedly the point farthest from its nearest seed, lowest id on ties,
  stopping early when every point sits on a seed;
* an iteration replaces each centre by the mean (SUM / N) of its points,
  clusters without points vanish, then every point moves to its nearest
  centre, lowest cluster number on ties;
* the first iteration counts every point as moved; iterations continue while
  ``moved > tol * n`` and ``moved > min_moved`` and fewer than ``max_iter``
  ran;
* clusters keep their seed numbers while iterating and are finally
  renumbered 0, 1, ... by smallest member id.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field
from math import sqrt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorfold.functions.vectors import (
    hof_distance, nearest_centroid, nearest_centroid_sql, seed_hash,
)
from vectorfold.operators.arrow_kernels import NEAREST_TYPE, cluster_sums, nearest_batches
from vectorfold.session import join_small

# Up to this many runs, and up to this many centre coordinates per model, the
# models are folded into the plan as literal expressions.  Larger models go to
# the Arrow kernel (whose code does not grow with the model), and beyond
# KERNEL_MAX_CENTRES centres in all to a broadcast model table.
LITERAL_MAX_RUNS = 16
LITERAL_MAX_TERMS = 64
KERNEL_MAX_CENTRES = 200_000

# Seeding fetches this many of the farthest points per pass and run, and at most
# SEED_CANDIDATES_ALL over all runs.  The seeds are the same for any number.
SEED_CANDIDATES = 999
SEED_CANDIDATES_ALL = 5_000

Centres = dict[int, list[float]]
RUN = "_run"


@dataclass
class ClusterStats:
    """Aggregates of one cluster under one assignment."""

    n: int
    min_id: int
    total: list[float]
    total_sq: list[float]

    def mean(self) -> list[float]:
        return [s / self.n for s in self.total]

    def sse(self) -> float:
        """Within-cluster sum of squared distances to the mean, from sums."""
        return sum(q - s * s / self.n for s, q in zip(self.total, self.total_sq))


@dataclass
class KMeansResult:
    """Outcome of one k-means run.

    ``centroids`` and ``stats`` are keyed by the cluster numbers used while
    iterating; ``renumber`` maps those to the published numbers.
    """

    centroids: Centres
    stats: dict[int, ClusterStats]
    iterations: int
    renumber: dict[int, int] = field(default_factory=dict)

    @property
    def n_points(self) -> int:
        return sum(s.n for s in self.stats.values())

    def published(self) -> list[tuple[int, int, list[float], ClusterStats]]:
        """``(cluster_id, internal id, centre, stats)`` in published order."""
        out = [(self.renumber[c], c, self.centroids[c], self.stats[c]) for c in self.stats]
        return sorted(out)

    def model(self) -> Centres:
        """Final centres under the published numbers."""
        return {new: self.centroids[old] for old, new in self.renumber.items()}

    def member_means(self) -> Centres:
        """Mean of each final cluster's members, under the published numbers."""
        return {self.renumber[c]: s.mean() for c, s in self.stats.items()}

    def total_sse(self) -> float:
        return sum(s.sse() for s in self.stats.values())

    def assign(self, features: str) -> Column:
        """``struct(distance, cluster_id)`` of the final assignment, published ids.

        Ties are decided under the internal numbering, as while iterating.
        """
        near = nearest_centroid(features, self.centroids)
        return F.struct(
            near["distance"].alias("distance"),
            relabel(near["cluster_id"], self.renumber).alias("cluster_id"),
        )


def relabel(cluster: Column, mapping: Mapping[int, int]) -> Column:
    """Map cluster numbers through a small literal table."""
    if all(k == v for k, v in mapping.items()):
        return cluster.cast("int")
    pairs = []
    for k, v in sorted(mapping.items()):
        pairs += [F.lit(int(k)), F.lit(int(v))]
    return F.element_at(F.create_map(*pairs), cluster).cast("int")


def renumber_by_min_id(stats: Mapping[int, ClusterStats], start: int = 0) -> dict[int, int]:
    """Consecutive numbers from ``start`` in increasing order of smallest member id."""
    order = sorted(stats, key=lambda c: (stats[c].min_id, c))
    return {c: start + i for i, c in enumerate(order)}


# ---------------------------------------------------------------------------
# Assignment of rows to the model of their run


def _sql_value(v) -> str:
    """A run key as SQL literal text."""
    if isinstance(v, bool) or v is None:
        raise ValueError("run keys must be numbers or strings")
    if isinstance(v, int):
        return str(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _centre_array(centres: Centres) -> list:
    return [(int(c), [float(v) for v in vec]) for c, vec in sorted(centres.items())]


def suits_kernel(models: Mapping[str, Mapping[Hashable, Centres | None]], run_col: str | None) -> bool:
    """Whether the Arrow kernel should compare points with these models.

    Every model of every run is part of the literal form's generated code, with
    one CASE branch per run.
    """
    runs = {r for per_run in models.values() for r in per_run}
    known = [c for per_run in models.values() for c in per_run.values() if c]
    terms = sum(len(c) * len(next(iter(c.values()))) for c in known)
    return (terms > LITERAL_MAX_TERMS or (run_col is not None and len(runs) > LITERAL_MAX_RUNS)) \
        and sum(map(len, known)) <= KERNEL_MAX_CENTRES


def with_nearest(
    df: DataFrame,
    features: str,
    models: Mapping[str, Mapping[Hashable, Centres | None]],
    run_col: str | None,
) -> DataFrame:
    """Add, per name in ``models``, ``struct(distance, cluster_id)`` of the
    nearest centre of the row's run (null where the run has no such model)."""
    runs = {r for per_run in models.values() for r in per_run}
    struct_type = "STRUCT<distance: DOUBLE, cluster_id: INT>"
    if suits_kernel(models, run_col):
        dim = next(len(next(iter(c.values()))) for per_run in models.values()
                   for c in per_run.values() if c)
        fn = nearest_batches(features, run_col, models, dim)
        schema = df.schema.simpleString()[len("struct<"):-1]
        extra = ",".join(f"{n}:{NEAREST_TYPE}" for n in models)
        return df.mapInArrow(fn, f"struct<{schema},{extra}>")
    if run_col is None or len(runs) <= LITERAL_MAX_RUNS:
        for name, per_run in models.items():
            if run_col is None:
                centres = next(iter(per_run.values()))
                sql = nearest_centroid_sql(features, centres) if centres else "NULL"
            else:
                branches = [
                    f"WHEN `{run_col}` = {_sql_value(r)} THEN {nearest_centroid_sql(features, c)}"
                    for r, c in per_run.items() if c
                ]
                sql = "CASE " + " ".join(branches) + " END" if branches else "NULL"
            df = df.withColumn(name, F.expr(f"CAST({sql} AS {struct_type})"))
        return df

    x = F.col(features)
    spark = df.sparkSession
    names = list(models)
    rows = []
    for r in sorted(runs, key=repr):
        rows.append([r] + [
            _centre_array(models[n][r]) if models[n].get(r) else None for n in names
        ])
    schema = f"{run_col} {df.schema[run_col].dataType.simpleString()}, " + ", ".join(
        f"`{n}` array<struct<cid:int,vec:array<double>>>" for n in names
    )
    table = spark.createDataFrame(rows, schema)
    df = join_small(df, table, run_col, "left")
    for n in names:
        near = F.array_min(F.transform(
            F.col(n),
            lambda c: F.struct(hof_distance(x, c["vec"]).alias("distance"),
                               c["cid"].alias("cluster_id")),
        ))
        df = df.withColumn(n, near)
    return df


# ---------------------------------------------------------------------------
# Seeding


@dataclass
class Seed:
    seed_no: int
    point_id: int
    features: list[float]


def farthest_first(
    points: DataFrame,
    k: int | Mapping[Hashable, int],
    seed: int | Mapping[Hashable, int] = 42,
    *,
    id_col: str = "point_id",
    features: str = "features",
    run_col: str | None = None,
    hash_col: str | None = None,
    candidates: int = SEED_CANDIDATES,
) -> dict[Hashable, list[Seed]]:
    """Farthest-first traversal, with several exact seeds from one pass.

    ``k`` and ``seed`` are either single values or per-run mappings.  With no
    ``run_col`` the result has the single key ``None``.  ``hash_col`` is what the
    first seed's hash is taken of, if that is not the id.

    A pass returns each run's ``candidates`` farthest points and the distance of
    the next one.  New seeds only bring points nearer, so while the best
    candidate stays beyond that distance no other point can be the next seed.
    """
    base = points.select(
        *([F.col(run_col).alias(RUN)] if run_col else [F.lit(None).cast("int").alias(RUN)]),
        F.col(id_col).alias("_id"), F.col(features).alias("_x"), F.col(hash_col or id_col).alias("_key"),
    )
    rcol = RUN if run_col else None
    first_hash = _per_run_seed_hash(seed, rcol)
    if rcol is None:
        # One run: a top-1 over the points, each partition keeping its best.
        firsts = (
            base.withColumn("_h", first_hash)
            .orderBy("_h", "_id").limit(1)
            .select(RUN, F.struct("_h", "_id", "_x").alias("m"))
            .collect()
        )
    else:
        firsts = (
            base.withColumn("_h", first_hash)
            .groupBy(RUN)
            .agg(F.min(F.struct("_h", "_id", "_x")).alias("m"))
            .collect()
        )
    seeds: dict[Hashable, list[Seed]] = {}
    for r in firsts:
        seeds[r[RUN]] = [Seed(0, int(r.m._id), [float(v) for v in r.m._x])]
    if not seeds:
        raise ValueError("no points to seed from")

    def want(run) -> int:
        return k[run] if isinstance(k, Mapping) else k

    for kk in (want(r) for r in seeds):
        if kk < 1:
            raise ValueError("k must be at least 1")
    active = {r for r in seeds if want(r) > 1}
    while active:
        model = {r: {s.seed_no: s.features for s in seeds[r]} for r in active}
        df = with_nearest(base.filter(F.col(RUN).isin(list(active))) if rcol else base,
                          "_x", {"_near": model}, rcol)
        df = df.select(RUN, F.col("_near.distance").alias("d"), "_id", "_x")
        most = max(1, min(candidates, SEED_CANDIDATES_ALL // len(active))) + 1
        farthest = [F.col("d").desc(), F.col("_id").asc()]
        if rcol is None:
            df = df.orderBy(*farthest).limit(most)
        else:
            df = df.withColumn("_rank", F.row_number().over(Window.partitionBy(RUN).orderBy(*farthest)))
            df = df.filter(F.col("_rank") <= most)
        found: dict[Hashable, list[tuple[float, int, list[float]]]] = {}
        for r in df.select(RUN, "d", "_id", "_x").collect():
            found.setdefault(r[RUN], []).append((r.d, -r._id, list(r._x)))
        for run, far in found.items():
            far.sort(reverse=True)
            beyond = far.pop()[0] if len(far) == most else -1.0
            if not _take_seeds(seeds[run], far, beyond, want(run)):
                active.discard(run)
    return seeds


def _take_seeds(seeds: list[Seed], far: list[tuple[float, int, list[float]]], beyond: float, k: int) -> bool:
    """Append the seeds that the candidates ``(distance, -id, vector)`` settle.

    No other point is farther than ``beyond``.  Returns whether more seeds are
    needed.  The first candidate is always right: it is the farthest of all.
    """
    best = far[0]
    while best[0] > 0.0:
        seeds.append(Seed(len(seeds), -best[1], best[2]))
        if len(seeds) == k:
            return False
        far = [(min(d, _distance(x, best[2])), neg_id, x) for d, neg_id, x in far]
        best = max(far)
        if best[0] <= beyond:
            return True
    return False


def _distance(a: list[float], b: list[float]) -> float:
    """Euclidean distance, summed in index order like the kernels."""
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += (x - y) * (x - y)
    return sqrt(total)


def _per_run_seed_hash(seed, run_col: str | None) -> Column:
    if not isinstance(seed, Mapping):
        return seed_hash(seed, F.col("_key"))
    expr = None
    for r, s in seed.items():
        cond = F.col(run_col) == F.lit(r)
        h = seed_hash(s, F.col("_key"))
        expr = F.when(cond, h) if expr is None else expr.when(cond, h)
    return expr


# ---------------------------------------------------------------------------
# Lloyd iterations


@dataclass
class _RunState:
    current: Centres
    previous: Centres | None = None
    iterations: int = 0
    done: bool = False
    result: KMeansResult | None = None


def _collect_pass(
    base: DataFrame, dim: int, states: Mapping[Hashable, _RunState], rcol: str | None
) -> dict[Hashable, dict[int, tuple[ClusterStats, int]]]:
    """One pass: per run and cluster of the current model, stats and moved count."""
    live = [r for r, s in states.items() if not s.done]
    models = {
        "_cur": {r: states[r].current for r in live},
        "_prev": {r: (states[r].previous if states[r].iterations >= 2 else None) for r in live},
    }
    df = base.filter(F.col(RUN).isin(live)) if rcol else base
    sums = [f"{kind}{j}" for kind in "sq" for j in range(dim)]
    if suits_kernel(models, rcol):
        # The kernel adds up each batch itself, so no vector comes back from Python.
        types = {f.name: f.dataType.simpleString() for f in df.schema}
        schema = f"{RUN} {types[RUN]}, _a int, n bigint, min_id {types['_id']}, moved bigint, " + ", ".join(
            f"{name} double" for name in sums)
        parts = df.select(RUN, "_id", "_x").mapInArrow(cluster_sums("_x", rcol, RUN, "_id", models, dim), schema)
        rows = parts.groupBy(RUN, "_a").agg(
            F.sum("n").alias("n"), F.min("min_id").alias("min_id"), F.sum("moved").alias("moved"),
            *[F.sum(name).alias(name) for name in sums]).collect()
        return _stats_of(rows, live, dim)
    df = with_nearest(df, "_x", models, rcol)
    a = F.col("_cur.cluster_id")
    p = F.col("_prev.cluster_id")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.min("_id").alias("min_id"),
        F.sum(F.when(p.isNotNull() & (p != a), 1).otherwise(0)).alias("moved"),
    ]
    aggs += [F.expr(f"sum(_x[{j}]) AS s{j}") for j in range(dim)]
    aggs += [F.expr(f"sum(_x[{j}] * _x[{j}]) AS q{j}") for j in range(dim)]
    return _stats_of(df.groupBy(F.col(RUN), a.alias("_a")).agg(*aggs).collect(), live, dim)


def _stats_of(rows: list, live: list, dim: int) -> dict[Hashable, dict[int, tuple[ClusterStats, int]]]:
    out: dict[Hashable, dict[int, tuple[ClusterStats, int]]] = {r: {} for r in live}
    for row in rows:
        st = ClusterStats(
            int(row.n), int(row.min_id),
            [float(row[f"s{j}"]) for j in range(dim)],
            [float(row[f"q{j}"]) for j in range(dim)],
        )
        out[row[RUN]][int(row._a)] = (st, int(row.moved))
    return out


def lloyd(
    points: DataFrame,
    init: Mapping[Hashable, Centres],
    dim: int,
    *,
    id_col: str = "point_id",
    features: str = "features",
    run_col: str | None = None,
    max_iter: int = 20,
    tol: float = 0.0,
    min_moved: int = 0,
    renumber: bool = True,
    persist: bool = True,
) -> dict[Hashable, KMeansResult]:
    """Lloyd iterations for every run in ``init`` (run key -> starting centres).

    Without ``run_col`` pass ``{None: centres}``.  The points are persisted for
    the duration of the loop; each pass is rebuilt from them and the small
    current model, so lineage never grows.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    rcol = RUN if run_col else None
    base = points.select(
        *([F.col(run_col).alias(RUN)] if run_col else [F.lit(None).cast("int").alias(RUN)]),
        F.col(id_col).alias("_id"), F.col(features).alias("_x"),
    )
    if persist:
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        states = {r: _RunState(current=dict(c)) for r, c in init.items()}
        while any(not s.done for s in states.values()):
            stats = _collect_pass(base, dim, states, rcol)
            for run, per_cluster in stats.items():
                st = states[run]
                if not per_cluster:
                    raise ValueError(f"k-means run {run!r} has no points")
                if st.iterations >= 1:
                    n = sum(v[0].n for v in per_cluster.values())
                    moved = n if st.iterations == 1 else sum(v[1] for v in per_cluster.values())
                    go_on = moved > tol * n and moved > min_moved and st.iterations < max_iter
                    if not go_on:
                        cluster_stats = {c: v[0] for c, v in per_cluster.items()}
                        st.result = KMeansResult(
                            centroids={c: st.current[c] for c in cluster_stats},
                            stats=cluster_stats,
                            iterations=st.iterations,
                            renumber=(renumber_by_min_id(cluster_stats) if renumber
                                      else {c: c for c in cluster_stats}),
                        )
                        st.done = True
                        continue
                st.previous = st.current
                st.current = {c: v[0].mean() for c, v in per_cluster.items()}
                st.iterations += 1
    finally:
        if persist:
            base.unpersist()
    return {r: s.result for r, s in states.items()}


def kmeans(
    points: DataFrame,
    k: int,
    dim: int,
    *,
    seed: int = 42,
    id_col: str = "point_id",
    features: str = "features",
    hash_col: str | None = None,
    max_iter: int = 20,
    tol: float = 0.0,
    min_moved: int = 0,
) -> tuple[KMeansResult, list[Seed]]:
    """One k-means run from farthest-first seeds: ``(result, seeds)``."""
    points = points.select(id_col, features, *([hash_col] if hash_col else [])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeds = farthest_first(points, k, seed, id_col=id_col, features=features, hash_col=hash_col)[None]
        init = {None: {s.seed_no: s.features for s in seeds}}
        result = lloyd(points, init, dim, id_col=id_col, features=features,
                       max_iter=max_iter, tol=tol, min_moved=min_moved, persist=False)[None]
    finally:
        points.unpersist()
    return result, seeds


# Stop rule the one-pass method uses for its inner k-means runs.
BFR_KMEANS_RULE = {"max_iter": 10, "tol": 0.02, "min_moved": 100}
