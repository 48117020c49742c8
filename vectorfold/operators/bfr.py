"""The one-pass Bradley-Fayyad-Reina (BFR) method over ordered chunks.

After each round every point seen is in exactly one of three sets:

* DS, the discard set: the main clusters, kept as summaries ``(N, SUM, SUMSQ)``;
* CS, the compression set: mini-clusters not yet tied to a main cluster;
* RS, the retained set: loose points, kept with their coordinates.

Round 1 fits k-means with ``k`` on a seeded sample of the first chunk (DS),
and k-means with ``cs_factor * k`` on the rest (multi-point clusters become
CS, single points RS).  Every later round routes its chunk: a point goes to
the nearest DS whose Mahalanobis gate admits it, else to the nearest
admitting CS, else to RS.  Summaries stay frozen while a chunk (or one of its
``sub_batches`` id ranges) is routed.  Many rounds are
routed together, with the results of routing them one by one
(``bfr_routing``).  When RS grows past ``rs_per_cluster * k`` points and past
``rs_fraction`` of the points seen, it is compressed: k-means on RS, and each
multi-point cluster joins the CS admitting its mean or becomes a new CS.
At the end each CS takes the label of the DS admitting its mean, or a fresh
label; RS points are labelled -1.

State lives in a folder on shared storage: the membership of every DS and CS
point, appended per round; the retained points; and per round the summaries
and the round report.  A round can therefore be re-run or resumed after a
restart, and no state is held only in memory.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfold.operators.bfr_model import final_cs_labels, fold_mini_clusters
from vectorfold.operators.bfr_routing import RoutedSteps, grown, rounds_at_once
from vectorfold.operators.kmeans import BFR_KMEANS_RULE, farthest_first, kmeans, lloyd, relabel, with_nearest
from vectorfold.operators.sampling import in_hash_sample
from vectorfold.operators.summaries import Summary
from vectorfold.session import join_small, read_if_present, stored_copy, writer_by_folder

REPORT_COLUMNS = [
    "round_id", "nof_cluster_discard", "nof_point_discard",
    "nof_cluster_compression", "nof_point_compression", "nof_point_retained",
]
REPORT_SCHEMA = ", ".join(["round_id int"] + [f"{c} bigint" for c in REPORT_COLUMNS[1:]])
MEMBER_SCHEMA = "point_id bigint, version int, kind string, cluster_id int"
POINT_COLUMNS = ["point_id", "version", "features"]

# How many rounds are routed together at first, and at most.
ROUNDS_AT_FIRST = 16
ROUNDS_AT_MOST = 1024


@dataclass
class BfrParams:
    k: int
    dim: int
    cs_factor: int = 5
    alpha: float = 2.0
    sample_fraction: float = 0.1
    seed: int = 42
    rs_per_cluster: int = 50
    rs_fraction: float = 0.01
    sub_batches: int = 1
    # Ids may return in later rounds with another version of their vector.
    returning_ids: bool = False


@dataclass
class BfrState:
    """Everything needed to continue after a round; saved with the round."""

    params: BfrParams
    path: str
    round_id: int = 0
    n_seen: int = 0
    ds: dict[int, Summary] = field(default_factory=dict)
    cs: dict[int, Summary] = field(default_factory=dict)
    rs_base: str | None = None
    rs_parts: list[str] = field(default_factory=list)
    member_parts: list[str] = field(default_factory=list)
    report: list[tuple] = field(default_factory=list)
    # Position of a round-driving job in its input (for example the last
    # day and micro-batch consumed), saved and restored with the state.
    cursor: dict = field(default_factory=dict)

    # -- persistence ------------------------------------------------------

    def to_json(self) -> str:
        d = asdict(self)
        d["ds"] = {str(k): v for k, v in self.ds.items()}
        d["cs"] = {str(k): v for k, v in self.cs.items()}
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> BfrState:
        d = json.loads(text)
        params = BfrParams(**d.pop("params"))
        ds = {int(k): (v[0], v[1], v[2]) for k, v in d.pop("ds").items()}
        cs = {int(k): (v[0], v[1], v[2]) for k, v in d.pop("cs").items()}
        report = [tuple(r) for r in d.pop("report")]
        return BfrState(params=params, ds=ds, cs=cs, report=report, **d)

    def save(self, spark: SparkSession) -> None:
        """Write this state as the committed state of its round."""
        (spark.createDataFrame([(self.round_id, self.to_json())], "round_id int, state string")
         .write.mode("overwrite").parquet(f"{self.path}/state/round={self.round_id}"))

    @staticmethod
    def load(spark: SparkSession, path: str, round_id: int | None = None) -> BfrState | None:
        """The committed state after ``round_id`` (default: the latest), if any."""
        df = read_if_present(spark, f"{path}/state")
        if df is None:
            return None
        if round_id is not None:
            df = df.filter(F.col("round_id") == round_id)
        rows = df.orderBy(F.col("round_id").desc()).limit(1).collect()
        return BfrState.from_json(rows[0].state) if rows else None

    # -- views ------------------------------------------------------------

    def retained(self, spark: SparkSession) -> DataFrame:
        parts = []
        if self.rs_base:
            parts.append(spark.read.parquet(self.rs_base).select(*POINT_COLUMNS))
        for p in self.rs_parts:
            parts.append(spark.read.parquet(p).filter(F.col("kind") == "RS").select(*POINT_COLUMNS))
        if not parts:
            return spark.createDataFrame([], "point_id bigint, version int, features array<double>")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def members(self, spark: SparkSession) -> DataFrame:
        if not self.member_parts:
            return spark.createDataFrame([], MEMBER_SCHEMA)
        return spark.read.parquet(*self.member_parts).filter(
            F.col("kind").isin("DS", "CS")).select("point_id", "version", "kind", "cluster_id")

    def n_retained(self) -> int:
        return self.n_seen - sum(s[0] for s in self.ds.values()) - sum(s[0] for s in self.cs.values())

    def report_row(self) -> tuple:
        return (
            self.round_id,
            len(self.ds), sum(s[0] for s in self.ds.values()),
            len(self.cs), sum(s[0] for s in self.cs.values()),
            self.n_retained(),
        )


def _versioned(chunk: DataFrame, *more: str) -> DataFrame:
    """The columns a round needs; a chunk without versions has only one."""
    version = F.col("version").cast("int") if "version" in chunk.columns else F.lit(0)
    return chunk.select("point_id", version.alias("version"), "features", *more)


def _kmeans_clusters(points: DataFrame, p: BfrParams):
    """k-means on retained points.  Of equal ids the earlier version comes first."""
    if not p.returning_ids:
        return kmeans(points, p.cs_factor * p.k, p.dim, **BFR_KMEANS_RULE)[0]
    # Ids fill 64 bits, so a number that orders by id and version is wider.
    key = F.col("point_id").cast("decimal(20,0)") * F.lit(10**10).cast("decimal(11,0)") + F.col("version")
    keyed = points.select(key.cast("decimal(38,0)").alias("key"), "point_id", "features")
    return kmeans(keyed, p.cs_factor * p.k, p.dim, id_col="key", hash_col="point_id", **BFR_KMEANS_RULE)[0]


def first_round(spark: SparkSession, chunk: DataFrame, params: BfrParams, path: str,
                sample: DataFrame | None = None) -> BfrState:
    """Round 1: DS from a seeded sample, CS and RS from the rest of the chunk.

    The two k-means fits (k on the sample, ``cs_factor * k`` on the rest) run
    as two runs of one multi-run k-means, so they share every pass.
    """
    state = BfrState(params=params, path=path, round_id=1)
    chunk = _versioned(chunk)
    if sample is None:
        part = in_hash_sample(F.col("point_id"), params.sample_fraction, params.seed).cast("int")
        tagged = chunk.withColumn("_part", part)
    else:
        ids = sample.select("point_id", F.lit(1).alias("_s"))
        tagged = chunk.join(ids, "point_id", "left").select(
            *POINT_COLUMNS, F.coalesce("_s", F.lit(0)).alias("_part"))
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ks = {1: params.k, 0: params.cs_factor * params.k}
        seeds = farthest_first(tagged, ks, params.seed, run_col="_part")
        init = {r: {s.seed_no: s.features for s in ss} for r, ss in seeds.items()}
        fits = lloyd(tagged, init, params.dim, run_col="_part", persist=False, **BFR_KMEANS_RULE)
    finally:
        tagged.unpersist()
    ds_fit, cs_fit = fits.get(1), fits.get(0)
    models = {}
    if ds_fit is not None:
        state.ds = {cid: (st.n, st.total, st.total_sq) for cid, _, _, st in ds_fit.published()}
        models["_ds"] = {None: ds_fit.centroids}
    cs_ids: dict[int, int] = {}
    if cs_fit is not None:
        multi = {c: st for c, st in cs_fit.stats.items() if st.n > 1}
        order = sorted(multi, key=lambda c: (multi[c].min_id, c))
        cs_ids = {c: i for i, c in enumerate(order)}
        state.cs = {cs_ids[c]: (multi[c].n, multi[c].total, multi[c].total_sq) for c in order}
        models["_cs"] = {None: cs_fit.centroids}
    scored = with_nearest(tagged, "features", models, None)
    ds_label = relabel(F.col("_ds.cluster_id"), ds_fit.renumber) if ds_fit is not None else F.lit(-1)
    cs_label = (relabel(F.col("_cs.cluster_id"), {c: cs_ids.get(c, -1) for c in cs_fit.centroids})
                if cs_fit is not None else F.lit(-1))
    in_sample = F.col("_part") == 1
    cid = F.when(in_sample, ds_label).otherwise(cs_label).cast("int")
    kind = F.when(in_sample, F.lit("DS")).when(cid == -1, F.lit("RS")).otherwise(F.lit("CS"))
    rows = scored.select("point_id", "version", kind.alias("kind"), cid.alias("cluster_id"),
                         F.when(kind == "RS", F.col("features")).alias("features"))
    part = f"{path}/routed/round={state.round_id}/part=0"
    rows.write.mode("overwrite").parquet(part)
    state.member_parts.append(part)
    state.rs_parts.append(part)
    state.n_seen = sum(f.n_points for f in fits.values())
    state.report.append(state.report_row())
    return state


def _with_steps(chunks: DataFrame, m: int) -> DataFrame:
    """Number the steps: each chunk, or its ``m`` ranges of ids of similar size."""
    if m <= 1:
        return chunks.withColumn("step", F.col("chunk").cast("bigint"))
    cuts = stored_copy(chunks.groupBy("chunk").agg(
        F.percentile_approx("point_id", [i / m for i in range(1, m)], 10000).alias("_cuts")), "cuts")
    part = F.size(F.filter("_cuts", lambda c: c < F.col("point_id")))
    return join_small(chunks, cuts, "chunk").withColumn("step", F.col("chunk").cast("bigint") * m + part).drop("_cuts")


def _compression_due(state: BfrState) -> bool:
    """Whether RS has grown past both triggers."""
    p, n_rs = state.params, state.n_retained()
    return n_rs > p.rs_per_cluster * p.k and n_rs > state.n_seen * p.rs_fraction


def _compress(spark: SparkSession, state: BfrState, step: str) -> None:
    """Compress RS into CS."""
    p = state.params
    rs = state.retained(spark)
    fit = _kmeans_clusters(rs, p)
    minis = [(cid, (st.n, st.total, st.total_sq)) for cid, _, _, st in fit.published() if st.n > 1]
    target, new_cs = fold_mini_clusters(minis, state.cs, p.dim, p.alpha)
    mapping = {c: target.get(c, -1) for c in fit.renumber.values()}
    lab = relabel(fit.assign("features")["cluster_id"], mapping)
    out = rs.select("point_id", "version", lab.alias("_c"), "features").select(
        "point_id", "version",
        F.when(F.col("_c") == -1, F.lit("RS")).otherwise(F.lit("CS")).alias("kind"),
        F.col("_c").cast("int").alias("cluster_id"),
        F.when(F.col("_c") == -1, F.col("features")).alias("features"),
    )
    part = f"{state.path}/routed/round={state.round_id}/part={step}"
    out.write.mode("overwrite").parquet(part)
    state.member_parts.append(part)
    base = f"{state.path}/retained/round={state.round_id}"
    spark.read.parquet(part).filter(F.col("kind") == "RS").select(*POINT_COLUMNS) \
        .write.mode("overwrite").parquet(base)
    state.rs_base = base
    state.rs_parts = []
    state.cs = new_cs


def next_round(spark: SparkSession, state: BfrState, chunk: DataFrame) -> BfrState:
    """Route one chunk, update the summaries, and compress RS if due."""
    chunk = _versioned(chunk).withColumn("chunk", F.lit(0)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return next_rounds(spark, state, chunk, [0])
    finally:
        chunk.unpersist()


def next_rounds(spark: SparkSession, state: BfrState, chunks: DataFrame, order: list[int],
                cursors: Mapping[int, dict] | None = None) -> BfrState:
    """One round for each chunk number in ``order`` (ascending), with the results of routing them one by one.

    ``chunks`` is a stored table with an integer ``chunk``.  Many rounds are
    routed together (see ``bfr_routing``), more each time until a compression
    ends them early.  The state is saved after each such group but the last,
    with the cursor that ``cursors`` gives for its last chunk.
    """
    st = BfrState.from_json(state.to_json())
    data = _with_steps(_versioned(chunks, "chunk"), st.params.sub_batches)
    sizes = {r.step: r["count"] for r in data.filter(F.col("chunk") >= order[0]).groupBy("step").count().collect()}
    done, at_once = 0, ROUNDS_AT_FIRST
    while done < len(order):
        rounds = order[done:done + at_once]
        m = max(1, st.params.sub_batches)
        fitting = rounds_at_once([sum(sizes.get(c * m + i, 0) for i in range(m)) for c in rounds])
        taken = _route_together(spark, st, data, sizes, rounds[:fitting])
        done += taken
        if cursors:
            st.cursor = cursors[order[done - 1]]
        due = _compression_due(st)
        if due:
            _compress(spark, st, "compress")
        st.report.append(st.report_row())
        if done < len(order):
            st.save(spark)
        at_once = max(1, taken) if due else min(2 * at_once, ROUNDS_AT_MOST)
    return st


def _route_together(spark: SparkSession, st: BfrState, data: DataFrame, sizes: dict[int, int], rounds: list[int]) -> int:
    """Route several rounds together and add them to ``st``; returns how many were taken.

    Rounds after one that calls for a compression are left for later.  The last
    round's report is left to the caller.
    """
    p = st.params
    m = max(1, p.sub_batches)
    own = {s: n for s, n in sizes.items() if rounds[0] <= s // m <= rounds[-1]}
    data = data.filter(F.col("chunk").between(rounds[0], rounds[-1]))
    routed = RoutedSteps(data, own, (st.ds, st.cs), p.alpha, p.dim)
    try:
        for taken, c in enumerate(rounds, 1):
            if taken > 1:
                st.report.append(st.report_row())
            for step in range(c * m, c * m + m):
                sums = routed.sums.get(step, {})
                st.ds, st.cs = grown((st.ds, st.cs), sums)
                st.n_seen += sum(s[0] for s in sums.values())
            st.round_id += 1
            if _compression_due(st):
                break
        part = f"{st.path}/routed/round={st.round_id}/part=0"
        routed.rows(c * m + m - 1, f"{MEMBER_SCHEMA}, features array<double>").write.mode("overwrite").parquet(part)
    finally:
        routed.data.unpersist()
    st.member_parts.append(part)
    st.rs_parts.append(part)
    return taken


def finalize(spark: SparkSession, state: BfrState) -> tuple[dict[int, int], DataFrame]:
    """``(cs_to_label, labels)``: the final merge and a label per point."""
    mapping, labels = finalize_versions(spark, state)
    return mapping, labels.select("point_id", "cluster_id")


def finalize_versions(spark: SparkSession, state: BfrState) -> tuple[dict[int, int], DataFrame]:
    """Like :func:`finalize`, with a label for every version of a point."""
    mapping = final_cs_labels(state.cs, state.ds, state.params.dim, state.params.alpha)
    cs_map = relabel(F.col("cluster_id"), mapping) if mapping else F.lit(None).cast("int")
    members = state.members(spark).select(
        "point_id", "version",
        F.when(F.col("kind") == "DS", F.col("cluster_id")).otherwise(cs_map).cast("int").alias("cluster_id"),
    )
    rs = state.retained(spark).select("point_id", "version", F.lit(-1).alias("cluster_id"))
    return mapping, members.unionByName(rs)


def report_frame(spark: SparkSession, state: BfrState) -> DataFrame:
    return spark.createDataFrame(state.report, REPORT_SCHEMA)


def summaries_frame(spark: SparkSession, state: BfrState) -> DataFrame:
    rows = [("DS", c, s[0], s[1], s[2]) for c, s in sorted(state.ds.items())]
    rows += [("CS", c, s[0], s[1], s[2]) for c, s in sorted(state.cs.items())]
    return spark.createDataFrame(
        rows, "kind string, cluster_id int, n bigint, sum array<double>, sumsq array<double>")


def run_chunks(spark: SparkSession, points: DataFrame, params: BfrParams, path: str,
               chunk_col: str = "chunk_id", partitioned: bool = False) -> BfrState:
    """The whole method over ``points`` with a chunk number, in chunk order.

    Unless ``points`` is already read from a table partitioned by the chunk
    column (``partitioned=True``), it is first written to the state folder
    partitioned by chunk, so every round reads only its own chunk.
    """
    if partitioned:
        data = points.select("point_id", "features", F.col(chunk_col).alias("chunk"))
    else:
        staged = f"{path}/chunks"
        rows = points.select("point_id", "features", F.col(chunk_col).alias("chunk"))
        writer_by_folder(rows, "chunk", "point_id").mode("overwrite").parquet(staged)
        data = spark.read.parquet(staged)
    chunk_ids = [r.chunk for r in data.select("chunk").distinct().orderBy("chunk").collect()]
    if not chunk_ids:
        raise ValueError("no points to cluster")
    return run_rounds(spark, None, data, chunk_ids, params, path)


def run_rounds(spark: SparkSession, state: BfrState | None, chunks: DataFrame, order: list[int], params: BfrParams,
               path: str, cursors: Mapping[int, dict] | None = None) -> BfrState:
    """Begin or continue a run with the chunks in ``order``, as in :func:`next_rounds`, and save its state."""
    if state is None:
        state = first_round(spark, chunks.filter(F.col("chunk") == order[0]), params, path)
        state.cursor = cursors[order[0]] if cursors else {}
        order = order[1:]
        if order:
            state.save(spark)
    if order:
        state = next_rounds(spark, state, chunks, order, cursors)
    state.save(spark)
    return state
