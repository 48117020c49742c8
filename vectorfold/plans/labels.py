"""Jobs over the label files of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorfold.functions.vectors import with_gate
from vectorfold.operators.assign import assign_nearest
from vectorfold.operators.bfr_model import final_cs_labels, fold_mini_clusters
from vectorfold.operators.gate_index import with_summaries
from vectorfold.operators.kmeans import BFR_KMEANS_RULE, kmeans, relabel
from vectorfold.operators.summaries import Summary, collect_summaries, describe, summarize
from vectorfold.plans.common import DIM, NEWER_RUN, OLDER_RUN, ROUTE_CUTOFF, points, vectors, wall_time
from vectorfold.plans.vectors import LATEST_VALID_VECTORS_SQL
from vectorfold.session import read_table, scratch_path, stored_copy
from vectorfold.sources.feature_vectors import normalise_source, valid_rows
from vectorfold.sources.labels import (
    read_json_object_lines, resolve_labels, run_labels, write_json_object,
)


def entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prior_labels")


def read_label_files(spark: SparkSession, folder: str) -> DataFrame:
    """The typed labels table: one label per run and point, last entry wins."""
    return resolve_labels(entries(spark, folder))


def export_labels_json_object(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's labels as one JSON object in numeric id order, then
    read the written entries back."""
    path = scratch_path(spark, "label_objects")
    write_json_object(resolve_labels(entries(spark, folder)), path)
    return read_json_object_lines(spark.read.text(path)).select(
        "run_name", "point_id", "cluster_id")


def labels_merge_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the newer run's labels into a table built from the older run.

    The table is written from the older run; the merge unions it with the
    newer run's labels and keeps, per point, the row of the newer run when it
    has one (one aggregation keyed by point_id), writing the next version.
    """
    e = entries(spark, folder)
    base = scratch_path(spark, "labels_table")
    run_labels(e, OLDER_RUN).withColumn("run_name", F.lit(OLDER_RUN)) \
        .write.parquet(f"{base}/v0")
    current = spark.read.parquet(f"{base}/v0").withColumn("_rank", F.lit(0))
    update = run_labels(e, NEWER_RUN).withColumn("run_name", F.lit(NEWER_RUN)) \
        .withColumn("_rank", F.lit(1))
    merged = (
        current.unionByName(update)
        .groupBy("point_id")
        .agg(F.max_by(F.struct("cluster_id", "run_name"), "_rank").alias("m"))
        .select("point_id", "m.cluster_id", "m.run_name")
    )
    merged.write.parquet(f"{base}/v1")
    return spark.read.parquet(f"{base}/v1")


def common_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of points per (older label, newer label) over points both runs labelled."""
    e = entries(spark, folder)
    a = run_labels(e, OLDER_RUN).withColumnRenamed("cluster_id", "label_a")
    b = run_labels(e, NEWER_RUN).withColumnRenamed("cluster_id", "label_b")
    return a.join(b, "point_id").groupBy("label_a", "label_b").agg(
        F.count(F.lit(1)).alias("n_points"))


def run_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulation of the two runs' labels."""
    return common_contingency(spark, folder)


def adjusted_rand_index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted Rand index between the two runs over their common points.

    Row and column sums come from windows over the (small) contingency table;
    sum_i C(a_i) is written as sum_ij n_ij (a_i - 1) / 2 so that one global
    aggregate finishes the job.
    """
    ct = common_contingency(spark, folder)
    n = F.col("n_points").cast("double")
    a = F.sum("n_points").over(Window.partitionBy("label_a")).cast("double")
    b = F.sum("n_points").over(Window.partitionBy("label_b")).cast("double")
    sums = ct.select(n.alias("n"), a.alias("a"), b.alias("b")).agg(
        F.sum("n").alias("total"),
        F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("s"),
        F.sum(F.col("n") * (F.col("a") - 1) / 2).alias("sa"),
        F.sum(F.col("n") * (F.col("b") - 1) / 2).alias("sb"),
    )
    total = F.coalesce(F.col("total"), F.lit(0.0))
    expected = F.try_divide(F.col("sa") * F.col("sb"), total * (total - 1) / 2)
    maximum = (F.col("sa") + F.col("sb")) / 2
    ari = F.when((maximum == expected) | expected.isNull(), F.lit(None).cast("double")) \
        .otherwise((F.col("s") - expected) / (maximum - expected))
    return sums.select(total.cast("bigint").alias("n_points"), ari.alias("ari"))


def best_match_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per older-run cluster, the newer-run cluster that took most of its points."""
    ct = common_contingency(spark, folder)
    best = ct.groupBy("label_a").agg(
        F.sum("n_points").alias("n_points"),
        F.max(F.struct(F.col("n_points").alias("n"), (-F.col("label_b")).alias("neg_b"))).alias("m"),
    )
    return best.select(
        "label_a", "n_points", (-F.col("m.neg_b")).cast("int").alias("label_b"),
        (F.col("m.n") / F.col("n_points")).alias("share"),
    )


def renumber_by_min_id(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive cluster numbers of the newer run by smallest member id."""
    labels = run_labels(entries(spark, folder), NEWER_RUN)
    order = (
        labels.filter(F.col("cluster_id") != -1)
        .groupBy("cluster_id").agg(F.min("point_id").alias("min_id"))
    )
    # One row per cluster: a handful of rows ordered in a single partition.
    numbered = order.select(
        F.col("cluster_id").alias("old_cluster_id"),
        (F.row_number().over(Window.orderBy("min_id", "cluster_id")) - 1).cast("int").alias("new_id"),
    )
    return (
        labels.withColumnRenamed("cluster_id", "old_cluster_id")
        .join(F.broadcast(numbered), "old_cluster_id", "left")
        .select("point_id", "old_cluster_id",
                F.coalesce("new_id", F.lit(-1)).cast("int").alias("cluster_id"))
    )


def members(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Current points that a run labelled with a real cluster (not -1)."""
    labels = resolve_labels(entries(spark, folder))
    if run is not None:
        labels = labels.filter(F.col("run_name") == run)
    labels = labels.filter(F.col("cluster_id") != -1)
    return labels.join(points(spark, folder), "point_id")


def label_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """N, SUM and SUMSQ per run and cluster over the current vectors."""
    return summarize(members(spark, folder), ["run_name", "cluster_id"], DIM)


def label_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise mean per run and cluster (SUM / N)."""
    s = label_summaries(spark, folder)
    return s.select("run_name", "cluster_id", F.col("n").alias("n_points"),
                    F.transform("sum", lambda v: v / F.col("n")).alias("centroid"))


def describe_label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and floored standard deviation per run and cluster."""
    return describe(label_summaries(spark, folder))


def run_summaries(spark: SparkSession, folder: str, run: str) -> dict:
    """One run's summaries as a driver-side routing model."""
    return collect_summaries(summarize(members(spark, folder, run), ["cluster_id"], DIM))


def both_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of the older run (main clusters) and the newer run
    (mini-clusters), aggregated in one job over one join with the points."""
    m = members(spark, folder).filter(F.col("run_name").isin(OLDER_RUN, NEWER_RUN))
    return stored_copy(summarize(m, ["run_name", "cluster_id"], DIM), "summaries")


def main_and_mini(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The older run's and the newer run's part of :func:`both_runs`."""
    return tuple(both.filter(F.col("run_name") == run).drop("run_name") for run in (OLDER_RUN, NEWER_RUN))


def both_run_summaries(spark: SparkSession, folder: str) -> tuple[dict[int, Summary], dict[int, Summary]]:
    """Both runs' summaries on the driver, for steps that act on summaries alone."""
    return tuple(map(collect_summaries, main_and_mini(both_runs(spark, folder))))


def daily_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Running summaries of the newer run's clusters, grown day by arrival day.

    Daily partial summaries (days x clusters rows) are aggregated from the
    points; each cluster then gets one row per day from its first member's
    day to the last day on which any current point arrived, and a running
    window sum per cluster adds the days up.
    """
    m = members(spark, folder, NEWER_RUN).withColumn("day", F.to_date("arrived_at"))
    daily = summarize(m, ["day", "cluster_id"], DIM)
    flat = daily.select("day", "cluster_id", "n",
                        *[F.col("sum")[j].alias(f"s{j}") for j in range(DIM)],
                        *[F.col("sumsq")[j].alias(f"q{j}") for j in range(DIM)])
    last_day = points(spark, folder).agg(F.max(F.to_date("arrived_at"))).first()[0]
    grid = (
        daily.groupBy("cluster_id").agg(F.min("day").alias("first_day"))
        .select("cluster_id", F.explode(F.sequence("first_day", F.lit(last_day))).alias("day"))
    )
    w = Window.partitionBy("cluster_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cols = ["n"] + [f"s{j}" for j in range(DIM)] + [f"q{j}" for j in range(DIM)]
    run = grid.join(flat, ["cluster_id", "day"], "left").select(
        "day", "cluster_id", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c) for c in cols])
    return run.select(
        "day", "cluster_id", F.col("n").cast("bigint").alias("n"),
        F.array(*[F.col(f"s{j}").cast("double") for j in range(DIM)]).alias("sum"),
        F.array(*[F.col(f"q{j}").cast("double") for j in range(DIM)]).alias("sumsq"),
    )


def emerging_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The newer run's clusters whose mean no cluster of the older run admits.

    Each comes with its size and mean, the first and last time its members were
    measured, and from how many producers.  Where several latest rows of a
    member tie, all of them count for times and producers.
    """
    both = stored_copy(
        members(spark, folder).select("run_name", "cluster_id", "point_id", "arrived_at", "features"), "members")
    older = collect_summaries(summarize(both.filter(F.col("run_name") == OLDER_RUN), ["cluster_id"], DIM))
    newer = both.filter(F.col("run_name") == NEWER_RUN)
    means = summarize(newer, ["cluster_id"], DIM).select(
        "cluster_id", F.col("n").alias("n_points"), F.transform("sum", lambda s: s / F.col("n")).alias("centroid"))
    emerging = with_gate(means, "centroid", older, DIM, "_older").filter(F.col("_older").isNull())
    sent = (
        valid_rows(vectors(spark, folder))
        .select("point_id", "arrived_at", "sent_at", normalise_source(F.col("source")).alias("source")).distinct()
        .join(newer.select("cluster_id", "point_id", "arrived_at"), ["point_id", "arrived_at"])
        .groupBy("cluster_id")
        .agg(F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"),
             F.count_distinct("source").alias("n_sources"))
    )
    return emerging.join(sent, "cluster_id").select(
        "cluster_id", "n_points", "first_sent", "last_sent", "n_sources", "centroid")


def late_points(spark: SparkSession, folder: str) -> DataFrame:
    return points(spark, folder).filter(F.col("arrived_at") >= wall_time(ROUTE_CUTOFF))


def mahalanobis_gate_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Late points admitted to the older run's clusters by the Mahalanobis gate."""
    ds = stored_copy(summarize(members(spark, folder, OLDER_RUN), ["cluster_id"], DIM), "summaries")
    gated = with_summaries(late_points(spark, folder), ds, DIM, "_g")
    return gated.select(
        "point_id", F.coalesce(F.col("_g.cluster_id"), F.lit(-1)).alias("cluster_id"),
        F.col("_g.distance").alias("distance"))


def route_points(pts: DataFrame, ds: DataFrame, cs: DataFrame, dim: int, **limits) -> DataFrame:
    """Route points the way a BFR round does: DS if a DS gate admits them
    (even when a CS is nearer), else CS, else RS with -1.

    ``ds`` and ``cs`` are stored tables of summaries, of any size.
    """
    gated = with_summaries(with_summaries(pts, ds, dim, "_ds", **limits), cs, dim, "_cs", **limits)
    dsg, csg = F.col("_ds"), F.col("_cs")
    kind = F.when(dsg.isNotNull(), F.lit("DS")).when(csg.isNotNull(), F.lit("CS")).otherwise(F.lit("RS"))
    cid = F.coalesce(dsg["cluster_id"], csg["cluster_id"], F.lit(-1))
    return gated.select(*pts.columns, kind.alias("kind"), cid.cast("int").alias("cluster_id"))


def route_ds_cs_rs(spark: SparkSession, folder: str) -> DataFrame:
    """Late points routed to main clusters, mini-clusters or the retained set."""
    ds, cs = main_and_mini(both_runs(spark, folder))
    return route_points(late_points(spark, folder), ds, cs, DIM).select(
        "point_id", "kind", "cluster_id")


def compress_points(rs: DataFrame, cs: dict, k: int, dim: int) -> tuple[DataFrame, dict]:
    """Compress retained points: k-means on them, then fold each multi-point
    cluster into an admitting CS or a new one.  Returns the points with kind
    and cluster_id, and the new CS summaries."""
    if rs.isEmpty():
        return rs.select("*", F.lit("RS").alias("kind"), F.lit(-1).alias("cluster_id")), cs
    result, _ = kmeans(rs.select("point_id", "features"), k, dim, **BFR_KMEANS_RULE)
    minis = [
        (cid, (st.n, st.total, st.total_sq))
        for cid, _, _, st in result.published() if st.n > 1
    ]
    target, new_cs = fold_mini_clusters(minis, cs, dim)
    mapping = {c: target.get(c, -1) for c in result.renumber.values()}
    label = relabel(result.assign("features")["cluster_id"], mapping)
    out = rs.select("*", label.alias("_cs"))
    out = out.select(
        *[c for c in rs.columns],
        F.when(F.col("_cs") == -1, F.lit("RS")).otherwise(F.lit("CS")).alias("kind"),
        F.col("_cs").cast("int").alias("cluster_id"),
    )
    return out, new_cs


def compress_retained(spark: SparkSession, folder: str) -> DataFrame:
    """Compress the retained late points (k = 35) into the newer run's CS."""
    ds, cs = main_and_mini(both_runs(spark, folder))
    routed = route_points(late_points(spark, folder), ds, cs, DIM)
    rs = routed.filter(F.col("kind") == "RS").select("point_id", "features")
    out, _ = compress_points(rs, collect_summaries(cs), 35, DIM)
    return out.select("point_id", "kind", "cluster_id")


def bfr_finalize_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Final merge: each CS takes the label of a DS admitting its mean, or a fresh one."""
    ds, cs = both_run_summaries(spark, folder)
    mapping = final_cs_labels(cs, ds, DIM)
    return spark.createDataFrame(sorted(mapping.items()), "cs_id int, label int")


def prior_label_centroid_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Centres learnt from the older run's labels applied to points it never saw."""
    summ = run_summaries(spark, folder, OLDER_RUN)
    centres = {c: [s / n for s in total] for c, (n, total, _) in summ.items()}
    seen = resolve_labels(entries(spark, folder).filter(F.col("run_name") == OLDER_RUN))
    unseen = points(spark, folder).join(seen.select("point_id"), "point_id", "left_anti")
    return assign_nearest(unseen, centres, keep=["point_id"])


# Expected results in DuckDB SQL over the same tables (views named after them).

READ_LABEL_FILES_SQL = """
SELECT run_name, CAST(point_key AS BIGINT) AS point_id, arg_max(cluster_id, file_pos) AS cluster_id
FROM prior_labels GROUP BY run_name, CAST(point_key AS BIGINT)
"""

RUN_CONTINGENCY_SQL = f"""
WITH r AS ({READ_LABEL_FILES_SQL})
SELECT a.cluster_id AS label_a, b.cluster_id AS label_b, count(*) AS n_points
FROM r a JOIN r b ON a.point_id = b.point_id
WHERE a.run_name = 'labels-2026-03-15' AND b.run_name = 'labels-2026-03-22'
GROUP BY 1, 2
"""

RENUMBER_BY_MIN_ID_SQL = f"""
WITH r AS (SELECT point_id, cluster_id FROM ({READ_LABEL_FILES_SQL}) WHERE run_name = 'labels-2026-03-22'),
o AS (SELECT cluster_id, row_number() OVER (ORDER BY min(point_id)) - 1 AS new_id
      FROM r WHERE cluster_id <> -1 GROUP BY cluster_id)
SELECT r.point_id, r.cluster_id AS old_cluster_id, CAST(coalesce(o.new_id, -1) AS INTEGER) AS cluster_id
FROM r LEFT JOIN o ON r.cluster_id = o.cluster_id
"""

_SUMS = ", ".join(f"sum(p.features[{j}])" for j in range(1, 9))
_SQUARES = ", ".join(f"sum(p.features[{j}] * p.features[{j}])" for j in range(1, 9))

LABEL_SUMMARIES_SQL = f"""
WITH r AS ({READ_LABEL_FILES_SQL}), p AS ({LATEST_VALID_VECTORS_SQL})
SELECT r.run_name, r.cluster_id, count(*) AS n, list_value({_SUMS}) AS sum, list_value({_SQUARES}) AS sumsq
FROM r JOIN p ON r.point_id = p.point_id WHERE r.cluster_id <> -1 GROUP BY r.run_name, r.cluster_id
"""

LABEL_CENTROIDS_SQL = f"""
SELECT run_name, cluster_id, n AS n_points, list_transform(sum, lambda s: s / n) AS centroid
FROM ({LABEL_SUMMARIES_SQL})
"""

DESCRIBE_LABEL_CLUSTERS_SQL = f"""
SELECT run_name, cluster_id, n, list_transform(sum, lambda s: s / n) AS centroid,
       list_transform(list_zip(sum, sumsq),
                      lambda z: sqrt(greatest(1e-10, z[2] / n - (z[1] / n) * (z[1] / n)))) AS std
FROM ({LABEL_SUMMARIES_SQL})
"""

BEST_MATCH_BETWEEN_RUNS_SQL = f"""
WITH ct AS ({RUN_CONTINGENCY_SQL})
SELECT label_a, sum(n_points) AS n_points, arg_max(label_b, (n_points, -label_b)) AS label_b,
       max(n_points) / sum(n_points) AS share
FROM ct GROUP BY label_a
"""

ADJUSTED_RAND_INDEX_RUNS_SQL = f"""
WITH ct AS ({RUN_CONTINGENCY_SQL}),
a AS (SELECT sum(n_points) AS x FROM ct GROUP BY label_a),
b AS (SELECT sum(n_points) AS x FROM ct GROUP BY label_b),
s AS (SELECT sum(n_points * (n_points - 1) / 2.0) AS s, sum(n_points) AS n FROM ct),
sa AS (SELECT sum(x * (x - 1) / 2.0) AS v FROM a),
sb AS (SELECT sum(x * (x - 1) / 2.0) AS v FROM b)
SELECT CAST(s.n AS BIGINT) AS n_points,
       CASE WHEN (sa.v + sb.v) / 2 = sa.v * sb.v / (s.n * (s.n - 1) / 2.0) THEN NULL
            ELSE (s.s - sa.v * sb.v / (s.n * (s.n - 1) / 2.0))
                 / ((sa.v + sb.v) / 2 - sa.v * sb.v / (s.n * (s.n - 1) / 2.0)) END AS ari
FROM s, sa, sb
"""

LABELS_MERGE_RUNS_SQL = f"""
WITH r AS ({READ_LABEL_FILES_SQL})
SELECT point_id, arg_max(cluster_id, run_name) AS cluster_id, max(run_name) AS run_name
FROM r WHERE run_name IN ('labels-2026-03-15', 'labels-2026-03-22') GROUP BY point_id
"""

# Gate statements: summaries of a run over the current points, described, and
# the nearest admitting summary of each late point.
_GATE_SUMMARIES_SQL = """SELECT cluster_id, n,
       list_transform(sum, lambda s: s / n) AS mean,
       list_transform(list_zip(sum, sumsq),
                      lambda z: sqrt(greatest(1e-10, z[2] / n - (z[1] / n) * (z[1] / n)))) AS sd
FROM ({summaries}) WHERE run_name = '{run}' AND n > 1"""

_MAHALANOBIS_SQL = ("sqrt(list_reduce(list_transform(list_zip({x}, {g}.mean, {g}.sd), "
                    "lambda z: ((z[1] - z[2]) / z[3]) * ((z[1] - z[2]) / z[3])), lambda a, b: a + b))")

_LATE_POINTS_SQL = f"""SELECT * FROM ({LATEST_VALID_VECTORS_SQL})
WHERE arrived_at >= TIMESTAMP '2026-03-22 00:00:00'"""

MAHALANOBIS_GATE_ASSIGN_SQL = f"""
WITH p AS ({_LATE_POINTS_SQL}),
g AS ({_GATE_SUMMARIES_SQL.format(summaries=LABEL_SUMMARIES_SQL, run='labels-2026-03-15')}),
d AS (SELECT p.point_id, g.cluster_id, {_MAHALANOBIS_SQL.format(x='p.features', g='g')} AS distance FROM p, g),
a AS (SELECT point_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id, min(distance) AS distance
      FROM d WHERE distance < 2 * sqrt(8) GROUP BY point_id)
SELECT p.point_id, coalesce(a.cluster_id, -1) AS cluster_id, a.distance
FROM p LEFT JOIN a ON p.point_id = a.point_id
"""

ROUTE_DS_CS_RS_SQL = f"""
WITH p AS ({_LATE_POINTS_SQL}),
ds AS ({_GATE_SUMMARIES_SQL.format(summaries=LABEL_SUMMARIES_SQL, run='labels-2026-03-15')}),
cs AS ({_GATE_SUMMARIES_SQL.format(summaries=LABEL_SUMMARIES_SQL, run='labels-2026-03-22')}),
dd AS (SELECT p.point_id, ds.cluster_id, {_MAHALANOBIS_SQL.format(x='p.features', g='ds')} AS distance FROM p, ds),
dc AS (SELECT p.point_id, cs.cluster_id, {_MAHALANOBIS_SQL.format(x='p.features', g='cs')} AS distance FROM p, cs),
a AS (SELECT point_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id
      FROM dd WHERE distance < 2 * sqrt(8) GROUP BY point_id),
b AS (SELECT point_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id
      FROM dc WHERE distance < 2 * sqrt(8) GROUP BY point_id)
SELECT p.point_id,
       CASE WHEN a.cluster_id IS NOT NULL THEN 'DS' WHEN b.cluster_id IS NOT NULL THEN 'CS' ELSE 'RS' END AS kind,
       CAST(coalesce(a.cluster_id, b.cluster_id, -1) AS INTEGER) AS cluster_id
FROM p LEFT JOIN a ON p.point_id = a.point_id LEFT JOIN b ON p.point_id = b.point_id
"""

PRIOR_LABEL_CENTROID_CLASSIFIER_SQL = f"""
WITH c AS (SELECT cluster_id, centroid FROM ({LABEL_CENTROIDS_SQL}) WHERE run_name = 'labels-2026-03-15'),
seen AS (SELECT point_id FROM ({READ_LABEL_FILES_SQL}) WHERE run_name = 'labels-2026-03-15'),
p AS (SELECT * FROM ({LATEST_VALID_VECTORS_SQL}) WHERE point_id NOT IN (SELECT point_id FROM seen)),
d AS (SELECT p.point_id, c.cluster_id,
             sqrt(list_reduce(list_transform(list_zip(p.features, c.centroid),
                  lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance
      FROM p, c)
SELECT point_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id, min(distance) AS distance
FROM d GROUP BY point_id
"""
