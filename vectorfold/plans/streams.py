"""Streaming jobs over the typed vector feed, run over all available input.

Each job reads ``feature_vectors`` as a stream, keeps its checkpoint and
outputs below a fresh folder of the session's checkpoint root (or one that the
caller names), and returns the final result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfold.functions.vectors import with_gate
from vectorfold.operators.bfr import BfrParams, BfrState, finalize
from vectorfold.operators.summaries import collect_summaries, summarize
from vectorfold.plans.common import DIM, OLDER_RUN, current_model
from vectorfold.plans.labels import _LATE_POINTS_SQL, MAHALANOBIS_GATE_ASSIGN_SQL, entries
from vectorfold.plans.models import _DIST_SQL, _MODEL_SQL
from vectorfold.plans.vectors import LATEST_VALID_VECTORS_SQL as _POINTS_SQL
from vectorfold.session import read_table, scratch_path
from vectorfold.sources.labels import run_labels
from vectorfold.streaming import current as cur
from vectorfold.streaming import rounds
from vectorfold.streaming import vectors as sv


def stream_assign_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every arriving valid vector labelled with its nearest current-model centre."""
    path = scratch_path(spark, "stream_assign")
    frame = sv.assign_stream(sv.vector_stream(spark, folder), current_model(spark, folder))
    sv.run_until_done(sv.start_files(frame, f"{path}/out", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/out")


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with exact re-deliveries removed, each distinct row once."""
    path = scratch_path(spark, "stream_dedupe")
    frame = sv.distinct_rows(sv.vector_stream(spark, folder))
    sv.run_until_done(sv.start_files(frame, f"{path}/out", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/out").select(*sv.ROW_COLUMNS)


def _complete(spark: SparkSession, frame: DataFrame, name: str, keys: list[str]) -> DataFrame:
    path = scratch_path(spark, name)
    sv.run_until_done(sv.start_versioned(frame, f"{path}/out", f"{path}/checkpoint", "update"))
    return sv.latest_version(spark, f"{path}/out", keys)


def stream_hourly_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid rows per event hour and nearest centre; late rows update their hour."""
    frame = sv.hourly_cluster_counts(sv.vector_stream(spark, folder), current_model(spark, folder))
    return _complete(spark, frame, "stream_hourly", ["window_start", "cluster_id"])


def stream_late_rows_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer and measurement day, rows and rows more than an hour late."""
    frame = sv.late_rows_by_source(sv.vector_stream(spark, folder))
    return _complete(spark, frame, "stream_late", ["source", "day"])


def stream_daily_centroid_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day and centre: the mean of the day's vectors and its shift."""
    model = current_model(spark, folder)
    frame = sv.daily_cluster_sums(sv.vector_stream(spark, folder), model)
    sums = _complete(spark, frame, "stream_drift", ["day", "cluster_id"])
    return sv.drift_from_sums(sums, model)


def stream_watermark_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts per nearest centre with a two-hour watermark on event time.

    The feed is loaded one arrival day at a time; rows whose hour had closed
    by the end of the day before are dropped.
    """
    path, model = scratch_path(spark, "stream_watermark"), current_model(spark, folder)
    sv.replay_days(read_table(spark, folder, "feature_vectors"), f"{path}/feed", lambda feed: sv.start_versioned(
        sv.watermarked_hourly_counts(feed, model), f"{path}/out", f"{path}/checkpoint", "update"))
    return sv.latest_version(spark, f"{path}/out", ["window_start", "cluster_id"])


def vectors_current_upsert_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The current-vector table maintained from the feed by per-batch upserts.

    The table lies in the folder ``job`` (a fresh one by default).  Called again
    with the same folder, the job reads only what is new in the feed.
    """
    path = job or scratch_path(spark, "current_vectors")
    cur.upsert_current(sv.vector_stream(spark, folder), f"{path}/table", f"{path}/checkpoint")
    return cur.current_table(spark, f"{path}/table")


def stream_cluster_summaries_upsert(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Running N, SUM and SUMSQ per nearest centre over the current vectors,
    retracting superseded vectors.

    Called again with the same folder ``job``, it reads only what is new in the
    feed.  The model must then be the same, too.
    """
    path = job or scratch_path(spark, "stream_summaries")
    cur.upsert_current(sv.vector_stream(spark, folder), f"{path}/table", f"{path}/checkpoint",
                       summaries_model=current_model(spark, folder))
    return cur.latest_summaries(spark, f"{path}/table").select("cluster_id", "n", "sum", "sumsq")


def stream_gate_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per measurement day, current points that no older-run cluster admits."""
    path = scratch_path(spark, "stream_gate")
    cur.upsert_current(sv.vector_stream(spark, folder), f"{path}/table", f"{path}/checkpoint")
    pts = cur.current_table(spark, f"{path}/table")
    labels = run_labels(entries(spark, folder), OLDER_RUN).filter(F.col("cluster_id") != -1)
    summ = collect_summaries(summarize(labels.join(pts, "point_id"), ["cluster_id"], DIM))
    outside = F.col("_g").isNull()
    return (
        with_gate(pts, "features", summ, DIM, "_g").groupBy(F.to_date("sent_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_points"), F.count_if(outside).alias("n_outside"))
        .withColumn("share", F.col("n_outside") / F.col("n_points"))
    )


def stream_daily_kmeans(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """A k = 7 model per arrival day, fitted as each day completes.

    The models lie in the folder ``job`` (a fresh one by default).  Called again
    with the same folder, the job fits only the days that have no model yet.
    """
    path = job or scratch_path(spark, "stream_daily_kmeans")
    rounds.daily_kmeans(sv.vector_stream(spark, folder), path)
    return spark.read.parquet(f"{path}/models").select(
        F.col("day").cast("date"), "cluster_id", "n_points", "centroid")


def _bfr_stream(spark: SparkSession, folder: str, path: str, max_rounds=None) -> BfrState:
    rounds.bfr_days(sv.vector_stream(spark, folder), path, BfrParams(k=7, dim=DIM), max_rounds)
    return BfrState.load(spark, path)


def bfr_vector_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """BFR over the feed, one round per arrival day; final labels from stored state.

    The state lies in the folder ``job`` (a fresh one by default).  Called again
    with the same folder, the job goes on after the last completed round.
    """
    state = _bfr_stream(spark, folder, job or scratch_path(spark, "bfr_stream"))
    return finalize(spark, state)[1]


def bfr_vector_stream_restart(spark: SparkSession, folder: str, stop_after: int = 10) -> DataFrame:
    """The streaming BFR stopped after ``stop_after`` rounds and restarted from
    its stored state; returns the final labels of the resumed run."""
    path = scratch_path(spark, "bfr_stream_restart")
    _bfr_stream(spark, folder, path, max_rounds=stop_after)
    state = _bfr_stream(spark, folder, path)
    return finalize(spark, state)[1]


def bfr_stream_corrections(spark: SparkSession, folder: str, job: str | None = None,
                           max_rounds: int | None = None) -> DataFrame:
    """The streaming BFR in which a corrected point ends with its corrected vector's label.

    The state lies in the folder ``job`` (a fresh one by default).  Called again
    with the same folder, the job goes on after the last completed round.
    """
    job = job or scratch_path(spark, "bfr_corrections")
    params = BfrParams(k=7, dim=DIM, returning_ids=True)
    rounds.bfr_days(sv.vector_stream(spark, folder), job, params, max_rounds)
    return rounds.latest_labels(spark, job)


# Final results of the streaming jobs stated as DuckDB SQL over the same
# tables (views named after them): a stream over all rows ends where the
# corresponding query over the whole table does.

_VALID_ROWS_SQL = """SELECT * FROM feature_vectors WHERE features IS NOT NULL AND len(features) = 8
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))"""

_NEAREST_ROWS_SQL = f"""SELECT r.*, arg_min(c.cluster_id, ({_DIST_SQL.format(a='r.features', b='c.centroid')}, c.cluster_id)) AS cluster_id,
       min({_DIST_SQL.format(a='r.features', b='c.centroid')}) AS distance
FROM ({{rows}}) r, ({_MODEL_SQL.format(name='fleet-2026-03')}) c
GROUP BY ALL"""

STREAM_ASSIGN_SAVED_MODEL_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS row_key, * FROM ({_VALID_ROWS_SQL}))
SELECT point_id, arrived_at, cluster_id, distance FROM ({_NEAREST_ROWS_SQL.format(rows='SELECT * FROM v')})
"""

STREAM_DROP_REDELIVERIES_SQL = "SELECT DISTINCT point_id, source, sent_at, arrived_at, features FROM feature_vectors"

_DISTINCT_VALID_SQL = f"SELECT DISTINCT * FROM ({_VALID_ROWS_SQL})"

STREAM_HOURLY_CLUSTER_COUNTS_SQL = f"""
SELECT date_trunc('hour', sent_at) AS window_start, cluster_id, count(*) AS n_rows
FROM ({_NEAREST_ROWS_SQL.format(rows=_DISTINCT_VALID_SQL)}) GROUP BY ALL
"""

STREAM_LATE_ROWS_BY_SOURCE_SQL = """
SELECT lower(trim(source)) AS source, CAST(sent_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE arrived_at > sent_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM feature_vectors) GROUP BY ALL
"""

STREAM_DAILY_CENTROID_DRIFT_SQL = f"""
WITH n AS ({_NEAREST_ROWS_SQL.format(rows=_DISTINCT_VALID_SQL)}),
g AS (SELECT CAST(arrived_at AS DATE) AS day, cluster_id, count(*) AS n_rows,
             list_value({", ".join(f"sum(features[{j}])" for j in range(1, 9))}) AS s
      FROM n GROUP BY ALL),
m AS (SELECT day, cluster_id, n_rows, list_transform(s, lambda v: v / n_rows) AS mean FROM g)
SELECT m.day, m.cluster_id, m.n_rows, m.mean, {_DIST_SQL.format(a='m.mean', b='c.centroid')} AS shift
FROM m JOIN ({_MODEL_SQL.format(name='fleet-2026-03')}) c ON m.cluster_id = c.cluster_id
"""

VECTORS_CURRENT_UPSERT_STREAM_SQL = _POINTS_SQL

STREAM_CLUSTER_SUMMARIES_UPSERT_SQL = f"""
SELECT cluster_id, count(*) AS n,
       list_value({", ".join(f"sum(features[{j}])" for j in range(1, 9))}) AS sum,
       list_value({", ".join(f"sum(features[{j}] * features[{j}])" for j in range(1, 9))}) AS sumsq
FROM ({_NEAREST_ROWS_SQL.format(rows=_POINTS_SQL)}) GROUP BY cluster_id
"""

STREAM_GATE_OUTLIER_DAYS_SQL = f"""
WITH p AS ({_POINTS_SQL}),
a AS ({MAHALANOBIS_GATE_ASSIGN_SQL.replace(_LATE_POINTS_SQL, _POINTS_SQL)})
SELECT CAST(p.sent_at AS DATE) AS day, count(*) AS n_points,
       count(*) FILTER (WHERE a.cluster_id = -1) AS n_outside,
       count(*) FILTER (WHERE a.cluster_id = -1) / count(*) AS share
FROM p JOIN a ON p.point_id = a.point_id GROUP BY ALL
"""
