"""Streaming jobs that work in rounds of completed arrival days.

Valid rows are staged per micro-batch (overwritten on replay).  A day is
complete once a later day has been seen; at the end of the available input
every staged day is complete.  Completed days are processed in day order, and
what was processed is recorded on shared storage, so a restarted job carries
on where the previous one stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorfold.functions.vectors import valid_vector
from vectorfold.operators.bfr import BfrParams, BfrState, finalize_versions, run_rounds
from vectorfold.operators.kmeans import farthest_first, lloyd
from vectorfold.session import join_small, read_if_present, stored_copy, writer_by_folder
from vectorfold.sources.feature_vectors import VECTOR_DIM, latest_per_point
from vectorfold.sources.lines import parse_lines
from vectorfold.streaming.vectors import run_until_done


def stage_days(stream: DataFrame, staging: str, checkpoint: str, dim: int = VECTOR_DIM,
               on_batch=None) -> None:
    """Stage valid rows by micro-batch and arrival day; after each batch call
    ``on_batch(spark, batch_id, final=False)``, and once more with
    ``final=True`` when the available input is consumed."""
    rows = stream.filter(valid_vector(F.col("features"), dim)).withColumn("day", F.to_date("arrived_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{staging}/batch={batch_id}")
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id, final=False)

    q = (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_until_done(q)
    if on_batch is not None:
        spark = stream.sparkSession
        on_batch(spark, _last_batch(spark, staging), final=True)


def _last_batch(spark: SparkSession, staging: str) -> int:
    staged = read_if_present(spark, staging)
    return 0 if staged is None else staged.agg(F.max("batch")).collect()[0][0] or 0


def staged_days(spark: SparkSession, staging: str) -> list:
    staged = read_if_present(spark, staging)
    return [] if staged is None else [r.day for r in staged.select("day").distinct().orderBy("day").collect()]


def _day_points(spark: SparkSession, staging: str, days: list) -> DataFrame:
    rows = spark.read.parquet(staging).filter(F.col("day").isin(days))
    return latest_per_point(rows, ["day", "point_id"])


# ---------------------------------------------------------------------------
# Per-day k-means models


def fit_days(spark: SparkSession, points: DataFrame, k: int, dim: int, out: str) -> None:
    """Fit one k-means model per day, all days sharing the passes; append the
    models to ``out`` (one folder per day, replaced on re-run)."""
    seeds = farthest_first(points, k, 42, run_col="day")
    init = {d: {s.seed_no: s.features for s in ss} for d, ss in seeds.items()}
    results = lloyd(points, init, dim, run_col="day")
    for day, res in results.items():
        rows = [(cid, st.n, [float(v) for v in c]) for cid, _, c, st in res.published()]
        (spark.createDataFrame(rows, "cluster_id int, n_points bigint, centroid array<double>")
         .write.mode("overwrite").parquet(f"{out}/day={day.isoformat()}"))


def daily_kmeans(stream: DataFrame, path: str, k: int = 7, dim: int = VECTOR_DIM) -> None:
    """Refit k-means on each arrival day as the day completes."""
    staging, models = f"{path}/staging", f"{path}/models"

    def done_days(spark):
        fitted = read_if_present(spark, models)
        return set() if fitted is None else {r.day for r in fitted.select("day").distinct().collect()}

    def step(spark: SparkSession, batch_id: int, final: bool) -> None:
        days = staged_days(spark, staging)
        complete = days if final else days[:-1]
        todo = [d for d in complete if d not in done_days(spark)]
        if todo:
            fit_days(spark, _day_points(spark, staging, todo), k, dim, models)

    stage_days(stream, staging, f"{path}/checkpoint", dim, step)


# ---------------------------------------------------------------------------
# BFR, one round per arrival day


def _first_seen(spark: SparkSession, pts: DataFrame, state: BfrState | None) -> DataFrame:
    """Each point in its first chunk only, without those that an earlier round has seen."""
    rest = [c for c in pts.columns if c != "point_id"]
    pts = pts.groupBy("point_id").agg(F.min(F.struct(*rest)).alias("p")).select("point_id", "p.*").select(*pts.columns)
    if state is None:
        return pts
    return pts.join(spark.read.parquet(*state.member_parts).select("point_id"), "point_id", "left_anti")


def bfr_days(stream: DataFrame, path: str, params: BfrParams, max_rounds: int | None = None) -> None:
    """BFR over the feed, one round per completed arrival day.

    A round for day ``d`` takes the rows staged for days after the previous
    round's day up to ``d``, plus rows of earlier days staged since the
    previous round, and keeps the latest valid row per point.  An id that an
    earlier round has seen is dropped or, with ``params.returning_ids``, routed
    again as a new version of its point, numbered by its day.  State (with this
    cursor) is saved after every round; a run stopped after ``max_rounds``
    rounds resumes from it.
    """
    staging = f"{path}/staging"

    def step(spark: SparkSession, batch_id: int, final: bool) -> None:
        days = staged_days(spark, staging)
        complete = days if final else days[:-1]
        state = BfrState.load(spark, path)
        cursor = state.cursor if state else {}
        last_day = cursor.get("day")
        days = [d for d in complete if last_day is None or d.isoformat() > last_day]
        left = len(days) if max_rounds is None else max_rounds - (state.round_id if state else 0)
        if not days or left <= 0:
            return
        # Rows of earlier days that were staged late belong to the next round.
        fresh = F.col("day") <= F.lit(days[-1])
        if last_day is not None:
            fresh = fresh & ((F.col("day") > F.lit(last_day)) | (F.col("batch") > F.lit(cursor["batch"])))
        chunk = F.unix_date(F.greatest("day", F.lit(days[0])))
        pts = latest_per_point(spark.read.parquet(staging).filter(fresh).withColumn("chunk", chunk), ["chunk", "point_id"])
        version = F.unix_date(F.to_date("arrived_at")) if params.returning_ids else F.lit(0)
        pts = pts.select("chunk", "point_id", version.alias("version"), "features")
        if not params.returning_ids:
            pts = _first_seen(spark, pts, state)
        staged = f"{path}/chunks/day={days[0]}"
        writer_by_folder(pts, "chunk", "point_id").mode("overwrite").parquet(staged)
        pts = spark.read.schema(pts.schema).parquet(staged)
        number = {(d - dt.date(1970, 1, 1)).days: d for d in days}
        if params.returning_ids:
            held = {r.chunk for r in pts.select("chunk").distinct().collect()}
            number = {c: d for c, d in number.items() if c in held}
        order = list(number)[:left]
        if order:
            cursors = {c: {"day": d.isoformat(), "batch": batch_id} for c, d in number.items()}
            run_rounds(spark, state, pts, order, params, path, cursors)

    stage_days(stream, staging, f"{path}/checkpoint", params.dim, step)


def latest_labels(spark: SparkSession, path: str) -> DataFrame:
    """Final label of the last version of every point: ``point_id, day, cluster_id``."""
    state = BfrState.load(spark, path)
    if state is None:
        return spark.createDataFrame([], "point_id bigint, day date, cluster_id int")
    labels = finalize_versions(spark, state)[1].groupBy("point_id").agg(
        F.max("version").alias("version"), F.max_by("cluster_id", "version").alias("cluster_id"))
    return labels.select("point_id", F.date_from_unix_date("version").alias("day"), "cluster_id")


def bfr_files(spark: SparkSession, input_dir: str, path: str, params: BfrParams,
              line_dim: int) -> None:
    """BFR fed by chunk files arriving in a folder, one file per round.

    The files that a micro-batch finds are taken in order of modification time
    and name (hidden and marker files are skipped by the source).  A round takes
    the file's valid lines, the last line per id, minus ids an earlier round has
    seen; a file without such lines is no round.
    """

    def rounds_of(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        state = BfrState.load(spark_, path)
        cursor = state.cursor if state else {}
        if cursor.get("batch", -1) >= batch_id:
            return
        place = F.struct("block", F.monotonically_increasing_id().alias("row"))
        pts = parse_lines(batch.withColumn("line_no", place), line_dim).filter("valid").groupBy("file", "point_id").agg(
            F.max_by("features", "line_no").alias("features"))
        pts = stored_copy(_first_seen(spark_, pts.select("file", "point_id", "features"), state), "lines")
        number = F.row_number().over(Window.orderBy("file"))
        files = stored_copy(pts.select("file").distinct().withColumn("chunk", number), "files")
        staged = f"{path}/chunks/batch={batch_id}"
        pts = join_small(pts, files, "file").select("chunk", "point_id", "features")
        writer_by_folder(pts, "chunk", "point_id").mode("overwrite").parquet(staged)
        order = [r.chunk for r in files.select("chunk").orderBy("chunk").collect()]
        if order:
            cursors = dict.fromkeys(order, cursor) | {order[-1]: {"batch": batch_id}}
            run_rounds(spark_, state, spark_.read.schema(pts.schema).parquet(staged), order, params, path, cursors)

    stream = spark.readStream.text(input_dir).select(
        F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    q = (stream.writeStream.foreachBatch(rounds_of).option("checkpointLocation", f"{path}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_done(q)
