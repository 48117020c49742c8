"""Jobs that follow points and models through time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from math import dist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorfold.operators.kmeans import lloyd
from vectorfold.operators.model_history import ModelHistory, label_in_force, label_periods, model_history
from vectorfold.operators.quantiles import quantiles_by_group
from vectorfold.plans.common import CURRENT_MODEL, DIM, PREVIOUS_MODEL, saved, vectors
from vectorfold.plans.kmeans import QUARTILES, beyond_fences
from vectorfold.session import read_if_present, scratch_path
from vectorfold.sources.feature_vectors import valid_rows
from vectorfold.sources.models import load_model
from vectorfold.streaming.vectors import run_until_done, start_files, vector_stream

FLEET_MODELS = (PREVIOUS_MODEL, CURRENT_MODEL)
# From this night on, training starts from the current fleet model.
CURRENT_MODEL_SINCE = dt.date(2026, 3, 18)
TRAINING_DAYS = 7
# Large nights are stored in more files, so that more tasks can read them at once.
ROWS_PER_FILE = 500_000


def assign_in_force(stream: DataFrame, history: ModelHistory, job: str) -> DataFrame:
    """Label the valid vectors of a stream by the model in force when each arrived.

    Labels are appended to a table in the folder ``job``, which also holds the
    stream's progress: called again with the same folder, it goes on where it
    stopped.  Returns the whole table.
    """
    rows = valid_rows(stream, DIM).select("point_id", "arrived_at", "features")
    labels = label_in_force(rows, history).drop("features")
    run_until_done(start_files(labels, f"{job}/labels", f"{job}/checkpoint"))
    return stream.sparkSession.read.schema(labels.schema).parquet(f"{job}/labels")


def stream_assign_model_in_force(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Every arriving valid vector labelled by the fleet model in force when it arrived."""
    history = model_history(saved(spark, folder), FLEET_MODELS, DIM)
    return assign_in_force(vector_stream(spark, folder), history, job or scratch_path(spark, "stream_in_force"))


def vector_periods(rows: DataFrame) -> DataFrame:
    """``point_id, valid_from, valid_to, features``: when each point had which vector.

    A vector counts from its arrival until the point's next one arrives.  Rows
    of one point and moment that disagree do not count.
    """
    key = ["point_id", "arrived_at"]
    agreed = rows.groupBy(*key).agg(F.min("features").alias("features"), F.max("features").alias("other"))
    agreed = agreed.filter(F.col("features") == F.col("other"))
    following = F.lead("arrived_at").over(Window.partitionBy("point_id").orderBy("arrived_at"))
    return agreed.select("point_id", F.col("arrived_at").alias("valid_from"), following.alias("valid_to"), "features")


def label_history(rows: DataFrame, history: ModelHistory) -> DataFrame:
    """Each point's label over time: one row for every unbroken period with one model and cluster."""
    found = label_periods(vector_periods(rows), history)
    by_time = Window.partitionBy("point_id").orderBy("valid_from")
    label = F.struct("model_name", "cluster_id")
    changed = found.withColumn("before", F.lag(label).over(by_time)).filter(
        F.col("before").isNull() | (F.col("before") != label))
    return changed.select(
        "point_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "model_name", "cluster_id")


def point_label_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Which cluster every point was in at any moment, and by which model; written as a table to ``out``."""
    out = out or f"{scratch_path(spark, 'label_history')}/table"
    history = model_history(saved(spark, folder), FLEET_MODELS, DIM)
    label_history(valid_rows(vectors(spark, folder), DIM), history).write.parquet(out)
    return spark.read.parquet(out)


def nightly_points(rows: DataFrame, days: int = TRAINING_DAYS) -> DataFrame:
    """``night, point_id, features``: the points each night's training knows.

    ``rows`` are valid rows.  A night knows what arrived by its end.  A point's
    latest row counts if it was measured within ``days`` days, and none if the
    latest rows disagree.
    """
    row = F.struct("arrived_at", "features", "sent_at")
    negated = F.struct("arrived_at", F.transform("features", lambda x: -x).alias("features"))
    daily = rows.groupBy("point_id", F.to_date("arrived_at").alias("day")).agg(F.max(row).alias("hi"), F.max(negated).alias("lo"))
    following = F.lead("day").over(Window.partitionBy("point_id").orderBy("day"))
    sent = F.to_date("hi.sent_at")
    until = F.least(F.date_add(sent, days - 1), F.date_sub(following, 1))
    known = daily.withColumn("since", F.greatest("day", sent)).withColumn("until", until).filter(
        (F.col("hi.features") == F.transform("lo.features", lambda x: -x)) & (F.col("since") <= F.col("until")))
    return known.select("point_id", F.col("hi.features").alias("features"), F.explode(F.sequence("since", "until")).alias("night"))


def retrain_nightly(spark: SparkSession, rows: DataFrame, start: Callable[[dt.date], dict[int, list[float]]],
                    changes: list[dt.date], job: str) -> DataFrame:
    """Refit a k-means model every night from the last night's centres.

    ``rows`` are raw rows; every day on which some arrived has a training.
    ``start`` gives the model to begin with for the first night and for the
    first one on or after each date in ``changes``.  Every night's model is
    appended to a table in the folder ``job``; called again with the same folder,
    training goes on after the last night there.  Clusters without points keep
    their centre for the next night and have no row in the result.
    """
    nights = [r.day for r in rows.select(F.to_date("arrived_at").alias("day")).distinct().orderBy("day").collect()]
    schema = "night date, cluster_id int, n_points bigint, centroid array<double>, shift double"
    models = f"{job}/models"
    done = read_if_present(spark, models)
    last = done.agg(F.max("night")).first()[0] if done is not None else None
    centres = {r.cluster_id: r.centroid for r in done.filter(F.col("night") == last).collect()} if last else None
    todo = [n for n in nights if last is None or n > last]
    if todo:
        staged = f"{job}/nights/from={todo[0]}"
        known = nightly_points(valid_rows(rows, DIM)).filter(F.col("night").isin(todo))
        known = known.repartition("night", F.pmod(F.xxhash64("point_id"), F.lit(8)))
        known.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("night").parquet(staged)
        staged = spark.read.schema("point_id bigint, features array<double>, night date").parquet(staged)
        # What is extreme does not depend on the models, so it is settled for all nights at once.
        quartiles = quantiles_by_group(staged, "night", DIM, QUARTILES)
    for night in todo:
        if centres is None or any((last is None or last < change) and change <= night for change in changes):
            centres = start(night)
        kept = staged.filter(F.col("night") == night).filter(~beyond_fences(quartiles.get(night, [])))
        found = {} if kept.isEmpty() else {c: (n.n, vec) for _, c, vec, n in lloyd(kept, {None: centres}, DIM)[None].published()}
        model = [(night, c, *found.get(c, (0, old)), round(dist(found[c][1] if c in found else old, old), 6)) for c, old in centres.items()]
        spark.createDataFrame(model, schema).coalesce(1).write.mode("append").parquet(models)
        centres, last = {c: vec for _, c, _, vec, _ in model}, night
    if not nights:
        return spark.createDataFrame([], schema.replace("night", "day"))
    return spark.read.schema(schema).parquet(models).filter("n_points > 0").withColumnRenamed("night", "day")


def nightly_retraining(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The fleet model refitted every night on the past week's points, extreme ones left out."""
    def start(night: dt.date) -> dict[int, list[float]]:
        return load_model(saved(spark, folder), CURRENT_MODEL if night >= CURRENT_MODEL_SINCE else PREVIOUS_MODEL)

    job = job or scratch_path(spark, "nightly")
    return retrain_nightly(spark, vectors(spark, folder), start, [CURRENT_MODEL_SINCE], job)
