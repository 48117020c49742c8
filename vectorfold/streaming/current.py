"""A current-vector table kept up to date from the vector feed.

The latest-valid-row rule is an aggregation whose state is, per point, the
greatest ``(arrived_at, features, source, sent_at)`` and the greatest
``(arrived_at, -features)``: merging states is taking maxima, so the result
does not depend on batch boundaries, row order or replays.  Spark keeps this
state in the checkpoint's state store; each micro-batch's changed points are
written to ``changes/batch=<id>`` (overwritten on replay), and the table is
the latest change per point whose two maxima agree on the vector.

Invalid rows go to a quarantine table through an exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorfold.functions.vectors import invalid_vector_reason, nearest_centroid, valid_vector
from vectorfold.operators.summaries import add_summaries, summarize
from vectorfold.session import join_small, read_if_present
from vectorfold.sources.feature_vectors import VECTOR_DIM
from vectorfold.streaming.vectors import run_until_done, start_files


# Summaries are kept by bucket of the point id, so that a correction costs the
# recomputation of one bucket.
SUMMARY_BUCKETS = 1024


def point_states(stream: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Streaming aggregation of the valid rows into per-point states."""
    valid = stream.filter(valid_vector(F.col("features"), dim))
    return valid.groupBy("point_id").agg(
        F.max(F.struct("arrived_at", "features", "source", "sent_at")).alias("hi"),
        F.max(F.struct("arrived_at", F.transform("features", lambda x: -x).alias("features"))).alias("lo"),
    )


def visible(states: DataFrame) -> DataFrame:
    """Points whose latest valid rows agree, as table rows."""
    agree = F.col("hi.features") == F.transform("lo.features", lambda x: -x)
    return states.filter(agree).select(
        "point_id", F.col("hi.source").alias("source"), F.col("hi.sent_at").alias("sent_at"),
        F.col("hi.arrived_at").alias("arrived_at"), F.col("hi.features").alias("features"))


_STATE_SCHEMA = ("point_id bigint, hi struct<arrived_at:timestamp_ntz,features:array<double>,"
                 "source:string,sent_at:timestamp_ntz>, lo struct<arrived_at:timestamp_ntz,"
                 "features:array<double>>, batch bigint")


def _read_or_empty(spark: SparkSession, path: str) -> DataFrame:
    found = read_if_present(spark, path)
    return spark.createDataFrame([], _STATE_SCHEMA) if found is None else found


def _latest_snapshot(spark: SparkSession, table: str, before: int | None) -> int | None:
    snaps = _read_or_empty(spark, f"{table}/snapshots")
    if "upto" not in snaps.columns:
        return None
    if before is not None:
        snaps = snaps.filter(F.col("upto") < before)
    return snaps.agg(F.max("upto")).collect()[0][0]


def latest_states(spark: SparkSession, table: str, before: int | None = None,
                  ids: DataFrame | None = None) -> DataFrame:
    """Latest state per point: the last snapshot plus the change batches after it.

    ``before`` limits the batches read (a replayed batch must not see its own
    earlier output); ``ids`` limits the points, and is applied before the
    per-point window so only the history of those points is shuffled.
    """
    upto = _latest_snapshot(spark, table, before)
    ch = _read_or_empty(spark, f"{table}/changes").select("point_id", "hi", "lo", F.col("batch").cast("bigint"))
    if upto is not None:
        ch = ch.filter(F.col("batch") > upto)
        snap = spark.read.parquet(f"{table}/snapshots").filter(F.col("upto") == upto) \
            .select("point_id", "hi", "lo", F.lit(upto).cast("bigint").alias("batch"))
        ch = snap.unionByName(ch)
    if before is not None:
        ch = ch.filter(F.col("batch") < before)
    if ids is not None:
        ch = join_small(ch, ids, "point_id", "left_semi")
    w = Window.partitionBy("point_id").orderBy(F.col("batch").desc())
    return ch.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch")


def compact(spark: SparkSession, table: str, upto: int) -> None:
    """Fold every change up to batch ``upto`` into one snapshot, so readers
    start from it instead of the whole change history."""
    latest_states(spark, table, before=upto + 1).write.mode("overwrite") \
        .parquet(f"{table}/snapshots/upto={upto}")


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-vector table: one latest valid vector per point."""
    return visible(latest_states(spark, table))


def upsert_current(stream: DataFrame, table: str, checkpoint: str, dim: int = VECTOR_DIM,
                   summaries_model: dict | None = None, compact_every: int = 20) -> None:
    """Run the current-table upsert until the available input is consumed.

    With ``summaries_model`` (centre id -> centre), the job also maintains
    ``summaries/batch=<id>``: count, per-dimension sum and sum of squares of
    the current points per nearest centre, recomputed for the id buckets that
    a batch touches.
    Every ``compact_every`` batches the change log is folded into a snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The stateful batch is evaluated once; what follows reads the stored rows.
        changes = f"{table}/changes/batch={batch_id}"
        batch.write.mode("overwrite").parquet(changes)
        if summaries_model is not None:
            stored = spark.read.schema(batch.schema).parquet(changes)
            _update_summaries(spark, stored, batch_id, table, summaries_model, dim)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, table, batch_id)

    bad = stream.select("point_id", "source", "sent_at", "arrived_at", "features",
                        invalid_vector_reason(F.col("features"), dim).alias("reason")) \
        .filter(F.col("reason").isNotNull())
    q1 = start_files(bad, f"{table}/quarantine", f"{checkpoint}/quarantine")
    q2 = (point_states(stream, dim).writeStream.outputMode("update").foreachBatch(write)
          .option("checkpointLocation", f"{checkpoint}/states").trigger(availableNow=True).start())
    run_until_done(q1)
    run_until_done(q2)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("point_id"), F.lit(SUMMARY_BUCKETS)).cast("int")


def _update_summaries(spark: SparkSession, batch: DataFrame, batch_id: int, table: str,
                      model: dict, dim: int) -> None:
    """Recompute the summaries of every id bucket that the batch touches.

    Nothing is ever subtracted: taking a huge square out of a sum would wipe
    out the small ones beside it.
    """
    touched = [r[0] for r in batch.select(_bucket()).distinct().collect()]
    others = latest_states(spark, table, before=batch_id).filter(_bucket().isin(touched)) \
        .join(batch.select("point_id"), "point_id", "left_anti")
    current = visible(others.unionByName(batch.select("point_id", "hi", "lo")))
    near = nearest_centroid("features", model)
    found = summarize(current.select(_bucket().alias("bucket"), near["cluster_id"].alias("cluster_id"), "features"),
                      ["bucket", "cluster_id"], dim)
    stored = read_if_present(spark, f"{table}/summaries")
    if stored is not None:
        stored = stored.filter(F.col("batch") < batch_id)
        last = stored.agg(F.max("batch")).collect()[0][0]
        found = found.unionByName(
            stored.filter((F.col("batch") == last) & ~F.col("bucket").isin(touched)).drop("batch"))
    found.write.mode("overwrite").parquet(f"{table}/summaries/batch={batch_id}")


def latest_summaries(spark: SparkSession, table: str, dim: int = VECTOR_DIM) -> DataFrame:
    """Count, sum and sum of squares of the current points per nearest centre."""
    df = spark.read.parquet(f"{table}/summaries")
    last = df.agg(F.max("batch")).collect()[0][0]
    return add_summaries(df.filter(F.col("batch") == last), ["cluster_id"], dim)
