"""Streaming jobs over the typed vector feed.

Every job reads the feed with ``readStream``, keeps its progress in a
checkpoint folder on shared storage and writes to a sink that survives
restarts:

* append-only outputs use the file sink, whose log makes each micro-batch's
  files visible exactly once;
* aggregated outputs run in update or complete mode and write each
  micro-batch's rows under ``batch=<id>``, overwriting on replay, so a
  re-run batch never doubles anything; readers take the latest row per key.

Exact re-deliveries are removed with ``dropDuplicates`` on every column; the
deduplication state lives in the state store of the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorfold.functions.vectors import distance_to, nearest_centroid, valid_vector
from vectorfold.session import writer_by_folder
from vectorfold.sources.feature_vectors import VECTOR_DIM, normalise_source

ROW_COLUMNS = ["point_id", "source", "sent_at", "arrived_at", "features"]

# For jobs whose state is a few counts, however large the feed.
FEW_STATE_PARTITIONS = 4


def vector_stream(spark: SparkSession, folder: str, table: str = "feature_vectors",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The table in ``folder`` read as a stream, be it one Parquet file or a folder of them."""
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{folder}/{table}.parquet").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams from a single file only if a pattern names it.
    return reader.parquet(f"{folder}/{table}.parque[t]")


def stream_dir(spark: SparkSession, folder: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file of a folder of vector files, read as a stream."""
    schema = "point_id bigint, source string, sent_at timestamp_ntz, " \
             "arrived_at timestamp_ntz, features array<double>"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay_days(feed: DataFrame, path: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Load a stored feed into a stream day by day, in order of arrival.

    Each arrival day is appended to ``path``; then ``start`` runs the job on
    that folder, resuming from its checkpoint, so a day is one micro-batch
    however many files it has.  Read as one table, nothing could arrive late.
    The feed is read once and divided by day, so each day reads its own rows.
    The job's state must be small: it is kept in ``FEW_STATE_PARTITIONS``.
    """
    spark, days = feed.sparkSession, f"{path}-days"
    dated = feed.withColumn("day", F.to_date("arrived_at")).filter("day IS NOT NULL")
    writer_by_folder(dated, "day", "point_id").parquet(days)
    stored = spark.read.schema(dated.schema).parquet(days)
    for (day,) in stored.select("day").distinct().orderBy("day").collect():
        stored.filter(F.col("day") == F.lit(day)).drop("day").write.mode("append").parquet(path)
        run_until_done(_with_few_partitions(spark, lambda: start(stream_dir(spark, path))))


def _with_few_partitions(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query whose state lies in few partitions.

    Every micro-batch commits each partition of the state, even an empty one.  A
    query takes over the session's settings as it starts, so they are put back
    at once.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(before), FEW_STATE_PARTITIONS))
    try:
        return start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Each distinct row once: exact re-deliveries are dropped."""
    return stream.dropDuplicates(ROW_COLUMNS)


def _versioned(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def start_versioned(frame: DataFrame, out: str, checkpoint: str, mode: str) -> StreamingQuery:
    """Run an aggregating stream whose micro-batches land under ``batch=<id>``."""
    return (frame.writeStream.outputMode(mode).foreachBatch(_versioned(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_version(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest micro-batch that emitted it."""
    df = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch")


def start_files(frame: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to Parquet files, exactly once across restarts."""
    return (frame.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------------------
# Stateless and deduplicating jobs


def assign_stream(stream: DataFrame, centres: dict, dim: int = VECTOR_DIM) -> DataFrame:
    """Every valid arriving row with its nearest centre and the distance."""
    near = nearest_centroid("features", centres)
    return stream.filter(valid_vector(F.col("features"), dim)).select(
        "point_id", "arrived_at", near["cluster_id"].alias("cluster_id"),
        near["distance"].alias("distance"))


def hour_start(column: str) -> Column:
    """Start of the hour of a time without zone, whatever the session's zone."""
    parts = (F.year, F.month, F.day, F.hour)
    return F.make_timestamp_ntz(*(part(column) for part in parts), F.lit(0), F.lit(0))


def hourly_cluster_counts(stream: DataFrame, centres: dict, dim: int = VECTOR_DIM) -> DataFrame:
    """Distinct valid rows per event-time hour and nearest centre.

    No watermark: a late row, however late, updates its hour.  The state is
    one count per (hour, centre) plus the deduplication keys.
    """
    near = nearest_centroid("features", centres)
    rows = distinct_rows(stream).filter(valid_vector(F.col("features"), dim))
    return rows.groupBy(
        hour_start("sent_at").alias("window_start"),
        near["cluster_id"].alias("cluster_id"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def late_rows_by_source(stream: DataFrame) -> DataFrame:
    """Per normalised producer and measurement day: rows, and rows that arrived
    more than an hour after they were measured."""
    rows = distinct_rows(stream)
    late = F.col("arrived_at") > F.col("sent_at") + F.expr("INTERVAL 1 HOUR")
    return rows.groupBy(
        normalise_source(F.col("source")).alias("source"), F.to_date("sent_at").alias("day"),
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"))


def daily_cluster_sums(stream: DataFrame, centres: dict, dim: int = VECTOR_DIM) -> DataFrame:
    """Per arrival day and nearest centre: distinct valid rows and coordinate sums."""
    near = nearest_centroid("features", centres)
    rows = distinct_rows(stream).filter(valid_vector(F.col("features"), dim))
    return rows.groupBy(F.to_date("arrived_at").alias("day"), near["cluster_id"].alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(dim)],
    )


def drift_from_sums(sums: DataFrame, centres: dict, dim: int = VECTOR_DIM) -> DataFrame:
    """Mean vector per (day, centre) and its distance from the saved centre."""
    mean = F.array(*[F.col(f"s{j}") / F.col("n_rows") for j in range(dim)])
    out = sums.select("day", "cluster_id", "n_rows", mean.alias("mean"))
    shift = None
    for c, vec in sorted(centres.items()):
        d = distance_to("mean", vec)
        cond = F.col("cluster_id") == F.lit(c)
        shift = F.when(cond, d) if shift is None else shift.when(cond, d)
    return out.withColumn("shift", shift)


def watermarked_hourly_counts(stream: DataFrame, centres: dict, dim: int = VECTOR_DIM,
                              delay: str = "2 hours") -> DataFrame:
    """Hourly event-time counts per nearest centre with a watermark.

    Rows whose hour closed (event time older than the watermark) when they
    arrive are dropped, which bounds the state to the open hours.
    """
    near = nearest_centroid("features", centres)
    parts = (F.year, F.month, F.day, F.hour, F.minute, F.second)
    # Watermarks need a time with a zone; UTC has no hour that is skipped or repeated.
    event = F.make_timestamp(*(part("sent_at") for part in parts), F.lit("UTC"))
    rows = stream.filter(valid_vector(F.col("features"), dim)).withColumn("_event", event).withWatermark("_event", delay)
    return rows.groupBy(
        F.window("_event", "1 hour"), hour_start("sent_at").alias("window_start"), near["cluster_id"].alias("cluster_id")
    ).agg(F.count(F.lit(1)).alias("n_rows")).select("window_start", "cluster_id", "n_rows")
