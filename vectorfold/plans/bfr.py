"""One-pass BFR jobs over the chunk directory and over the typed vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfold.operators.bfr import (
    REPORT_COLUMNS, BfrParams, BfrState, finalize, first_round, report_frame, run_chunks,
    summaries_frame,
)
from vectorfold.operators.bfr_model import join_clusters
from vectorfold.operators.kmeans import kmeans, relabel
from vectorfold.operators.summaries import add_summary
from vectorfold.plans.common import DIM, points
from vectorfold.plans.lines import ingest_chunks, ingest_text_folder
from vectorfold.session import scratch_path
from vectorfold.sources.labels import read_json_object_lines, write_single_json_object
from vectorfold.sources.lines import LINE_DIM

CHUNK_K = 5
VECTOR_K = 7
SUB_BATCHES = 4


def chunk_points(spark: SparkSession, folder: str) -> DataFrame:
    """The clean point table of the chunk directory (point_id, chunk_id, features)."""
    return ingest_chunks(spark, folder, scratch_path(spark, "bfr_ingest"))


def run_on_chunks(spark: SparkSession, folder: str, sub_batches: int = 1) -> BfrState:
    params = BfrParams(k=CHUNK_K, dim=LINE_DIM, sub_batches=sub_batches)
    # The point table is written partitioned by chunk, so rounds read only their chunk.
    return run_chunks(spark, chunk_points(spark, folder), params, scratch_path(spark, "bfr_chunks"),
                      partitioned=True)


def bfr_first_round(spark: SparkSession, folder: str) -> DataFrame:
    """Round 1 on the first chunk: DS from the 10% sample, CS and RS from the rest."""
    pts = chunk_points(spark, folder)
    first = pts.filter(F.col("chunk_id") == pts.agg(F.min("chunk_id")).collect()[0][0])
    path = scratch_path(spark, "bfr_first_round")
    state = first_round(spark, first, BfrParams(k=CHUNK_K, dim=LINE_DIM), path)
    return spark.read.parquet(*state.member_parts).select("point_id", "kind", "cluster_id")


def bfr_chunk_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Final label per point of BFR over the chunk directory, -1 for outliers."""
    state = run_on_chunks(spark, folder)
    return finalize(spark, state)[1]


def bfr_exactly_k(spark: SparkSession, folder: str, k: int = CHUNK_K) -> DataFrame:
    """BFR over the chunk directory, with clusters joined until at most ``k`` remain.

    The plain method leaves a cluster for every mini-cluster that no main one
    admits.  The joins act on the run's summaries and are written as the table
    ``joins``, in order, next to the labels.
    """
    return limit_clusters(spark, run_on_chunks(spark, folder), k, scratch_path(spark, "bfr_exactly_k"))


def limit_clusters(spark: SparkSession, state: BfrState, k: int, out: str) -> DataFrame:
    """Final labels of a run (``first_id``) and the same after joining down to ``k`` clusters."""
    mapping, labels = finalize(spark, state)
    clusters = dict(state.ds)
    for c, own in state.cs.items():
        label = mapping[c]
        clusters[label] = add_summary(clusters[label], own) if label in clusters else own
    joins = join_clusters({c: s[:2] for c, s in clusters.items()}, k)
    spark.createDataFrame(
        [(i, *join) for i, join in enumerate(joins)], "step int, cluster_id int, joined_id int, error double",
    ).coalesce(1).write.parquet(f"{out}/joins")
    target = {c: c for c in clusters}
    for kept, joined, _ in joins:
        target = {c: kept if t == joined else t for c, t in target.items()}
    labels.withColumnRenamed("cluster_id", "first_id").write.parquet(f"{out}/first")
    first = spark.read.parquet(f"{out}/first")
    joined = relabel(F.col("first_id"), target | {-1: -1})
    least = first.groupBy(joined.alias("c")).agg(F.min("point_id").alias("id")).filter("c != -1").orderBy("id").collect()
    number = {r.c: i for i, r in enumerate(least)} | {-1: -1}
    return first.select("point_id", "first_id", relabel(joined, number).alias("cluster_id"))


def bfr_chunk_round_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per round: DS, CS and RS totals after the round."""
    return report_frame(spark, run_on_chunks(spark, folder))


def bfr_chunk_final_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """N, SUM and SUMSQ of every DS and CS after the last chunk."""
    state = run_on_chunks(spark, folder)
    out = f"{state.path}/final_summaries"
    summaries_frame(spark, state).write.parquet(out)
    return spark.read.parquet(out)


def bfr_sub_batches(spark: SparkSession, folder: str) -> DataFrame:
    """BFR labels with each chunk routed in four id ranges, summaries refreshed
    between them (closer to point-at-a-time absorption)."""
    state = run_on_chunks(spark, folder, sub_batches=SUB_BATCHES)
    return finalize(spark, state)[1]


def bfr_label_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chunk-file BFR labels as one JSON object and the round report
    as a CSV with header; returns the labels read back from the written file."""
    return export_run(spark, run_on_chunks(spark, folder))


def export_run(spark: SparkSession, state: BfrState) -> DataFrame:
    """Write a run's labels and round report below its state; returns the labels as written."""
    _, labels = finalize(spark, state)
    out = f"{state.path}/export"
    write_single_json_object(labels, f"{out}/labels")
    (report_frame(spark, state).select(*REPORT_COLUMNS).coalesce(1)
     .sortWithinPartitions("round_id").write.option("header", True).csv(f"{out}/report"))
    return read_json_object_lines(spark.read.text(f"{out}/labels")).select("point_id", "cluster_id")


def compare_methods(spark: SparkSession, path: str, k: int = CHUNK_K) -> DataFrame:
    """Run k-means and BFR on a folder of text files and cross-tabulate their clusters.

    Each method writes its labels as one JSON object; BFR also writes its round
    report.  Returns ``kmeans_id, bfr_id, n_points``, with -1 for BFR's outliers.
    """
    out = scratch_path(spark, "both_methods")
    pts = ingest_text_folder(spark, path, f"{out}/ingest")
    result, _ = kmeans(pts, k, LINE_DIM)
    write_single_json_object(
        pts.select("point_id", result.assign("features")["cluster_id"].alias("cluster_id")), f"{out}/kmeans_labels")
    by_kmeans = read_json_object_lines(spark.read.text(f"{out}/kmeans_labels"))
    state = run_chunks(spark, pts, BfrParams(k=k, dim=LINE_DIM), f"{out}/bfr", partitioned=True)
    by_bfr = export_run(spark, state).withColumnRenamed("cluster_id", "bfr_id")
    return (
        by_kmeans.select("point_id", F.col("cluster_id").alias("kmeans_id")).join(by_bfr, "point_id")
        .groupBy("kmeans_id", "bfr_id").agg(F.count(F.lit(1)).alias("n_points"))
    )


def day_chunks(pts: DataFrame) -> DataFrame:
    """Number the arrival days of the kept rows 1, 2, ... as chunks."""
    day = F.to_date("arrived_at")
    first = pts.agg(F.min(day)).collect()[0][0]
    return pts.select("point_id", "features",
                      (F.datediff(day, F.lit(first)) + 1).cast("int").alias("chunk_id"))


def bfr_vector_day_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Batch BFR over the current vectors, one chunk per arrival day, k = 7.

    Labels are returned; the report and the final summaries are written next
    to the state.
    """
    params = BfrParams(k=VECTOR_K, dim=DIM)
    path = scratch_path(spark, "bfr_days")
    state = run_chunks(spark, day_chunks(points(spark, folder)), params, path)
    report_frame(spark, state).write.parquet(f"{path}/report")
    summaries_frame(spark, state).write.parquet(f"{path}/final_summaries")
    return finalize(spark, state)[1]
