"""Label files of earlier runs: reading, resolving, writing and merging.

A label file is one JSON object from decimal point id to cluster number; -1
marks an outlier.  The raw table keeps every entry with its position in the
file, so a key written twice resolves to its last entry, as a JSON reader
that keeps the last duplicate key would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_labels(entries: DataFrame) -> DataFrame:
    """One label per (run_name, point_id): the entry with the greatest file_pos.

    Columns: run_name, point_id, cluster_id.  A single aggregation with
    map-side combining; no key is dropped, -1 is a label like any other.
    """
    return (
        entries.select(
            "run_name",
            F.col("point_key").cast("bigint").alias("point_id"),
            "file_pos",
            "cluster_id",
        )
        .groupBy("run_name", "point_id")
        .agg(F.max_by("cluster_id", "file_pos").alias("cluster_id"))
    )


def run_labels(entries: DataFrame, run_name: str) -> DataFrame:
    """Resolved ``(point_id, cluster_id)`` of one run."""
    return resolve_labels(entries.filter(F.col("run_name") == run_name)).select(
        "point_id", "cluster_id")


def write_json_object(labels: DataFrame, path: str, run_col: str = "run_name") -> None:
    """Write each run's labels as one JSON object ``{"id": label, ...}``.

    Rows are range-partitioned by (run, id) and sorted within partitions, so
    the part files of a run, taken in name order, concatenate to a single
    object with keys in increasing numeric order.  The opening brace goes on
    the run's smallest id and the closing brace on its largest; every other
    entry ends with a comma.  No part of the object passes through one task.
    """
    bounds = labels.groupBy(run_col).agg(
        F.min("point_id").alias("_lo"), F.max("point_id").alias("_hi"))
    line = F.concat(
        F.when(F.col("point_id") == F.col("_lo"), F.lit("{")).otherwise(F.lit("")),
        F.lit('"'), F.col("point_id").cast("string"), F.lit('": '),
        F.col("cluster_id").cast("string"),
        F.when(F.col("point_id") == F.col("_hi"), F.lit("}")).otherwise(F.lit(",")),
    )
    (
        labels.join(F.broadcast(bounds), run_col)
        .select(run_col, "point_id", line.alias("value"))
        .repartitionByRange(run_col, "point_id")
        .sortWithinPartitions(run_col, "point_id")
        .select(run_col, "value")
        .write.partitionBy(run_col)
        .text(path)
    )


def write_single_json_object(labels: DataFrame, path: str) -> None:
    """Write one run's ``(point_id, cluster_id)`` as one JSON object in id order."""
    write_json_object(labels.withColumn("run", F.lit("labels")), path, run_col="run")


LABEL_ENTRY = r'"(-?[0-9]+)"\s*:\s*(-?[0-9]+)'


def read_json_object_lines(df: DataFrame) -> DataFrame:
    """Parse the entries of label objects written one entry per line.

    Each line holds one ``"id": label`` pair (plus a brace on the first and
    last), so the files are read in parallel without assembling the object.
    """
    return df.select(
        *[c for c in df.columns if c != "value"],
        F.regexp_extract("value", LABEL_ENTRY, 1).cast("bigint").alias("point_id"),
        F.regexp_extract("value", LABEL_ENTRY, 2).cast("int").alias("cluster_id"),
    )
