"""Session helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a table may have before it is shipped to every
# executor with a broadcast hint.  Models, chunk lists and cluster mappings
# stay far below it; anything larger takes a shuffle join instead.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state between rounds write there, so
    that a lost executor never takes the only copy with it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on HDFS or an object store)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/vectorfold/{name}-{uuid.uuid4().hex}"


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``small`` into ``big``, broadcasting it only when its size is proven.

    The row count of ``small`` is measured first; above ``max_rows`` the join
    is left to the planner (sort-merge with adaptive skew handling).
    """
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_counted(rows: DataFrame, facts: DataFrame, key: str, most: int = 10_000, how: str = "inner") -> DataFrame:
    """Join ``facts`` (one row for each ``key``) to ``rows``, whatever the skew.

    ``facts.n`` says how many rows have the key.  Keys with more than one
    ``most``-th of all rows number fewer than ``most``: they are broadcast.  The
    rest is shuffled, and no task gets more than such a share.  Both tables
    must be stored, since they are read twice.
    """
    total = facts.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(facts.where(F.col("n") > total / most))
    seldom = rows.join(often.select(key), key, "left_anti").join(facts.where(F.col("n") <= total / most), key, how)
    return rows.join(often, key).unionByName(seldom)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` that lies in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the checkpoint root and read it from there.

    Later joins then neither recompute the plan that produced it nor limit its
    size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def writer_by_folder(rows: DataFrame, column: str, order: str) -> DataFrameWriter:
    """A writer with a folder for each value of ``column``.

    Rows are first divided into ranges of ``column`` and ``order``.  A task then
    writes to a few neighbouring folders instead of all of them, and several
    tasks share a value that most rows have.
    """
    return rows.repartitionByRange(column, order).write.partitionBy(column)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other failure to read is raised: taking it for an empty table would
    make a job start again over its own state.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # The second condition is a folder without data files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
