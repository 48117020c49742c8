"""Helpers shared by the training-data jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfold.session import scratch_path

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def save(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts lineage: a lost executor costs only the tasks that read the files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` once as ``(row, at)``: the row as a struct, and a number of its own.

    Spark numbers rows by how it splits the files, which changes with the cores
    at hand.  Only numbers read back from storage may serve as join keys.
    """
    return save(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), name, "zstd")


def training_row(key: Column, folds: int, held_out: int) -> Column:
    """True for rows outside the held-out fold, which crc32 of the key decides.

    A null key counts as the empty string.
    """
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds != held_out


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of ``column``."""
    for batch in batches:
        rows = max(1, batch.num_rows)
        step = max(1, int(rows * most / max(most, batch.column(column).nbytes)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
