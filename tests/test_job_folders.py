"""Streaming jobs continue in the folder that the caller names; tables by chunk have few files."""

import pathlib

import pytest
from test_streaming import SCHEMA, made_up_feed

from vectorfold.plans import streams
from vectorfold.session import writer_by_folder


def rounded(frame):
    value = lambda v: tuple(round(x, 6) for x in v) if isinstance(v, list) else v
    return sorted((tuple(value(v) for v in row) for row in frame.collect()), key=str)


@pytest.mark.parametrize("run", [
    streams.vectors_current_upsert_stream, streams.stream_daily_kmeans, streams.bfr_vector_stream])
def test_second_call_continues_the_first(spark, scratch, run):
    rows = sorted(made_up_feed(seed=5), key=lambda r: r[3])
    cut = next(i for i, r in enumerate(rows) if r[3].day == 3)

    def deliver(part, folder):
        # The table is a folder of files, to which each delivery adds some.
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{folder}/feature_vectors.parquet")

    folder, job = f"{scratch}/tables", f"{scratch}/job"
    deliver(rows[:cut], folder)
    first = rounded(run(spark, folder, job=job))
    deliver(rows[cut:], folder)
    second = rounded(run(spark, folder, job=job))
    assert 0 < len(first) < len(second)
    deliver(rows, f"{scratch}/whole")
    assert second == rounded(run(spark, f"{scratch}/whole"))


def test_files_do_not_multiply_with_tasks(spark, scratch):
    # Half of the rows have one chunk number; the others are spread over 30.
    rows = spark.range(20_000, numPartitions=16).selectExpr("id AS point_id", "IF(id % 2 = 0, 0, id % 61 DIV 2) AS chunk")
    writer_by_folder(rows, "chunk", "point_id").parquet(f"{scratch}/points")
    files = list(pathlib.Path(scratch, "points").glob("chunk=*/*.parquet"))
    assert len(files) <= 31 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rounded(spark.read.parquet(f"{scratch}/points").select("point_id", "chunk")) == rounded(rows)
