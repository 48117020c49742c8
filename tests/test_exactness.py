"""Corrections, time zones, unreadable state and odd lines. All rows are made up."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from vectorfold.operators.bfr import BfrState
from vectorfold.plans import labels
from vectorfold.plans.common import LATE_CUTOFF, wall_time
from vectorfold.sources.lines import parse_lines
from vectorfold.streaming import current
from vectorfold.streaming.vectors import hour_start

FEED = "point_id bigint, source string, sent_at timestamp_ntz, arrived_at timestamp_ntz, features array<double>"


def test_summaries_are_exact_after_a_huge_vector_is_corrected(spark, scratch):
    at = dt.datetime(2026, 3, 1)
    batches = [
        [(1, "a", at, at, [5.1e8] * 8), (2, "a", at, at, [0.3] * 8)],
        [(1, "a", at, at + dt.timedelta(hours=1), [0.7] * 8)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        stream = spark.readStream.schema(FEED).parquet(f"{scratch}/feed")
        current.upsert_current(stream, f"{scratch}/table", f"{scratch}/checkpoint", summaries_model={0: [0.0] * 8})
    (row,) = current.latest_summaries(spark, f"{scratch}/table").collect()
    assert (row.cluster_id, row.n) == (0, 2)
    assert row["sum"] == pytest.approx([1.0] * 8)
    assert row.sumsq == pytest.approx([0.58] * 8)


def test_only_a_missing_state_counts_as_none(spark, scratch):
    assert BfrState.load(spark, scratch) is None
    os.makedirs(f"{scratch}/state/round=1")
    with open(f"{scratch}/state/round=1/part-0.parquet", "wb") as file:
        file.write(b"not a Parquet file")
    with pytest.raises(Py4JJavaError, match="footer"):
        BfrState.load(spark, scratch)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = [dt.datetime(2026, 3, 19, 20), dt.datetime(2026, 3, 8, 2, 30, 5), dt.datetime(2026, 3, 20)]
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        found = rows.select(hour_start("t").alias("h"), (F.col("t") < wall_time(LATE_CUTOFF)).alias("early")).collect()
        assert [r.h for r in found] == [t.replace(minute=0, second=0) for t in times]
        assert [r.early for r in found] == [True, True, False]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stray_carriage_returns_are_invalid(spark):
    rows = ["7,1,2,3,4,5,6", "7,1,2,3,4,5,6\r", "7\r,1,2,3,4,5,6", "7,1,2,3,4,5,6\r\r", "7,1\n,2,3,4,5,6"]
    found = parse_lines(spark.createDataFrame([(r,) for r in rows], "line string")).collect()
    assert [r.valid for r in found] == [True, True, False, False, False]


def test_rand_index_of_one_common_point_is_null(spark, monkeypatch):
    table = spark.createDataFrame([(0, 0, 1)], "label_a int, label_b int, n_points bigint")
    monkeypatch.setattr(labels, "common_contingency", lambda *_: table)
    assert labels.adjusted_rand_index_runs(spark, "").collect() == [(1, None)]


def test_compressing_no_retained_points(spark):
    none = spark.createDataFrame([], "point_id bigint, features array<double>")
    out, summaries = labels.compress_points(none, {}, 5, 8)
    assert out.count() == 0 and summaries == {}
