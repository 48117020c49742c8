"""Late rows in the watermarked hourly counts, on a small made-up feed."""

import os
from datetime import datetime

import pytest

from vectorfold.streaming import vectors as sv

CENTRES = {0: [0.0, 0.0], 1: [9.0, 9.0]}
ROWS = [
    (1, "a", datetime(2026, 3, 7, 20, 10), datetime(2026, 3, 7, 20, 11), [0.0, 1.0]),
    (2, "a", datetime(2026, 3, 7, 23, 10), datetime(2026, 3, 7, 23, 11), [9.0, 8.0]),
    # Within two hours of the latest row of the day before: counted.
    (3, "a", datetime(2026, 3, 7, 22, 30), datetime(2026, 3, 8, 0, 5), [0.0, 0.0]),
    # Hour 20 closed with the first day: dropped.
    (4, "a", datetime(2026, 3, 7, 20, 40), datetime(2026, 3, 8, 0, 6), [0.0, 0.0]),
    # An hour that some zones skip on this day.
    (5, "a", datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 8, 2, 31), [0.0, 0.0]),
    (6, "a", datetime(2026, 3, 8, 2, 40), datetime(2026, 3, 8, 2, 41), None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_rows_of_closed_hours_are_dropped(spark, scratch, zone):
    schema = "point_id bigint, source string, sent_at timestamp_ntz, arrived_at timestamp_ntz, features array<double>"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        sv.replay_days(spark.createDataFrame(ROWS, schema), f"{scratch}/feed", lambda feed: sv.start_versioned(
            sv.watermarked_hourly_counts(feed, CENTRES, 2), f"{scratch}/out", f"{scratch}/checkpoint", "update"))
        found = sv.latest_version(spark, f"{scratch}/out", ["window_start", "cluster_id"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, found)) == [
        (datetime(2026, 3, 7, 20), 0, 1),
        (datetime(2026, 3, 7, 22), 0, 1),
        (datetime(2026, 3, 7, 23), 1, 1),
        (datetime(2026, 3, 8, 2), 0, 1),
    ]


def test_small_state_lies_in_few_partitions(spark, scratch):
    schema = "point_id bigint, source string, sent_at timestamp_ntz, arrived_at timestamp_ntz, features array<double>"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) > sv.FEW_STATE_PARTITIONS
    sv.replay_days(spark.createDataFrame(ROWS[:2], schema), f"{scratch}/feed", lambda feed: sv.start_versioned(
        sv.watermarked_hourly_counts(feed, CENTRES, 2), f"{scratch}/out", f"{scratch}/checkpoint", "update"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    held = [name for name in os.listdir(f"{scratch}/checkpoint/state/0") if name.isdigit()]
    assert len(held) == sv.FEW_STATE_PARTITIONS
