"""Clustering without extremes, emerging clusters and daily sums. All rows are made up."""

import datetime as dt
import math
import random

import pytest
from test_kmeans import brute_kmeans

from vectorfold.operators.quantiles import coordinate_quantiles, quantiles_by_group
from vectorfold.plans import kmeans, labels
from vectorfold.plans.common import NEWER_RUN, OLDER_RUN

FEED = "point_id bigint, source string, sent_at timestamp_ntz, arrived_at timestamp_ntz, features array<double>"
LABELS = "run_name string, file_pos bigint, point_key string, cluster_id int"
DAY = dt.datetime(2026, 3, 1)


def at_least(values, share):
    return sorted(values)[math.ceil(share * len(values)) - 1]


def test_quantiles_are_exact(spark):
    draw = random.Random(3)
    rows = [([draw.gauss(0, 1), float(draw.randrange(4))],) for _ in range(30_001)]
    found = coordinate_quantiles(spark.createDataFrame(rows, "features array<double>"), 2, [0.25, 0.75])
    assert found == [[at_least([r[0][j] for r in rows], s) for s in (0.25, 0.75)] for j in (0, 1)]


def test_groups_have_their_own_exact_quantiles_from_the_same_passes(spark):
    draw = random.Random(4)
    rows = [(i % 5 and DAY.date() + dt.timedelta(days=i % 3), [draw.gauss(i % 3, 1), float(draw.randrange(4))]) for i in range(9_000)]
    rows = [(day, x) for day, x in rows if day] + [(DAY.date() + dt.timedelta(days=9), [1.0, 2.0])]
    jobs = []
    for kept in (rows[-1:], rows):
        points = spark.createDataFrame(kept, "day date, features array<double>")
        spark.sparkContext.setJobGroup(f"groups-{len(kept)}", "quantiles")
        found = quantiles_by_group(points, "day", 2, [0.25, 0.75])
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"groups-{len(kept)}")))
        days = {day for day, _ in kept}
        assert found == {d: [[at_least([x[j] for day, x in kept if day == d], s) for s in (0.25, 0.75)] for j in (0, 1)] for d in days}
    assert jobs[0] > 0 and jobs[1] <= jobs[0] + 2


def test_no_points_have_no_quantiles(spark):
    assert coordinate_quantiles(spark.createDataFrame([], "features array<double>"), 2, [0.5]) == []


def test_extreme_points_take_no_part(spark, scratch):
    draw = random.Random(5)
    points = {i: [draw.gauss(i % 3, 1) for _ in range(8)] for i in range(200)}
    points |= {500: [1e6] + [0.0] * 7, 501: [0.0] * 7 + [-4e8]}
    spark.createDataFrame([(i, "a", DAY, DAY, x) for i, x in points.items()], FEED).write.parquet(
        f"{scratch}/feature_vectors.parquet")
    quartiles = [[at_least([x[j] for x in points.values()], s) for s in (0.25, 0.75)] for j in range(8)]
    inside = {i: x for i, x in points.items()
              if all(a - 3 * (b - a) <= v <= b + 3 * (b - a) for v, (a, b) in zip(x, quartiles, strict=True))}
    assert 500 not in inside and 501 not in inside
    expected = dict.fromkeys(points, -1) | brute_kmeans(inside, 7)[0]
    found = kmeans.kmeans_without_extremes(spark, scratch)
    assert {r.point_id: r.cluster_id for r in found.collect()} == expected


@pytest.fixture()
def two_runs(spark, scratch):
    """The older run knows points near 0; the newer one also has a group near 50."""
    hour = dt.timedelta(hours=1)
    feed = [(i, "a", DAY, DAY, [i / 10] * 8) for i in range(6)]
    feed += [(i, " B ", DAY + i * hour, DAY + i * hour, [50.0 + i] * 8) for i in (10, 11)]
    # The same latest vector from another producer, and an older one that no longer counts.
    feed += [(11, "c", DAY, DAY + 11 * hour, [61.0] * 8), (11, "d", DAY - hour, DAY, [1.0] * 8)]
    feed += [(99, "a", DAY, DAY + 48 * hour, [0.0] * 8)]
    spark.createDataFrame(feed, FEED).write.parquet(f"{scratch}/feature_vectors.parquet")
    old = [(OLDER_RUN, i, str(i), 0) for i in range(6)]
    new = [(NEWER_RUN, i, str(i), 4) for i in range(6)] + [(NEWER_RUN, i, str(i), 7) for i in (10, 11)]
    spark.createDataFrame(old + new, LABELS).write.parquet(f"{scratch}/prior_labels.parquet")
    return scratch


def test_only_the_unknown_group_emerges(spark, two_runs):
    (row,) = labels.emerging_clusters(spark, two_runs).collect()
    assert (row.cluster_id, row.n_points, row.n_sources) == (7, 2, 2)
    assert (row.first_sent, row.last_sent) == (DAY, DAY + dt.timedelta(hours=11))
    assert row.centroid == [60.5] * 8


def test_daily_sums_run_to_the_last_arrival_of_any_point(spark, two_runs):
    rows = labels.daily_summary_merge(spark, two_runs).collect()
    days = [DAY.date() + dt.timedelta(days=d) for d in range(3)]
    assert sorted((r.cluster_id, r.day, r.n) for r in rows) == [(4, d, 6) for d in days] + [(7, d, 2) for d in days]
