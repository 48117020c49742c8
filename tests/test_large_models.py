"""Models and summary tables of any size give the labels that small ones do."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorfold.functions.vectors import with_gate
from vectorfold.operators.assign import assign_nearest, assign_stored
from vectorfold.operators.gate_index import gate_join
from vectorfold.operators.summaries import collect_summaries, summarize
from vectorfold.plans.labels import route_points
from vectorfold.session import stored_copy


@pytest.fixture(scope="module")
def points(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 3)) * [30, 1, 1] + draw.integers(0, 40, size=(3000, 1)) * [50, 0, 0]
    x[:200] = x[200]
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, draw.integers(0, 700, size=3000)))]
    return stored_copy(spark.createDataFrame(rows, "point_id bigint, features array<double>, label int"), "points")


def test_blocks_of_a_stored_model(spark, points):
    centres = {i: v for i, v in enumerate(np.random.default_rng(6).normal(size=(60, 3)).round(1).tolist())}
    centres[70] = centres[3]  # a tie between two blocks
    table = spark.createDataFrame(list(centres.items()), "cluster_id int, centroid array<double>")
    want = sorted(assign_nearest(points, centres, keep=["point_id"]).collect())
    for block_numbers in (21, 10**6):
        assert sorted(assign_stored(points, table, 3, keep=["point_id"], block_numbers=block_numbers).collect()) == want


def test_box_index_equals_the_full_scan(points):
    # Clusters of neighbours along the widest dimension, some with one member only.
    near = F.floor(F.col("features")[0] / (F.col("point_id") % 7 * 9 + 1)).cast("int") * 7 + (F.col("point_id") % 7).cast("int")
    summaries = stored_copy(summarize(points.withColumn("cluster_id", near), ["cluster_id"], 3), "summaries")
    model = collect_summaries(summaries)
    assert len(model) > 500
    want = {r.point_id: r.g for r in with_gate(points, "features", model, 3, "g").collect()}
    found = {r.point_id: r.g for r in gate_join(points, summaries, 3, "g").collect()}
    assert found == want and None in want.values()
    parts = [summaries.filter(F.col("cluster_id") % 2 == side) for side in (0, 1)]
    routed = [sorted(route_points(points, *parts, 3, most=most).drop("features").collect()) for most in (3, 10**6)]
    assert routed[0] == routed[1]
    assert gate_join(points, summaries.limit(0), 3, "g").filter("g IS NOT NULL").count() == 0
