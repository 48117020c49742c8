"""The one-pass method on a hand-worked two-chunk example (one dimension)."""

from pyspark.sql import functions as F

from vectorfold.operators.bfr import BfrParams, finalize, first_round, next_round
from vectorfold.session import scratch_path

# Made-up one-dimensional points, worked through by hand.
CHUNK1 = {1: -1, 2: 1, 3: 99, 4: 101, 5: -0.5, 6: 0.5, 7: 48, 8: 52, 9: 99.5, 10: 100.5, 11: 500}
CHUNK2 = {12: 0.25, 13: 101.5, 14: 51, 15: 200, 16: 202, 17: 45, 18: 55, 19: 900}


def frame(spark, pts):
    return spark.createDataFrame([(i, [float(x)]) for i, x in pts.items()], "point_id bigint, features array<double>")


def test_two_rounds_and_final_labels(spark):
    params = BfrParams(k=2, dim=1, cs_factor=2, rs_per_cluster=2)
    path = scratch_path(spark, "bfr_test")
    c1 = frame(spark, CHUNK1)
    state = first_round(spark, c1, params, path, sample=c1.filter(F.col("point_id") <= 4))
    assert state.report[-1] == (1, 2, 4, 3, 6, 1)
    state = next_round(spark, state, frame(spark, CHUNK2))
    assert state.report[-1] == (2, 2, 6, 4, 11, 2)
    assert state.cs[1] == (5, [251.0], [12659.0])
    mapping, labels = finalize(spark, state)
    got = {}
    for r in labels.collect():
        got.setdefault(r.cluster_id, set()).add(r.point_id)
    assert got == {0: {1, 2, 5, 6, 12}, 1: {3, 4, 9, 10, 13}, 2: {7, 8, 14, 17, 18}, 3: {15, 16}, -1: {11, 19}}
    assert labels.count() == len(CHUNK1) + len(CHUNK2)
