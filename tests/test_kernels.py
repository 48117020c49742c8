"""Kernels: seeded hash, nearest centre, Mahalanobis gate, latest valid row."""

import datetime as dt
import math

from pyspark.sql import functions as F

from vectorfold.functions.vectors import gate_nearest, nearest_centroid, seed_hash
from vectorfold.operators.bfr_model import gate_pick
from vectorfold.sources.feature_vectors import current_points, invalid_rows


def test_seed_hash_known_value(spark):
    row = spark.range(7, 8).select(seed_hash(42, F.col("id")).alias("h")).collect()[0]
    assert row.h == 1409445407


def test_nearest_ties_go_to_lowest_cluster(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [2.0, 0.0]), (3, [5.0, 5.0])], "id int, x array<double>")
    centres = {3: [1.0, 0.0], 1: [3.0, 0.0], 0: [-1.0, 0.0]}
    near = nearest_centroid("x", centres)
    got = {r.id: (r.c, r.d) for r in df.select("id", near["cluster_id"].alias("c"), near["distance"].alias("d")).collect()}
    assert got[1] == (0, 1.0)  # ties between 0 and 3 at distance 1
    assert got[2] == (1, 1.0)  # ties between 1 and 3 at distance 1
    assert got[3][0] == 1


# One-dimensional summaries (N, SUM, SUMSQ); with d = 1 the gate is exactly 2.
GATE_SUMMARIES = {
    0: (2, [0.0], [2.0]),
    1: (2, [6.0], [20.0]),
    2: (1, [50.0], [2500.0]),
    3: (2, [200.0], [20000.0]),
    4: (2, [40.0], [1000.0]),
}
GATE_CASES = [(1.5, 0), (-2.0, -1), (4.9, 4), (50.0, -1), (100.00001, 3), (100.001, -1)]


def test_gate_spark_and_driver_agree_with_hand_cases(spark):
    df = spark.createDataFrame([(x, [x]) for x, _ in GATE_CASES], "x double, f array<double>")
    g = gate_nearest("f", GATE_SUMMARIES, 1)
    got = {r.x: r.c for r in df.select("x", F.coalesce(g["cluster_id"], F.lit(-1)).alias("c")).collect()}
    for x, want in GATE_CASES:
        assert got[x] == want, x
        assert gate_pick([x], GATE_SUMMARIES, 1) == want, x


def test_latest_valid_row_rules(spark):
    t = dt.datetime(2026, 3, 1)
    later = t + dt.timedelta(hours=1)
    rows = [
        (1, "a", t, t, [1.0] * 8),
        (1, "a", t, later, [2.0] * 8),           # later valid row wins
        (2, "b", t, t, [1.0] * 8),
        (2, "b", t, later, [float("nan")] * 8),  # later invalid row is ignored
        (3, "c", t, t, [1.0] * 8),
        (3, "c", t, t, [3.0] * 8),               # tie that disagrees: left out
        (4, "d", t, t, [4.0] * 8),
        (4, "d", t, t, [4.0] * 8),               # exact repeat
        (5, None, t, t, [1.0] * 7),              # wrong length only
        (6, "e", t, t, None),
        (7, "f", t, t, [1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]),
        (8, "g", t, t, [float("inf")] + [1.0] * 7),
    ]
    df = spark.createDataFrame(rows, "point_id bigint, source string, sent_at timestamp_ntz, "
                                     "arrived_at timestamp_ntz, features array<double>")
    got = {r.point_id: r.features for r in current_points(df).collect()}
    assert got == {1: [2.0] * 8, 2: [1.0] * 8, 4: [4.0] * 8}
    reasons = {r.point_id: r.reason for r in invalid_rows(df).collect()}
    assert reasons == {2: "not_finite", 5: "wrong_length", 6: "null_vector", 7: "null_element", 8: "not_finite"}


def test_gate_distance_value(spark):
    df = spark.createDataFrame([([1.5],)], "f array<double>")
    d = df.select(gate_nearest("f", {0: GATE_SUMMARIES[0]}, 1)["distance"]).collect()[0][0]
    assert math.isclose(d, 1.5)


def test_gate_kernel_matches_expression(spark):
    from vectorfold.functions.vectors import with_gate
    import random
    rnd = random.Random(3)
    # Twenty made-up summaries in 4 dimensions exceed the unrolled limit.
    summaries = {}
    for c in range(20):
        n = rnd.randint(2, 30)
        centre = [rnd.uniform(-20, 20) for _ in range(4)]
        spread = [rnd.uniform(0.5, 4) for _ in range(4)]
        total = [m * n for m in centre]
        total_sq = [n * (m * m + s * s) for m, s in zip(centre, spread)]
        summaries[c] = (n, total, total_sq)
    summaries[20] = (1, [0.0] * 4, [0.0] * 4)
    pts = [(i, [rnd.uniform(-25, 25) for _ in range(4)]) for i in range(400)]
    df = spark.createDataFrame(pts, "id int, f array<double>")
    fast = {r.id: (r.g.cluster_id if r.g else -1) for r in with_gate(df, "f", summaries, 4, "g").collect()}
    expr = gate_nearest("f", summaries, 4)
    slow = {r.id: r.c for r in df.select("id", F.coalesce(expr["cluster_id"], F.lit(-1)).alias("c")).collect()}
    assert fast == slow
    assert any(v != -1 for v in fast.values())
    for i, x in pts[:50]:
        assert gate_pick(x, summaries, 4) == fast[i]
