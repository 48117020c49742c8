"""k-means against a brute-force model of the same rules."""

import hashlib
import math
import random

import pytest

from vectorfold.operators.kmeans import farthest_first, kmeans, lloyd


def h(seed, i):
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16)


def dist(a, b):
    s = 0.0
    for x, y in zip(a, b):
        s += (x - y) * (x - y)
    return math.sqrt(s)


def nearest(x, cents):
    return min((dist(x, c), cid) for cid, c in sorted(cents.items()))[1]


def brute_kmeans(pts, k, max_iter=20, tol=0.0, min_moved=0, seed=42):
    ids = sorted(pts)
    first = min(ids, key=lambda i: (h(seed, i), i))
    seeds = [first]
    while len(seeds) < k:
        best = max(ids, key=lambda i: (min(dist(pts[i], pts[s]) for s in seeds), -i))
        if min(dist(pts[best], pts[s]) for s in seeds) == 0:
            break
        seeds.append(best)
    cents = {n: pts[s] for n, s in enumerate(seeds)}
    assign = {i: nearest(pts[i], cents) for i in ids}
    t = 0
    while True:
        groups = {}
        for i in ids:
            groups.setdefault(assign[i], []).append(i)
        cents = {c: [sum(pts[i][j] for i in m) / len(m) for j in range(len(pts[ids[0]]))]
                 for c, m in groups.items()}
        new = {i: nearest(pts[i], cents) for i in ids}
        t += 1
        moved = len(ids) if t == 1 else sum(new[i] != assign[i] for i in ids)
        assign = new
        if not (moved > tol * len(ids) and moved > min_moved and t < max_iter):
            break
    order = sorted({c for c in assign.values()}, key=lambda c: min(i for i in ids if assign[i] == c))
    ren = {c: n for n, c in enumerate(order)}
    return {i: ren[assign[i]] for i in ids}, t


def make_points(n, seed):
    rnd = random.Random(seed)
    centres = [(0, 0), (10, 10), (10, -10), (-12, 4)]
    pts = {}
    for i in range(1, n + 1):
        c = centres[rnd.randrange(len(centres))]
        # Integer coordinates keep sums exact in any order.
        pts[i] = [float(c[0] + rnd.randint(-3, 3)), float(c[1] + rnd.randint(-3, 3))]
    pts[n + 1] = [0.0, 0.0]      # repeated vector under another id
    pts[n + 2] = [200.0, 200.0]  # far outlier becomes a seed
    return pts


@pytest.mark.parametrize("k,rule", [(3, {}), (5, {}), (4, {"max_iter": 10, "tol": 0.02, "min_moved": 100})])
def test_kmeans_matches_brute_force(spark, k, rule):
    pts = make_points(120, k)
    df = spark.createDataFrame([(i, v) for i, v in pts.items()], "point_id bigint, features array<double>")
    result, _ = kmeans(df, k, 2, **rule)
    got = {r.point_id: r.c for r in df.select("point_id", result.assign("features")["cluster_id"].alias("c")).collect()}
    want, iters = brute_kmeans(pts, k, **{"max_iter": 20, **rule})
    assert got == want
    assert result.iterations == iters


def test_seeding_stops_on_too_few_distinct_points(spark):
    df = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(3)], "point_id bigint, features array<double>")
    seeds = farthest_first(df, 3)[None]
    assert len(seeds) == 1


def test_many_runs_share_passes(spark):
    pts = make_points(80, 9)
    rows = [(i, v, src) for i, v in pts.items() for src in ("a", "b")]
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>, src string")
    seeds = farthest_first(df, {"a": 2, "b": 4}, 42, run_col="src")
    init = {r: {s.seed_no: s.features for s in ss} for r, ss in seeds.items()}
    res = lloyd(df, init, 2, run_col="src")
    for src, k in (("a", 2), ("b", 4)):
        want, iters = brute_kmeans(pts, k)
        sub = df.filter(df.src == src)
        got = {r.point_id: r.c for r in sub.select("point_id", res[src].assign("features")["cluster_id"].alias("c")).collect()}
        assert got == want
        assert res[src].iterations == iters


def test_large_models_take_the_arrow_kernel_with_same_results(spark):
    # 40 centres in 2 dimensions exceed the unrolled-expression limit.
    pts = make_points(300, 11)
    df = spark.createDataFrame([(i, v) for i, v in pts.items()], "point_id bigint, features array<double>")
    result, _ = kmeans(df, 40, 2)
    got = {r.point_id: r.c for r in df.select("point_id", result.assign("features")["cluster_id"].alias("c")).collect()}
    want, iters = brute_kmeans(pts, 40)
    assert got == want
    assert result.iterations == iters


def test_many_groups_share_passes(spark):
    pts = make_points(60, 5)
    groups = [f"g{i}" for i in range(20)]
    rows = [(i, v, g) for i, v in pts.items() for g in groups if (i + int(g[1:])) % 3]
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>, src string")
    seeds = farthest_first(df, 3, 42, run_col="src")
    init = {r: {s.seed_no: s.features for s in ss} for r, ss in seeds.items()}
    res = lloyd(df, init, 2, run_col="src")
    for g in ("g0", "g7", "g19"):
        sub_pts = {i: v for i, v, gg in rows if gg == g}
        want, iters = brute_kmeans(sub_pts, 3)
        sub = df.filter(df.src == g)
        got = {r.point_id: r.c for r in sub.select("point_id", res[g].assign("features")["cluster_id"].alias("c")).collect()}
        assert got == want
        assert res[g].iterations == iters


@pytest.mark.parametrize("candidates", [1, 4, 999])
def test_seeds_do_not_depend_on_the_candidates_per_pass(spark, candidates):
    pts = make_points(90, 3)
    rows = [(i, v, src) for i, v in pts.items() for src in ("a", "b")]
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>, src string")
    want = [min(pts, key=lambda i: (h(42, i), i))]
    while len(want) < 12:
        want.append(max(pts, key=lambda i: (min(dist(pts[i], pts[s]) for s in want), -i)))
    one = farthest_first(df.filter("src = 'a'"), 12, candidates=candidates)
    both = farthest_first(df, {"a": 12, "b": 7}, run_col="src", candidates=candidates)
    assert [s.point_id for s in one[None]] == [s.point_id for s in both["a"]] == want
    assert [s.point_id for s in both["b"]] == want[:7]
