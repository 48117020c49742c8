"""k-means jobs on the sample tables against a brute-force model of their rules."""

import os

import duckdb
import pytest

from vectorfold.plans import kmeans as km
from vectorfold.plans.vectors import LATEST_VALID_VECTORS_SQL

from test_kmeans import brute_kmeans, dist, h, nearest


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def current(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW feature_vectors AS SELECT * FROM read_parquet('{folder}/feature_vectors.parquet')")
    return {r[0]: (r[1], r[3], list(r[4])) for r in con.sql(LATEST_VALID_VECTORS_SQL).fetchall()}


def test_labels_sizes_and_centroids(spark, folder, current):
    pts = {i: v[2] for i, v in current.items()}
    want, iters = brute_kmeans(pts, 7)
    got = {r.point_id: r.cluster_id for r in km.kmeans_vector_labels(spark, folder).collect()}
    assert got == want
    sizes = {r.cluster_id: r.n_points for r in km.kmeans_cluster_sizes(spark, folder).collect()}
    assert sizes == {c: sum(1 for v in want.values() if v == c) for c in set(want.values())}
    model = km.kmeans_vector_centroids(spark, folder).collect()
    assert {r.iterations for r in model} == {iters}


def test_seeds(spark, folder, current):
    pts = {i: v[2] for i, v in current.items()}
    ids = sorted(pts)
    seeds = [min(ids, key=lambda i: (h(42, i), i))]
    while len(seeds) < 7:
        seeds.append(max(ids, key=lambda i: (min(dist(pts[i], pts[s]) for s in seeds), -i)))
    got = [r.point_id for r in sorted(km.farthest_first_seeds(spark, folder).collect(), key=lambda r: r.seed_no)]
    assert got == seeds


def test_bfr_stop_rule(spark, folder, current):
    pts = {i: v[2] for i, v in current.items()}
    want, _ = brute_kmeans(pts, 7, max_iter=10, tol=0.02, min_moved=100)
    got = {r.point_id: r.cluster_id for r in km.kmeans_bfr_stop_rule(spark, folder).collect()}
    assert got == want


def test_per_source(spark, folder, current):
    groups = {}
    for i, (src, _, vec) in current.items():
        if src is not None:
            groups.setdefault(src.strip(" ").lower(), {})[i] = vec
    got = {r.point_id: (r.source, r.cluster_id) for r in km.kmeans_per_source(spark, folder).collect()}
    assert len(got) == sum(len(g) for g in groups.values())
    for src in sorted(groups, key=lambda s: -len(groups[s]))[:3] + sorted(groups)[:3]:
        want, _ = brute_kmeans(groups[src], 3)
        assert {i: got[i][1] for i in groups[src]} == want
        assert {got[i][0] for i in groups[src]} == {src}


def test_warm_start(spark, folder, current):
    import duckdb as ddb
    con = ddb.connect()
    rows = con.sql(f"SELECT cluster_id, arg_max(centroid, trained_at) FROM read_parquet('{folder}/saved_centroids.parquet') "
                   "WHERE model_name = 'fleet-2026-03' GROUP BY 1").fetchall()
    cents = {c: list(v) for c, v in rows}
    pts = {i: v[2] for i, v in current.items()}
    ids = sorted(pts)
    assign = {i: nearest(pts[i], cents) for i in ids}
    t = 0
    while True:
        groups = {}
        for i in ids:
            groups.setdefault(assign[i], []).append(i)
        cents = {c: [sum(pts[i][j] for i in m) / len(m) for j in range(8)] for c, m in groups.items()}
        new = {i: nearest(pts[i], cents) for i in ids}
        t += 1
        moved = len(ids) if t == 1 else sum(new[i] != assign[i] for i in ids)
        assign = new
        if not (moved > 0 and t < 20):
            break
    got = {r.cluster_id: (r.n_points, r.iterations) for r in km.kmeans_warm_start(spark, folder).collect()}
    want = {c: (sum(1 for v in assign.values() if v == c), t) for c in set(assign.values())}
    assert got == want


def test_restarts_choose_the_smallest_seed_of_the_best_clustering(spark, data_dir):
    rows = km.kmeans_seed_restarts(spark, os.path.join(data_dir, "sf0.001")).collect()
    lowest = min(r.total_sse for r in rows)
    tied = [r.seed for r in rows if r.total_sse <= lowest * (1 + 1e-9)]
    assert [r.seed for r in rows if r.chosen] == [min(tied)]


def centres_of(labels, pts):
    groups = {}
    for i in sorted(labels):
        groups.setdefault(labels[i], []).append(pts[i])
    return {c: [sum(x) / len(m) for x in zip(*m, strict=True)] for c, m in groups.items()}


def test_models_fitted_on_a_part_label_the_rest(spark, folder, current):
    pts = {i: v[2] for i, v in current.items()}
    sample, steps = brute_kmeans({i: v for i, v in pts.items() if h(42, i) < 0.1 * 2**32}, 7)
    assert steps < 20  # settled, so the centres are the means of their points
    centres = centres_of(sample, pts)
    got = {r.point_id: r.cluster_id for r in km.kmeans_sample_fit_assign(spark, folder).collect()}
    assert got == {i: nearest(v, centres) for i, v in pts.items()}

    late = {r.point_id for r in km.points(spark, folder).where("sent_at >= '2026-03-20'").collect()}
    early, steps = brute_kmeans({i: v for i, v in pts.items() if i not in late}, 7)
    assert steps < 20
    centres = centres_of(early, pts)
    got = {r.point_id: (r.cluster_id, r.distance) for r in km.kmeans_fit_early_score_late(spark, folder).collect()}
    assert {i: c for i, (c, _) in got.items()} == {i: nearest(pts[i], centres) for i in late}
    assert all(abs(d - dist(pts[i], centres[c])) < 1e-6 for i, (c, d) in got.items())
