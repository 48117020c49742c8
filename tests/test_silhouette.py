"""The estimated silhouette against the exact pairwise silhouette (sf0.01)."""

import os

import numpy as np
import pytest

from vectorfold.operators.kmeans import kmeans
from vectorfold.operators.metrics import approximate_silhouette
from vectorfold.plans.common import points


def exact_silhouette(x, labels):
    clusters = sorted(set(labels))
    idx = {c: np.flatnonzero(labels == c) for c in clusters}
    sums = np.zeros((len(x), len(clusters)))
    for start in range(0, len(x), 1000):
        block = x[start:start + 1000]
        d = np.sqrt(((block[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
        for k, c in enumerate(clusters):
            sums[start:start + 1000, k] = d[:, idx[c]].sum(axis=1)
    out = {}
    for k, c in enumerate(clusters):
        rows = idx[c]
        n = len(rows)
        if n == 1:
            out[c] = 0.0
            continue
        a = sums[rows, k] / (n - 1)
        others = [sums[rows, j] / len(idx[o]) for j, o in enumerate(clusters) if o != c]
        b = np.min(np.stack(others), axis=0)
        s = (b - a) / np.maximum(a, b)
        out[c] = float(np.mean(np.where((a == 0) & (b == 0), 0.0, s)))
    return out


def test_estimate_within_five_percent(spark, data_dir):
    pts = points(spark, os.path.join(data_dir, "sf0.01")).select("point_id", "features").cache()
    result, _ = kmeans(pts, 7, 8)
    est = {r.cluster_id: r.silhouette for r in approximate_silhouette(pts, result, 8, sample_size=500).collect()}
    split = approximate_silhouette(pts, result, 8, sample_size=500, block_rows=900).collect()
    assert {r.cluster_id: r.silhouette for r in split} == pytest.approx(est, rel=1e-12)
    rows = pts.select("point_id", "features", result.assign("features")["cluster_id"].alias("c")).collect()
    x = np.array([r.features for r in rows])
    labels = np.array([r.c for r in rows])
    exact = exact_silhouette(x, labels)
    for c, v in exact.items():
        assert abs(est[c] - v) <= 0.05 * abs(v) + 1e-9, (c, est[c], v)
