"""Nightly retraining and joined clusters against plain models."""

import datetime as dt

import numpy as np

from vectorfold.operators.bfr_model import join_clusters
from vectorfold.plans.history import retrain_nightly

START = dt.datetime(2026, 3, 15)
SCHEMA = "point_id bigint, source string, sent_at timestamp_ntz, arrived_at timestamp_ntz, features array<double>"


def plain_night(rows, night, centres):
    end = START + dt.timedelta(days=night + 1)
    latest = {}
    for point, _, sent, arrived, v in rows:
        if arrived < end and v is not None:
            held = latest.setdefault(point, (arrived, sent, []))
            if arrived > held[0]:
                held = latest[point] = (arrived, sent, [])
            if arrived == held[0]:
                held[2].append(v)
    x = np.array([vs[0] for _, sent, vs in latest.values()
                  if all(v == vs[0] for v in vs) and end - dt.timedelta(days=7) <= sent < end]).reshape(-1, 8)
    if not len(x):
        return {}
    ordered = np.sort(x, axis=0)
    q1, q3 = (ordered[max(0, int(np.ceil(share * len(x))) - 1)] for share in (0.25, 0.75))
    x = x[((x >= q1 - 3 * (q3 - q1)) & (x <= q3 + 3 * (q3 - q1))).all(axis=1)]
    near = lambda c: np.array(sorted(c))[np.argmin([np.sqrt(((x - c[i]) ** 2).sum(axis=1)) for i in sorted(c)], axis=0)]
    labels, moved, steps = near(centres), True, 0
    while moved and steps < 20:
        means = {c: x[labels == c].mean(axis=0) for c in np.unique(labels).tolist()}
        new = near(means)
        moved, labels, steps = steps == 0 or (new != labels).any(), new, steps + 1
    return {c: (int((labels == c).sum()), means[c]) for c in np.unique(labels).tolist()}


def test_nights_follow_the_rules_and_resume(spark, scratch):
    draw = np.random.default_rng(4)
    first = {c: draw.normal(size=8) * 5 for c in range(4)} | {9: np.full(8, 500.0)}  # cluster 9 gets no point
    second = {c: draw.normal(size=8) * 5 for c in range(4)}
    rows = []
    for i in range(1200):
        sent = START + dt.timedelta(hours=int(draw.integers(0, 240)))
        arrived = sent + dt.timedelta(hours=int(draw.choice([0, 0, 0, 30])))
        v = (first[i % 4] + draw.normal(size=8)).tolist() if i % 40 else [1e6] * 8
        rows.append((i % 900, "s", sent, arrived, v if i % 50 else None))
    rows += [(i, "s", START, START + dt.timedelta(days=5), [float(side)] * 8) for i in range(5) for side in (0, 1)]
    change = (START + dt.timedelta(days=4)).date()
    start = lambda night: {c: v.tolist() for c, v in (second if night >= change else first).items()}
    rows.sort(key=lambda r: r[3])
    cut = next(i for i, r in enumerate(rows) if r[3] >= START + dt.timedelta(days=6))
    job = f"{scratch}/job"
    retrain_nightly(spark, spark.createDataFrame(rows[:cut], SCHEMA), start, [change], job)
    found = retrain_nightly(spark, spark.createDataFrame(rows, SCHEMA), start, [change], job).collect()
    centres = dict(first)
    for night in range((rows[-1][3] - START).days + 1):
        day = (START + dt.timedelta(days=night)).date()
        centres = dict(second) if day == change else centres
        want = plain_night(rows, night, centres)
        own = {r.cluster_id: r for r in found if r.day == day}
        assert {c: r.n_points for c, r in own.items()} == {c: n for c, (n, _) in want.items()}
        for c, (_, mean) in want.items():
            assert np.allclose(own[c].centroid, mean)
            assert abs(own[c].shift - np.linalg.norm(mean - centres[c])) < 1e-5
        centres |= {c: mean for c, (_, mean) in want.items()}


def test_join_clusters():
    draw = np.random.default_rng(7)
    clusters = {c: (int(n), (draw.integers(0, 6, size=2) * n).tolist()) for c, n in zip(range(0, 30, 2), draw.integers(1, 4, size=15))}
    joins, left = join_clusters(clusters, 4), {c: (n, np.array(s, float)) for c, (n, s) in clusters.items()}
    for kept, joined, error in joins:
        cost = lambda a, b: left[a][0] * left[b][0] / (left[a][0] + left[b][0]) * ((left[a][1] / left[a][0] - left[b][1] / left[b][0]) ** 2).sum()
        best = min((round(cost(a, b), 9), a, b) for a in left for b in left if a < b)
        assert best == (round(error, 9), kept, joined)
        n, s = left.pop(joined)
        left[kept] = (left[kept][0] + n, left[kept][1] + s)
    assert len(left) == 4 and join_clusters(clusters, 20) == []
