"""The one-pass method written plainly for small inputs, to compare the Spark jobs with."""

import hashlib
import math

import numpy as np


def id_hash(point):
    return int(hashlib.md5(f"42:{point}".encode()).hexdigest()[:8], 16)


def distance(a, b):
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def plain_kmeans(keys, x, k, max_iter=10, tol=0.02, min_moved=100):
    """Cluster number of every row; ``keys`` are ``(id, version)``."""
    first = min(range(len(keys)), key=lambda i: (id_hash(keys[i][0]), keys[i]))
    seeds, near = [x[first]], distance(x, x[first])
    while len(seeds) < k and near.max() > 0:
        far = min(np.flatnonzero(near == near.max()), key=lambda i: keys[i])
        seeds.append(x[far])
        near = np.minimum(near, distance(x, x[far]))
    assign = lambda centres: np.array(list(centres))[np.argmin([distance(x, c) for c in centres.values()], axis=0)]
    labels, step = assign(dict(enumerate(seeds))), 0
    while True:
        centres = {int(c): x[labels == c].mean(axis=0) for c in np.unique(labels)}
        new = assign(centres)
        step += 1
        moved = len(x) if step == 1 else (new != labels).sum()
        labels = new
        if not (moved > tol * len(x) and moved > min_moved and step < max_iter):
            return labels


def summary(x):
    return [len(x), x.sum(axis=0), (x**2).sum(axis=0)]


def pick(v, summaries):
    """Nearest summary that admits ``v``, or -1."""
    best = (2 * math.sqrt(len(v)), -1)
    for c in sorted(summaries):
        n, total, squares = summaries[c]
        if n > 1:
            sd = np.sqrt(np.maximum(1e-10, squares / n - (total / n) ** 2))
            best = min(best, (np.sqrt((((v - total / n) / sd) ** 2).sum()), c), key=lambda b: b[0])
    return best[1]


def groups(keys, labels):
    """Members of each cluster, ordered by smallest member."""
    found = {}
    for i in sorted(range(len(keys)), key=lambda i: keys[i]):
        found.setdefault(labels[i], []).append(i)
    return list(found.values())


def plain_bfr(rounds, k):
    """``{(id, version): label}`` and the number of compressions, for rounds of ``{(id, version): vector}``."""
    place, ds, cs, rs, seen, compressions = {}, {}, {}, {}, 0, 0

    def mini_clusters(points):
        keys = list(points)
        x = np.array([points[key] for key in keys])
        for own in groups(keys, plain_kmeans(keys, x, 5 * k)):
            yield [keys[i] for i in own], x[own]

    for number, points in enumerate(rounds):
        points = {key: np.array(v, float) for key, v in points.items()}
        seen += len(points)
        if number == 0:
            sample = {key: v for key, v in points.items() if id_hash(key[0]) < 0.1 * 2**32}
            rest = {key: v for key, v in points.items() if key not in sample}
            keys, x = list(sample), np.array(list(sample.values()))
            for i, own in enumerate(groups(keys, plain_kmeans(keys, x, k))):
                ds[i] = summary(x[own])
                place |= {keys[j]: ("DS", i) for j in own}
            for keys, x in mini_clusters(rest):
                if len(keys) > 1:
                    place |= {key: ("CS", len(cs)) for key in keys}
                    cs[len(cs)] = summary(x)
                else:
                    rs[keys[0]] = x[0]
            continue
        routed = {}
        for key, v in points.items():
            kind, c = "DS", pick(v, ds)
            if c < 0:
                kind, c = "CS", pick(v, cs)
            if c < 0:
                rs[key] = v
            else:
                place[key] = (kind, c)
                routed.setdefault((kind, c), []).append(v)
        for (kind, c), own in routed.items():
            kept = ds if kind == "DS" else cs
            kept[c] = [a + b for a, b in zip(kept[c], summary(np.array(own)))]
        if len(rs) > 50 * k and len(rs) > seen / 100:
            compressions += 1
            for keys, x in list(mini_clusters(rs)):
                if len(keys) > 1:
                    c = pick(x.sum(axis=0) / len(x), cs)
                    c = c if c >= 0 else max(cs, default=-1) + 1
                    cs[c] = [a + b for a, b in zip(cs[c], summary(x))] if c in cs else summary(x)
                    for key in keys:
                        place[key] = ("CS", c)
                        del rs[key]
    final, fresh = {}, len(ds)
    for c in sorted(cs):
        final[c] = pick(cs[c][1] / cs[c][0], ds)
        if final[c] < 0:
            final[c], fresh = fresh, fresh + 1
    labels = {key: c if kind == "DS" else final[c] for key, (kind, c) in place.items()}
    return labels | dict.fromkeys(rs, -1), compressions
