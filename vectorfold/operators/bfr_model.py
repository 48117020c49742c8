"""Driver-side rules of the one-pass method that act on summaries only.

These steps touch at most a few hundred summaries (never points), so they run
on the driver with the same arithmetic as the Spark kernels.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np

from vectorfold.functions.vectors import VARIANCE_FLOOR, describe_summary
from vectorfold.operators.summaries import Summary, add_summary


def gate_pick(x: Sequence[float], summaries: Mapping[int, Summary], dim: int,
              alpha: float = 2.0, var_floor: float = VARIANCE_FLOOR) -> int:
    """Id of the nearest summary whose Mahalanobis gate admits ``x``, or -1."""
    bound = alpha * math.sqrt(dim)
    best: tuple[float, int] | None = None
    for cid in sorted(summaries):
        n, total, total_sq = summaries[cid]
        if n <= 1:
            continue
        mean, std = describe_summary(n, total, total_sq, var_floor)
        acc = 0.0
        for j in range(dim):
            z = (x[j] - mean[j]) / std[j]
            acc += z * z
        d = math.sqrt(acc)
        if d < bound and (best is None or d < best[0]):
            best = (d, cid)
    return -1 if best is None else best[1]


def fold_mini_clusters(
    minis: Sequence[tuple[int, Summary]],
    cs: Mapping[int, Summary],
    dim: int,
    alpha: float = 2.0,
) -> tuple[dict[int, int], dict[int, Summary]]:
    """Merge mini-clusters into the compression set, one after the other.

    ``minis`` holds ``(key, summary)`` already in processing order (smallest
    member id first).  Each joins the CS whose gate admits its mean, adding
    its summary before the next one is tested, or becomes a new CS numbered
    after the largest existing id.  Returns ``({key: cs_id}, new CS)``.
    """
    out = dict(cs)
    target: dict[int, int] = {}
    next_id = (max(out) + 1) if out else 0
    for key, summ in minis:
        mean = [s / summ[0] for s in summ[1]]
        cid = gate_pick(mean, out, dim, alpha)
        if cid == -1:
            cid = next_id
            next_id += 1
            out[cid] = summ
        else:
            out[cid] = add_summary(out[cid], summ)
        target[key] = cid
    return target, out


def final_cs_labels(cs: Mapping[int, Summary], ds: Mapping[int, Summary], dim: int,
                    alpha: float = 2.0) -> dict[int, int]:
    """Final label of every CS: the DS admitting its mean, else a fresh label.

    CS are taken in id order; fresh labels continue after the largest DS id.
    DS summaries do not change during the merge.
    """
    fresh = (max(ds) + 1) if ds else 0
    labels: dict[int, int] = {}
    for cid in sorted(cs):
        n, total, _ = cs[cid]
        mean = [s / n for s in total]
        lab = gate_pick(mean, ds, dim, alpha)
        if lab == -1:
            lab = fresh
            fresh += 1
        labels[cid] = lab
    return labels


def join_clusters(clusters: Mapping[int, tuple[int, Sequence[float]]], k: int) -> list[tuple[int, int, float]]:
    """Join clusters until ``k`` remain, each time the pair that adds the least squared error.

    ``clusters`` maps a number to ``(N, SUM)``.  Joining a and b adds
    ``Na Nb / (Na + Nb)`` times the squared distance of their means; ties go to
    the lowest smaller number, then to the lowest larger one.  Returns the joins
    in order as ``(kept, joined, error)``; the smaller number is kept.
    """
    numbers = sorted(clusters)
    n = np.array([clusters[c][0] for c in numbers], float)
    total = np.array([clusters[c][1] for c in numbers], float)
    alive = np.ones(len(numbers), bool)

    def errors(i: int) -> np.ndarray:
        apart = ((total[i] / n[i] - total / n[:, None]) ** 2).sum(axis=1)
        return np.where(alive & (np.arange(len(n)) != i), n[i] * n / (n[i] + n) * apart, np.inf)

    added = np.array([errors(i) for i in range(len(numbers))])
    joins = []
    for _ in range(len(numbers) - k):
        a, b = sorted(np.unravel_index(added.argmin(), added.shape))
        joins.append((numbers[a], numbers[b], float(added[a, b])))
        n[a], total[a], alive[b] = n[a] + n[b], total[a] + total[b], False
        added[b, :] = added[:, b] = np.inf
        added[a, :] = added[:, a] = errors(a)
    return joins
