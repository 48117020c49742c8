"""Density clusters and outvoted labels against all pairs."""

import numpy as np
from vectorfold.operators.components import connected_components


def cloud(draw, n):
    """Invented points: two half rings, a dense group, strays, copies and a far one."""
    angle = draw.uniform(0, np.pi, size=n)
    x = np.stack([np.cos(angle), np.sin(angle)], axis=1) * 10 + draw.normal(size=(n, 2)) * 0.5
    x[: n // 3] = -x[: n // 3] + [10, 4]
    x[n // 3 : n // 2] = draw.normal(size=(n // 2 - n // 3, 2)) + [40, 0]
    x[-60:-30] = draw.uniform(-50, 50, size=(30, 2))
    x[-30:-1] = x[0]
    x[-1] = 1e9
    return x.round(2)


def far(x):
    return np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))


def test_components_of_a_hub_and_a_path(spark):
    edges = [(5000, i) for i in range(3000)] + [(i, i + 1) for i in range(6000, 6040)] + [(7000, 7000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(5)).collect()}
    assert found == {**{i: 0 for i in range(1, 3000)}, 5000: 0, **{i: 6000 for i in range(6001, 6041)}}
