"""Whitening against a plain eigendecomposition."""

import numpy as np
import pytest

from vectorfold.llm.queries import whitened_embeddings
from vectorfold.llm.whitening import Spectrum, rank_one_update


@pytest.mark.parametrize("values, change", [
    ([0.0] * 5, [1.0, 2, 3, 4, 5]),
    ([3.0, 1, 2, 1, 1], [0.5, 0, -2, 1, 3]),
    ([1.0, 1 + 1e-15, 5, 9, 1e6], [1.0, 1, 1e-9, 0, 100]),
    ([1.0, 2, 3, 4, 5], [0.0] * 5),
])
def test_rank_one_update(values, change):
    found, basis = rank_one_update(np.array(values), np.array(change))
    whole = np.diag(values) + np.outer(change, change)
    scale = np.abs(whole).max()
    assert np.sort(found) == pytest.approx(np.linalg.eigvalsh(whole), abs=1e-12 * scale)
    assert basis.T @ basis == pytest.approx(np.eye(5), abs=1e-10)
    assert basis @ np.diag(found) @ basis.T == pytest.approx(whole, abs=1e-10 * scale)


def test_single_rows_build_the_scatter():
    rows = np.random.default_rng(1).normal(size=(300, 12)) * np.arange(12)
    own = Spectrum(0, rows[0], np.zeros(12), np.eye(12))
    for row in rows:
        own.add(1, row, [])
    centred = rows - rows.mean(axis=0)
    assert own.axes @ np.diag(own.spread) @ own.axes.T == pytest.approx(centred.T @ centred, abs=1e-7)


def test_whitened_table(spark, scratch):
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(900, 40)) @ draw.normal(size=(40, 40)) / 40).astype(np.float32)
    good[200:500] = good[7]  # one vector holds a third of the rows
    rows = [(i, v.tolist(), "a") for i, v in enumerate(good)]
    rows += [(900, None, "a"), (901, [None] * 40, "a"), (902, [float("nan")] * 40, "a"), (903, [], "a")]
    rows += [(904 + i, [float(i % 3), 1.0], "a") for i in range(6)]  # a rarer length, one dimension constant
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened string").repartition(7)
    table.write.parquet(f"{scratch}/embeddings.parquet")
    found = whitened_embeddings(spark, scratch).toPandas()
    x = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    away = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((away / len(x)).T @ (away / len(x)) / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    main = found[found.n == 900]
    white = main.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert white.shape == (900, 32)
    expected = (away / len(x)) @ axes[:, :32] / np.sqrt(values[:32])
    signs = np.sign((white * expected).sum(axis=0))
    assert white * signs == pytest.approx(expected, abs=1e-6)
    assert main.identity_error.max() == pytest.approx(np.abs(np.cov(white.T, ddof=0) - np.eye(32)).max(), abs=1e-9)
    assert main.identity_error.max() < 1e-8
    first = main[main.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == (away**2).sum(axis=1).tolist()
    assert main.groupby("component").explained.first().tolist() == pytest.approx((values / values.sum())[:32].tolist())
    rare = found[found.n == 6]
    assert sorted(rare.vec_id) == list(range(904, 910)) and set(rare.component) == {1}
    assert len(found) == 900 * 32 + 6


def test_no_rows(spark, scratch):
    spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert whitened_embeddings(spark, scratch).count() == 0
