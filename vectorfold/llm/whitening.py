"""Whiten embeddings: uncorrelated coordinates of unit variance, by an eigendecomposition that grows row by row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.llm.common import save
from vectorfold.llm.vectors import matrix

ROWS_AT_ONCE = 8192
PARTS_AT_ONCE = 16
STEPS = 64
SPECTRUM = "part bigint, n bigint, sums array<bigint>, mean array<double>, spread array<double>, axes array<double>"
CELLS = "part bigint, cells array<double>"


def rank_one_update(values: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(values) + change change'``.

    Deflation first: directions that the change does not touch keep their
    eigenvalue, and among equal eigenvalues a reflection leaves only one that it
    touches.  The others are the roots of the secular equation, one between
    each two old eigenvalues, found by halving the gaps.
    """
    order = np.argsort(values)
    values, change = values[order], change[order].copy()
    basis = np.eye(len(values))[:, order]
    small = 8 * np.finfo(float).eps * max(np.abs(values).max(), change @ change)
    starts = np.flatnonzero(np.append(True, np.diff(values) > small))
    for start, end in zip(starts, np.append(starts[1:], len(values)), strict=True):
        if end - start > 1 and (norm := np.linalg.norm(change[start:end])) > 0:
            mirror = change[start:end].copy()
            mirror[0] += np.copysign(norm, mirror[0])
            mirror /= np.linalg.norm(mirror)
            basis[:, start:end] -= 2 * np.outer(basis[:, start:end] @ mirror, mirror)
            change[start:end] -= 2 * (change[start:end] @ mirror) * mirror
    touched = np.flatnonzero(change**2 > small * 1e-3)
    if not len(touched):
        return values, basis
    old, z = values[touched], change[touched]
    low, high = np.zeros(len(old)), np.diff(np.append(old, old[-1] + z @ z))
    apart = old[None] - old[:, None]
    for _ in range(STEPS):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (z**2 / (apart - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    root = np.maximum((low + high) / 2, np.finfo(float).tiny)
    gaps = apart - root[:, None]
    gaps[gaps == 0] = np.finfo(float).tiny
    # The change for which these roots are exact; its eigenvectors are orthogonal.
    np.fill_diagonal(apart, 1)
    exact = np.exp((np.log(np.abs(gaps)) - np.log(np.abs(apart))).sum(axis=0) / 2) * np.sign(z)
    vectors = exact / gaps
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    basis[:, touched] = basis[:, touched] @ vectors.T
    values[touched] = old + root
    return values, basis


@dataclass
class Spectrum:
    """Number, mean and eigendecomposition of the scatter of some rows."""

    n: int
    mean: np.ndarray
    spread: np.ndarray
    axes: np.ndarray

    def add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` more rows, given their mean and any rows with the same centred scatter."""
        shift = mean - self.mean
        for row in [*rows, shift * np.sqrt(self.n * n / (self.n + n))]:
            self.spread, turn = rank_one_update(self.spread, row @ self.axes)
            self.axes = self.axes @ turn
        self.mean = self.mean + shift * (n / (self.n + n))
        self.n += n


def _spectrum_row(part: int, sums: np.ndarray, own: Spectrum) -> pa.Table:
    row = {"part": part, "n": own.n, "sums": sums, "mean": own.mean, "spread": own.spread, "axes": own.axes.ravel()}
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.float64())] * 3]
    return pa.table([pa.array([v], kind) for v, kind in zip(row.values(), kinds, strict=True)], names=list(row))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    waiting: list[np.ndarray] = []
    for batch in batches:
        if batch.num_rows:
            waiting.append(matrix(batch.column("x")))
        if sum(map(len, waiting)) >= ROWS_AT_ONCE:
            yield np.concatenate(waiting)
            waiting.clear()
    if waiting:
        yield np.concatenate(waiting)


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum for each task's rows."""
    own, sums = None, 0
    for x in _blocks(batches):
        mean = x.mean(axis=0)
        # As few rows as dimensions have the same scatter as the whole block.
        rows = np.linalg.qr(x - mean, mode="r")
        own = own or Spectrum(0, mean, np.zeros(x.shape[1]), np.eye(x.shape[1]))
        own.add(len(x), mean, rows)
        sums = sums + x.sum(axis=0)
    if own:
        yield from _spectrum_row(TaskContext.get().partitionId(), sums, own).to_batches()


def _merged_spectra(table: pa.Table) -> pa.Table:
    rows = table.sort_by("part").to_pylist()
    size = len(rows[0]["mean"])
    parts = [
        Spectrum(r["n"], np.array(r["mean"]), np.array(r["spread"]), np.array(r["axes"]).reshape(size, size)) for r in rows
    ]
    for other in parts[1:]:
        parts[0].add(other.n, other.mean, (other.axes * np.sqrt(np.maximum(other.spread, 0))).T)
    return _spectrum_row(rows[0]["part"], np.sum([r["sums"] for r in rows], axis=0), parts[0])


def _added_cells(table: pa.Table) -> pa.Table:
    table = table.sort_by("part")
    total = matrix(table.column("cells")).sum(axis=0)
    return pa.table({"part": table.column("part")[:1], "cells": pa.array([total], pa.list_(pa.float64()))})


def _fold(parts: DataFrame, merge: Callable[[pa.Table], pa.Table], schema: str):
    """Merge the rows of all tasks into one, at most ``PARTS_AT_ONCE`` in a task."""
    top = parts.agg(F.max("part")).first()[0]
    size = 1
    while size <= (top or 0):
        size *= PARTS_AT_ONCE
        parts = parts.groupBy(F.floor(F.col("part") / size)).applyInArrow(merge, schema)
    return parts.first()


def _products(rows: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the rows' coordinates along ``axes``, centred exactly."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for x in _blocks(batches):
            along = ((n * x - sums) / n) @ axes
            total += along.T @ along
        part = pa.array([TaskContext.get().partitionId()], pa.int64())
        yield pa.RecordBatch.from_arrays([part, pa.array([total.ravel()], pa.list_(pa.float64()))], names=["part", "cells"])

    found = _fold(save(rows.select("x").mapInArrow(multiply, CELLS), "products"), _added_cells, CELLS)
    return np.array(found["cells"]).reshape((axes.shape[1],) * 2) / n


@dataclass
class Whitening:
    """What ``fit_whitening`` learned: ``x`` whitened is ``(x - sums / n) @ axes / sqrt(values)``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    total: float
    identity_error: float


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on column ``x``, arrays of whole numbers, all of one length and without nulls.

    Returns at most ``components`` axes, by falling variance; axes without any
    variance are left out.  Without rows the result is None.  ``rows`` must be a
    stored table.

    Each task updates an eigendecomposition with its rows, and the tasks' are
    merged in the same way.  A last pass over all rows takes their covariance
    along the axes found and turns these by its eigenvectors, which removes
    what rounding has piled up.  The work for each task grows with the cube of
    the vectors' length, so this suits up to some hundred dimensions.
    """
    found = _fold(save(rows.select("x").mapInArrow(_spectra, SPECTRUM), "spectra"), _merged_spectra, SPECTRUM)
    if found is None:
        return None
    n, sums, size = found["n"], np.array(found["sums"]), len(found["sums"])
    axes, _ = np.linalg.qr(np.array(found["axes"]).reshape(size, size))
    values, turn = np.linalg.eigh(_products(rows, n, sums, axes))
    values, axes = values[::-1], (axes @ turn)[:, ::-1]
    used = np.flatnonzero(values > size * np.finfo(float).eps * max(values[0], 0))[:components]
    model = Whitening(n, sums, values[used], axes[:, used], float(values.sum()), 0.0)
    if len(used):
        seen = _products(rows, n, sums, model.axes / np.sqrt(model.values))
        model.identity_error = float(np.abs(seen - np.eye(len(used))).max())
    return model


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Replace ``x`` by ``whitened`` and ``deviation``.

    ``deviation`` is the sum over all dimensions of ``(n x - sums)^2``, exact,
    or null where it exceeds 64 bits.
    """
    others = [c for c in rows.columns if c not in ("x", "whitened", "deviation")]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            away = known.n * matrix(batch.column("x")) - known.sums
            deviation = pa.array((away**2).sum(axis=1), mask=(away.astype(float) ** 2).sum(axis=1) >= 2**63)
            along = (away / known.n) @ known.axes / np.sqrt(known.values)
            columns = [*(batch.column(c) for c in others), pa.array(list(along), pa.list_(pa.float64())), deviation]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "whitened", "deviation"])

    kept = rows.select(*others).schema.simpleString()[len("struct<") : -1]
    return rows.select(*others, "x").mapInArrow(project, f"struct<{kept},whitened:array<double>,deviation:bigint>")
