"""Near-duplicate embeddings through an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.llm.common import save
from vectorfold.llm.vectors import bounded_sample, by_length, matrix, numbered_vectors, usable_vectors
from vectorfold.operators.components import connected_components

SAMPLE_ROWS = 10_000
# Small cells make each vector look up many of them, and each look-up is a stored copy.
ROWS_PER_CELL = 2048
MAX_CODEBOOK = 64
CHUNK_ROWS = 1024


@dataclass
class ProductGrid:
    """One codebook for each half of a vector; a cell is a pair of entries."""

    books: tuple[np.ndarray, np.ndarray]

    def entry_costs(self, half: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry, and how far a vector is at least from each entry's region.

        Between two entries runs a plane; nothing nearer than that plane can
        belong to the other entry.
        """
        book = self.books[half]
        width = len(book[0])
        part = vectors[:, :width] if half == 0 else vectors[:, -width:]
        far = ((part[:, None] - book) ** 2).sum(axis=2)
        home = far.argmin(axis=1)
        between = np.linalg.norm(book[home][:, None] - book, axis=2)
        gap = far - far[np.arange(len(far)), home][:, None]
        return home, np.divide(gap, 2 * between, out=np.zeros_like(gap), where=between > 0)

    def visit(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Home cell of every vector, and the (vector, cell) pairs within ``reach``.

        The squared costs of two halves add up, so cells come in the order of
        that sum; all up to ``reach`` are visited.  Every vector within that
        distance lies in one of them, which makes recall complete.
        """
        (a, first), (b, second) = (self.entry_costs(half, vectors) for half in (0, 1))
        near = first[:, :, None] ** 2 + second[:, None, :] ** 2 <= reach**2
        row, i, j = np.nonzero(near)
        size = len(self.books[1])
        return a * size + b, row, i * size + j


def fit_grid(sample: np.ndarray, rows: int, seed: int = 42, steps: int = 10) -> ProductGrid:
    """k-means for each half on the sample; the grid grows with the table."""
    size = int(np.clip(np.sqrt(rows / ROWS_PER_CELL), 1, min(MAX_CODEBOOK, len(sample))))
    middle = (sample.shape[1] + 1) // 2
    draw, books = np.random.default_rng(seed), []
    for part in (sample[:, :middle], sample[:, middle:] if sample.shape[1] > 1 else sample):
        book = part[draw.choice(len(part), size, replace=False)].copy()
        for _ in range(steps):
            home = ((part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)).argmin(axis=1)
            for i in range(size):
                if (home == i).any():
                    book[i] = part[home == i].mean(axis=0)
        books.append(np.unique(book, axis=0))
    return ProductGrid((books[0], books[1]))


def _linked(table: pa.Table, least: float) -> pa.Table:
    """Links between the two sides of a block, without listing the pairs.

    Gives each linked row its number of links (copies counted) and the first
    row of its connected part of the block.
    """
    left = table.filter(table.column("left"))
    right = table.filter(pc.invert(table.column("left")))
    at, to = left.column("at").to_numpy(), right.column("at").to_numpy()
    if not len(at) or not len(to):
        return _links([], [], [])
    near = matrix(left.column("vector")) @ matrix(right.column("vector")).T >= least
    # Within one chunk both sides hold the same rows: take each pair once.
    near &= ~right.column("same").to_numpy()[None] | (at[:, None] < to[None])
    rows, columns = near.any(axis=1), near.any(axis=0)
    near, at, to = near[rows][:, columns], at[rows], to[columns]
    if not len(at):
        return _links([], [], [])
    links = near @ right.column("copies").to_numpy()[columns], left.column("copies").to_numpy()[rows] @ near
    root = at
    while True:
        other = np.where(near, root[:, None], np.iinfo(np.int64).max).min(axis=0)
        new = np.minimum(root, np.where(near, other[None], np.iinfo(np.int64).max).min(axis=1))
        if (new == root).all():
            break
        root = new
    return _links(np.concatenate([at, to]), np.concatenate(links), np.concatenate([root, other]))


def _links(at, links, root) -> pa.Table:
    return pa.table({n: pa.array(v, pa.int64()) for n, v in (("at", at), ("links", links), ("root", root))})


def near_duplicate_vectors(
    rows: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link rows of one label whose cosine similarity is at least ``least``.

    Returns for every row ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest key reachable, its own included) and ``kept``
    (the row has that key).  Rows with a null label and vectors that
    ``usable_vectors`` leaves out link with nothing, and so do vectors of
    different lengths.  Repeated keys keep their rows.

    Exact copies are merged first.  Each vector is filed in its home cell and
    looks up the later cells within reach.  Cells are split into chunks of about
    ``CHUNK_ROWS`` rows, and each task compares two chunks.
    """
    named = numbered_vectors(rows, key, vector, F.col(label).cast("string").alias("label"))
    usable = usable_vectors(named).where("label IS NOT NULL")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = save(
        usable.withColumn("norm", norm)
        .withColumn("vector", F.transform("vector", lambda x: x / F.col("norm") + 0.0))
        .withColumn("code", F.array(F.xxhash64("label", "vector"), F.xxhash64("vector", "label"))),
        "directions",
    )
    copies = save(
        usable.groupBy("code").agg(
            F.min("at").alias("at"), F.count("*").alias("copies"), F.min("key").alias("least"),
            F.any_value("label").alias("label"), F.any_value("vector").alias("vector"),
        ),
        "copies",
    )
    parts = [
        _block_links(own, fit_grid(bounded_sample(own, SAMPLE_ROWS), own.count()), least) for own in by_length(copies)
    ]
    if not parts:
        return named.select(F.col("key").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    links = reduce(DataFrame.union, parts)
    parts = connected_components(links.select("at", "root")).withColumnRenamed("node", "at")
    degree = links.groupBy("at").agg(F.sum("links").alias("links"))
    classes = (
        copies.select("code", "at", "copies", "least")
        .join(degree, "at", "left")
        .join(parts, "at", "left")
        .withColumn("component", F.coalesce("component", "at"))
    )
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    found = classes.join(names, "component").select(
        "code", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    by_row = usable.select("at", "code").join(found, "code").drop("code")
    first = F.coalesce("component_id", "key")
    return named.join(by_row, "at", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        first.alias("component_id"),
        F.col("key").eqNullSafe(first).alias("kept"),
    )


def _block_links(copies: DataFrame, grid: ProductGrid, least: float) -> DataFrame:
    """Links between distinct vectors: ``(at, links, root)``, several rows each."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                home, row, cell = grid.visit(matrix(batch.column("vector")), reach)
                later = cell >= home[row]
                row, cell = row[later], cell[later]
                out = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(cell), pa.array(cell == home[row])], names=["at", "copies", "label", "vector", "cell", "home"]
                )

    filed = save(
        copies.select("at", "copies", "label", "vector").mapInArrow(
            file, "at bigint, copies bigint, label string, vector array<double>, cell bigint, home boolean"
        ),
        "filed",
    )
    sizes = filed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / CHUNK_ROWS).alias("homes"), F.ceil(F.count_if(~F.col("home")) / CHUNK_ROWS).alias("guests")
    ).where("homes > 0")
    placed = filed.join(sizes, ["label", "cell"])
    chunk = lambda n: F.pmod(F.xxhash64("at"), F.greatest(n, F.lit(1)))
    placed = placed.withColumn("own", F.when(F.col("home"), chunk(F.col("homes"))).otherwise(chunk(F.col("guests")) + F.col("homes")))
    kept = ["label", "cell", "at", "copies", "vector"]
    # A home chunk meets itself, the later home chunks and all guests.
    left = placed.where("home").select(
        *kept, F.col("own").alias("a"), F.explode(F.sequence("own", F.col("homes") + F.col("guests") - 1)).alias("b"),
        F.lit(True).alias("left"), F.lit(False).alias("same"),
    )
    right = placed.select(
        *kept, F.explode(F.sequence(F.lit(0), F.least("own", F.col("homes") - 1))).alias("a"), F.col("own").alias("b"), F.lit(False).alias("left"),
    ).withColumn("same", F.col("a") == F.col("b"))
    blocks = left.union(right).groupBy("label", "cell", "a", "b")
    return save(blocks.applyInArrow(lambda table: _linked(table, least), "at bigint, links bigint, root bigint"), "links")
