"""Ranked lexical search for many items at once, by walking two trees together."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorfold.llm.common import save, text_slices

# A term is a run of ASCII letters and digits and of anything outside ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ITEMS_AT_ONCE = 1000
ITEM_BYTES_AT_ONCE = 1 << 20
ITEM_LEAF, DOC_LEAF = 8, 32
BLOCK_CELLS = 1 << 22
FIRST_LOOK_ROWS = 20_000
FOUND = "item int, doc_id bigint, score bigint"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; only A-Z are lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


class Tree:
    """A hierarchy over the rows of a matrix; each node holds their coordinate maxima.

    Rows are halved again and again, each half near one of two unlike rows.
    Node ``i`` of level ``j`` holds rows ``edges(j)[i]`` to ``edges(j)[i + 1]`` of ``order``.
    """

    def __init__(self, rows: np.ndarray, leaf: int):
        self.size, self.depth = len(rows), max(0, math.ceil(math.log2(len(rows) / leaf)))
        self.order = np.arange(len(rows))
        for level in range(self.depth):
            cuts = self.edges(level)
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                own = self.order[start:end]
                one = rows[own[rows[own].sum(axis=1).argmax()]]
                near = rows[own] @ one
                other = rows[own[near.argmin()]]
                self.order[start:end] = own[np.argsort(rows[own] @ other - near, kind="stable")]
        self.maxima = [np.maximum.reduceat(rows[self.order], self.edges(self.depth)[:-1], axis=0)]
        for _ in range(self.depth):
            self.maxima.insert(0, np.maximum(self.maxima[0][::2], self.maxima[0][1::2]))

    def edges(self, level: int) -> np.ndarray:
        return np.arange((1 << level) + 1) * self.size >> level


class Items:
    """A group of items: their terms, how much each term weighs in each item, and the tree."""

    def __init__(self, texts: list[bytes | None]):
        counts = [Counter(terms(t)) for t in texts]
        self.vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        self.counts = np.zeros((len(texts), len(self.vocabulary)))
        for row, own in zip(self.counts, counts, strict=True):
            for term, n in own.items():
                row[self.vocabulary[term]] = n

    def weigh(self, documents: int, total: int, holding: dict[int, int]) -> None:
        """Weight the terms by the number of documents that hold them."""
        rarity = [1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)) for i in range(len(self.vocabulary))]
        self.documents, self.total = documents, total
        self.weights = self.counts * np.floor(rarity)
        # Doubles hold whole numbers below 2^53 exactly; items beyond that take exact integers.
        if self.weights.sum(axis=1).max() * 1_000_000 >= 2**53:
            self.weights = self.weights.astype(np.int64)
        self.tree = Tree(self.weights, ITEM_LEAF)
        self.floor = np.ones(len(self.weights), np.int64)

    def gains(self, n: np.ndarray, row: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each term adds to the score of each document, before its weight."""
        found = np.zeros((len(n), len(self.vocabulary)), self.weights.dtype)
        length = 75 + 25 * n * self.documents // self.total
        found[row, term] = 1_000_000_000 * times // (1000 * times + 12 * length[row])
        return found


class Best:
    """The ``k`` best documents of each item so far, best first, ties to the smaller id."""

    def __init__(self, items: Items, k: int):
        self.items, self.k = items, k
        self.scores = np.zeros((len(items.weights), k), np.int64)
        self.keys = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def weakest(self, own: np.ndarray) -> np.ndarray:
        """The score below which a document cannot enter an item's list."""
        return np.maximum(self.scores[own, -1], self.items.floor[own])

    def add(self, own: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        scores = np.concatenate([self.scores[own], scores], axis=1)
        keys = np.concatenate([self.keys[own], np.broadcast_to(keys, (len(own), len(keys)))], axis=1)
        best = np.lexsort((keys, -scores), axis=1)[:, : self.k]
        self.scores[own], self.keys[own] = (np.take_along_axis(a, best, axis=1) for a in (scores, keys))

    def search(self, gains: np.ndarray, keys: np.ndarray) -> None:
        """Compare all items with a block of documents.

        The product of two nodes' maxima bounds every score between them.  A
        pair of nodes whose bound lies below the weakest list of its items goes
        with all that is under it.
        """
        docs, items = Tree(gains, DOC_LEAF), self.items.tree
        alive = np.ones((1, 1), bool)
        for level in range(max(docs.depth, items.depth) + 1):
            if level:
                alive = alive.repeat(2, axis=0) if level <= items.depth else alive
                alive = alive.repeat(2, axis=1) if level <= docs.depth else alive
            down = min(level, items.depth)
            bound = items.maxima[down] @ docs.maxima[min(level, docs.depth)].T
            alive &= bound >= np.minimum.reduceat(self.weakest(items.order), items.edges(down)[:-1])[:, None]
        item_edges, doc_edges = items.edges(items.depth), docs.edges(docs.depth)
        for i in np.flatnonzero(alive.any(axis=1)):
            own = items.order[item_edges[i] : item_edges[i + 1]]
            used = np.flatnonzero(items.maxima[-1][i])
            weights = self.items.weights[own][:, used]
            leaves = np.flatnonzero(alive[i])
            for j in leaves[np.argsort(-bound[i, leaves], kind="stable")]:
                if bound[i, j] < self.weakest(own).min():
                    break
                near = docs.order[doc_edges[j] : doc_edges[j + 1]]
                self.add(own, (weights @ gains[near][:, used].T).astype(np.int64), keys[near])


def _term_counts(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, times)``: number of all terms, and the known terms with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, "text"):
            sizes, found = [], []
            for t in batch.column("text").cast(pa.binary()).to_pylist():
                own = terms(t)
                sizes.append(len(own))
                found.append(Counter(known[w] for w in own if w in known))
            columns = [pa.array(sizes, pa.int64()), *(pa.array([list(f) for f in part], kind) for part, kind in (
                (found, pa.list_(pa.int32())), ([f.values() for f in found], pa.list_(pa.int64()))))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n", "terms", "times"])

    named = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return save(named.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<bigint>"), "terms")


def _search(counted: DataFrame, items: Items, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every item."""
    shared = counted.sparkSession.sparkContext.broadcast(items)
    most = max(DOC_LEAF, BLOCK_CELLS // len(items.vocabulary))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = Best(items, k)
        for whole in batches:
            for start in range(0, whole.num_rows, most):
                batch = whole.slice(start, most)
                found = batch.column("terms")
                row = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
                term, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
                best.search(items.gains(batch.column("n").to_numpy(), row, term, times), batch.column("doc_id").to_numpy())
        item, place = np.nonzero(best.scores >= items.floor[:, None])
        columns = [pa.array(item, pa.int32()), pa.array(best.keys[item, place]), pa.array(best.scores[item, place])]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    holding = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    return holding.select("doc_id", "n", "terms", "times").mapInArrow(look, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best, by weighted common terms.

    Returns ``item_id, rank`` (from 1)``, doc_id, score`` for scores above 0;
    equal scores rank by document id.  A term counts more the fewer documents
    hold it, and less in long documents; repeats within the item count again.
    Null and empty texts match nothing.  Rows without a document id are counted
    in the statistics but cannot be named as a match.  Of rows with equal ids
    each is a match, or an item, of its own.  Only the named columns are read.

    Documents are reduced once to their counts of the items' terms and stored.
    Each task builds a tree over a block of documents and walks it together
    with the tree over the items, skipping pairs of nodes whose best possible
    score is too low for every item below.  A first look at about
    ``FIRST_LOOK_ROWS`` documents gives all tasks a score to beat; it changes no
    result.  Items go to the tasks in groups of at most ``ITEMS_AT_ONCE``.
    """
    spark = docs.sparkSession
    empty = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    asked = save(
        items.select(
            F.monotonically_increasing_id().alias("at"), F.col(item).alias("item_id"),
            F.encode(F.col(item_text), "UTF-8").alias("text"),
        ),
        "items",
    )
    size = asked.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    groups = max(1, -(-size["n"] // ITEMS_AT_ONCE), -(-(size["bytes"] or 0) // ITEM_BYTES_AT_ONCE))
    parts = []
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("at"), F.lit(groups)) == group).orderBy("at").toArrow()
        wanted = Items(own.column("text").to_pylist()) if own.num_rows else None
        if wanted is None or not wanted.vocabulary:
            continue
        counted = _term_counts(docs, key, text, wanted.vocabulary)
        sizes = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("total")).first()
        if not sizes["documents"]:
            continue
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        wanted.weigh(sizes["documents"], sizes["total"], {r["term"]: r["count"] for r in holding})
        share = F.xxhash64("doc_id", "n") / 2.0**64 + 0.5 < FIRST_LOOK_ROWS / sizes["documents"]
        for r in _ranked(_search(counted.where(share), wanted, k), k).where(F.col("rank") == k).collect():
            wanted.floor[r["item"]] = r["score"]
        names = spark.createDataFrame(
            pa.table({"item": pa.array(range(own.num_rows), pa.int32()), "item_id": own.column("item_id")})
        )
        found = _ranked(_search(counted, wanted, k), k).join(F.broadcast(names), "item")
        parts.append(found.select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, parts) if parts else empty
