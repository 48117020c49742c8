"""Score documents with a byte-level language model and a word baseline."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfold.llm import ppm
from vectorfold.llm.common import save, text_slices

# Words that make up at least this share of the training tokens go to every
# task: at most a million.  The others are looked up with a join.
HEAD_SHARE = 1e-6
# The same for byte grams and the training bytes: at most ten million, and in
# practice far fewer.
GRAM_SHARE = 1e-7
# Counts of grams with up to so many context bytes go to every task: there are
# few different ones in any text.
SHORT = 2
VALUED_AT_ONCE = 500_000
COUNTED_AT_ONCE = 700_000
SLICE_BYTES = 2 << 20
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only), without the end."""
    return (text or "").encode().lower().split()


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of byte grams, summed within the task.

    Only training texts count; grams of the others are listed with their count,
    which may be 0.
    """
    words: Counter = Counter()
    grams = (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def out(gram: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(keys), gram)), pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["gram", "key", "n"])

    def word_counts() -> pa.RecordBatch:
        keys = np.fromiter(map(word_hash, words), np.int64, len(words))
        return out(False, keys, np.fromiter(words.values(), np.int64, len(words)))

    for batch in text_slices(batches, "text", SLICE_BYTES):
        split: dict[bool, list] = {True: [], False: []}
        for text, train in zip(batch.column("text").to_pylist(), batch.column("train").to_pylist(), strict=True):
            split[train].append(tokens(text))
        for found in split[True]:
            words.update(found)
        if split[True]:
            words[END] += len(split[True])
        for train, texts in split.items():
            if texts:
                new = np.unique(ppm.grams([b" ".join(found) for found in texts])[0], return_counts=True)
                keys, back = np.unique(np.concatenate([grams[0], new[0]]), return_inverse=True)
                grams = (keys, np.bincount(back, np.concatenate([grams[1], new[1] * train])))
        if len(words) > COUNTED_AT_ONCE:
            yield word_counts()
            words.clear()
        if len(grams[0]) > COUNTED_AT_ONCE:
            yield out(True, *grams)
            grams = (grams[0][:0], grams[1][:0])
    if words:
        yield word_counts()
    yield out(True, *grams)


def _gram_values(counts: DataFrame) -> DataFrame:
    """log10 probability (``value``) of the last byte of every listed gram.

    A gram needs the counts of its own context and of the shorter ones.  Those
    with more than ``SHORT`` context bytes lie together after dealing out the
    grams by the last ``SHORT`` + 1 bytes of their context.
    """
    grams = counts.where("gram").select("key", "n")
    short = grams.where("n > 0").groupBy(F.col("key").bitwiseAND(ppm.mask(SHORT)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    keys, n = (short.column(i).to_numpy() for i in range(2))
    shared = counts.sparkSession.sparkContext.broadcast(ppm.ContextTrie(ppm.levels(keys.astype(np.uint64), n, range(SHORT + 1))))

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = shared.value

        def out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            keys, n = rows.column("key").to_numpy().astype(np.uint64), rows.column("n").to_numpy()
            seen = n > 0
            trie = ppm.ContextTrie(ppm.levels(keys[seen], n[seen], range(SHORT + 1, ppm.ORDER + 1)), shorter)
            yield from rows.select(["key", "n"]).append_column("value", pa.array(trie.log10(keys))).to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= VALUED_AT_ONCE and held[0].column("near")[0] != batch.column("near")[-1]:
                rows = pa.Table.from_batches(held)
                near = rows.column("near").to_numpy()
                whole = int(np.searchsorted(near, near[-1]))
                yield from out(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield from out(pa.Table.from_batches(held))

    near = F.shiftright("key", 8).bitwiseAND(ppm.mask(SHORT)).alias("near")
    return grams.select("*", near).repartition("near").sortWithinPartitions("near").mapInArrow(valued, "key bigint, n bigint, value double")


def _listed(rows: np.ndarray, keys: np.ndarray, size: int) -> pa.ListArray:
    """For each of ``size`` rows its distinct keys and how often it has each."""
    by = np.lexsort((keys, rows))
    rows, keys = rows[by], keys[by]
    first = np.flatnonzero(np.diff(rows, prepend=-1).astype(bool) | np.diff(keys, prepend=-1).astype(bool))
    found = pa.StructArray.from_arrays([pa.array(keys[first]), pa.array(np.diff(np.append(first, len(keys))))], names=["key", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[first], np.arange(size + 1)).astype(np.int32)), found)


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probability of every text, learned from the rows where ``training`` holds.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 under
    word frequencies with 0.1 added to each count) and ``score`` (log10 under
    prediction by partial matching over the bytes of the words, one space
    between two).  A null text counts as empty and has only its end.  Repeated
    rows and keys each keep a row; without training rows every byte is equally
    likely.  ``docs`` must be a stored table, since it is read twice.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    counts = save(
        rows.select("text", "train").mapInArrow(_counted, "gram boolean, key bigint, n bigint")
        .groupBy("gram", "key").agg(F.sum("n").alias("n")),
        "counts",
    )
    words = counts.where("NOT gram")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = words.where(F.col("n") >= HEAD_SHARE * total).orderBy("key").select("key", "n").toArrow()
    room = total + 0.1 * (distinct + 1)
    values = save(_gram_values(counts), "grams")
    size = values.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = values.where((F.col("n") > 0) & (F.col("n") >= GRAM_SHARE * size)).orderBy("key").select("key", "value").toArrow()
    grams = (common.column("key").to_numpy().astype(np.uint64), common.column("value").to_numpy())
    shared = spark.sparkContext.broadcast((head.column("key").to_numpy(), head.column("n").to_numpy(), grams))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, common = shared.value
        near = ppm.CommonGrams(*common)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            split = [tokens(t) for t in batch.column("text").to_pylist()]
            packed, starts = ppm.grams([b" ".join(found) for found in split])
            value = near.log10(packed)
            far = np.flatnonzero(np.isnan(value))
            value[far] = 0
            score = np.add.reduceat(value, starts)
            grams = _listed(np.searchsorted(starts, far, side="right") - 1, packed[far].astype(np.int64), len(split))
            names = {w: i for i, w in enumerate({END}.union(*split))}
            hashes = np.fromiter(map(word_hash, names), np.int64, len(names))
            at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            known = keys[at] == hashes if len(keys) else np.zeros(len(names), bool)
            value = np.log10(((n[at] if len(n) else 0) + 0.1) / room) * known
            out, tail, ends = [], [], [0]
            for found in split:
                own = np.fromiter(map(names.__getitem__, [*found, END]), np.int64, len(found) + 1)
                rare, times = np.unique(own[~known[own]], return_counts=True)
                out.append((len(own), int(known[own].sum()), float(value[own].sum())))
                tail.append((hashes[rare], times))
                ends.append(ends[-1] + len(rare))
            rare = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([t[i] for t in tail]).astype(np.int64)) for i in (0, 1)], names=["word", "times"]
            )
            columns = [pa.array([o[i] for o in out]) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("train"), *columns, pa.array(score), pa.ListArray.from_arrays(ends, rare), grams],
                names=["key", "train", "n_tokens", "n_known", "base", "score", "rare", "grams"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, train boolean, n_tokens bigint, n_known bigint, base double, score double, rare array<struct<word:bigint,times:bigint>>, grams array<struct<key:bigint,times:bigint>>"
    parts = save(rows.mapInArrow(scored, schema).withColumn("at", F.monotonically_increasing_id()), "scored")
    rare = parts.select("at", F.inline("rare")).join(words.select(F.col("key").alias("word"), "n"), "word", "left")
    of_words = rare.select(
        "at",
        F.when(F.col("n").isNotNull(), F.col("times")).alias("more"),
        (F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(room))).alias("rest"),
        F.lit(0.0).alias("far"),
    )
    of_grams = parts.select("at", F.inline("grams")).join(values.select("key", "value"), "key").select(
        "at", F.lit(None).cast("bigint").alias("more"), F.lit(0.0).alias("rest"), (F.col("times") * F.col("value")).alias("far")
    )
    sums = of_words.union(of_grams).groupBy("at").agg(*(F.sum(c).alias(c) for c in ("more", "rest", "far")))
    return parts.drop("rare", "grams").join(sums, "at", "left").select(
        F.col("key").alias(key),
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("far", F.lit(0.0))).alias("score"),
    )
