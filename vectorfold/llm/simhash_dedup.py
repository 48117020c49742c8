"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfold.llm.common import save
from vectorfold.operators.components import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased.  A text of fewer words than ``shingle`` counts as one
    shingle; a text without words (or null) gets 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        some = words[at : at + min(SHINGLES_AT_ONCE, n - at) + shingle - 1]
        grams = zip(*(some[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [some]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(key, fp)`` for every row: the SimHash as a signed BIGINT."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["key", "fp"])

    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).mapInArrow(
        hashed, "key bigint, fp bigint"
    )


def near_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most 3 bits.

    Of the two 32-bit halves, one differs in at most one bit.  So each
    fingerprint is filed under its exact halves and looks up every half one bit
    away; only the side with the 0 in that bit looks, which finds each pair
    once per half.  The join condition checks the distance over all 64 bits.
    """
    halves = [F.shiftrightunsigned(F.col("fp"), 32), F.col("fp").bitwiseAND(0xFFFFFFFF)]
    # The slot number tells the halves apart: the second one sets bit 33.
    filed = prints.select(
        F.col("fp").alias("b"), F.explode(F.array(*(h.bitwiseOR(i << 33) for i, h in enumerate(halves)))).alias("slot")
    )
    masks = F.array(*(F.lit(x).cast("bigint") for x in [0, *(1 << bit for bit in range(32))]))

    def ball(i: int, h: Column) -> Column:
        unset = F.filter(masks, lambda mask: h.bitwiseAND(mask) == 0)
        return F.transform(unset, lambda mask: h.bitwiseOR(mask).bitwiseOR(i << 33))

    probes = F.concat(*(ball(i, h) for i, h in enumerate(halves)))
    asked = prints.select(F.col("fp").alias("a"), F.explode(probes).alias("slot"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 3)
    return asked.join(filed, (asked["slot"] == filed["slot"]) & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most 3 bits.

    Returns one row per input row: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key of its group.  Texts without words share
    fingerprint 0 and so one group.  Null keys keep their rows and name no
    group unless all keys of the group are null; repeated rows and keys stay.
    Only ``key`` and ``text`` are read, so other columns cannot clash.

    Equal fingerprints are merged before any pair is sought, which keeps large
    groups of copies to one row in the search.
    """
    prints = save(fingerprints(docs, key, text, shingle), "fingerprints")
    classes = save(prints.groupBy("fp").agg(F.min("key").alias("least")), "classes")
    linked = connected_components(near_pairs(classes.select("fp"))).withColumnRenamed("node", "fp")
    labelled = classes.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = labelled.join(names, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
