"""Remove passages that occur more than once, by sorting sampled suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vectorfold.llm.common import number_rows, save, text_slices
from vectorfold.session import join_small

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
ALL, SOME = 1, 2
BLOCK_BITS = 10
LEADING_BYTES = 8
# Leads that only seem equal cost a closer look, no more, so a short digest will do.
LEAD_DIGEST = 6
PLACE_BITS = 20


def digest(data: bytes, size: int = 12) -> bytes:
    """Stands for the bytes when they are compared: equal digests mean equal bytes."""
    return blake2b(data, digest_size=size).digest()


class Hashes:
    """Polynomial hashes of any substring of one text, modulo 2^64.

    They only choose suffixes; whether bytes are equal is for ``digest`` to say.
    """

    powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(self.powers[0]) < n:
            for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
                steps = np.full(2 * n, base, np.uint64)
                steps[0] = 1
                self.powers[i] = np.multiply.accumulate(steps)
        codes = BYTE_CODES[np.frombuffer(data, np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers[0][: n - 1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.powers[1][start]
        return found ^ (found >> np.uint64(32))


def sampled_suffixes(hashes: Hashes, size: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pick one suffix for every window of ``length`` bytes, by content alone.

    A window picks, of the suffixes that start in its first half, the one whose
    next ``length / 2`` bytes hash lowest (the first on ties).  Equal windows
    thus pick the suffix at the same place.  Returns, for each run of windows
    with the same suffix, the first window, the number of windows and the suffix.
    Long texts are handled in pieces.
    """
    lead = length // 2
    reach = length - lead + 1
    piece = (1 << PLACE_BITS) - length
    low = np.uint64(PLACE_BITS)
    found = []
    for at in range(0, size - length + 1, piece):
        windows = min(piece, size - length + 1 - at)
        place = np.arange(windows + reach - 1)
        order = hashes.of(at + place, at + place + lead) >> low << low | place.astype(np.uint64)
        rows = np.concatenate([order, np.full(-len(order) % reach, 2**64 - 1, np.uint64)]).reshape(-1, reach)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:windows], ahead[reach - 1 : reach - 1 + windows])
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        suffix = (least[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        found.append((at + first, np.diff(np.append(first, windows)), at + suffix))
    first, count, suffix = (np.concatenate([f[i] for f in found]) for i in range(3))
    return first, count, suffix


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(at, starts, ends)``: for every row, the bytes covered by windows that occur elsewhere too.

    Rows without any are left out.  On the way, blocks of windows are packed
    as the first one and their number.  ``docs`` has ``text`` and
    ``at``, a number for each row.
    """
    shift = np.int64(1 << BLOCK_BITS)
    lead = length // 2
    rows = docs.where(F.octet_length("text") >= length)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            leads: list[bytes] = []
            wholes: list[bytes] = []
            found: list[tuple] = []
            for at, t in zip(batch.column("at").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = t.encode()
                first, count, suffix = sampled_suffixes(Hashes(data), len(data), length)
                leads.extend(data[s : s + LEADING_BYTES] + digest(data[s : s + lead], LEAD_DIGEST) for s in suffix.tolist())
                ends = (first + count - 1 + length).tolist()
                wholes.extend(digest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True))
                found.append((np.full(len(first), at), first * shift + count))
            columns = [pa.array(leads, pa.binary()), pa.array(wholes, pa.binary())]
            columns += [pa.array(np.concatenate([f[i] for f in found]).astype(np.int64)) for i in range(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["lead", "whole", "at", "block"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare neighbours in sorted order.

        A run of suffixes with the same lead and the same surroundings repeats
        as a whole.  Where surroundings differ, or the run touches the edge of
        the sorted piece and may go on beyond it, single windows are compared
        later; of equal blocks one stands for all.
        """
        for batch in batches:
            if not batch.num_rows:
                continue
            new_lead, new_whole = (
                np.append(True, pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)) for c in batch.columns[:2]
            )
            run = np.cumsum(new_lead) - 1
            same = new_whole | new_lead
            group = np.cumsum(same) - 1
            kinds = np.bincount(run[same])
            unsure = (kinds[run] > 1) | (run == 0) | (run == run[-1])
            repeats = np.bincount(group)[group] > 1
            state = ALL * repeats + SOME * (unsure & (same | ~repeats))
            keep = pa.array(state > 0)
            out = pa.RecordBatch.from_arrays([batch.column(2), batch.column(3), pa.array(state)], names=["at", "block", "state"])
            yield out.filter(keep)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for at, t, blocks in zip(*(batch.column(c).to_pylist() for c in ("at", "text", "blocks")), strict=True):
                data, blocks = t.encode(), np.array(blocks, np.int64)
                first, count = blocks // shift, blocks % shift
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                found = pa.array([digest(data[s : s + length]) for s in start.tolist()], pa.binary())
                columns = [found, pa.array(np.full(len(start), at)), pa.array(start * shift + 1)]
                yield pa.RecordBatch.from_arrays(columns, names=["bytes", "at", "block"])

    suffixes = rows.mapInArrow(sample, "lead binary, whole binary, at bigint, block bigint")
    states = save(
        suffixes.repartitionByRange("lead", "whole", "at", "block")
        .sortWithinPartitions("lead", "whole")
        .mapInArrow(compare, "at bigint, block bigint, state bigint"),
        "states",
    )
    unsure = states.where(F.col("state").bitwiseAND(SOME) > 0).groupBy("at").agg(F.collect_list("block").alias("blocks"))
    single = join_small(rows, save(unsure, "unsure"), "at").mapInArrow(windows, "bytes binary, at bigint, block bigint")
    again = single.withColumn("n", F.count("*").over(Window.partitionBy("bytes"))).where("n > 1").select("at", "block")
    known = states.where(F.col("state").bitwiseAND(ALL) > 0).select("at", "block")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for packed in batch.column("blocks").to_pylist():
                packed = np.sort(np.array(packed, np.int64))
                start, end = packed // shift, np.maximum.accumulate(packed // shift + packed % shift - 1 + length)
                new = np.append(True, start[1:] > end[:-1])
                starts.append(start[new])
                ends.append(end[np.append(new[1:], True)])
            columns = [pa.array(side, pa.list_(pa.int64())) for side in (starts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("at"), *columns], names=["at", "starts", "ends"])

    blocks = known.union(again).groupBy("at").agg(F.collect_list("block").alias("blocks"))
    return save(blocks.mapInArrow(merge, "at bigint, starts array<bigint>, ends array<bigint>"), "spans")


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400, whole_characters: bool = False) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes found elsewhere.

    Elsewhere means at any other place of any text, the same text included;
    strings never run from one text into the next.  All occurrences go, and
    what is left is not judged again.  Returns the other columns of ``docs`` and a
    struct ``repeats``: ``kept`` (binary: a cut can split a character, unless
    ``whole_characters`` widens it to the next character's start),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (separate cuts).  A column of
    that name is replaced.  Null and short texts lose nothing; a null counts as
    empty.  The rows are numbered and stored first.

    Suffixes are sampled by content, range-partitioned by their leading bytes
    with sampled splitters, sorted, and compared with their neighbours.  Ties
    are split by row, so no popular passage lands in one task.  ``length`` may
    be at most 2,000.
    """
    others = [c for c in docs.columns if c not in (text, "repeats")]
    kept = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    whole = number_rows(kept, "texts").select("at", "row.row", "row.text")
    spans = repeated_spans(whole.select("at", "text"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            out = []
            for t, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends")), strict=True):
                data = (t or "").encode()
                if not starts:
                    out.append({"kept": data, "n_bytes": len(data), "n_removed": 0, "n_spans": 0})
                    continue
                change = np.zeros(len(data) + 1, np.int8)
                change[starts], change[ends] = 1, -1
                gone = np.cumsum(change[:-1]) > 0
                codes = np.frombuffer(data, np.uint8)
                if whole_characters:
                    character = np.cumsum(codes & 0xC0 != 0x80) - 1
                    gone = (np.bincount(character, gone) > 0)[character]
                kept = codes[~gone].tobytes()
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append({"kept": kept, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans})
            kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, kind)], names=["row", "repeats"])

    result = StructType.fromDDL("repeats struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    schema = StructType([whole.schema["row"], *result.fields])
    return join_small(whole, spans, "at", "left").mapInArrow(cut, schema).select("row.*", "repeats")
