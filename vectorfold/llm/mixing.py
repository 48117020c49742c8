"""Mix overlapping sources to target weights by minimum-cost flow."""

from __future__ import annotations

from collections import defaultdict
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorfold.llm.common import save

WEIGHTS = (5, 2, 1)
BUCKET_ROWS = 4096


def source_targets(
    sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2
) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in code-point order (null last) weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source; the
    excess goes to the others by weight until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = dict(zip(names, cycle(weights), strict=False))
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weigh[s] for s in open_)
        full = [s for s in names if s in open_ and unit * weigh[s] > most * sizes[s]]
        if not full:
            return target | {s: unit * weigh[s] for s in open_}
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_ -= set(full)
    return target


def route(
    patterns: dict[tuple, int], quotas: dict[str | None, int], most: int = 2
) -> dict[tuple[tuple, int], dict[str | None, int]]:
    """Words that each (membership pattern, repetition) sends to each source.

    A minimum-cost flow: a pattern offers its words once for every repetition,
    the r-th at cost r, so repeats are used only where first uses run out.
    Since the cost depends on the repetition alone, augmenting along shortest
    paths means filling the repetitions in order, each with a maximum flow that
    may re-route (but never take back) what earlier ones send.
    """
    sent: dict[tuple[tuple, int], dict] = {(p, r): defaultdict(int) for r in range(most) for p in patterns}
    left = dict(quotas)
    for r in range(most):
        for pattern in sorted(patterns, key=len):
            spare = patterns[pattern]
            while spare > 0:
                # Breadth-first search for a source with room, over sources whose words could move.
                back, queue, goal = {s: None for s in pattern if s in left}, [s for s in pattern if s in left], []
                for s in queue:
                    if left[s] > 0:
                        goal = [s]  # null is a source too
                        break
                    for node, flows in sent.items():
                        if flows.get(s, 0) > 0:
                            for other in node[0]:
                                if other in left and other not in back:
                                    back[other] = (s, node)
                                    queue.append(other)
                if not goal:
                    break
                path, at, amount = [], goal[0], min(spare, left[goal[0]])
                while back[at]:
                    path.append((at, *back[at]))
                    amount = min(amount, sent[back[at][1]][back[at][0]])
                    at = back[at][0]
                for to, out_of, node in path:
                    sent[node][to] += amount
                    sent[node][out_of] -= amount
                sent[(pattern, r)][at] += amount
                left[goal[0]] -= amount
                spare -= amount
    return sent


def mix_sources(
    docs: DataFrame, sources: Column, size: Column, order: Column, targets=source_targets, most: int = 2
) -> DataFrame:
    """Choose how often the mix takes each row of ``docs``.

    ``sources`` is an array of the sources a row belongs to (null is a source of
    its own; repeats in the array count once), ``size`` its words (null: 0) and
    ``order`` a seeded random number.  Returns ``row`` (all input columns as a
    struct, so names cannot clash), ``size``, ``members``, ``target`` and
    ``source_size`` (of the first member) and ``copies`` from 0 to ``most``.

    Only the words per membership pattern reach the driver: one row for each
    combination of sources.  Rows of a pattern then stand in random order, and
    each repetition takes a row if the middle of its words lies below the words
    routed, which ends within half a document of the quota.  Running sums are
    taken over small buckets first, so a source that holds most rows is split.
    A row without words goes with its neighbours and adds nothing.
    """
    sized = save(
        docs.select(
            F.struct(*docs.columns).alias("row"),
            F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
            F.array_sort(F.array_distinct(sources)).alias("members"),
            order.alias("order"),
        ),
        "sized",
    )
    found = sized.groupBy("members").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    patterns = {tuple(r["members"]): r["size"] for r in found}
    sizes: dict[str | None, int] = defaultdict(int)
    for members, words in patterns.items():
        for s in members:
            sizes[s] += words
    wanted = targets(sizes) if sizes else {}
    sent = route(patterns, {s: round(t) for s, t in wanted.items()}, most)
    quotas = docs.sparkSession.createDataFrame(
        [
            (list(p), [sum(sent[(p, r)].values()) for r in range(most)], float(wanted[p[0]]), sizes[p[0]])
            for p in patterns
            if p
        ],
        "members array<string>, quotas array<bigint>, target double, source_size bigint",
    )
    buckets = max(1, sum(r["n"] for r in found) // BUCKET_ROWS)
    placed = sized.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    before = Window.partitionBy("members").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("members", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("members", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    )
    inside = (
        Window.partitionBy("members", "bucket")
        .orderBy("order", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    return (
        placed.withColumn("upto", F.sum("size").over(inside))
        .join(starts, ["members", "bucket"])
        .join(quotas, "members")
        .select(
            "row", "size", "members", "target", "source_size",
            F.size(F.filter("quotas", lambda quota: middle < quota)).alias("copies"),
        )
    )
