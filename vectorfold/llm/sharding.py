"""Uniform shuffle of a table into shards of exactly known sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorfold.llm.common import save

# Rows that one task permutes at a time, on average.
PIECE_ROWS = 1 << 16


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard.

    Shard sizes differ by at most one.  Given them, the counts follow the law
    that a uniform permutation of all rows would give: one multivariate
    hypergeometric draw per partition from the places still free.
    """
    total, draw = sum(rows), np.random.default_rng(seed)
    free = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = []
    for n in rows:
        sent = draw.multivariate_hypergeometric(free, n, method="marginals")
        free -= sent
        matrix.append(sent.tolist())
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 42) -> DataFrame:
    """Deal ``rows`` at random into ``shards``, giving each row its place there.

    Returns the columns of ``rows`` with ``shard`` (from 0), ``slot`` (0, 1, ...
    without gaps in every shard); a column of the input named so is replaced.
    Shards differ by at most one row, every order of the rows is equally likely,
    and repeated or null values need no care since rows are told apart by
    position.  An empty table gives an empty result.

    Rows are numbered within their partition and stored.  The driver draws the
    partition-to-shard counts (one short array per partition).  Each partition
    is permuted by a random key and cut at the running counts; after the
    exchange each shard is permuted again, in pieces of about ``PIECE_ROWS``
    rows so that no task holds a whole shard.
    """
    kept = rows.drop("shard", "slot").columns
    numbered = save(
        rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("at")), "numbered"
    ).withColumn("part", F.shiftright("at", 33))
    random = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), F.col("at"))
    counts = numbered.groupBy("part").count().orderBy("part").collect()
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    cuts = rows.sparkSession.createDataFrame(
        [(r["part"], np.cumsum(sent).tolist()) for r, sent in zip(counts, matrix, strict=True)],
        "part bigint, cuts array<bigint>",
    )
    local = Window.partitionBy("part").orderBy(random("deal"), "at")
    dealt = (
        numbered.withColumn("rank", F.row_number().over(local))
        .join(cuts, "part")
        .withColumn("shard", F.size(F.filter("cuts", lambda cut: cut < F.col("rank"))))
    )
    pieces = max(1, sum(r["count"] for r in counts) // shards // PIECE_ROWS)
    dealt = dealt.select("row", "at", "shard").withColumn("key", random("place"))
    dealt = save(dealt.withColumn("piece", F.floor((F.col("key") / 2.0**64 + 0.5) * pieces)), "dealt")
    ahead = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "piece").orderBy("key", "at")
    return (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["shard", "piece"])
        .select("row.*", "shard", (F.col("start") + F.col("rank")).alias("slot"))
    )
