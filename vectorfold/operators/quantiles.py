"""Exact quantiles of every coordinate without sorting the points."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch misplaces a quantile by at most this share of the rows.
SKETCH_ERROR = 1e-4


def coordinate_quantiles(points: DataFrame, dim: int, shares: Sequence[float],
                         features: str = "features") -> list[list[float]]:
    """Per dimension and share, the smallest coordinate that at least that share of
    the points does not exceed.  An empty table gives an empty list."""
    return quantiles_by_group(points.select(F.lit(0).alias("_all"), features), "_all", dim, shares, features).get(0, [])


def quantiles_by_group(points: DataFrame, group: str, dim: int, shares: Sequence[float],
                       features: str = "features") -> dict[Hashable, list[list[float]]]:
    """:func:`coordinate_quantiles` of each of a few groups, all from the same passes.

    A mergeable sketch brackets each quantile between two coordinates.  Two more
    passes count the points below each bracket and the few distinct values
    inside it, which settles the exact value.
    """
    around = [max(0.0, min(1.0, s + side * 2 * SKETCH_ERROR)) for s in shares for side in (-1, 1)]
    x = [F.col(features)[j] for j in range(dim)]
    heads = points.groupBy(F.col(group).alias("_g")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.percentile_approx(x[j], around, int(1 / SKETCH_ERROR)).alias(f"_b{j}") for j in range(dim)],
    )
    schema, heads = heads.schema, heads.collect()
    if not heads:
        return {}
    slots = [(j, i, F.col(f"_b{j}")[2 * i], F.col(f"_b{j}")[2 * i + 1]) for j in range(dim) for i in range(len(shares))]
    near = points.join(F.broadcast(points.sparkSession.createDataFrame(heads, schema)), F.col(group) == F.col("_g"))
    below = near.groupBy("_g").agg(*[F.count_if(x[j] < low).alias(f"{j}_{i}") for j, i, low, _ in slots]).collect()
    below = {r["_g"]: r for r in below}
    inside = [F.when((x[j] >= low) & (x[j] <= high), F.struct(F.lit(j).alias("j"), F.lit(i).alias("i"), x[j].alias("x")))
              for j, i, low, high in slots]
    counts = near.select("_g", F.explode(F.array_compact(F.array(*inside))).alias("s")).groupBy("_g", "s.j", "s.i", "s.x").count()
    up_to = F.sum("count").over(Window.partitionBy("_g", "j", "i").orderBy("x"))
    wanted = [(r["_g"], j, i, below[r["_g"]][f"{j}_{i}"], float(shares[i] * r["_n"])) for r in heads for j, i, _, _ in slots]
    wanted = points.sparkSession.createDataFrame(
        wanted, f"_g {schema['_g'].dataType.simpleString()}, j int, i int, below bigint, needed double")
    found = (
        counts.withColumn("up_to", up_to).join(F.broadcast(wanted), ["_g", "j", "i"]).filter("below + up_to >= needed")
        .groupBy("_g", "j", "i").agg(F.min("x").alias("x")).collect()
    )
    exact = {(r["_g"], r.j, r.i): r.x for r in found}
    return {r["_g"]: [[exact[r["_g"], j, i] for i in range(len(shares))] for j in range(dim)] for r in heads}
