"""Find license notices in documents with DataFrame functions alone."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfold.llm.license_texts import TEMPLATES

SHINGLE = 5
LEAST = 0.8
HASHES = 64

# Words too common to tell a license from other text.
COMMON = set("a and any are as at be by can for in is it not of on or that the this to use was with you work".split())


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; punctuation does not matter."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(found: Column) -> Column:
    """Hashes of every five words in a row."""
    starts = F.when(F.size(found) >= SHINGLE, F.sequence(F.lit(1), F.size(found) - SHINGLE + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(found, i, SHINGLE))))


def minhashes(hashes: Column) -> Column:
    """The least value of each of ``HASHES`` hash functions."""
    seeds = F.sequence(F.lit(1), F.lit(HASHES))
    return F.transform(seeds, lambda seed: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, seed))))


def marker_words(texts: list[str]) -> list[str]:
    """Words of which every shingle of the templates holds at least one."""
    left = []
    for text in texts:
        found = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        left += [set(found[i : i + SHINGLE]) for i in range(len(found) - SHINGLE + 1)]
    chosen = []
    while left:
        counts = Counter(w for grams in left for w in (grams - COMMON or grams))
        best = min(counts, key=lambda w: (-counts[w], w))
        chosen.append(best)
        left = [grams for grams in left if best not in grams]
    return chosen


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents that contain at least 80% of a template's five-word shingles.

    Returns ``key``, ``license``, ``containment`` (0.8 to 1) and ``first_word``,
    where the best matching window starts (from 0): one row for each document
    and template.  Null and short texts match nothing; repeated rows are each
    reported; other columns are not read.

    A match needs one shingle of the template word for word.  So texts without
    any of a few marker words, and then texts and windows without any template
    shingle, cannot match and go first.  The other texts are cut into windows
    twice as long as the template at least, each starting in the middle of the
    last.  MinHash with one value a band and 64 bands retrieves templates: a
    window that holds 80% of a template shares a fifth of all shingles with it
    at the least, so it is missed with a chance below one in a million.
    Containment is then counted exactly.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([*templates.items()], "license string, text string")
    known = known.select("license", shingles(words(F.col("text"))).alias("grams")).where(F.size("grams") > 0)
    width = lambda n: F.lit(2) * F.pow(F.lit(2), F.ceil(F.log2(n))).cast("int")
    known = known.withColumn("width", width(F.size("grams")))
    # The templates are a short list given by the caller.
    listed = known.collect()
    every = F.array(*(F.lit(h) for h in sorted({h for r in listed for h in r["grams"]}))).cast("array<bigint>")
    widths = F.array(*(F.lit(w) for w in sorted({r["width"] for r in listed}))).cast("array<int>")
    markers = F.array(*map(F.lit, marker_words([*templates.values()]))).cast("array<string>")
    texts = (
        docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("at"), words(F.col(text)).alias("words"))
        .where(F.arrays_overlap("words", markers))
        .select("key", "at", shingles(F.col("words")).alias("grams"))
        .where(F.arrays_overlap("grams", every))
    )
    step = (F.col("width") / 2).cast("int")
    windows = (
        texts.withColumn("width", F.explode(widths))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("grams") - 1, step)))
        .withColumn("window", F.slice("grams", F.col("start") + 1, F.col("width")))
        .where(F.arrays_overlap("window", every))
        .select("key", "at", "width", "start", "window", F.posexplode(minhashes(F.col("window"))).alias("band", "value"))
    )
    filed = known.select("license", "width", "grams", F.posexplode(minhashes(F.col("grams"))).alias("band", "value"))
    shared = F.size(F.array_intersect("window", "grams")) / F.size(F.array_distinct("grams"))
    return (
        windows.join(F.broadcast(filed), ["width", "band", "value"])
        .withColumn("containment", shared)
        .where(F.col("containment") >= LEAST)
        .groupBy("at", "license")
        .agg(F.any_value("key").alias(key), F.max(F.struct("containment", -F.col("start"))).alias("best"))
        .select(key, "license", "best.containment", (-F.col("best.col2")).alias("first_word"))
    )
