"""Find secrets in texts, and tell live ones from examples that everybody copies."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfold.llm.common import save, text_slices
from vectorfold.session import join_counted

# Always reported.  Group 2, if any, is the secret, which needs the given length.
CERTAIN = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, re.I | re.A),
    "access": (r"AKIA[A-Z0-9]{16,}", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
# Public formats of keys and tokens; reported if they look live and belong to few owners.
LIKELY = {
    "jwt": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    "prefixed": r"(?:gh[opsru]_|xox[abprs]-|glpat-|sk_live_|sk-|AIza)[A-Za-z0-9_-]{16,}",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}(?![A-Za-z0-9+/_-])",
}
KINDS = [*CERTAIN, *LIKELY]
# Finds, in linear time, every text that may hold any of the above.
ANY = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}|eyJ|[A-Za-z0-9+/_-]{18}"
FOUND = "spans array<struct<start:int,end:int,kind:int,code:binary,live:boolean>>"


def looks_live(secret: str) -> bool:
    """Digits and letters without much repetition, as a generator draws them."""
    if not (re.search("[0-9]", secret) and re.search("[A-Za-z]", secret)):
        return False
    share = [n / len(secret) for n in Counter(secret).values()]
    return -sum(p * math.log2(p) for p in share) >= min(3.0, 0.75 * math.log2(len(secret)))


def find_candidates(text: str) -> list[tuple[int, int, int, bytes, bool]]:
    """``(start, end, kind, code, live)`` in order; places count code points.

    Matches of one kind do not overlap.  A likely secret inside a certain one is left out.
    """
    found = []
    for i, (pattern, least, flags) in enumerate(CERTAIN.values()):
        for m in re.finditer(pattern, text, flags):
            secret = m[2] if m.re.groups else m[0]
            if len(secret) >= least:
                found.append((m.start(), m.end(), i, secret))
    taken = sorted((start, end) for start, end, _, _ in found)
    for i, pattern in enumerate(LIKELY.values(), len(CERTAIN)):
        at, reach, more = 0, 0, []
        for m in re.finditer(pattern, text):
            while at < len(taken) and taken[at][0] < m.end():
                reach = max(reach, taken[at][1])
                at += 1
            if reach <= m.start():
                more.append((m.start(), m.end(), i, m[0]))
        found += more
        taken = sorted(taken + [f[:2] for f in more])
    return [
        (start, end, kind, blake2b(secret.encode(), digest_size=16).digest(), looks_live(secret))
        for start, end, kind, secret in sorted(found, key=lambda f: (f[0], f[2]))
    ]


def _candidates(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("code", pa.binary()), ("live", pa.bool_())]))
        names = ["start", "end", "kind", "code", "live"]
        for batch in text_slices(batches, "text"):
            maybe = pc.match_substring_regex(batch.column("text"), ANY).to_pylist()
            found = [
                [dict(zip(names, f, strict=True)) for f in find_candidates(text.as_py())] if hit else []
                for hit, text in zip(maybe, batch.column("text"), strict=True)
            ]
            others = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(found, kind)], names=["row", "owner", "repository", "spans"])

    row = docs.select("row").schema.simpleString()[len("struct<row:") : -1]
    return docs.mapInArrow(scan, f"row {row}, owner string, repository string, {FOUND}")


def scan_secrets(docs: DataFrame, text: str, owner: Column, repository: Column, most_owners: int = 1) -> DataFrame:
    """The other columns of every row and ``secrets``: the places in its text that hold any, in order.

    Each has ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``owners`` and ``repositories`` (how many distinct ones hold the same
    secret in the whole table) and ``live``: it looks random and at most
    ``most_owners`` owners have it.  What more owners share is an example that
    people copy.  Secrets of ``CERTAIN`` kinds are reported either way, those of
    ``LIKELY`` kinds only if live.  Null and empty texts hold none; a null owner
    or repository is one of its own.  A column named ``secrets`` is replaced.

    Texts are scanned once.  What they hold is stored with a hash in place of
    the secret; hashes are counted through partial sums, and hot ones broadcast.
    """
    kept = [c for c in docs.columns if c not in (text, "secrets")]
    named = docs.select(
        F.struct(*kept).alias("row"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
        F.col(text).cast("string").alias("text"),
    )
    found = save(_candidates(named).withColumn("at", F.monotonically_increasing_id()), "secrets")
    each = save(found.select("at", "owner", "repository", F.explode("spans").alias("s")).select("at", "owner", "repository", "s.*"), "places")
    # Three steps, so that a secret found everywhere is summed up before it is shuffled.
    pairs = each.groupBy("code", "owner", "repository").agg(F.count("*").alias("n"))
    repositories = pairs.groupBy("code", "repository").agg(F.lit(1).alias("one")).groupBy("code").agg(F.sum("one").alias("repositories"))
    owners = pairs.groupBy("code", "owner").agg(F.sum("n").alias("n")).groupBy("code").agg(
        F.count("*").alias("owners"), F.sum("n").alias("n")
    )
    held = save(owners.join(repositories, "code"), "owners")
    judged = join_counted(each, held, "code").withColumn("live", F.col("live") & (F.col("owners") <= most_owners))
    names = F.array(*map(F.lit, KINDS))
    secret = F.struct("start", "kind", names[F.col("kind")].alias("name"), "end", "owners", "repositories", "live")
    by_row = judged.where(F.col("live") | (F.col("kind") < len(CERTAIN))).groupBy("at").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    as_told = lambda s: F.struct(s["name"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["owners"].alias("owners"), s["repositories"].alias("repositories"), s["live"].alias("live"))
    told = F.coalesce(F.transform("secrets", as_told), F.array())
    return found.select("at", "row").join(by_row, "at", "left").select("row.*", told.alias("secrets"))
