"""Ranked search against scoring every pair."""

import math
import random
import re
from collections import Counter

from vectorfold.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_pairs(docs, items, k):
    counts = [(key, Counter(split(t))) for key, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for name, text in items:
        scored = []
        for key, own in counts:
            m = 75 + 25 * own.total() * n // total
            gain = lambda t: 10**9 * own[t] // (1000 * own[t] + 12 * m) if own[t] else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * gain(t) for t in split(text))
            if score > 0 and key is not None:
                scored.append((-score, key))
        out += [(name, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:k])]
    return out


def test_equals_all_pairs(spark):
    # Invented texts with shared passages, ties, repeated rows and odd ones.
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("Ab", "é", "x9", "Ёж", "İ", "q") for b in range(60)]
    prose = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(words, [1 / (i + 1) for i in range(360)], k=n))
    docs = [(i, prose(draw.randint(1, 90))) for i in range(900)]
    items = [(i, prose(draw.randint(2, 30))) for i in range(45)]
    docs += [(1000 + i, items[i % 7][1] + " " + prose(5)) for i in range(60)]
    docs += [docs[3]] * 30 + [(2000 + i, docs[4][1]) for i in range(25)] + [(None, items[0][1]), (3000, None), (3001, ""), (3002, "?! ,")]
    docs += [(3003, prose(20000))]
    items += [items[5], (None, items[6][1]), (90, None), (91, "---"), (92, "never-seen"), (93, "Q1 " * 500)]
    table = spark.createDataFrame([(*d, "", 1) for d in docs], "doc_id bigint, text string, item string, n int").repartition(5)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in rank_documents(table, asked).collect()), key=str)
    assert found == sorted(all_pairs(docs, items, 20), key=str)
    few = rank_documents(table.where("doc_id < 3"), asked).collect()
    assert max(r["rank"] for r in few) <= 3
    assert rank_documents(table.limit(0), asked).count() == 0
    assert rank_documents(table, asked.limit(0)).count() == 0
