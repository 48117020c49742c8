"""Row numbers must not depend on how Spark splits files at the moment of a scan."""

import random

import numpy as np
import pytest

import corpus_pipeline
from vectorfold.llm import suffix_dedup
from vectorfold.llm.embedding_dedup import near_duplicate_vectors
from vectorfold.llm.suffix_dedup import remove_repeats


@pytest.fixture()
def resplit(spark):
    """Changes how many pieces the next scans of a stored table have."""
    def change(pieces, cost):
        spark.conf.set("spark.sql.files.minPartitionNum", pieces)
        spark.conf.set("spark.sql.files.openCostInBytes", cost)

    change(1, 4 << 20)
    yield lambda: change(64, 1)
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def stored(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).repartition(9).write.parquet(folder)
    return spark.read.parquet(folder)


def test_vector_links_survive_new_splits(spark, scratch, resplit):
    draw = np.random.default_rng(3)
    rows = [(i, v, 1) for i, v in enumerate(np.repeat(draw.normal(size=(150, 8)), 2, axis=0).tolist())]
    rows += [(1000 + i, [1.0, 2.0 + i // 2, 0.0], 1) for i in range(4)]  # a rarer length
    found = near_duplicate_vectors(stored(spark, f"{scratch}/v", rows, "vec_id bigint, embedding array<double>, label int"))
    resplit()
    links = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert all(links[i][0] >= 1 and links[i][1] <= i // 2 * 2 for i in range(300))
    assert links[1000][1] == links[1001][1] == 1000


def test_cuts_and_kept_rows_survive_new_splits(spark, scratch, resplit):
    # Invented texts: a passage shared by half of them, and copies.
    draw = random.Random(4)
    words = lambda n: " ".join("".join(draw.choices("aeinrst", k=6)) for _ in range(n))
    passage = words(80)
    rows = [(i, f"{words(30)} {passage if i % 2 else words(80)}") for i in range(200)]
    rows += [(200 + i, rows[i][1]) for i in range(50)]
    docs = stored(spark, f"{scratch}/d", rows, "doc_id bigint, text string")
    cut = remove_repeats(docs)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    resplit()
    assert sum(r.repeats.n_removed > 500 for r in cut.collect()) == 100 + 50 + 25
    assert kept.count() == 200


def test_a_weak_hash_cuts_nothing_too_much(spark, scratch, monkeypatch):
    draw = random.Random(6)
    passage = "".join(draw.choices("abcdef", k=450))
    texts = ["".join(draw.choices("abcdef", k=900)) for _ in range(20)]
    sized = [0] * 20
    for i in (3, 8):
        texts[i] = texts[i][:100] + passage + texts[i][100:]
        sized[i] = 450
    docs = stored(spark, f"{scratch}/w", list(enumerate(texts)), "doc_id bigint, text string")

    class Weak(suffix_dedup.Hashes):  # defined here, so that it travels to the tasks
        def of(self, start, end):
            return super().of(start, end) & np.uint64(3 << 40)

    monkeypatch.setattr(suffix_dedup, "Hashes", Weak)
    found = {r.doc_id: r.repeats.n_removed for r in remove_repeats(docs).collect()}
    # A neighbouring byte may agree by chance.
    assert all(0 <= found[i] - sized[i] <= 6 for i in range(20))
