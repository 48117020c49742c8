"""Jobs on embeddings and whole tables against brute force."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorfold.llm.ann_search import nearest_neighbours
from vectorfold.llm.embedding_dedup import near_duplicate_vectors
from vectorfold.llm.mixing import mix_sources, route, source_targets
from vectorfold.llm.sharding import communication_matrix, shuffle_into_shards


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: random ones, a tight group, copies and unusable rows."""
    draw = np.random.default_rng(1)
    centre = draw.normal(size=16)
    rows = [(i, draw.normal(size=16).tolist(), i % 3) for i in range(400)]
    rows += [(400 + i, (centre + 0.08 * draw.normal(size=16)).tolist(), i % 2) for i in range(200)]
    rows += [(600 + i, rows[5][1], 2 if i % 4 else None) for i in range(40)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 3]
    return rows + [(700 + i, v, 1) for i, v in enumerate(bad)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int")


def test_vector_links_match_all_pairs(spark, table, vectors):
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(vectors)
    good = np.array([v for _, v, _ in vectors[:640]])
    unit = good / np.linalg.norm(good, axis=1)[:, None]
    labels = np.array([-1 - i if x is None else x for i, (_, _, x) in enumerate(vectors[:640])])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = np.arange(640)
    while ((new := np.minimum(component, np.where(near, component, 9999).min(axis=1))) != component).any():
        component = new
    assert [found[i].n_links for i in range(640)] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(640)] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(700, 707))
    assert near_duplicate_vectors(spark.createDataFrame([], table.schema)).count() == 0


def test_neighbours_reach_recall(spark, table, vectors):
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    good = np.array([v for _, v, _ in vectors[:640]])
    hits = total = 0
    for q in range(0, 640, 10):
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [o[0] for o in own] == list(range(1, 11))
        far = np.sqrt(((good - good[q]) ** 2).sum(axis=1))
        assert [o[2] for o in own] == pytest.approx(far[[o[1] for o in own]].tolist())
        far[q] = np.inf
        hits += len({o[1] for o in own} & set(np.lexsort((np.arange(640), far))[:10].tolist()))
        total += 10
    assert hits / total >= 0.9
    few = nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r["rank"] for r in few) == [1, 2]
    assert nearest_neighbours(spark.createDataFrame([], table.schema), F.lit(True)).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = spark.range(0, 1003, 1, 7).select((F.col("id") % 5).alias("doc_id"), F.lit("x").alias("shard"), "id")
    first, again = (sorted(map(tuple, shuffle_into_shards(rows, 16).select("id", "shard", "slot").collect())) for _ in range(2))
    assert first == again and len(first) == 1003
    places = {}
    for _, shard, slot in first:
        places.setdefault(shard, []).append(slot)
    assert sorted(map(len, places.values())) == [62] * 5 + [63] * 11
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shuffle_into_shards(rows.limit(0)).count() == 0


def test_communication_matrix_sums():
    matrix = np.array(communication_matrix([10, 0, 1000, 7], 4, seed=1))
    assert matrix.sum(axis=1).tolist() == [10, 0, 1000, 7]
    assert sorted(matrix.sum(axis=0).tolist()) == [254, 254, 254, 255]


def test_targets_share_the_excess():
    assert source_targets({"b": 100, "a": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}


def test_overlapping_sources_reroute():
    sent = route({("a", "b"): 100, ("a",): 50}, {"a": 50, "b": 100})
    total = {s: sum(flows.get(s, 0) for flows in sent.values()) for s in "ab"}
    assert total == {"a": 50, "b": 100}
    assert not any(sum(flows.values()) for (_, repeat), flows in sent.items() if repeat)


def test_mix_comes_near_the_targets(spark):
    rows = [(i, ["x", "y", None][i % 3], i % 40) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id bigint, size string, words bigint")
    mixed = mix_sources(docs, F.array("size"), F.col("words"), F.xxhash64("id")).collect()
    assert len(mixed) == 3000
    for source in ("x", "y", None):
        own = [r for r in mixed if r.row["size"] == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 40
    empty = docs.limit(0)
    assert mix_sources(empty, F.array("size"), F.col("words"), F.xxhash64("id")).count() == 0
