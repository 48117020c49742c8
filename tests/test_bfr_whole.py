"""The one-pass method end to end against a plain model of its rules."""

import datetime as dt

import numpy as np
import pyarrow as pa
from plain_bfr import plain_bfr

from vectorfold.operators import bfr_routing
from vectorfold.operators.bfr import BfrParams, finalize, run_chunks
from vectorfold.streaming import rounds
from vectorfold.streaming.vectors import stream_dir

START = dt.datetime(2026, 3, 1)


def blobs(draw, n, centres, where, stray=0.35):
    """Invented points around some centres, with strays around a place of their own."""
    x = centres[draw.integers(len(centres), size=n)] + draw.normal(size=(n, centres.shape[1])) * 0.6
    far = draw.random(n) < stray
    x[far] = where + draw.uniform(-60, 60, size=(far.sum(), centres.shape[1]))
    return x


def test_chunks_with_compression(spark, scratch):
    draw = np.random.default_rng(11)
    centres = draw.uniform(-20, 20, size=(4, 3))
    x = np.concatenate([blobs(draw, 450, centres, 400 * c, 0.05 if c == 3 else 0.35) for c in range(4)])
    chunks = [{(i, 0): x[i] for i in range(450 * c, 450 * c + 450)} for c in range(4)]
    want, compressions = plain_bfr(chunks, k=2)
    assert compressions >= 1 and -1 in want.values() and len(set(want.values())) > 3
    rows = [(i, i // 450, x[i].tolist()) for i in range(1800)]
    points = spark.createDataFrame(rows, "point_id bigint, chunk_id int, features array<double>")
    state = run_chunks(spark, points, BfrParams(k=2, dim=3), f"{scratch}/run")
    assert {r.point_id: r.cluster_id for r in finalize(spark, state)[1].collect()} == {i: c for (i, _), c in want.items()}


def test_rounds_routed_in_slices_end_like_single_rounds(spark, scratch, monkeypatch):
    monkeypatch.setattr(bfr_routing, "SLICE_ROWS", 60)
    draw = np.random.default_rng(13)
    centres = draw.uniform(-20, 20, size=(4, 3))
    sizes = [300, 20, 30, 25, 200, 10, 15, 40, 35, 150, 5, 45]
    ends = np.cumsum(sizes)
    x = np.concatenate([blobs(draw, n, centres, 400 * c, 0.1) for c, n in enumerate(sizes)])
    chunks = [{(i, 0): x[i] for i in range(end - n, end)} for n, end in zip(sizes, ends)]
    want, _ = plain_bfr(chunks, k=2)
    rows = [(i, int(np.searchsorted(ends, i, side="right")), x[i].tolist()) for i in range(len(x))]
    points = spark.createDataFrame(rows, "point_id bigint, chunk_id int, features array<double>")
    state = run_chunks(spark, points, BfrParams(k=2, dim=3), f"{scratch}/run")
    assert [r[0] for r in state.report] == list(range(1, 13))
    assert {r.point_id: r.cluster_id for r in finalize(spark, state)[1].collect()} == {i: c for (i, _), c in want.items()}


def test_sums_of_a_slice_do_not_depend_on_its_batches():
    draw = np.random.default_rng(16)
    n = 900
    rows = pa.record_batch({
        "point_id": pa.array(range(n)), "version": pa.array([0] * n, pa.int32()),
        "features": pa.array(draw.normal(size=(n, 2)).tolist()), "step": pa.array([i // 300 for i in range(n)]),
        "slice": pa.array([4] * n)})
    kernel = bfr_routing._slice_kernel({4: ({0: (100, [0.0, 0.0], [150.0, 150.0])}, {})}, 2 * 2**0.5, 2, False)
    whole, dealt = ([b.to_pylist() for b in kernel(rows.slice(i, size) for i in range(0, n, size))] for size in (n, 7))
    assert len(whole) == 3 and whole == dealt


def test_rounds_routed_together_are_limited_by_their_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(bfr_routing, "SLICE_ROWS", 50)
    monkeypatch.setattr(bfr_routing, "SLICES_AT_ONCE", 2)
    together = []
    whole = bfr_routing.RoutedSteps.__init__

    def counting(self, data, sizes, *more):
        together.append(sum(sizes.values()))
        whole(self, data, sizes, *more)

    monkeypatch.setattr(bfr_routing.RoutedSteps, "__init__", counting)
    draw = np.random.default_rng(15)
    rows = [(i, i // 40, draw.normal(size=2).tolist()) for i in range(280)]
    points = spark.createDataFrame(rows, "point_id bigint, chunk_id int, features array<double>")
    state = run_chunks(spark, points, BfrParams(k=2, dim=2, rs_per_cluster=1000), f"{scratch}/run")
    assert together == [80, 80, 80] and [r[0] for r in state.report] == list(range(1, 8))


def test_more_chunks_take_hardly_more_jobs(spark, scratch):
    draw = np.random.default_rng(14)
    jobs = []
    for n in (20, 40):
        rows = [(i, i // 20, draw.normal(size=2).tolist()) for i in range(20 * n)]
        points = spark.createDataFrame(rows, "point_id bigint, chunk_id int, features array<double>")
        spark.sparkContext.setJobGroup(f"chunks-{n}", "chunks")
        run_chunks(spark, points, BfrParams(k=2, dim=2, rs_per_cluster=1000), f"{scratch}/{n}")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chunks-{n}")))
    assert jobs[0] > 0 and jobs[1] - jobs[0] < 20


def test_corrections_end_with_the_label_of_their_last_day(spark, scratch):
    draw = np.random.default_rng(12)
    centres = draw.uniform(-20, 20, size=(4, 3))
    days, rows = [], []
    for day in range(5):
        # Ids return on later days with another vector; some of the vectors are the same.
        x = blobs(draw, 350, centres, 400 * day)
        ids = draw.choice(900, size=350, replace=False).tolist()
        x[:20] = x[20]
        days.append({(i, day): v for i, v in zip(ids, x)})
        when = START + dt.timedelta(days=day)
        rows += [(i, "s", when, when + dt.timedelta(minutes=5), v.tolist()) for i, v in zip(ids, x)]
        rows += [(i, "s", when, when, [0.0] * 3) for i in ids[:40]]  # superseded the same day
        rows += [(9000, "s", when, when, [float(side)] * 3) for side in (0, 1)]  # contradicts itself
    want, compressions = plain_bfr(days, k=2)
    assert compressions >= 1
    schema = "point_id bigint, source string, sent_at timestamp_ntz, arrived_at timestamp_ntz, features array<double>"
    params = BfrParams(k=2, dim=3, returning_ids=True)
    for part in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    rounds.bfr_days(stream_dir(spark, f"{scratch}/feed"), f"{scratch}/job", params, max_rounds=2)
    early = rounds.latest_labels(spark, f"{scratch}/job")
    assert early.agg({"day": "max"}).first()[0] == (START + dt.timedelta(days=1)).date()
    rounds.bfr_days(stream_dir(spark, f"{scratch}/feed"), f"{scratch}/job", params)
    found = {r.point_id: (r.day, r.cluster_id) for r in rounds.latest_labels(spark, f"{scratch}/job").collect()}
    last = {i: day for i, day in sorted(want)}
    assert found == {i: ((START + dt.timedelta(days=day)).date(), want[i, day]) for i, day in last.items()}
