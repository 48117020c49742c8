"""Streaming jobs: results do not depend on micro-batch boundaries or restarts."""

import datetime as dt
import os
import random

from vectorfold.operators.bfr import BfrParams, BfrState, finalize
from vectorfold.session import scratch_path
from vectorfold.sources.feature_vectors import current_points
from vectorfold.streaming import current as cur
from vectorfold.streaming import rounds
from vectorfold.streaming import vectors as sv

SCHEMA = ("point_id bigint, source string, sent_at timestamp_ntz, arrived_at timestamp_ntz, "
          "features array<double>")


def made_up_feed(seed=1, days=4, per_day=60):
    """Vectors around three centres over a few days, with repeats, corrections and bad rows."""
    rnd = random.Random(seed)
    centres = [[0.0] * 8, [30.0] * 8, [-30.0] + [10.0] * 7]
    rows, pid = [], 0
    start = dt.datetime(2026, 3, 1)
    for d in range(days):
        for i in range(per_day):
            pid += 1
            t = start + dt.timedelta(days=d, minutes=10 * i)
            c = centres[rnd.randrange(3)]
            vec = [float(v + rnd.randint(-2, 2)) for v in c]
            rows.append((pid, f"gw-{pid % 5}", t, t + dt.timedelta(seconds=5), vec))
        rows.append(rows[-1])                                  # exact re-delivery
        p, s, sent, arr, vec = rows[-3]
        rows.append((p, s, sent, arr + dt.timedelta(hours=1), [v + 1.0 for v in vec]))  # correction
        rows.append((pid + 1000, None, start, start, [float("nan")] * 8))               # bad row
    return rows


def write_files(spark, rows, folder, n_files):
    df = spark.createDataFrame(rows, SCHEMA)
    chunk = (len(rows) + n_files - 1) // n_files
    for i in range(n_files):
        part = rows[i * chunk:(i + 1) * chunk]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"f{i:03d}"))
    return df


def test_current_table_is_batch_independent(spark, scratch):
    rows = made_up_feed()
    src = os.path.join(scratch, "feed")
    static = write_files(spark, rows, src, 6)
    out = {}
    for files in (1, 100):
        path = scratch_path(spark, "current")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files) \
            .option("recursiveFileLookup", "true").parquet(src)
        cur.upsert_current(stream, f"{path}/table", f"{path}/ckpt", summaries_model={0: [0.0] * 8, 1: [30.0] * 8},
                           compact_every=2)
        out[files] = sorted(tuple(r) for r in cur.current_table(spark, f"{path}/table").collect())
        sums = {r.cluster_id: r.n for r in cur.latest_summaries(spark, f"{path}/table").collect()}
        assert sum(sums.values()) == len(out[files])
    want = sorted(tuple(r) for r in current_points(static).collect())
    assert out[1] == want and out[100] == want


def test_day_rounds_same_across_batches_and_restart(spark, scratch):
    rows = made_up_feed(seed=2)
    src = os.path.join(scratch, "feed")
    write_files(spark, rows, src, 5)
    params = BfrParams(k=3, dim=8, cs_factor=2)
    results = []
    for files, stop in ((1, None), (100, None), (100, 2)):
        path = scratch_path(spark, "bfr_days")

        def stream():
            return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files) \
                .option("recursiveFileLookup", "true").parquet(src)

        rounds.bfr_days(stream(), path, params, max_rounds=stop)
        if stop is not None:
            assert BfrState.load(spark, path).round_id == stop
            rounds.bfr_days(stream(), path, params)
        state = BfrState.load(spark, path)
        labels = sorted(tuple(r) for r in finalize(spark, state)[1].collect())
        results.append((labels, state.report))
    assert results[0] == results[1] == results[2]
    ids = {r[0] for r in results[0][0]}
    assert len(ids) == len(results[0][0])


def test_dedupe_keeps_each_distinct_row_once(spark, scratch):
    rows = made_up_feed(seed=3)
    src = os.path.join(scratch, "feed")
    static = write_files(spark, rows, src, 3)
    path = scratch_path(spark, "dedupe")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    sv.run_until_done(sv.start_files(sv.distinct_rows(stream), f"{path}/out", f"{path}/ckpt"))
    got = spark.read.parquet(f"{path}/out").select(*sv.ROW_COLUMNS)
    assert got.count() == static.distinct().count()
    assert got.exceptAll(static.distinct()).count() == 0
