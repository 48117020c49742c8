"""Plan shape: assignment and k-means passes keep the points in place."""

from vectorfold.operators.assign import assign_nearest
from vectorfold.operators.kmeans import RUN, _RunState, with_nearest


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_does_not_shuffle(spark):
    df = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(10)], "point_id bigint, features array<double>")
    plan = _plan(assign_nearest(df, {0: [0.0, 0.0], 1: [5.0, 0.0]}))
    assert "Exchange" not in plan


def test_kmeans_pass_shuffles_only_partial_aggregates(spark):
    df = spark.createDataFrame([(None, i, [float(i), 0.0]) for i in range(10)],
                               f"{RUN} int, _id bigint, _x array<double>")
    model = {0: [0.0, 0.0], 1: [5.0, 0.0]}
    scored = with_nearest(df, "_x", {"_cur": {None: model}}, None)
    agg = scored.groupBy(RUN, "_cur.cluster_id").count()
    plan = _plan(agg)
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert _RunState(current=model).iterations == 0


def test_latest_row_aggregates_map_side(spark):
    import datetime as dt

    from vectorfold.sources.feature_vectors import current_points

    t = dt.datetime(2026, 3, 1)
    # Made-up rows: one point holds most of them.
    rows = [(1, "a", t, t + dt.timedelta(seconds=i), [float(i)] * 8) for i in range(50)]
    rows += [(i, "b", t, t, [1.0] * 8) for i in range(2, 10)]
    df = spark.createDataFrame(rows, "point_id bigint, source string, sent_at timestamp_ntz, "
                                     "arrived_at timestamp_ntz, features array<double>")
    plan = _plan(current_points(df))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")  # the partial step runs below the shuffle


def test_chunk_listing_reads_only_file_names(spark, scratch):
    import os

    from vectorfold.sources.lines import chunk_table

    path = os.path.join(scratch, "lines")
    spark.createDataFrame([("data1.txt", 1, "1,2")], "file_name string, line_no bigint, line string") \
        .write.parquet(path)
    files = spark.createDataFrame([("data1.txt", 4, None)], "file_name string, size_bytes bigint, modified_at timestamp_ntz")
    plan = _plan(chunk_table(files, spark.read.parquet(path)))
    scan = [ln for ln in plan.splitlines() if "FileScan" in ln][0]
    assert "ReadSchema: struct<file_name:string>" in scan


def test_model_table_path_matches_kernel(spark, monkeypatch):
    from vectorfold.operators import kmeans as km

    rows = [(i, [float(i % 7), float(i % 5)], f"g{i % 3}") for i in range(60)]
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>, g string")
    models = {"_n": {f"g{j}": {0: [0.0, 0.0], 1: [3.0, 3.0], 2: [6.0, 1.0]} for j in range(3)}}
    monkeypatch.setattr(km, "LITERAL_MAX_RUNS", 1)
    fast = {r.point_id: r._n.cluster_id for r in km.with_nearest(df, "features", models, "g").collect()}
    monkeypatch.setattr(km, "KERNEL_MAX_CENTRES", 0)
    table = {r.point_id: r._n.cluster_id for r in km.with_nearest(df, "features", models, "g").collect()}
    assert fast == table
