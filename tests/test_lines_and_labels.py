"""Chunk-line parsing, chunk order and label-file round trips."""

import glob
import json
import os

from vectorfold.sources.labels import read_json_object_lines, resolve_labels, write_json_object
from vectorfold.sources.lines import chunk_table, parse_lines


def test_parse_lines(spark):
    # Made-up lines covering each way a line can be malformed.
    lines = [
        ("f", 1, "7,1.5,-2,1e3"),
        ("f", 2, " 8 , +1.5 ,1.5000, 1.5e0\r"),
        ("f", 3, "id,x1,x2,x3"),
        ("f", 4, ""),
        ("f", 5, "1.0,2,3,4"),
        ("f", 6, "8,1,,3"),
        ("f", 7, "8,1,nan,3"),
        ("f", 8, "8,1,inf,3"),
        ("f", 9, "9,1,2"),
        ("f", 10, "99999999999999999999,1,2,3"),
        ("f", 11, "10,−1,2,3"),
        ("f", 12, "11,1e999,2,3"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.point_id, r.features) for r in parse_lines(df, 3).filter("valid").collect()}
    assert got == {1: (7, [1.5, -2.0, 1000.0]), 2: (8, [1.5, 1.5, 1.5])}


def test_chunk_order_is_byte_order_and_skips_entries(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    files = spark.createDataFrame(
        [("data1.txt", 1, t), ("data2.txt", 1, t), ("data10.txt", 1, t), ("_SUCCESS", 0, t),
         ("data3.txt", 0, t), (".data1.txt.crc", 1, t)],
        "file_name string, size_bytes bigint, modified_at timestamp_ntz")
    lines = spark.createDataFrame(
        [("data1.txt", 1, "1,2"), ("data2.txt", 1, "2,3"), ("data10.txt", 1, "3,4"), ("data10.txt", 2, "")],
        "file_name string, line_no bigint, line string")
    got = [(r.chunk_id, r.file_name, r.n_lines) for r in chunk_table(files, lines).orderBy("chunk_id").collect()]
    assert got == [(1, "data1.txt", 1), (2, "data10.txt", 2), (3, "data2.txt", 1)]


def test_label_object_round_trip(spark, scratch):
    # Made-up label-file entries, one key written twice.
    entries = spark.createDataFrame(
        [("r", 0, "10", 1), ("r", 1, "2", -1), ("r", 2, "2", 3), ("r", 3, "7", 0), ("s", 0, "5", 4)],
        "run_name string, file_pos bigint, point_key string, cluster_id int")
    labels = resolve_labels(entries)
    path = os.path.join(scratch, "objects")
    write_json_object(labels.repartition(3), path)
    for run, want in (("r", {"2": 3, "7": 0, "10": 1}), ("s", {"5": 4})):
        parts = sorted(glob.glob(os.path.join(path, f"run_name={run}", "part-*")))
        text = "".join(open(p).read() for p in parts)
        obj = json.loads(text)
        assert obj == want
        assert list(obj) == sorted(obj, key=int)
    back = read_json_object_lines(spark.read.text(path))
    assert sorted((r.run_name, r.point_id, r.cluster_id) for r in back.collect()) == [
        ("r", 2, 3), ("r", 7, 0), ("r", 10, 1), ("s", 5, 4)]
