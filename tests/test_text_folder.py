"""Reading points from a folder of text files. All lines are made up."""

from vectorfold.plans.lines import ingest_text_folder


def test_last_line_of_the_last_file_wins_however_files_are_split(spark, scratch):
    texts = {
        "data10.txt": "".join(f"{i % 50},{i},0,0,0,0,0\n" for i in range(500)),
        "data2.txt": "7,1,2,3,4,5,6\r\n7,9,2,3,4,5,6\nnot a point\n8,1,1,1\r,1,1,1\n",
        "empty.txt": "",
        "_marker": "1,5,5,5,5,5,5\n",
    }
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text)
    expected = {i: (1, 450.0 + i) for i in range(50)} | {7: (2, 9.0)}
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("1000", usual):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            out = f"{scratch}/_out{size}"
            rows = ingest_text_folder(spark, scratch, out).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
        assert {r.point_id: (r.chunk_id, r.features[0]) for r in rows} == expected
        assert spark.read.parquet(f"{out}/quarantine").count() == 2
