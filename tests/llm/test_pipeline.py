"""The corpus pipeline on a sample table."""

from pyspark.sql import functions as F

import corpus_pipeline
from vectorfold.llm.common import save


def test_every_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = save(stage(spark, docs, folder), name)
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes[1] <= sizes[0] and sizes[2] < sizes[1] and sizes[3] == sizes[2] and sizes[5] == sizes[4]


def test_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = save(stage(spark, docs, folder), name)
        assert docs.count() == 0


def test_languages_are_set_and_unlabelled_tables_kept(spark):
    # Invented sentences, one with a wrong label.
    english, german = "the cat and the dog were in the house", "der hund und die katze sind nicht in dem haus"
    rows = [(english, "en")] * 5 + [(german, "de")] * 5 + [(f"{german} gewesen", "en"), (english, None), (None, "en"), ("123 !?", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.text, r.lang) for r in found) == sorted([(english, "en")] * 6 + [(german, "de")] * 5 + [(f"{german} gewesen", "de")])
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert [r.lang for r in corpus_pipeline.keep_known_languages(spark, bare, "").collect()] == [None] * 12


def test_cuts_keep_replacement_characters_and_split_none(spark):
    # Invented texts; "é" and "è" share their first byte, so the repeat ends within them.
    passage = "".join(chr(0x4E00 + i) for i in range(200))
    texts = [f"one \ufffd {passage}é end", f"two {passage}è end", "plain \ufffd text"]
    docs = save(spark.createDataFrame([(t, 0) for t in texts], "text string, n_chars bigint"), "texts")
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted((r.text, r.n_chars) for r in found) == [("one \ufffd end", 9), ("plain \ufffd text", 12), ("two end", 7)]
