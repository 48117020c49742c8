"""Turn a table of raw documents into token ids for training.

``run(spark, folder)`` applies ``STAGES`` in turn to the table ``documents`` in
``folder``.  Each stage gets all rows that the last one kept and is stored in
the shared checkpoint folder before the next begins.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfold.llm import language_id
from vectorfold.llm.common import number_rows, save
from vectorfold.llm.mixing import mix_sources
from vectorfold.llm.queries import MODEL_FILE, document_words, seeded_order
from vectorfold.llm.simhash_dedup import near_duplicate_groups
from vectorfold.llm.suffix_dedup import remove_repeats
from vectorfold.llm.tokens import encode_documents
from vectorfold.session import join_small, read_table


# Passages of 50 words are seldom shorter.
PASSAGE_BYTES = 240


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are null or have no letters and set ``lang`` to the predicted language.

    Without any labelled text there is nothing to predict from, and ``lang`` stays as it is.
    """
    predicted = F.nullif("lang_pred", F.lit(language_id.UNKNOWN))
    rows = docs.select(F.struct("*").alias("row"), "text", "lang")
    found = language_id.predict_languages(rows, language_id.fit(docs))
    found = found.where(predicted.isNotNull() | F.col("text").rlike(r"\p{L}"))
    changed = {"lang": F.coalesce(predicted, "lang")}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group with fingerprints at most 3 bits apart."""
    rows = number_rows(docs, "documents")
    groups = near_duplicate_groups(rows.select("at", "row.text"), key="at")
    others = save(groups.where("at != component_id").select("at"), "near_copies")
    return join_small(rows, others, "at", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that recur; a character cut in two goes whole."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = remove_repeats(rows, length=PASSAGE_BYTES, whole_characters=True)
    text = F.col("repeats.kept").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source weight; one taken twice gives two rows."""
    sized = docs.select(F.struct("*").alias("doc"), "source", document_words().alias("words"), seeded_order().alias("order"))
    mixed = mix_sources(sized, F.array("source"), F.col("words"), F.col("order"))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.doc.*")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and their ends in the text (packed, 4 bytes each), their number and the text they decode to."""
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), spans=True)
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name)
    return docs
