"""The training-data jobs over a folder of tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfold.functions.vectors import is_finite_number
from vectorfold.llm import language_id
from vectorfold.llm.ann_search import nearest_neighbours
from vectorfold.llm.common import WORD, save, training_row
from vectorfold.llm.embedding_dedup import near_duplicate_vectors
from vectorfold.llm.license_scan import scan_licenses
from vectorfold.llm.lm_scoring import score_documents
from vectorfold.llm.mixing import mix_sources
from vectorfold.llm.ranked_search import rank_documents
from vectorfold.llm.secret_scan import CERTAIN, scan_secrets
from vectorfold.llm.sharding import shuffle_into_shards
from vectorfold.llm.simhash_dedup import near_duplicate_groups
from vectorfold.llm.suffix_dedup import remove_repeats
from vectorfold.llm.tokens import encode_documents
from vectorfold.llm.vectors import by_length, numbered_vectors
from vectorfold.llm.whitening import fit_whitening, whiten
from vectorfold.session import read_table

MODEL_FILE = "piece_bpe_32k.model"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most 3 bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with digests of the ids, the decoded text and the pieces' places in the source."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = encode_documents(read_table(spark, folder, "documents"), model, spans=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("ends", 256).alias("ends_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of one label with a cosine similarity of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents at random into 16 shards of equally many rows."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(rows).select(
        "*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_words(text: str = "text"):
    """Number of words; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def seeded_order(seed: int = 42):
    return F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit(""))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", document_words().alias("words"), seeded_order().alias("order")
    )
    mixed = mix_sources(docs, F.array("source"), F.col("words"), F.col("order"))
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "row.source"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and clauses found in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that recur."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "repeats.n_bytes",
        "repeats.n_removed",
        "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from a model of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    trains = training_row(F.col("doc_id"), 4, 2)
    model = language_id.fit(docs.where(trains))
    return language_id.predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (~trains).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_spans"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    return score_documents(read_table(spark, folder, "documents"), training_row(F.col("doc_id"), 10, 0))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a source is an owner, each of its documents a repository."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    found = scan_secrets(docs, "text", F.col("source"), F.col("doc_id"))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda test: F.size(F.filter("secrets", test)).cast("bigint")
    return found.select(
        "doc_id",
        *(count(lambda s: s["kind"] == kind).alias(f"n_{kind}") for kind in CERTAIN),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*CERTAIN))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding, on a grid of 1/64."""
    grid = F.transform("vector", lambda c: F.floor(c * 64) + 1_000_000)
    named = numbered_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    usable = named.where((F.size("vector") > 0) & F.forall("vector", is_finite_number))
    rows = save(usable.select(F.col("key").alias("vec_id"), grid.alias("x")), "grid")
    parts = []
    for own in by_length(rows, "x"):
        model = fit_whitening(own)
        shares = F.array(*(F.lit(float(v / model.total)) for v in model.values))
        found = whiten(own, model).select("*", F.posexplode("whitened").alias("at", "coordinate"))
        parts.append(found.select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
            F.col("coordinate").alias("whitened"), shares[F.col("at")].alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        ))
    kinds = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return reduce(DataFrame.union, parts, spark.createDataFrame([], kinds))
