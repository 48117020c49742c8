"""SentencePiece ids, spans and decoded texts for whole document tables."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfold.llm import sentencepiece_model
from vectorfold.llm.common import text_slices


def encode_documents(
    docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", spans: bool = False
) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``key``, ``ids`` (packed little-endian unsigned 32-bit integers,
    begin and end ids included), ``decoded`` and, with ``spans``, ``ends`` (packed
    alike): the byte of the original text where each piece ends; it begins where
    the last one ended.  A null
    text counts as empty.  Rows are neither dropped nor merged, and only
    ``key`` and ``text`` are read.

    The driver reads the model file (below 1 MB) and ships its bytes with the
    task, so executors need no copy of the file.
    """
    data = Path(model_path).read_bytes()
    kind = docs.schema[key].dataType.simpleString()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece_model.load(data)
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = [model.encode(t) for t in texts]
            out = [batch.column("key"), pa.array(ids, pa.binary()), pa.array(map(model.decode, ids), pa.string())]
            if spans:
                out.append(pa.array(map(model.span_ends, texts, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(out, names=["key", "ids", "decoded", "ends"][: len(out)])

    schema = f"key {kind}, ids binary, decoded string" + ", ends binary" * spans
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(coded, schema).withColumnRenamed("key", key)
