"""Chunk files of headerless ``id,x1,...,xd`` lines.

A directory of chunk files is the input of both classic jobs.  The lines are
validated with built-in string functions (split, trim, regular expressions,
casts), so parsing runs inside the scan's generated code and every bad line
is kept, with its file and number, for quarantine.

A valid line, after dropping one trailing carriage return, has ``1 + dim``
comma-separated fields, each trimmed of spaces: an integer id that fits in 64
bits, then ``dim`` finite ASCII decimal or exponent numbers.  Each number
becomes the double nearest to its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorfold.functions.vectors import is_finite_number
from vectorfold.session import stored_copy

# Coordinates per line in the chunk files.
LINE_DIM = 6

# An integer id: optional sign, ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal or exponent number in ASCII: no nan, inf, hex or Unicode digits.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files in ``path``: ``file_name, line_no, line``.

    ``line_no`` is the place in the file, the start of the block that was read
    and the row within it.  It puts lines in order however files are split.
    Only a newline ends a line; Spark skips names that begin with ``_`` or ``.``.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), place.alias("line_no"), F.col("value").alias("line"))


def _fields(line: Column) -> Column:
    stripped = F.regexp_replace(line, r"\r\z", "")
    return F.transform(F.split(stripped, ",", -1), lambda f: F.trim(f))


def parse_lines(lines: DataFrame, dim: int = LINE_DIM) -> DataFrame:
    """Every line with ``valid``, and for valid lines ``point_id`` and ``features``."""
    parsed = lines.withColumn("_f", _fields(F.col("line")))
    f = F.col("_f")
    as_id = F.expr("try_cast(_f[0] AS BIGINT)")
    id_ok = f[0].rlike(INTEGER_TEXT) & as_id.isNotNull()
    nums_ok = F.forall(F.slice(f, 2, dim),
                       lambda v: v.rlike(NUMBER_TEXT) & is_finite_number(v.cast("double")))
    valid = (F.size(f) == 1 + dim) & id_ok & nums_ok
    return parsed.select(
        *lines.columns,
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, as_id).alias("point_id"),
        F.when(valid, F.transform(F.slice(f, 2, dim), lambda v: v.cast("double"))).alias("features"),
    )


def valid_lines(lines: DataFrame, dim: int = LINE_DIM) -> DataFrame:
    """``file_name, line_no, point_id, features`` of every valid line."""
    return parse_lines(lines, dim).filter("valid").select("file_name", "line_no", "point_id", "features")


def invalid_lines(lines: DataFrame, dim: int = LINE_DIM) -> DataFrame:
    """``file_name, line_no, line`` of every invalid line, text as stored."""
    return parse_lines(lines, dim).filter(~F.col("valid")).select("file_name", "line_no", "line")


def chunk_table(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The chunks in the order the one-pass job consumes them.

    Entries whose name starts with ``_`` or ``.`` (markers, checksums) and
    entries without lines are skipped; the rest are numbered from 1 in byte
    order of the name, so ``data10.txt`` precedes ``data2.txt``.  The line
    counts come from one aggregation of the lines by file (map-side combined);
    the numbering is a window over the short list of files.
    """
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    kept = files.filter(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
    w = Window.orderBy("file_name")
    return kept.join(counts, "file_name").select(
        F.row_number().over(w).cast("int").alias("chunk_id"),
        "file_name", "n_lines", "modified_at",
    )


def chunk_numbers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_name, chunk_id)`` of the kept chunks, computed once and stored."""
    return stored_copy(chunk_table(files, lines).select("file_name", "chunk_id"), "chunks")


def point_table(parsed: DataFrame, order: list[str]) -> DataFrame:
    """One row per id: the valid line that comes last by ``order``.

    One aggregation keyed by id, with the winner chosen by ``max`` of a struct
    led by the ordering columns.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], F.col("features"))).alias("w")
    out = parsed.filter("valid").groupBy("point_id").agg(best)
    return out.select("point_id", *[F.col(f"w.{c}").alias(c) for c in order], F.col("w.features").alias("features"))


def ingest_report(parsed_with_chunks: DataFrame) -> DataFrame:
    """Per chunk: lines, invalid lines, superseded valid lines and points kept.

    Only aggregations, each combined map-side: the winning line per id (so an
    id repeated on many lines never funnels its lines into one task), the
    winners per chunk, and the line counts per chunk.  Superseded lines are
    the valid lines that did not win.
    """
    winners = (
        parsed_with_chunks.filter("valid")
        .groupBy("point_id").agg(F.max(F.struct("chunk_id", "line_no")).alias("w"))
        .groupBy(F.col("w.chunk_id").alias("chunk_id")).agg(F.count(F.lit(1)).alias("n_points"))
    )
    per_all = parsed_with_chunks.groupBy("chunk_id", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if("valid").alias("n_valid"),
    )
    n_points = F.coalesce("n_points", F.lit(0))
    return per_all.join(winners, "chunk_id", "left").select(
        "chunk_id", "file_name", "n_lines", "n_invalid",
        (F.col("n_valid") - n_points).alias("n_superseded"),
        n_points.alias("n_points"),
    )
