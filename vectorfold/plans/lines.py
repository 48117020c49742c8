"""Jobs over the chunk directory: validation, ordering, ingestion, k-means."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorfold.operators.kmeans import kmeans
from vectorfold.session import join_small, read_table, scratch_path, stored_copy, writer_by_folder
from vectorfold.sources.labels import write_single_json_object
from vectorfold.sources.lines import (
    LINE_DIM, chunk_numbers, chunk_table, ingest_report, invalid_lines, parse_lines, point_table, read_line_files,
    valid_lines,
)


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vector_lines")


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chunk_files")


def parse_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed points, one row per valid line, before any deduplication."""
    return valid_lines(lines(spark, folder))


def invalid_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that is not a valid point, as stored, for quarantine."""
    return invalid_lines(lines(spark, folder))


def chunk_order(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk files numbered in the order the one-pass job reads them."""
    return chunk_table(files(spark, folder), lines(spark, folder))


def repeated_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on more than one valid line, and the line the one-vector rule keeps."""
    v = valid_lines(lines(spark, folder))
    return (
        v.groupBy("point_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("features").alias("n_vectors"),
            F.max(F.struct("file_name", "line_no")).alias("kept"),
        )
        .filter(F.col("n_lines") >= 2)
        .select("point_id", "n_lines", "n_vectors",
                F.col("kept.file_name").alias("kept_file"),
                F.col("kept.line_no").alias("kept_line_no"))
    )


def parsed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the kept chunk files, parsed, with its chunk number."""
    ls = lines(spark, folder)
    return join_small(parse_lines(ls), chunk_numbers(files(spark, folder), ls), "file_name")


def ingest_chunks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Ingest the chunk directory, given as tables, into ``out``."""
    return write_points(parsed_chunks(spark, folder), out)


def ingest_text_folder(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Ingest a folder of text files into ``out``, numbered in order of their names."""
    raw = read_line_files(spark, path)
    number = F.row_number().over(Window.orderBy("file_name")).cast("int")
    chunks = stored_copy(raw.select("file_name").distinct().select("file_name", number.alias("chunk_id")), "chunks")
    return write_points(join_small(parse_lines(raw), chunks, "file_name"), out)


def write_points(parsed: DataFrame, out: str) -> DataFrame:
    """Write a point table partitioned by chunk (per id the last valid line by
    chunk and line number) and a quarantine table of invalid lines.  Returns
    the point table as written."""
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = point_table(parsed, ["chunk_id", "line_no"])
        writer_by_folder(kept, "chunk_id", "point_id").parquet(f"{out}/points")
        parsed.filter(~F.col("valid")).select("file_name", "line_no", "line") \
            .write.parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return parsed.sparkSession.read.parquet(f"{out}/points")


def lines_to_point_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean point table with a chunk number, bad lines quarantined."""
    pts = ingest_chunks(spark, folder, scratch_path(spark, "point_table"))
    return pts.select("point_id", F.col("chunk_id").cast("int"), "line_no", "features")


def chunk_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per chunk: lines, invalid, superseded and kept points."""
    return ingest_report(parsed_chunks(spark, folder))


def kmeans_chunk_files(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The standalone k-means job end to end over the chunk directory.

    Validates every line (rejects go to a quarantine table), keeps the last
    valid line per id by file name and line number, clusters with k = 5 and
    writes the labels as one JSON object in id order.  Returns the labels.
    """
    out = scratch_path(spark, "kmeans_chunk_files")
    parsed = parse_lines(lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    parsed.filter(~F.col("valid")).select("file_name", "line_no", "line") \
        .write.parquet(f"{out}/quarantine")
    pts = point_table(parsed, ["file_name", "line_no"]).select("point_id", "features")
    pts.write.parquet(f"{out}/points")
    parsed.unpersist()
    pts = spark.read.parquet(f"{out}/points")
    result, _ = kmeans(pts, k, LINE_DIM)
    labels = pts.select("point_id", result.assign("features")["cluster_id"].alias("cluster_id"))
    write_single_json_object(labels, f"{out}/labels")
    return labels


# Expected result in DuckDB SQL over the same tables (views named after them).

CHUNK_ORDER_SQL = """
WITH c AS (SELECT file_name, count(*) AS n_lines FROM vector_lines GROUP BY file_name)
SELECT CAST(row_number() OVER (ORDER BY f.file_name) AS INTEGER) AS chunk_id, f.file_name, c.n_lines,
       f.modified_at
FROM chunk_files f JOIN c ON f.file_name = c.file_name
WHERE NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')
"""

# Every line with its trimmed fields and whether it is a valid point line.
_PARSED_LINES_SQL = r"""
SELECT file_name, line_no, line, f,
       coalesce(len(f) = 7
                AND regexp_full_match(f[1], '[+-]?[0-9]+')
                AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                AND list_bool_and(list_transform(f[2:7], lambda v:
                      regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      AND coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false))), false) AS valid
FROM (SELECT file_name, line_no, line,
             list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda v: trim(v, ' ')) AS f
      FROM vector_lines)
"""

PARSE_POINT_LINES_SQL = f"""
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS point_id,
       list_transform(f[2:7], lambda v: CAST(v AS DOUBLE)) AS features
FROM ({_PARSED_LINES_SQL}) WHERE valid
"""

INVALID_POINT_LINES_SQL = f"SELECT file_name, line_no, line FROM ({_PARSED_LINES_SQL}) WHERE NOT valid"

REPEATED_LINE_IDS_SQL = f"""
SELECT point_id, count(*) AS n_lines, count(DISTINCT features) AS n_vectors,
       arg_max(file_name, (file_name, line_no)) AS kept_file, max((file_name, line_no))[2] AS kept_line_no
FROM ({PARSE_POINT_LINES_SQL}) GROUP BY point_id HAVING count(*) >= 2
"""

_CHUNK_LINES_SQL = f"""
SELECT c.chunk_id, l.* FROM ({_PARSED_LINES_SQL}) l JOIN ({CHUNK_ORDER_SQL}) c ON l.file_name = c.file_name
"""

LINES_TO_POINT_TABLE_SQL = f"""
SELECT CAST(f[1] AS BIGINT) AS point_id,
       arg_max(chunk_id, (chunk_id, line_no)) AS chunk_id,
       arg_max(line_no, (chunk_id, line_no)) AS line_no,
       arg_max(list_transform(f[2:7], lambda v: CAST(v AS DOUBLE)), (chunk_id, line_no)) AS features
FROM ({_CHUNK_LINES_SQL}) WHERE valid GROUP BY CAST(f[1] AS BIGINT)
"""

CHUNK_INGEST_REPORT_SQL = f"""
WITH l AS ({_CHUNK_LINES_SQL}),
w AS (SELECT CAST(f[1] AS BIGINT) AS point_id, max((chunk_id, line_no)) AS win FROM l WHERE valid GROUP BY 1),
m AS (SELECT l.chunk_id, l.file_name, l.valid,
             l.valid AND (l.chunk_id, l.line_no) <> w.win AS superseded
      FROM l LEFT JOIN w ON l.valid AND TRY_CAST(l.f[1] AS BIGINT) = w.point_id)
SELECT chunk_id, file_name, count(*) AS n_lines, count(*) FILTER (WHERE NOT valid) AS n_invalid,
       count(*) FILTER (WHERE superseded) AS n_superseded,
       count(*) FILTER (WHERE valid AND NOT superseded) AS n_points
FROM m GROUP BY chunk_id, file_name
"""
