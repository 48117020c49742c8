"""Jobs compared with DuckDB SQL over the same tables at sf0.01."""

import math
import os

import duckdb
import pytest

from vectorfold.plans import labels, lines, models, streams, vectors

TABLES = ["feature_vectors", "vector_lines", "chunk_files", "prior_labels", "saved_centroids"]

CASES = [
    (vectors.latest_valid_vectors, vectors.LATEST_VALID_VECTORS_SQL),
    (vectors.invalid_vector_rows, vectors.INVALID_VECTOR_ROWS_SQL),
    (vectors.hash_sample_split, vectors.HASH_SAMPLE_SPLIT_SQL),
    (labels.read_label_files, labels.READ_LABEL_FILES_SQL),
    (labels.run_contingency, labels.RUN_CONTINGENCY_SQL),
    (labels.renumber_by_min_id, labels.RENUMBER_BY_MIN_ID_SQL),
    (lines.chunk_order, lines.CHUNK_ORDER_SQL),
    (models.nearest_saved_centroid, models.NEAREST_SAVED_CENTROID_SQL),
    (vectors.dimension_profile, vectors.DIMENSION_PROFILE_SQL),
    (models.centroid_distances, models.CENTROID_DISTANCES_SQL),
    (models.moved_between_models, models.MOVED_BETWEEN_MODELS_SQL),
    (models.model_drift_match, models.MODEL_DRIFT_MATCH_SQL),
    (models.source_cluster_mix, models.SOURCE_CLUSTER_MIX_SQL),
    (models.distance_outliers_top100, models.DISTANCE_OUTLIERS_TOP100_SQL),
    (labels.label_summaries, labels.LABEL_SUMMARIES_SQL),
    (labels.label_centroids, labels.LABEL_CENTROIDS_SQL),
    (labels.describe_label_clusters, labels.DESCRIBE_LABEL_CLUSTERS_SQL),
    (labels.best_match_between_runs, labels.BEST_MATCH_BETWEEN_RUNS_SQL),
    (labels.adjusted_rand_index_runs, labels.ADJUSTED_RAND_INDEX_RUNS_SQL),
    (labels.labels_merge_runs, labels.LABELS_MERGE_RUNS_SQL),
    (labels.mahalanobis_gate_assign, labels.MAHALANOBIS_GATE_ASSIGN_SQL),
    (labels.route_ds_cs_rs, labels.ROUTE_DS_CS_RS_SQL),
    (labels.prior_label_centroid_classifier, labels.PRIOR_LABEL_CENTROID_CLASSIFIER_SQL),
    (lines.parse_point_lines, lines.PARSE_POINT_LINES_SQL),
    (lines.invalid_point_lines, lines.INVALID_POINT_LINES_SQL),
    (lines.repeated_line_ids, lines.REPEATED_LINE_IDS_SQL),
    (lines.lines_to_point_table, lines.LINES_TO_POINT_TABLE_SQL),
    (lines.chunk_ingest_report, lines.CHUNK_INGEST_REPORT_SQL),
    (streams.stream_assign_saved_model, streams.STREAM_ASSIGN_SAVED_MODEL_SQL),
    (streams.stream_drop_redeliveries, streams.STREAM_DROP_REDELIVERIES_SQL),
    (streams.stream_hourly_cluster_counts, streams.STREAM_HOURLY_CLUSTER_COUNTS_SQL),
    (streams.stream_late_rows_by_source, streams.STREAM_LATE_ROWS_BY_SOURCE_SQL),
    (streams.stream_daily_centroid_drift, streams.STREAM_DAILY_CENTROID_DRIFT_SQL),
    (streams.vectors_current_upsert_stream, streams.VECTORS_CURRENT_UPSERT_STREAM_SQL),
    (streams.stream_cluster_summaries_upsert, streams.STREAM_CLUSTER_SUMMARIES_UPSERT_SQL),
    (streams.stream_gate_outlier_days, streams.STREAM_GATE_OUTLIER_DAYS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    # Sort on values rounded coarsely, then compare with a tolerance.
    return sorted((tuple(r) for r in rows), key=lambda r: repr(_norm(r)))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    want = _rows(rel.fetchall())
    df = job(spark, folder).select(*rel.columns)
    got = _rows([tuple(r) for r in df.collect()])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _close(tuple(g), tuple(w)), (g, w)
