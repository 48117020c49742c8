"""Saved centroid models.

A model is usually a handful of rows, one per centre, so it is resolved in Spark
and then collected to the driver, where the assignment kernels fold it into the
plan as literals.  ``operators.assign.assign_stored`` takes a model of any size
as a table instead.  Where a model repeats a cluster id, the row saved last
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorfold.functions.vectors import valid_vector


def latest_centres(saved: DataFrame) -> DataFrame:
    """Per (model_name, cluster_id), the row with the latest ``trained_at``."""
    w = Window.partitionBy("model_name", "cluster_id").orderBy(F.col("trained_at").desc())
    return (
        saved.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def usable_model_names(saved: DataFrame, dim: int) -> DataFrame:
    """Models whose every saved row holds a finite centre of length ``dim``."""
    ok = valid_vector(F.col("centroid"), dim)
    return (
        saved.groupBy("model_name")
        .agg(F.min(F.when(ok, 1).otherwise(0)).alias("ok"))
        .filter(F.col("ok") == 1)
        .select("model_name")
    )


def load_model(saved: DataFrame, model_name: str) -> dict[int, list[float]]:
    """Centres of one model as ``{cluster_id: centre}``."""
    rows = latest_centres(saved.filter(F.col("model_name") == model_name)).select("cluster_id", "centroid").collect()
    model = {int(r.cluster_id): [float(v) for v in r.centroid] for r in rows}
    if not model:
        raise ValueError(f"no saved model named {model_name!r}")
    return model


def load_usable_models(saved: DataFrame, dim: int) -> dict[str, dict[int, list[float]]]:
    """All usable models as ``{model_name: {cluster_id: centre}}``."""
    usable = latest_centres(saved).join(usable_model_names(saved, dim), "model_name", "left_semi")
    models: dict[str, dict[int, list[float]]] = {}
    for r in usable.select("model_name", "cluster_id", "centroid").collect():
        models.setdefault(r.model_name, {})[int(r.cluster_id)] = [float(v) for v in r.centroid]
    return models
