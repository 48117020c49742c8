"""Inputs shared by the jobs over the typed vector table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfold.session import read_table
from vectorfold.sources.feature_vectors import VECTOR_DIM, current_points
from vectorfold.sources.models import load_model

DIM = VECTOR_DIM
# The production model every monitoring job scores against.
CURRENT_MODEL = "fleet-2026-03"
PREVIOUS_MODEL = "fleet-2026-02"
# The two earlier runs whose label files are kept.
OLDER_RUN = "labels-2026-03-15"
NEWER_RUN = "labels-2026-03-22"
# Points measured from this time on are scored by the early-fitted model.
LATE_CUTOFF = dt.datetime(2026, 3, 20)
# Points arriving from this time on are routed against the kept runs.
ROUTE_CUTOFF = dt.datetime(2026, 3, 22)


def wall_time(moment: dt.datetime) -> Column:
    """A literal without time zone, so that the session's zone does not shift it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_vectors")


def points(spark: SparkSession, folder: str) -> DataFrame:
    """The current points: one latest valid vector per point id."""
    return current_points(vectors(spark, folder))


def saved(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_centroids")


def current_model(spark: SparkSession, folder: str) -> dict[int, list[float]]:
    return load_model(saved(spark, folder), CURRENT_MODEL)
