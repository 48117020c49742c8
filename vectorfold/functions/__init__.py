"""Column expressions shared by every job."""

from vectorfold.functions.vectors import (
    describe_summary,
    distance_to,
    gate_nearest,
    hof_distance,
    invalid_vector_reason,
    is_finite_number,
    nearest_centroid,
    seed_hash,
    valid_vector,
    with_gate,
)
