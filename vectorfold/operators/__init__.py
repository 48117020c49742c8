"""Reusable clustering operators over DataFrames of points."""
