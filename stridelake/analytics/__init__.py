"""Analytical queries on the marts: cohort trends, per-user histories and sketches."""
