"""Pipelines built from the operators: inventory warehouse, reports,
geography catalogue, monthly summary and corrections."""
