"""Materialized intermediate stages between the source tables and the feature tables. Each takes a `Workspace`."""
