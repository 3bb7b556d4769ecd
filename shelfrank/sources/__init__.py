"""Readers and writers for source tables, delivered CSV files, materialized stages and reports."""
