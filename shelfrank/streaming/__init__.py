"""Structured Streaming jobs that keep tables and models current as data arrives."""
