"""Relevance regressors and their evaluation metrics."""
