"""Shared utilities for the corpus operators: text, spans, sampling, grouping and worker setup."""
