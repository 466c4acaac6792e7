"""Joins and per-group calculations that stay parallel when keys are heavily skewed."""
