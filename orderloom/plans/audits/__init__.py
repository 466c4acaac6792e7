"""Data quality checks for issues that make reports misleading."""
