"""Report definitions, grouped by domain.

Each report is a function that takes a SparkSession and a source (a directory of Parquet tables
or a ``Tables`` object) and returns a DataFrame. The adjacent ``.sql`` file of the same name
contains the equivalent SQL query.
"""
