"""Storage-agnostic access to a tenant's tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import run_concurrently
from orderloom.sources.schemas import SCHEMAS, conform

FILES_PER_BATCH = 5000


class Tables:
    """A tenant's tables as attributes, each loaded and validated on first access."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Tables:
        """Open the ``<table>.parquet`` files or directories under a path.

        An existing ``Tables`` instance is returned unchanged.
        """
        if isinstance(source, Tables):
            return source
        return cls(lambda table: spark.read.parquet(f"{source}/{table}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Tables:
        """Open the tables in a catalog namespace, such as ``lake.tenant_42``."""
        return cls(lambda table: spark.table(f"{namespace}.{table}"))

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        unknown_tables = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"no such tables: {', '.join(unknown_tables)}")

        def read(table: str) -> DataFrame:
            if table in overrides:
                return overrides[table]
            return self[table] if table in SCHEMAS else self.read(table)

        return Tables(read)

    def check(self, spark: SparkSession, *tables: str) -> Tables:
        """Eagerly load and validate tables in parallel, as file listing is slow for large ones."""
        run_concurrently(spark, *[partial(self.__getitem__, table) for table in tables])
        return self

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = conform(self.read(table), table)
        return self._opened[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return self[table]


Source = str | PathLike | Tables


def read_stream(spark: SparkSession, folder: str | PathLike, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` as a stream with the table's declared schema.

    Any backlog is processed in micro-batches of at most ``FILES_PER_BATCH`` files.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # A file stream requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(f"{fspath(folder)}/{{{table}.parquet}}")
