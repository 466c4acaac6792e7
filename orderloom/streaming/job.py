"""Base class for streaming jobs, with checkpointing and exactly-once writes to stored tables."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import side_by_side
from orderloom.sources.files import Folder
from orderloom.sources.schemas import conform
from orderloom.sources.scratch import materialize, scratch_folder, scratch_scope
from orderloom.sources.stored import BatchTable
from orderloom.sources.tables import Source, Tables, read_stream

# Late rows must never be dropped, so there is no watermark to evict state. Keep state on disk
# in RocksDB and use changelog checkpointing to persist only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_FILE_CHECKS = 16


def get_partition_values(df: DataFrame, partition_column: str) -> list:
    """Collect a batch's distinct partition values, bounded by the table's partition count."""
    return [value for (value,) in df.select(partition_column).distinct().collect()]


class StreamJob(ABC):
    """A streaming query that writes its micro-batches to stored tables under ``output``.

    Spark replays an interrupted batch from the checkpoint with the same ID, and each table
    applies an ID only once. Restarting with the same ``output`` neither loses nor duplicates data.

    Streaming inputs are read from the ``source`` directory. Static tables are reloaded for each
    batch by calling ``tenant`` if given, or otherwise from the same directory.
    """

    inputs: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        tenant: Callable[[], Tables] | None = None,
    ):
        self.spark = spark
        self.source = source
        self.output = output or scratch_folder(spark, "stream")
        self.static_tables = tenant or partial(Tables.open, spark, source)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one stream per table in ``inputs``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as '1 minute'.

        Without ``every``, the query processes all available input and stops. Without
        ``streams``, it streams the files of its input tables from ``source``.
        """
        existing_entries = Folder(self.spark, self.output).names("")
        if existing_entries and "checkpoint" not in existing_entries:
            raise FileExistsError(
                f"{self.output} is not empty, and has no checkpoint to resume"
            )
        streams = streams or [
            read_stream(self.spark, self.source, name) for name in self.inputs
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*map(conform, streams, self.inputs))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle_batch)
        )
        with self._state_settings():
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def table(
        self, name: str, keys: Sequence[str] = (), by: str | None = None
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/{name}", keys, by)

    def _check_files(self, batch_id: int) -> None:
        """Validate each input file's schema, as a stream would read missing columns as nulls."""

        def validate_file(path: str, table: str) -> None:
            conform(self.spark.read.parquet(path), table)

        checks = [
            partial(validate_file, path, table)
            for path in self._files_of(batch_id)
            for table in self.inputs
            if f"/{table}.parquet" in path
        ]
        with side_by_side(self.spark, checks, MAX_CONCURRENT_FILE_CHECKS) as results:
            list(results)

    def _files_of(self, batch_id: int) -> Iterator[str]:
        """Yield the batch's input paths from the checkpoint's file source logs.

        Each log contains a version header followed by one JSON entry per line.
        """
        logs = Folder(self.spark, f"{self.output}/checkpoint/sources")
        for source in logs.names(""):
            for name in {str(batch_id), f"{batch_id}.compact"}.intersection(
                logs.names(source)
            ):
                entries = map(
                    json.loads, logs.read_text(f"{source}/{name}").splitlines()[1:]
                )
                yield from (
                    unquote(e["path"]) for e in entries if e.get("batchId") == batch_id
                )

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._check_files(batch_id)
        # Materializing the batch updates the query state exactly once, even on a replay that the
        # tables skip. Read it back in the caller's session, where adaptive execution is enabled.
        with scratch_scope(self.spark):
            self.store(materialize(batch_df, self.spark), batch_id)

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Temporarily set any unset state store configs. A query copies them at startup."""
        unset_keys = [
            key for key in STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)
