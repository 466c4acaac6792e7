"""Output tables with atomic commits on plain Parquet.

Each change is written to a new directory, and a commit record then lists the directories that
make up the table. Readers never see partial writes, an interrupted job leaves the table
unchanged, and files are never overwritten or deleted. A table supports one writer at a time.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.columns import column
from orderloom.skew.joins import skew_join
from orderloom.sources.files import Folder


class _CommittedTable:
    """A snapshot of a table's named Parquet directories (parts) as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        commits = [
            name for name in self._folder.names("commits") if name.endswith(".json")
        ]
        self._record = (
            json.loads(self._folder.read_text(f"commits/{max(commits)}"))
            if commits
            else {"version": 0, "parts": {}, "notes": {}}
        )

    @property
    def exists(self) -> bool:
        return self._record["version"] > 0

    @property
    def notes(self) -> Mapping:
        """Commit metadata recorded by the writer."""
        return self._record["notes"]

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted directories a retention job may delete between runs."""
        active, obsolete = set(self._record["parts"].values()), []
        for folder in {f"data/{name}" for name in self._folder.names("data")} - active:
            partitions = {
                f"{folder}/{name}" for name in self._folder.names(folder) if "=" in name
            }
            obsolete += partitions - active if partitions & active else [folder]
        return [f"{self._folder.path}/{folder}" for folder in sorted(obsolete)]

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        # Use a Hive-style partition name so that partition pruning works across multiple writes.
        folder = f"data/_write=w{uuid4().hex}"
        rows.write.parquet(f"{self._folder.path}/{folder}", partitionBy=partition_by)
        return folder

    def _load(self, folders: Iterable[str | None]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"nothing is committed at {self._folder.path}")
        schema = StructType.fromJson(self._record["schema"])
        root = self._folder.path
        paths = [
            re.sub(r"[{}]", r"\\\g<0>", f"{root}/{folder}")
            for folder in folders
            if folder
        ]
        rows = (
            self._spark.read.schema(schema)
            .option("basePath", f"{root}/data")
            .parquet(*paths)
        )
        return rows.select([f"`{name}`" for name in schema.names])

    def _commit(
        self, parts: Mapping[str, str], schema: StructType, notes: Mapping
    ) -> None:
        record = {
            "version": self._record["version"] + 1,
            "parts": dict(parts),
            "notes": {**self.notes, **notes},
            "schema": schema.jsonValue(),
        }
        self._folder.create_text(
            f"commits/{record['version']:012d}.json",
            json.dumps(record),
            draft=f"commits/{uuid4().hex}.draft",
        )
        self._record = record


class StoredTable(_CommittedTable):
    """A table that is overwritten in full or by partition, such as per tenant or month."""

    _committing = Lock()

    @property
    def part_names(self) -> list[str]:
        return sorted(self._record["parts"])

    def read(self, *part_names: str) -> DataFrame:
        """Read the named parts, or the whole table if none are given."""
        parts = self._record["parts"]
        return self._load(parts[name] for name in part_names or parts)

    def replace(self, rows: DataFrame, **notes) -> None:
        self._commit(
            {"all": self._write(rows)}, rows.schema, {**notes, "partition_by": None}
        )

    def replace_partitions(
        self, rows: DataFrame, by: str, values: Iterable[str], **notes
    ) -> None:
        """Overwrite the partitions for the non-empty ``values`` of column ``by`` in one write.

        Filters on that column benefit from partition pruning. Threads may write concurrently.
        """
        if self.notes.get("partition_by", by) != by:
            raise ValueError(f"the table at {self._folder.path} is not divided by {by}")
        write_dir = self._write(rows, by)
        folders = {
            unquote(name): f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
        }
        parts = {value: folders.get(f"{by}={value}") for value in values}
        with self._committing:
            self._commit(
                self._record["parts"] | parts,
                rows.schema,
                {**notes, "partition_by": by},
            )


class BatchTable(_CommittedTable):
    """A merge-on-read table that applies each batch exactly once.

    A batch is upserted, replacing all stored rows with a matching key under null-safe equality.
    Without keys, the table is append-only. Only the batch is written, regardless of table size:
    superseded rows are filtered out on read and dropped during compaction. Files are
    partitioned by the column ``by``, if given.
    """

    MAX_PARTS = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        by: str | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._by = self.notes.get("partition_by", by)

    def has_applied(self, batch_id: str | int) -> bool:
        """Return whether the batch has already been applied.

        String IDs are tracked individually. Integer IDs must increase monotonically, as
        micro-batch IDs do, so only the latest is stored.
        """
        if isinstance(batch_id, int):
            return batch_id <= self.notes.get("last_number", -1)
        return batch_id in self.notes.get("batches", [])

    def apply(
        self,
        batch_id: str | int,
        rows: DataFrame,
        deleted: Column | str | None = None,
        **notes,
    ) -> None:
        """Write a batch idempotently, skipping it if it has already been applied.

        Rows where ``deleted`` is true are tombstones that delete their key. ``deleted`` is either
        a condition or the name of a flag column, which is dropped before writing.
        """
        if self.has_applied(batch_id):
            return
        if len(self._record["parts"]) >= self.MAX_PARTS:
            self._fold(self._newest_parts())
        version = self._record["version"] + 1
        is_deleted = F.lit(False) if deleted is None else column(deleted)
        df = rows.withColumns({"_version": F.lit(version), "_deleted": is_deleted})
        if isinstance(deleted, str):
            df = df.drop(deleted)
        if not self.exists:
            df = df.where("_deleted IS NOT TRUE")
        parts = {**self._record["parts"], str(version): self._write(df, self._by)}
        if isinstance(batch_id, int):
            notes["last_number"] = batch_id
        else:
            notes["batches"] = [*self.notes.get("batches", []), batch_id]
        self._commit(
            parts, df.schema, {**notes, "keys": self.keys, "partition_by": self._by}
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._visible(self._current(list(self._record["parts"].values())))

    def versions(self, keys: DataFrame) -> DataFrame:
        """Return the rows for the given distinct keys, possibly including superseded versions.

        This is cheaper than ``read``, and sufficient when values increase monotonically.
        """
        rows = self._visible(self._load(self._record["parts"].values()))
        return skew_join(
            rows, keys.select(self.keys), self.keys, "left_semi", null_safe=True
        )

    def compact(self) -> None:
        """Rewrite the table as a single part, which can be read without a join."""
        if len(self._record["parts"]) > 1:
            self._fold(list(self._record["parts"]))

    @staticmethod
    def _visible(rows: DataFrame) -> DataFrame:
        return rows.where("_deleted IS NOT TRUE").drop("_version", "_deleted")

    def _current(self, folders: list[str]) -> DataFrame:
        rows = self._load(folders)
        if len(folders) < 2 or not self.keys:
            return rows
        # Skip the oldest part when aggregating: it is by far the largest and supersedes no rows.
        latest = (
            self._load(folders[1:])
            .groupBy(self.keys)
            .agg(F.max("_version").alias("_newest"))
        )
        rows = skew_join(rows, latest, self.keys, "left", null_safe=True)
        return rows.where("_newest IS NULL OR _version = _newest").drop("_newest")

    def _newest_parts(self) -> list[str]:
        """Select at least two of the most recent parts for compaction.

        Stop before the first older part that is more than twice their combined size.
        """
        part_names: list[str] = []
        total_size = 0
        for name, folder in reversed(self._record["parts"].items()):
            size = self._folder.size(folder)
            if len(part_names) >= 2 and size > 2 * total_size:
                break
            part_names.insert(0, name)
            total_size += size
        return part_names

    def _fold(self, part_names: list[str]) -> None:
        parts = dict(self._record["parts"])
        rows = self._current([parts.pop(name) for name in part_names])
        if not parts:
            rows = rows.where("_deleted IS NOT TRUE")
        parts[str(self._record["version"] + 1)] = self._write(
            rows.hint("rebalance"), self._by
        )
        self._commit(parts, rows.schema, {})


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the ``StoredTable`` or ``BatchTable`` at ``path``."""
    table = StoredTable(spark, path)
    if "keys" in table.notes:
        return BatchTable(spark, path, table.notes["keys"]).read()
    return table.read()
