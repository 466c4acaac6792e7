"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.files import Folder

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    path = f"{shared_root(spark)}/orderloom-{purpose}-{uuid4().hex}"
    scoped_paths = _scoped_folders.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created in this context and delete them on exit."""
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            Folder(spark, path).remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so the result survives executor loss.

    The files are deleted when the enclosing ``scratch_scope`` exits, or on application exit if
    there is no scope.
    """
    return (
        (spark or rows.sparkSession).read.schema(rows.schema).parquet(_write_step(rows))
    )


def materialize_partitions(rows: DataFrame, by: str) -> dict[str, DataFrame]:
    """Materialize one DataFrame per value of the non-null partition column ``by``.

    The result is keyed and sorted by partition value as a string. The partition column is dropped.
    """
    spark = rows.sparkSession
    path = _write_step(rows, partition_by=by)
    folders = sorted(
        name for name in Folder(spark, path).names("") if name.startswith(f"{by}=")
    )
    reader = spark.read.schema(rows.drop(by).schema)
    return {
        unquote(name.partition("=")[2]): reader.parquet(f"{path}/{name}")
        for name in folders
    }


def _write_step(rows: DataFrame, partition_by: str | None = None) -> str:
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    if _scoped_folders.get() is None:
        Folder(rows.sparkSession, path).remove_at_exit()
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` using Spark's built-in checkpointing.

    This is much cheaper than ``materialize`` when the data is read back in full, whereas
    ``materialize`` allows column pruning and gives Spark accurate size statistics.
    """
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def materialize_counting(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]
