"""Distribute code and models to the Python workers."""

import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, SparkSession

import orderloom


@cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed.

    Spark distributes the archive to all current and future executors, and deletes it on shutdown.
    """
    package_dir = Path(orderloom.__file__).parent
    archive_path = Path(SparkFiles.getRootDirectory(), f"orderloom-{uuid4().hex}.zip")
    with zipfile.ZipFile(archive_path, "x") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive_path))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size and ship the library code it depends on."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def prevent_reevaluation(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF as nondeterministic so that a filter on its result won't rerun it."""
    return udf.asNondeterministic()
