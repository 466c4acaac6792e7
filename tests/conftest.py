import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom import build_session
from orderloom.sources.files import Folder
from orderloom.sources.scratch import scratch_scope
from tests.tenants import write_messy_tenant, write_tenant


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests are too short-lived to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("orderloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tenants sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Path:
    """Write a small synthetic tenant with nulls, duplicates, hot keys and malformed text."""
    return write_messy_tenant(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def tenant(tmp_path_factory):
    """Write a tenant from per-table rows. Omitted columns are null and omitted tables are empty."""
    return lambda **tables: write_tenant(tmp_path_factory.mktemp("tenant"), tables)


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration within a ``with`` block."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(autouse=True)
def clean_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject and expect a failure between the n-th write in a ``with`` block and its commit."""

    @contextmanager
    def inject_failure(n):
        original_commit = Folder.create_text
        call_counter = itertools.count(1)

        def commit_or_fail(*args, **kwargs):
            if next(call_counter) == n:
                raise InterruptedError("stopped by the test")
            original_commit(*args, **kwargs)

        raises_ctx = pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        )
        with monkeypatch.context() as patch, raises_ctx:
            patch.setattr(Folder, "create_text", commit_or_fail)
            yield

    return inject_failure
