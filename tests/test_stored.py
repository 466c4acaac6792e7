"""Tests for atomic writes to stored tables."""

import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.sources.stored import BatchTable, StoredTable, read_stored


def read_sorted_rows(spark, path):
    return sorted(map(tuple, read_stored(spark, path).collect()), key=str)


def test_failed_write_leaves_the_table_unchanged(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        StoredTable(spark, tmp_path).replace(failing_df)
    assert read_sorted_rows(spark, tmp_path) == [(0,), (1,)]


def test_replace_does_not_delete_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))
    previous_snapshot = table.read()
    table.replace(spark.range(5, 6))
    assert read_sorted_rows(spark, tmp_path) == [(5,)]
    assert previous_snapshot.collect() == [(0,)]
    assert spark.read.parquet(*table.obsolete_folders()).collect() == [(0,)]
    assert (tmp_path / "unrelated.txt").exists()


def test_partition_names_can_be_arbitrary_strings(spark, tmp_path):
    names = ["../up", "a=b", "[x]* %41", "é", "{a,b}", "007"]
    table = StoredTable(spark, tmp_path)
    for index, name in enumerate(names):
        df = spark.range(index, index + 1).withColumn("name", F.lit(name))
        table.replace_partitions(df, "name", [name])
    assert [table.read(name).collect() for name in names] == [
        [row] for row in enumerate(names)
    ]


def test_replaced_and_emptied_partitions_become_obsolete(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "string(id) AS name")
    table = StoredTable(spark, tmp_path)
    table.replace_partitions(df, "name", ["0", "1", "2"])
    table.replace_partitions(df.where("id = 1"), "name", ["1", "2"])
    assert read_sorted_rows(spark, tmp_path) == [(0, "0"), (1, "1")]
    assert [path.rpartition("/")[2] for path in table.obsolete_folders()] == [
        "name=1",
        "name=2",
    ]


def test_concurrent_write_is_rejected(spark, tmp_path):
    first = StoredTable(spark, tmp_path)
    second = StoredTable(spark, tmp_path)
    first.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second.replace(spark.range(2))
    assert read_sorted_rows(spark, tmp_path) == [(0,)]


def test_table_without_a_commit_cannot_be_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored(spark, tmp_path)


def test_applying_a_batch_is_idempotent(spark, tmp_path):
    for batch_id in (1, 2, 1, 2):
        BatchTable(spark, tmp_path).apply(batch_id, spark.range(batch_id))
    assert read_sorted_rows(spark, tmp_path) == [(0,), (0,), (1,)]


@pytest.mark.parametrize("kind", [int, str])
def test_replayed_batch_is_skipped_after_many_later_batches(
    spark, tmp_path, monkeypatch, kind
):
    table = BatchTable(spark, tmp_path)
    df = spark.range(1)
    table.apply(kind(0), df)
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "MAX_PARTS", 10_000)
        patch.setattr(BatchTable, "_write", lambda *_: None)
        for batch_id in range(1, 1100):
            table.apply(kind(batch_id), df)
    BatchTable(spark, tmp_path).apply(kind(0), df)
    assert read_sorted_rows(spark, tmp_path) == [(0,)]


@pytest.mark.parametrize("first_batch_keys", [5, 20_000])
def test_keyed_table_applies_upserts_and_deletes(
    spark, tmp_path, monkeypatch, first_batch_keys
):
    """Automatic compaction merges a small first batch with later ones but skips a large one."""
    monkeypatch.setattr(BatchTable, "MAX_PARTS", 3)
    rng = random.Random(first_batch_keys)
    expected = {}
    for batch_id in range(7):
        keys = rng.sample([None, *range(6)], 4) if batch_id else range(first_batch_keys)
        values = {key: [batch_id] * rng.randint(0, 2) for key in keys}
        expected |= values
        rows = [
            {"key": k, "value": v} for k, vals in values.items() for v in vals or [-1]
        ]
        changes = spark.createDataFrame(pa.Table.from_pylist(rows))
        BatchTable(spark, tmp_path, ["key"]).apply(
            batch_id, changes, deleted=F.col("value") < 0
        )
    rows = [(key, value) for key, values in expected.items() for value in values]
    assert read_sorted_rows(spark, tmp_path) == sorted(rows, key=str)
    parts = StoredTable(spark, tmp_path).part_names
    assert len(parts) <= 3
    assert ("1" in parts) == (first_batch_keys > 5)

    BatchTable(spark, tmp_path, ["key"]).compact()
    assert len(StoredTable(spark, tmp_path).part_names) == 1
    assert read_sorted_rows(spark, tmp_path) == sorted(rows, key=str)
