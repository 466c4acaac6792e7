"""Bounded, deterministic samples for model fitting, independent of the input's partitioning."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.common.text import sanitize_text

_HASH_BUCKETS = 1 << 53


def uniform_hash(*columns: str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a fraction that slightly oversamples to almost surely yield ``sample_size`` rows."""
    return (sample_size + 4 * math.sqrt(sample_size) + 10) / max(total_rows, 1)


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, shuffling only about that many."""
    row_hash = uniform_hash(*df.columns)
    sampled_df = df.where(row_hash < sampling_fraction(max_rows, df.count())).distinct()
    return sampled_df.orderBy(row_hash).limit(max_rows)


def limit_to_budget(
    sample: DataFrame, size: Column, budget: int, *group_by: str
) -> DataFrame:
    """Keep a bounded sample's rows, per group, until cumulative ``size`` reaches ``budget``."""
    window = Window.partitionBy(*group_by).orderBy(uniform_hash(*sample.columns))
    preceding_size = F.zeroifnull(
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        sample.withColumn("_spent", preceding_size)
        .where(F.col("_spent") < budget)
        .drop("_spent")
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_rows`` documents that are labelled 0 or 1.

    The sampled labels are broadcast, so the corpus is scanned once and only the sample is
    shuffled. Rows are deduplicated by id, keeping the minimum text and the maximum label.
    """
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    sampled_labels = sample_rows(
        labels_df.where("id IS NOT NULL AND label IN (0, 1)"), max_rows
    )
    return (
        docs.select(
            F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
        .drop("id")
    )
