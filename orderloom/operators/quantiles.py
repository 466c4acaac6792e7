"""Exact quantiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.skew.joins import skew_join


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bucket_width: int,
) -> DataFrame:
    """Compute the ``count``, ``mean`` and named quantiles of a non-null integer column per group.

    Quantile p is the value at rank ceil(p * n) in ascending order. To avoid sorting whole groups,
    a histogram locates the bucket containing that rank, and a second pass counts the values in
    that bucket only. Windows process one row per bucket, or per distinct value in a bucket, so
    their size depends on the value range rather than the row count.
    """
    bucketed = df.withColumn("_bucket", F.expr(f"{value_col} DIV {bucket_width}"))
    bucket_keys = [*keys, "_bucket"]

    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(bucket_keys)
        .agg(
            F.count("*").alias("_rows"),
            F.sum(F.col(value_col).cast("double")).alias("_sum"),
        )
        .withColumns(
            {
                "count": F.sum("_rows").over(group_window),
                "mean": F.sum("_sum").over(group_window)
                / F.sum("_rows").over(group_window),
                "_before": F.sum("_rows").over(group_window.orderBy("_bucket"))
                - F.col("_rows"),
            }
        )
    )
    ranks = [
        F.struct(
            F.lit(name).alias("_quantile"),
            F.expr(
                f"(`count` * {p.numerator} - 1) DIV {p.denominator} + 1 - _before AS _place"
            ),
        )
        for name, p in quantiles.items()
    ]
    target_buckets = histogram.select("*", F.inline(F.array(ranks))).where(
        "_place BETWEEN 1 AND _rows"
    )

    quantile_keys = [*keys, "_quantile"]
    candidates = (
        skew_join(bucketed, target_buckets, bucket_keys, null_safe=True)
        .groupBy(*quantile_keys, "_place", "count", "mean", value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_through",
            F.sum("_rows").over(Window.partitionBy(quantile_keys).orderBy(value_col)),
        )
        .where("_through >= _place")
    )
    return candidates.groupBy(*keys).agg(
        F.max("count").alias("count"),
        F.max("mean").alias("mean"),
        *[
            F.min(F.when(F.col("_quantile") == q, F.col(value_col))).alias(q)
            for q in quantiles
        ],
    )
