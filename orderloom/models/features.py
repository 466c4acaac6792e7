"""Feature engineering for the order models."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, column
from orderloom.skew.joins import lookup_join
from orderloom.sources.scratch import materialize

BANDS_PER_LOG_UNIT = 4


def log_band(amount: ColumnOrName) -> Column:
    """Return the log of an amount, binned in steps of about 28%; 0 if null or below 1.

    Binning allows orders with identical features to be aggregated before fitting a model.
    """
    log_amount = F.log(F.greatest(amount, F.lit(1)).cast("double"))
    return F.rint(log_amount * BANDS_PER_LOG_UNIT) / BANDS_PER_LOG_UNIT


def traits(**categorical_cols: ColumnOrName) -> Column:
    """Build a struct of categorical features such as 'store=12'. Null is a separate category."""
    return F.struct(
        [
            F.concat_ws("=", F.lit(name), column(value).cast("string")).alias(name)
            for name, value in categorical_cols.items()
        ]
    )


def fit_target_encoded_model(
    grouped_df: DataFrame,
    numeric_cols: Sequence[str],
    regression: Estimator,
    smoothing: float,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a regression with target-encoded categorical features and return a scoring function.

    Each row of ``grouped_df`` represents ``count`` orders with a mean ``label``. Every category,
    however rare, is encoded as its deviation from the global mean label, smoothed with a
    pseudo-count of ``smoothing`` orders. The encodings stay in a lookup table, so the regression
    learns just one coefficient per categorical feature and per column in ``numeric_cols``.
    Training uses leave-one-out encoding, excluding each row's own orders to avoid target leakage.
    """
    (global_mean,) = grouped_df.agg(F.expr("sum(label * count) / sum(count)")).first()
    grouped_df = grouped_df.withColumn(
        "excess", (F.col("label") - global_mean) * F.col("count")
    )
    categorical_cols = grouped_df.schema["traits"].dataType.names
    totals = materialize(
        grouped_df.withColumn("trait", F.explode(F.array("traits.*")))
        .groupBy("trait")
        .agg(F.expr("struct(sum(excess) AS excess, sum(count) AS count) AS total"))
    )

    def target_encode(
        df: DataFrame, excluded_residual: Column, excluded_count: Column
    ) -> DataFrame:
        encoding = (F.col("total.excess") - excluded_residual) / (
            F.col("total.count") - excluded_count + smoothing
        )
        for name in categorical_cols:
            df = lookup_join(
                df.withColumn("trait", F.col("traits")[name]), totals, "trait"
            )
            df = df.withColumn(f"{name}_effect", F.zeroifnull(encoding)).drop(
                "trait", "total"
            )
        return df

    feature_cols = [*(f"{name}_effect" for name in categorical_cols), *numeric_cols]
    stages = [VectorAssembler(inputCols=feature_cols, outputCol="features"), regression]
    train_df = materialize(target_encode(grouped_df, F.col("excess"), F.col("count")))
    model = Pipeline(stages=stages).fit(train_df)
    return lambda df: model.transform(target_encode(df, F.lit(0), F.lit(0)))
