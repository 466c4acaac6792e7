"""Order cancellation risk model."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.functions.payment import is_cash_on_delivery
from orderloom.functions.times import to_utc_datetime
from orderloom.models.features import fit_target_encoded_model, log_band, traits
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables

# Target encoding smoothing strength, as a pseudo-count of orders at the global mean.
PRIOR_ORDERS = 50.0
# Precision of the normal prior on the regression coefficients.
PRIOR_PRECISION = 0.05


def cancel_risk_model(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the cancellation ``risk`` of later orders."""
    orders = _build_features(Tables.open(spark, source).salesorder_header)
    is_training = F.col("transaction_date") < to_utc_datetime(cutoff)
    score = _fit_model(orders.where(is_training))
    return score(orders.where(~is_training)).select(
        "salesorder_id", "cancelled", "risk"
    )


def _build_features(orders: DataFrame) -> DataFrame:
    categorical_features = traits(
        channel="source",
        store="store_id",
        method=F.regexp_replace(F.lower("payment_method"), r"[\s_-]+", ""),
        cod_flag="is_cod",
        pays_cash=is_cash_on_delivery(),
        has_value=F.col("sub_total") > 1,
        ships_free=F.col("shipping_cost") == 0,
    )
    return orders.select(
        "salesorder_id",
        "transaction_date",
        F.expr("is_canceled IS TRUE AS cancelled"),
        *alias_columns(
            traits=categorical_features, value=F.nullifzero(log_band("sub_total"))
        ),
    )


def _fit_model(orders: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on orders grouped by feature values, scanning them only once."""
    aggs = alias_columns(
        label=F.avg(F.col("cancelled").cast("int")), count=F.count("*")
    )
    grouped_orders = materialize(orders.groupBy("traits", "value").agg(*aggs))
    order_count, base_rate, mean_value = grouped_orders.selectExpr(
        "sum(count)",
        "zeroifnull(sum(label * count) / sum(count))",
        "zeroifnull(sum(value * count) / sum(count) FILTER (WHERE value IS NOT NULL))",
    ).first()
    if base_rate in (0.0, 1.0):
        return lambda df: df.withColumn("risk", F.lit(base_rate))

    def center_value(df: DataFrame) -> DataFrame:
        return df.withColumn("value", F.zeroifnull(F.col("value") - mean_value))

    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        predictionCol="risk",
        regParam=PRIOR_PRECISION / (order_count * base_rate * (1 - base_rate)),
        tol=1e-3,
    )
    score = fit_target_encoded_model(
        center_value(grouped_orders), ["value"], regression, PRIOR_ORDERS
    )
    return lambda df: score(center_value(df))
