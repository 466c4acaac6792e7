"""Regression model for the time from payment to shipment."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.functions.text import has_booking
from orderloom.functions.times import utc_day, to_utc_datetime
from orderloom.models.features import fit_target_encoded_model, log_band, traits
from orderloom.plans.fulfilment.timing import shipped_orders
from orderloom.sources.scratch import materialize, materialize_counting
from orderloom.sources.tables import Source, Tables

# Target encoding smoothing strength, as a pseudo-count of orders at the global mean.
PRIOR_ORDERS = 2.0
# L2 penalty on the regression coefficients, relative to the sum of squared errors.
RIDGE_PENALTY = 0.1


def ship_time_model(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on orders shipped before ``cutoff`` and score orders paid on or after it.

    Warehouse, weekday and express booking have multiplicative effects, so the target is
    log-transformed. The back-transformed prediction estimates the median, which minimizes
    absolute error.
    """
    is_training = F.col("ship_date") < to_utc_datetime(cutoff)
    orders, train_count = materialize_counting(
        _build_features(Tables.open(spark, source)), is_training
    )
    scored = orders.where(F.col("paid_date") >= to_utc_datetime(cutoff))
    if train_count:
        grouped_orders = (
            orders.where(is_training)
            .groupBy("traits", "size")
            .agg(*alias_columns(label=F.avg(F.log1p("hours")), count=F.count("*")))
        )
        regression = LinearRegression(
            weightCol="count",
            regParam=RIDGE_PENALTY / train_count,
            standardization=False,
        )
        scored = fit_target_encoded_model(
            materialize(grouped_orders), ["size"], regression, PRIOR_ORDERS
        )(scored)
    else:
        scored = scored.withColumn("prediction", F.lit(0.0))
    return scored.selectExpr(
        "salesorder_id",
        "hours AS actual_hours",
        "greatest(expm1(prediction), 0) AS predicted_hours",
    )


def _build_features(tables: Tables) -> DataFrame:
    line_counts = tables.salesorder_detail.groupBy("salesorder_id").count()
    categorical_features = traits(
        warehouse="location_id",
        channel="source",
        express=has_booking(F.trim("booking_no")),
        weekday=F.weekday(utc_day("paid_date")),
    )
    return (
        shipped_orders(tables)
        .join(line_counts, "salesorder_id", "left")
        .select(
            "salesorder_id",
            "paid_date",
            "ship_date",
            "hours",
            *alias_columns(traits=categorical_features, size=log_band("count")),
        )
    )
