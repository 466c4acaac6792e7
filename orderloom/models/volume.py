"""Daily order volume forecast per warehouse."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.times import utc_day
from orderloom.operators.master import entries
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables

# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 60
# Longer gaps without orders are treated as shop closures rather than zero demand.
MAX_INACTIVE_DAYS = 28
# Below this total weighted order count, there is too little history to forecast from.
NEGLIGIBLE_WEIGHT = 1e-3

RIDGE_PENALTY = 0.01


def order_volume_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Return predicted and actual order counts per warehouse for ``days`` days from ``first_day``.

    Individual warehouses are too noisy to model, so a Poisson regression is fitted to their
    total, capturing weekly seasonality, trend and marketplace sales on double dates such as 12/12.
    The forecast is then split by each warehouse's recent share. Both steps downweight older days.
    """
    tables = Tables.open(spark, source)
    volumes = materialize(
        tables.salesorder_header.where("transaction_date IS NOT NULL")
        .groupBy("location_id", utc_day("transaction_date").alias("day"))
        .count()
    )
    horizon = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=days - 1)))
    forecast_grid = entries(tables.master_data, "location").withColumn(
        "day", F.explode(horizon)
    )
    forecast = _predict(
        forecast_grid, volumes.where(F.col("day") < first_day), first_day
    )
    return forecast.join(volumes, ["location_id", "day"], "left").selectExpr(
        "location_id",
        "day AS forecast_day",
        "zeroifnull(count) AS actual_count",
        "predicted_count",
    )


def _predict(
    forecast_grid: DataFrame, history: DataFrame, as_of_date: date
) -> DataFrame:
    """Add ``predicted_count`` for each warehouse and day in ``forecast_grid``."""
    weight = F.pow(F.lit(0.5), _age_in_days(as_of_date) / HALF_LIFE_DAYS)
    weighted_orders = F.sum(weight * F.col("count"))
    (weighted_total,) = history.agg(F.zeroifnull(weighted_orders)).first()
    if weighted_total < NEGLIGIBLE_WEIGHT:
        return forecast_grid.withColumn("predicted_count", F.lit(0.0))

    train_df = (
        _daily_totals(history, as_of_date)
        .withColumn("weight", weight)
        .where("weight > 0")
    )
    model = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(_with_calendar_features(materialize(train_df), as_of_date))

    shares = history.groupBy("location_id").agg(
        (weighted_orders / weighted_total).alias("share")
    )
    return (
        model.transform(_with_calendar_features(forecast_grid, as_of_date))
        .join(shares, "location_id", "left")
        .withColumn("predicted_count", F.col("prediction") * F.zeroifnull("share"))
    )


def _daily_totals(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return daily order totals as ``label``, filling short gaps with zeros.

    Long gaps are excluded so that one mistyped date does not introduce years of zero demand.
    The trailing gap before ``as_of_date`` is always filled.
    """
    next_day = F.lead("day").over(Window.orderBy("day"))
    last_day = (
        F.when(next_day.isNull(), F.lit(as_of_date - timedelta(days=1)))
        .when(
            F.date_diff(next_day, "day") <= MAX_INACTIVE_DAYS + 1,
            F.date_sub(next_day, 1),
        )
        .otherwise(F.col("day"))
    )
    totals = history.groupBy("day").agg(F.sum("count").alias("orders"))
    return (
        totals.withColumn("last_day", last_day)
        .selectExpr(
            "orders", "posexplode(sequence(day, last_day)) AS (days_after, day)"
        )
        .selectExpr("day", "IF(days_after = 0, orders, 0) AS label")
    )


def _with_calendar_features(df: DataFrame, as_of_date: date) -> DataFrame:
    features = {f"is_weekday_{n}": F.expr(f"weekday(day) = {n}") for n in range(1, 7)}
    features["is_double_date"] = F.expr("dayofmonth(day) = month(day)")
    features["years_ago"] = _age_in_days(as_of_date) / 365
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df.withColumns(features))


def _age_in_days(as_of_date: date) -> Column:
    return F.date_diff(F.lit(as_of_date), "day")
