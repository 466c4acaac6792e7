"""Duration metrics for fulfilment stages and status transitions."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import times
from orderloom.functions.columns import alias_columns
from orderloom.operators.milestones import with_milestones
from orderloom.operators.quantiles import exact_quantiles
from orderloom.skew.groups import SkewedGroups
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables

# Maps each stage to its start and end milestone columns.
STAGES = {
    "wait": ("paid_date", "start_pick_date"),
    "pick": ("start_pick_date", "finish_pick_date"),
    "pack": ("start_pack_date", "finish_pack_date"),
    "handover": ("rts_date", "ship_date"),
    "total": ("paid_date", "ship_date"),
}

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def shipped_orders(tables: Tables) -> DataFrame:
    """Return orders shipped at or after payment, with the elapsed time in ``hours``."""
    milestones = STAGES["total"]
    orders = with_milestones(
        tables.salesorder_header, tables.salesorder_status, *milestones
    )
    return orders.where("ship_date >= paid_date").withColumn(
        "hours", times.hours_between(*milestones)
    )


def fulfilment_stage_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile duration per warehouse and stage.

    An order is included in a stage only if both milestones exist and are in chronological order.
    """
    tables = Tables.open(spark, source)
    milestones = sorted({name for bounds in STAGES.values() for name in bounds})
    stage_structs = [
        F.struct(
            alias_columns(stage=F.lit(stage), micros=times.micros_between(*bounds))
        )
        for stage, bounds in STAGES.items()
    ]
    durations = materialize(
        with_milestones(tables.salesorder_header, tables.salesorder_status, *milestones)
        .select("location_id", F.inline(F.array(stage_structs)))
        .where("micros >= 0")
    )
    keys = ["location_id", "stage"]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    summary = exact_quantiles(
        durations, keys, "micros", quantiles, 10 * times.MICROS_PER_SECOND
    )
    hour_exprs = [
        f"{name} / {times.MICROS_PER_HOUR} AS {name}_hours"
        for name in ("mean", *quantiles)
    ]
    return summary.selectExpr(*keys, "count AS order_count", *hour_exprs)


def approx_ship_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the approximate p50, p90 and p99 hours from payment to shipment per channel."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "hours", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    percentile_exprs = [
        f"estimates[{i}] AS p{p}_hours" for i, p in enumerate(percentiles)
    ]
    return (
        shipped_orders(Tables.open(spark, source))
        .groupBy("source")
        .agg(*alias_columns(order_count=F.count("*"), estimates=estimates))
        .selectExpr("source", "order_count", *percentile_exprs)
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency and mean duration of each action transition in the status log.

    The result exposes skipped and repeated steps. Redelivered events are deduplicated.
    """
    status_log = Tables.open(spark, source).salesorder_status
    event_cols = ["created_date", "action_id"]
    events = status_log.where("action_id IS NOT NULL AND created_date IS NOT NULL")
    # For non-skewed orders, duplicates sort adjacently and are dropped without an extra shuffle.
    transitions = (
        SkewedGroups.split(
            events.select("salesorder_id", *event_cols), ["salesorder_id"]
        )
        .map(hot=lambda df: df.distinct())
        .scan(event_cols, previous=event_cols)
        .rows()
        .where(F.col("previous") != F.struct(event_cols))
    )
    micros = times.micros_between("previous.created_date", "created_date")
    transition_cols = alias_columns(
        from_action="previous.action_id", to_action="action_id"
    )
    return (
        transitions.groupBy("salesorder_id", *transition_cols)
        .agg(
            *alias_columns(
                steps=F.count("*"), seconds=F.sum(micros) / times.MICROS_PER_SECOND
            )
        )
        .groupBy("from_action", "to_action")
        .agg(
            *alias_columns(
                transition_count=F.sum("steps"),
                order_count=F.count("*"),
                mean_seconds=F.sum("seconds") / F.sum("steps"),
            )
        )
    )
