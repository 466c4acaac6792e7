"""Order milestone timestamps derived from the order action log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Milestones and their action codes, in ascending order of precedence.
MILESTONES = {
    "paid_date": "120",
    "start_pick_date": "300",
    "finish_pick_date": "600",
    "start_pack_date": "700",
    "finish_pack_date": "800",
    "rts_date": "900",
    "ship_date": "999",
    "complete_date": "912",
    "cancel_date": "50",
}


def is_milestone_action(*milestones: str) -> Column:
    """Check whether a log row records one of ``milestones``, by exact string match on the code."""
    return F.col("action_id").isin([MILESTONES[name] for name in milestones])


def latest_milestone_aggs(*milestones: str) -> list[Column]:
    """Build aggregate expressions for the latest timestamp of each milestone (all by default)."""
    return [
        F.expr(
            f"max(IF(action_id = '{MILESTONES[name]}', created_date, NULL)) AS {name}"
        )
        for name in milestones or MILESTONES
    ]


def pivot_milestones(action_log: DataFrame) -> DataFrame:
    """Pivot a batch or streaming action log to one row per order, with a column per milestone."""
    return action_log.groupBy("salesorder_id").agg(*latest_milestone_aggs())


def with_milestones(
    orders: DataFrame,
    action_log: DataFrame,
    *milestones: str,
    on: str = "salesorder_id",
) -> DataFrame:
    """Add milestone timestamps to a DataFrame with one row per order.

    The log is filtered to the requested milestones and partially aggregated per order before
    the shuffle, so a stuck order with many log entries does not cause skew.
    """
    milestone_times = (
        action_log.where(is_milestone_action(*milestones))
        .groupBy(F.col("salesorder_id").alias(on))
        .agg(*latest_milestone_aggs(*milestones))
    )
    return orders.join(milestone_times, on, "left")


def current_action() -> Column:
    """Return the action code of a row's latest milestone, breaking ties by highest precedence."""
    candidates = [
        f"IF({name} IS NULL, NULL, named_struct('at', {name}, 'rank', {rank}, 'code', '{code}'))"
        for rank, (name, code) in enumerate(MILESTONES.items())
    ]
    return F.expr(f"greatest({', '.join(candidates)}).code")
