"""Master data lookups: stores, warehouses, bins, item groups, channels and statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.skew.joins import is_small, lookup_join


def entries(master: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Select master data of one ``kind``, with its ID as ``<kind>_id`` and ``columns`` aliased."""
    renamed = [f"{old} AS {new}" for new, old in columns.items()]
    return master.where(F.col("kind") == kind).selectExpr(
        f"master_id AS {kind}_id", *renamed
    )


def with_name(df: DataFrame, master: DataFrame, kind: str) -> DataFrame:
    """Add ``<kind>_name`` by looking up ``<kind>_id``."""
    return lookup_join(
        df, entries(master, kind, **{f"{kind}_name": "name"}), f"{kind}_id"
    )


def _deduplicate_master_data(
    master: DataFrame, kind: str, keys: list[str], **columns: str
) -> DataFrame:
    """Deduplicate master data of one ``kind`` on non-ID ``keys``, keeping the lowest ID's row."""
    aggs = [F.min_by(old, "master_id").alias(new) for new, old in columns.items()]
    # Coalesce a small table to one partition so the aggregation avoids a shuffle.
    master = master.coalesce(1) if is_small(master) else master
    return master.where(F.col("kind") == kind).groupBy(keys).agg(*aggs)


def with_channel_name(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``channel_name`` by looking up ``source``."""
    keys = ["source"]
    return lookup_join(
        df, _deduplicate_master_data(master, "channel", keys, channel_name="name"), keys
    )


def with_channel_status(df: DataFrame, master: DataFrame) -> DataFrame:
    """Map the channel-specific status to its display name ``status_mp`` and ``internal_status``."""
    keys = ["source", "channel_status"]
    statuses = _deduplicate_master_data(
        master,
        "channel_status",
        keys,
        status_mp="name",
        internal_status="internal_status",
    )
    return lookup_join(df, statuses, keys)
