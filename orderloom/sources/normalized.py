"""Read a tenant from the nineteen normalized tables of its operational database.

In the database, picklists and bills of materials have separate header tables, average cost is
stored outside the item table, and master data spans six lookup tables. This module lazily
denormalizes them into the tables used by the reports.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.skew.joins import skew_join
from orderloom.sources.schemas import DATABASE_SCHEMAS, conform_with_upcast
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

Reader = Callable[[str], DataFrame]

# Select expressions that map each lookup table onto the master_data schema.
MASTER_LISTS = {
    "store": "store_id AS master_id, store_name AS name, store_phone, address, logo, setting",
    "location": "location_id AS master_id, location_name AS name",
    "bin": "bin_id AS master_id, bin_final_code AS name",
    "item_group": "item_group_id AS master_id, package_weight",
    "channel": "channel_id AS master_id, channel_id AS source, channel_name AS name",
    "channel_status": (
        "channel_status_id AS master_id, source, channel_status, status AS name, internal_status"
    ),
}

# Columns not used by the sales list or the labels. They are filled with nulls when missing.
OPTIONAL_COLUMNS = {
    "salesorder_status": {"logged_at"},
    "item_movement": {
        "item_movement_id",
        "item_id",
        "location_id",
        "qty",
        "created_date",
    },
    "picklist_detail": {"picklist_detail_id"},
    "contact": {"phone"},
}
# Tables whose ID is only used for ordering rows. A surrogate ID is generated when it is missing.
TABLES_WITH_OPTIONAL_ID = ("bom_composition", "channel_status")


def from_normalized(read: Reader) -> Tables:
    """Build a tenant's ``Tables`` from its normalized database tables.

    ``read`` loads a table by name, from files, a catalog or JDBC. Columns narrower than their
    declared type are upcast. Any other type mismatch, or a missing required column, raises
    ``SchemaError``.
    """

    def read_validated(table: str) -> DataFrame:
        df = read(table)
        missing_columns = OPTIONAL_COLUMNS.get(table, set()) - set(df.columns)
        df = df.withColumns({name: F.lit(None) for name in missing_columns})
        if table in TABLES_WITH_OPTIONAL_ID and f"{table}_id" not in df.columns:
            # Materialize so that a recomputed task cannot generate different IDs.
            df = materialize(
                df.withColumn(f"{table}_id", F.monotonically_increasing_id())
            )
        return conform_with_upcast(df, table, DATABASE_SCHEMAS[table])

    return Tables(
        lambda table: (
            _DENORMALIZERS[table](read_validated)
            if table in _DENORMALIZERS
            else read_validated(table)
        )
    )


def _read_items(read: Reader) -> DataFrame:
    # Joining to an aggregate lets Spark eliminate the join when its columns are unused.
    costs = read("item_qty_cogs").groupBy("item_id")
    costs = costs.agg(F.sum("average_cost").cast("decimal(18,2)").alias("average_cost"))
    return read("item").join(costs, "item_id", "left")


def _read_picks(read: Reader) -> DataFrame:
    headers = read("picklist_header").withColumnRenamed("created_date", "picklist_date")
    return skew_join(read("picklist_detail"), headers, "picklist_id", "left")


def _read_bom(read: Reader) -> DataFrame:
    headers = read("bom").withColumnRenamed("item_id", "bundle_item_id")
    return skew_join(read("bom_composition"), headers, "bom_id", "left")


def _read_master_data(read: Reader) -> DataFrame:
    lookup_dfs = [
        read(kind).selectExpr(f"'{kind}' AS kind", *columns.split(", "))
        for kind, columns in MASTER_LISTS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), lookup_dfs)


_DENORMALIZERS = {
    "item": _read_items,
    "picklist_detail": _read_picks,
    "bom_composition": _read_bom,
    "master_data": _read_master_data,
}
