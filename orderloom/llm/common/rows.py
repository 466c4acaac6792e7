"""Wrap rows in a struct so that intermediate columns cannot collide with input columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, alias_columns


def wrap_rows(df: DataFrame, /, **inputs: ColumnOrName) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions, and add ``inputs``."""
    return df.select(F.struct("*").alias("row"), *alias_columns(**inputs))


def unwrap_rows(wrapped_df: DataFrame, /, **results: ColumnOrName) -> DataFrame:
    """Restore the original columns and add ``results``, replacing same-named columns in place."""
    result_columns = {
        name.lower(): column for name, column in zip(results, alias_columns(**results))
    }
    columns = [
        result_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in wrapped_df.schema["row"].dataType.names
    ]
    return wrapped_df.select(*columns, *result_columns.values())
