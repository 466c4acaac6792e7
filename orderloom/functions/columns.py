"""Small helpers for writing column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for unpacking into ``select`` or ``agg``."""
    return [column(value).alias(name) for name, value in columns.items()]


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map as a single literal; ``lit`` would create one per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def to_max_decimal(value: ColumnOrName, scale: int) -> Column:
    """Cast to a maximum-precision decimal, the type used for output columns."""
    return column(value).cast(f"decimal(38,{scale})")


def sum_or_zero(value: ColumnOrName, scale: int) -> Column:
    """Return the exact decimal sum, or 0 if there are no non-null values."""
    return to_max_decimal(F.zeroifnull(F.sum(value)), scale)
