from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.discovery import find_queries
from orderloom.sources.schemas import SCHEMAS

REPORTS = find_queries("plans")
TABLE_ALIASES = {
    "orders": "salesorder_header",
    "lines": "salesorder_detail",
    "log": "salesorder_status",
    "invoices": "invoice_header",
    "invoice_lines": "invoice_detail",
    "ledger": "item_movement",
    "picks": "picklist_detail",
    "requests": "label_request",
    "items": "item",
    "bills": "bom_composition",
    "contacts": "contact",
    "master": "master_data",
}
# Default column values per table, which tests can override.
COLUMN_DEFAULTS = {
    "orders": {"is_paid": True},
    "lines": {"qty_in_base": 1, "disc_amount": 0, "tax_amount": 0},
    "invoice_lines": {
        "qty_in_base": 1,
        "disc_amount": 0,
        "tax_amount": 0,
        "invoice_id": 1,
    },
    "log": {"logged_at": "2024-12-31"},
    "requests": {"requested_at": "2024-06-01"},
    "bills": {"bom_id": 1},
}


def _normalize_value(value):
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M}".removesuffix(" 00:00")
    if isinstance(value, Decimal | float):
        return round(float(value), 9)
    return str(value) if isinstance(value, date) else value


@pytest.fixture
def report(spark, tenant):
    """Run a report and return the selected columns as sorted tuples, nulls first.

    Pass each table as a space-separated header followed by its rows. If the table's ID column
    is omitted, rows get sequential IDs starting at 1.
    """

    def run_report(name: str, columns: str, **tables: list) -> list[tuple]:
        input_tables = {
            TABLE_ALIASES[alias]: [
                {SCHEMAS[TABLE_ALIASES[alias]].names[0]: row_id}
                | COLUMN_DEFAULTS.get(alias, {})
                | dict(zip(header.split(), row, strict=True))
                for row_id, row in enumerate(rows, 1)
            ]
            for alias, (header, *rows) in tables.items()
        }
        result = (
            REPORTS[name](spark, tenant(**input_tables))
            .select(columns.split())
            .toArrow()
        )
        rows = [
            tuple(map(_normalize_value, row.values())) for row in result.to_pylist()
        ]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_report
