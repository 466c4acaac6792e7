"""Helpers to compare Spark results with DuckDB reference queries and inspect query plans."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: Path) -> pa.Table:
    return run_sql(DEFINITIONS.statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match in any order, with a tolerance for floats only."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        if row != expected_row:
            diffs = {
                c: (a, b)
                for c, a, b in zip(columns, row, expected_row)
                if not _close(a, b)
            }
            assert not diffs, f"{diffs} in {dict(zip(columns, row))}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )

    rows = zip(*(table[name].to_pylist() for name in columns))
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
    return a == b


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final adaptive query execution (AQE) plan."""
    df.toArrow()
    return explain_plan(df).split("== Initial Plan ==")[0]


def count_scanned_files(df: DataFrame) -> int:
    """Count the files selected after partition pruning. Assumes the plan has a single scan."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()
