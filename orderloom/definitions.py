"""Reference SQL definitions of the reports, used as documentation and as test oracles.

A ``.sql`` file next to a report's code defines its expected result over the tenant's tables, in
DuckDB's dialect and not optimized for scale. A file can select from other files by name, and
a ``-- reads <file> as <table>`` directive substitutes a file for a table throughout the query.
"""

import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_ALIAS_PATTERN = re.compile(r"^-- reads (\w+) as (\w+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL files in this package and any additional folders."""

    def __init__(self, *folders: Path):
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for folder in (Path(__file__).parent, *folders)
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query with its dependencies inlined as CTEs."""
        dependencies, ctes = self._in_order(name), {}
        for replacement, table in _TABLE_ALIAS_PATTERN.findall(
            "".join(self._texts[dep] for dep in dependencies)
        ):
            ctes |= {
                replacement: self._texts[replacement],
                table: f"SELECT * FROM {replacement}",
            }
        ctes |= {dep: self._texts[dep] for dep in dependencies}
        cte_sql = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def _in_order(self, name: str) -> list[str]:
        dependencies = [
            table
            for table in _TABLE_NAME_PATTERN.findall(self._texts[name])
            if table in self
        ]
        return list(
            dict.fromkeys(
                [*(n for dep in dependencies for n in self._in_order(dep)), name]
            )
        )
