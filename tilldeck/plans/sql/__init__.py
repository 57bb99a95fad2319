"""SQL statements of what the report and promotion queries return.

Each file states one query's result over the warehouse tables
(`warehouse_lines`, `staged_lines`) in plain SQL; the test suite runs them
in DuckDB and compares with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    """The statement stored as `<name>.sql` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
