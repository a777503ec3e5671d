"""SQL statements of the reports, kept beside the report code.

Each `<report>.sql` file states a report in plain SQL (DuckDB dialect) over
the log tables registered as views under their own names. The test suite runs
both and compares the results; the library itself never executes them.
"""

from __future__ import annotations

from importlib import resources

# Packages whose folders hold the SQL files beside their report code.
SQL_PACKAGES = ("adpulse.plans", "adpulse.streaming")


def _files():
    for pkg in SQL_PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                yield p.name[: -len(".sql")], p


def statement_names() -> list[str]:
    """Names of the reports that have an SQL statement."""
    return sorted(name for name, _ in _files())


def statement_sql(name: str) -> str:
    for n, p in _files():
        if n == name:
            return p.read_text()
    raise KeyError(name)
