"""DuckDB statements of what the named queries return.

The ``.sql`` files beside the operator modules restate each query in plain
SQL over the tables (``access_log``, ``log_files``, ``web_servers``), on
top of an independent SQL version of the parsing rules
(``operators/parsed_lines.sql``).  They serve as checks of the Spark jobs:
tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "operators"
BASE_VIEWS = "parsed_lines"


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(query_sql: str) -> str:
    """Prefixes a query with the shared parsing views."""
    base = _body((SQL_FOLDER / f"{BASE_VIEWS}.sql").read_text())
    body = _body(query_sql)
    joiner = " " if body.upper().startswith("SELECT") else ", "
    return f"WITH {base}{joiner}{body}"


def duckdb_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    return {
        path.stem: compose(path.read_text())
        for path in sorted(SQL_FOLDER.glob("*.sql"))
        if path.stem != BASE_VIEWS
    }
