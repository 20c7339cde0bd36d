"""SQL statements (DuckDB dialect) stating what each job returns.

The files in ``sql/`` restate the jobs' rules over the landed tables, registered
as views under their own names, in plain SQL: a second, independent statement of
each result that the tests compare the Spark jobs against. ``stored_tables.sql``
defines the validated, flattened and stored tables shared by all of them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = "stored_tables"


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def sql_statement(name: str) -> str:
    """The complete statement for one job: the shared definitions, then the job's query."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    glue = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return f"WITH\n{shared}{glue}{body}"
