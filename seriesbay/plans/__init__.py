"""Jobs over a warehouse folder: each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

``sql/`` holds, for the jobs whose result can be stated in plain SQL, an independent SQL
statement of that result over tables registered under their own names. The test suite runs it
in DuckDB and compares the rows with the Spark job's. Statements about delivered rows name
``{delivered_rows}``, the cleaned rows of ``sql/parts/delivered_rows.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def result_sql(name: str) -> str | None:
    """SQL stating the result of job ``name``, or None when there is none."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    return path.read_text().replace("{delivered_rows}", (SQL_DIR / "parts" / "delivered_rows.sql").read_text())


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
