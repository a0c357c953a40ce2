"""Reference SQL queries for the jobs whose results can be expressed in SQL.

The queries are written for DuckDB, over views named after the input tables. They favour clarity
over performance: they document the jobs, and the tests compare job output against them.
"""

from importlib.resources import files

PACKAGE = files("vitrine")
STATEMENT_FILES = {
    file.name.removesuffix(".sql"): file
    for folder in ("plans", "streaming")
    for file in sorted((PACKAGE / folder / "sql").iterdir(), key=str)
}


def statement(job_name: str) -> str:
    """Return the job's reference query, prefixed with the shared view definitions."""
    shared_sql, job_sql = (
        file.read_text(encoding="utf-8")
        for file in (PACKAGE / "shared_views.sql", STATEMENT_FILES[job_name])
    )
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"
