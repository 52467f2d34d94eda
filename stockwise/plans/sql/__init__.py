"""Reference SQL (DuckDB dialect) stating what each job returns, in its plainest form.

Each ``<name>.sql`` file continues the common CTE list of ``star_schema.sql`` (the
conformed parts and sales and the analysis date) with the job's own CTEs and final
SELECT. The plain forms — a dense calendar, a single global window — check the scaled
rewrites of the Spark jobs independently. Tests run them over the same tables,
registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_star_schema(body: str) -> str:
    """A job's own CTEs and SELECT behind the common CTEs."""
    base, body = _text("star_schema").strip(), body.strip()
    return f"WITH {base}\n{body}" if body.startswith(",") or body.lower().startswith("select") else f"WITH {base},\n{body}"


def reference_sql(name: str) -> str:
    """Complete SQL of a job: the common CTEs followed by the job's own text."""
    return with_star_schema(_text(name))


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "star_schema.sql"
    )
