"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``<job>.sql`` beside the job modules is a DuckDB query over the landed
tables (registered as views under their table names) that returns what the
job returns.  The test suite compares every such job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str | None:
    """The reference SQL text of ``job``, or None when it has none."""
    f = resources.files("starpulse.plans").joinpath(f"{job}.sql")
    return f.read_text() if f.is_file() else None


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("starpulse.plans").iterdir() if p.name.endswith(".sql"))
