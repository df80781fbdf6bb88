"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement sits in ``sql/<job>.sql`` beside the jobs and reads the stored
tables as views named after them.  The test suite runs every statement in
DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def statement(job: str) -> str:
    """The reference SQL of ``job``."""
    return resources.files("tidewater.plans").joinpath(f"sql/{job}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("tidewater.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
