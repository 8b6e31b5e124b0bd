"""Reference SQL for the dashboard jobs.

Each ``sql/<job>.sql`` file states, in plain SQL over the tables
``ppe_checks``, ``upload_files`` and ``saved_filters``, what the job of the
same name returns.  The files are written for DuckDB and serve as
independent checks of the Spark jobs; they are not used to run the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference query for job ``name``."""
    return resources.files("vigil.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of the jobs that have a reference query."""
    folder = resources.files("vigil.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
