"""Runnable jobs: each function takes a SparkSession and the folder holding
the stored tables (``<name>.parquet``) and returns the job's result
DataFrame.  Reference SQL for jobs whose result can be stated in SQL lives
in ``plans/sql/<job>.sql`` and is read with :func:`reference_sql`."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect, tables as views under their names) stating a job's result."""
    return resources.files("barforge.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("barforge.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
