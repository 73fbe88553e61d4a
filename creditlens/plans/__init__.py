"""Registered jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Most jobs have a DuckDB SQL statement of the same name in this folder
(``<job>.sql``) that states the same result independently; the test suite runs
both over the same Parquet tables and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement ``<name>.sql`` stored beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
