"""Jobs: each function takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

A job reads the tables it needs from the folder, runs the operators, and shapes the
output columns. Jobs that write (stores, models, quarantine tables) take an optional
``workdir``; without one they use a new folder below ``spark.checkpoint.dir``.
Reference SQL for DuckDB, where a job's result can be stated in SQL, lives in
``plans/sql/<job>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL computing the same result as the job ``name`` over views of the tables."""
    return resources.files("featureworks.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("featureworks.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
