"""Reference SQL for DuckDB stating what a report returns, one file per report.

Each file in `sql/` reads the tables as views named after them and computes the
same result as the job of the same name, independently of Spark. Tests run
both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    folder = resources.files("postflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    return resources.files("postflow.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def parsed_oracle_names() -> list[str]:
    """Reports whose reference SQL also reads `parsed_messages`: the envelope
    position and timestamp of every message with its six parsed fields."""
    folder = resources.files("postflow.plans").joinpath("sql_parsed")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def parsed_oracle_sql(name: str) -> str:
    return resources.files("postflow.plans").joinpath("sql_parsed", f"{name}.sql").read_text(encoding="utf-8")
