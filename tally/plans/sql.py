"""Reference SQL (DuckDB dialect) that states what some analyses return, used to test them.

Each ``.sql`` file in this folder is named after the analysis it describes and reads the input
tables as views named like the Parquet tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of analysis ``name``."""
    return resources.files("tally.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all analyses that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("tally.plans").iterdir() if p.name.endswith(".sql"))
