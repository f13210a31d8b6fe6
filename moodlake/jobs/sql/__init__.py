"""Reference SQL for the reports that plain SQL states exactly.

Each ``NAME.sql`` computes the same result as the job ``NAME`` over the stored
tables registered as views under their table names (DuckDB dialect).  Tests
run both and compare; the jobs themselves never use these files.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
