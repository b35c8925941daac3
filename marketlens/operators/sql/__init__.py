"""Reference SQL (DuckDB dialect) stating what deterministic queries return.

One file per query, named after it. Each is a single SELECT over views named like the
tables, written from the query's definition rather than from the Spark code, and
used by the tests to check the Spark results. Ratios are rounded from exact integer
numerators and denominators, as the Spark code does.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
