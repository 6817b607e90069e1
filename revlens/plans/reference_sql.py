"""Reference SQL for queries whose result plain SQL can state.

Each ``.sql`` file beside this module is DuckDB SQL over views named after
the service tables; tests compare the Spark query with it.
"""

from __future__ import annotations

from importlib import resources

PACKAGE = "revlens.plans.sql"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(PACKAGE).iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files(PACKAGE).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
