"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes what the query of the same name returns,
over tables registered as views under their own names. The test suite runs
them on DuckDB and compares the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
