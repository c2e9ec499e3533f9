"""Reference SQL for DuckDB that states what some queries return.

Each ``plans/duckdb/<query>.sql`` and ``sources/duckdb/<query>.sql`` file
computes the named query's result
over DuckDB views named like the tables (``order_lines``, ``product_catalog``,
``order_revisions``). The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every packaged reference statement."""
    out = {}
    for package in ("salescope.plans", "salescope.sources"):
        folder = resources.files(package).joinpath("duckdb")
        out.update({f.name[:-4]: f.read_text() for f in sorted(folder.iterdir(), key=lambda f: f.name)
                    if f.name.endswith(".sql")})
    return out
