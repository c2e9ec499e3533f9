"""Every query with reference SQL equals that SQL run by DuckDB on the same
Parquet tables, at sf0.01 and on the copy with NULLs, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from salescope.oracles import oracle_queries
from salescope.plans import analytics, baskets, blocks, deck, quality, rollup
from salescope.sources import exports, load, sql_text

MODULES = [deck, analytics, quality, rollup, sql_text, blocks, exports, load, baskets]
ORACLES = oracle_queries()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    df = job(name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, ORACLES[name])
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
