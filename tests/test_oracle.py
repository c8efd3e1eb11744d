"""Each job that has SQL stating its result must return the same rows as DuckDB does.

Jobs run on the sf0.01 tables; results are compared as multisets, and for
jobs whose SQL has an ORDER BY, in order as well.
"""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.oracle import ORACLE_SQL
from tests.conftest import rows_of, sort_key
from tests.duck import duck_rows

ORDERED = {name for name, sql in ORACLE_SQL.items() if "ORDER BY" in sql.split(")")[-1]}

# Streaming jobs need their input replayed as arriving files; their SQL is
# checked where that replay lives.
BATCH_JOBS = sorted(name for name in ORACLE_SQL if hasattr(jobs, name))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got_rows = rows_of(df.collect())
    names, expected = duck_rows(sf001, ORACLE_SQL[name])
    expected_rows = rows_of(expected)
    assert df.columns == names
    assert len(got_rows) == len(expected_rows)
    if name in ORDERED:
        assert got_rows == expected_rows
    else:
        assert sorted(got_rows, key=sort_key) == sorted(expected_rows, key=sort_key)
