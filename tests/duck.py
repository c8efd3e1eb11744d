"""Run SQL in DuckDB over Parquet tables registered as views."""

from __future__ import annotations

import duckdb

TABLES = ("feed_pages", "loan_statements", "loan_ledger")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()
