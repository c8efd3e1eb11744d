"""Jobs without SQL, checked against plain-Python versions over the same tables.

The approximate counts are held to their error bound against exact counts;
feed parsing is compared with ``json.loads`` over every page body, bronze
with the fetches chosen in Python, and the row-capped ingest must be a
sub-multiset of full bronze.
"""

from __future__ import annotations

import collections
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.elt import ingest_bronze
from ledgerline.schema import FEED_RECORD_FIELDS

TABLE_SETS = ["sf0.001", "sf0.01", "odd"]

# Status text of a settled loan as the loans table stores it.
STORED_PAID_STATUS = "FULLY PAID"


def table_rows(tables_dir, name, columns):
    return pq.read_table(f"{tables_dir}/{name}.parquet", columns=columns).to_pylist()


def exact_distinct(rows, key, keep=lambda r: True):
    loans = collections.defaultdict(set)
    for r in rows:
        if keep(r):
            loans[r[key]]
            if r["loan_number"] is not None:
                loans[r[key]].add(r["loan_number"])
    return {k: len(v) for k, v in loans.items()}


def assert_within_bound(got, exact):
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 1:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.15 * n, (k, got[k], n)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_approx_distinct_loans_by_region(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    rows = table_rows(tables_dir, "loan_ledger", ["region", "loan_number"])
    got = {r["region"]: r["approx_loans"]
           for r in jobs.approx_distinct_loans_by_region(spark, tables_dir).collect()}
    assert_within_bound(got, exact_distinct(rows, "region"))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_approx_active_loans_by_country(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    rows = table_rows(tables_dir, "loan_ledger",
                      ["country", "loan_number", "loan_status", "debt_remaining"])

    def active(r):
        return (r["debt_remaining"] is not None and r["debt_remaining"] > 0
                and r["loan_status"] is not None and r["loan_status"] != STORED_PAID_STATUS)

    got = {r["country"]: r["approx_loans"]
           for r in jobs.approx_active_loans_by_country(spark, tables_dir).collect()}
    assert_within_bound(got, exact_distinct(rows, "country", active))


def as_text_value(value):
    """A parsed JSON value as the bronze layer must hold it, numbers as floats."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return json.dumps(value)
    if isinstance(value, (int, float)):
        return float(value)
    return json.dumps(value, separators=(",", ":"))


def spark_value(text, expected):
    if isinstance(expected, float) and text is not None:
        return float(text)
    return text


def python_records(body):
    return [tuple(as_text_value(obj.get(f)) for f in FEED_RECORD_FIELDS) for obj in json.loads(body)]


def comparable(spark_row, expected):
    return tuple(spark_value(spark_row[f], e) for f, e in zip(FEED_RECORD_FIELDS, expected))


def close(a, b):
    return all(
        x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-12))
        for x, y in zip(a, b)
    )


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_parse_feed_pages_matches_json_loads(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    expected = {}
    for page in table_rows(tables_dir, "feed_pages", ["page_id", "http_status", "body"]):
        if page["http_status"] == 200:
            for i, rec in enumerate(python_records(page["body"])):
                expected[(page["page_id"], i)] = rec
    got = jobs.parse_feed_pages(spark, tables_dir).collect()
    assert len(got) == len(expected)
    for row in got:
        want = expected[(row["page_id"], row["record_index"])]
        assert close(comparable(row, want), want), (row["page_id"], row["record_index"])


def newest_successful_fetches(tables_dir):
    """Per URL the latest successful fetch (ties to the larger id): page id and record count."""
    newest = {}
    pages = table_rows(tables_dir, "feed_pages", ["page_id", "feed_url", "fetched_at", "http_status", "body"])
    for page in pages:
        if page["http_status"] != 200:
            continue
        key = (page["fetched_at"], page["page_id"])
        if page["feed_url"] not in newest or key > newest[page["feed_url"]][0]:
            newest[page["feed_url"]] = (key, len(json.loads(page["body"])))
    return {key[1]: n for key, n in newest.values()}


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_ingest_feed_to_bronze_lands_the_newest_fetches(spark, data_root, tables):
    """Bronze holds exactly the parsed records of each URL's newest fetch, through CSV unchanged.

    The parse itself is checked value by value above; here the choice of
    fetches is done in Python and the landed text must equal the parsed text.
    """
    tables_dir = f"{data_root}/{tables}"
    newest = newest_successful_fetches(tables_dir)
    parsed = jobs.parse_feed_pages(spark, tables_dir).where(F.col("page_id").isin(list(newest)))
    expected = collections.Counter(tuple(r[f] for f in FEED_RECORD_FIELDS) for r in parsed.collect())
    got = collections.Counter(tuple(r[f] for f in FEED_RECORD_FIELDS)
                              for r in jobs.ingest_feed_to_bronze(spark, tables_dir).collect())
    assert sum(got.values()) == sum(newest.values())
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_row_cap_keeps_a_sub_multiset(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    pages = spark.read.parquet(f"{tables_dir}/feed_pages.parquet")
    full = collections.Counter(ingest_bronze(pages).collect())
    total = sum(full.values())
    for cap in (1, total // 3, total + 5):
        capped = collections.Counter(ingest_bronze(pages, limit=cap).collect())
        assert sum(capped.values()) == min(cap, total)
        assert not capped - full
    assert collections.Counter(ingest_bronze(pages, limit=total + 5).collect()) == full
