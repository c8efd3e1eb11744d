"""Choosing the fetch that counts, on made-up fetch records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.elt import ingest_bronze
from ledgerline.sources.feed import (
    feed_page_failures,
    parse_feed_pages,
    records_as_columns,
    required_fields_present,
)

T0 = dt.datetime(2024, 1, 1)


def fetch(pid, url, minutes, status, body='[{"loan_number": "LN1"}]'):
    ok = status == 200
    return (pid, url, T0 + dt.timedelta(minutes=minutes), status,
            "application/json" if ok else "text/html", body if ok else "<html>error</html>")


PAGES = [
    fetch(1, "a", 0, 200),
    fetch(2, "a", 5, 429),  # the latest attempt of a failed
    fetch(3, "b", 0, 503),
    fetch(4, "b", 1, 200),
    fetch(5, "c", 2, 200),
    fetch(6, "c", 2, 200),  # same time: the larger id counts
    fetch(7, "c", 1, 200),
]


BAD_BODIES = [
    '{"not": "an array"}',
    '[{"loan_number": "A"}][{"loan_number": "B"}]',
    '[{"loan_number": "A"}] and more',
    '[{"loan_number": "A"}], "x": [{"loan_number": "B"}',
    '[{"loan_number": "A"}, null]',
    '[{"loan_number": "A"}, 7]',
    '[{"loan_number": "A"',
    "",
    "<html></html>",
]


def test_key_is_looked_up_once(spark):
    records = spark.createDataFrame([({"a": "1", "b": ""},), ({"a": None},), ({},), (None,)], "record map<string,string>")
    columns = records_as_columns(records, ["a", "b"])
    assert [tuple(r) for r in columns.collect()] == [("1", ""), (None, None), (None, None), (None, None)]
    used_twice = columns.select(F.when(F.col("a") == "x", "y").otherwise(F.col("a")))
    plan = used_twice._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("record#") == 2  # in the table and in one lookup
