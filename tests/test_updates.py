"""Merging pages into the statements table, field history and late-page alerts, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.silver import build_silver
from ledgerline.schema import SILVER_COLUMNS
from ledgerline.sinks.statements import create_statements_table, merge_pages, read_statements_table
from tests.test_captures import fault


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_equals_plain_python(spark, sf0001, scratch_dir):
    statements = spark.read.parquet(f"{sf0001}/loan_statements.parquet")
    pages = spark.read.parquet(f"{sf0001}/feed_pages.parquet")
    fetched = [(p.fetched_at, p.page_id, i, r) for p in pages.where("http_status = 200").collect() for i, r in enumerate(json.loads(p.body))]
    fetched.sort(key=lambda x: x[:3])
    names = ("end_of_period", *[c for c in statements.columns if c != "end_of_period"])
    text = [tuple(None if r.get(c) is None else str(r[c]) for c in names) for *_, r in fetched]
    records = spark.createDataFrame([(i, *t) for i, t in enumerate(text)], "n long, " + ", ".join(f"{c} string" for c in names))

    def rows(raw, *keep):
        silver = build_silver(raw, keep=("end_of_period", *keep)).collect()
        return [((r.loan_number, (r.end_of_period or "")[:10] if (r.end_of_period or "")[:1].isdigit() else None), r) for r in silver]

    values = lambda r: tuple(r[c] for c in SILVER_COLUMNS)
    news = {key: values(r) for key, r in sorted(rows(records, "n"), key=lambda x: x[1].n) if None not in key}
    expected = Counter((key[1], v) for key, v in news.items())
    expected += Counter((key[1], values(r)) for key, r in rows(statements) if key not in news)

    def table(path):
        return Counter((r.end_of_period and str(r.end_of_period), values(r)) for r in read_statements_table(spark, path).collect())

    one, parts = f"{scratch_dir}/one", f"{scratch_dir}/parts"
    create_statements_table(statements, one)
    merge_pages(pages, one)
    assert table(one) == expected
    create_statements_table(statements, parts)
    for part in (pages.where("page_id % 3 = 2"), pages.where("page_id % 3 < 2")):
        before = files(parts)
        months = merge_pages(part, parts)
        kept = {f for f in before if f.split("month=")[1][:7] not in months}
        assert months and kept <= files(parts)
        before = files(parts)
        assert merge_pages(part, parts) == []
        assert files(parts) == before
    assert table(parts) == expected


def captures(spark, sf001):
    return sorted(spark.read.parquet(f"{sf001}/feed_captures.parquet").collect(), key=lambda r: (r.fetched_at, r.page_id))


def test_field_history(spark, sf001):
    newest = {r.feed_url: r for r in captures(spark, sf001) if r.http_status == 200 and fault(r.body) is None}
    seen = defaultdict(list)
    for r in newest.values():
        for record in json.loads(r.body):
            for key, value in record.items():
                seen[key].append((r.fetched_at, value is not None, isinstance(value, (int, float))))
    expected = {k: (min(v)[0], max(v)[0], len(v), sum(x[1] for x in v), sum(x[2] for x in v)) for k, v in seen.items()}
    assert {r[0]: tuple(r[1:]) for r in jobs.feed_field_history(spark, sf001).collect()} == expected


def outages(rows):
    """Outages of over a day, by the fetch that began them."""
    found, begun, last = set(), {}, rows[-1].fetched_at
    day = dt.timedelta(days=1)
    for r in rows:
        if r.http_status == 200 and fault(r.body) is None:
            first = begun.pop(r.feed_url, None)
            if first and r.fetched_at - first.fetched_at > day:
                found.add(first)
        else:
            begun.setdefault(r.feed_url, r)
    found |= {r for r in begun.values() if last - r.fetched_at > day}
    return sorted((r.page_id, r.feed_url, r.fetched_at, r.http_status) for r in found)
