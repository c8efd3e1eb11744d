"""Jobs on the changing feed, the status history and the load check, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.cleaning import clean_literal
from ledgerline.operators.quality import checked_load, compare_load, lost_amounts
from ledgerline.operators.silver import build_silver
from ledgerline.plans.elt import ingest_bronze, ingest_changing_feed
from ledgerline.sources.feed import body_fault, judged_pages


def refuse(token):
    raise ValueError(token)


def fault(body):
    try:
        value = json.loads(body, parse_constant=refuse)
    except ValueError:
        return "not_json"
    if not isinstance(value, list):
        return "not_array"
    return None if all(isinstance(x, dict) for x in value) else "not_objects"


ODD_BODIES = ["", " ", "7", "null", '"x"', "[]", " [ ]\n", "[null]", '[{"a":1},2]', "[[]]", '[{"a":1}] x', '[{"a":1}][{"b":2}]',
              '[{"a":1}],', '[{"a":1}],[{"b":1}]', '[{"a":1}]]', '{"a":1}', '[{"a":', "<html>", '[{"a":NaN}]', "[{}]", '[{"a":{"b":[1]}}]',
              '[{"a":1,"a":2}]', "[{'a':1}]", '[{"a":01}]', '[]], "r": [[]', '[{"a":' + "9" * 1200 + "}]", '[{"a":"' + "x" * 70_000 + '"}]']


def test_body_fault(spark):
    rows = spark.createDataFrame([(b,) for b in ODD_BODIES], "body string").select("body", body_fault(F.col("body")).alias("f"))
    assert {r.body: r.f for r in rows.collect()} == {b: fault(b) for b in ODD_BODIES}


@pytest.fixture(scope="module")
def captures(spark, sf001):
    return [r for r in spark.read.parquet(f"{sf001}/feed_captures.parquet").collect() if r.http_status == 200]


def test_feed_body_failures(spark, sf001, captures):
    sound = defaultdict(list)
    for r in captures:
        if fault(r.body) is None:
            sound[r.feed_url].append(r.fetched_at)
    expected = {r.page_id: (fault(r.body), any(t > r.fetched_at for t in sound[r.feed_url])) for r in captures if fault(r.body)}
    assert {r.page_id: (r.reason, r.recovered) for r in jobs.feed_body_failures(spark, sf001).collect()} == expected


def test_ingest_changing_feed(spark, sf001, captures):
    newest = {}
    for r in sorted(captures, key=lambda r: (r.fetched_at, r.page_id)):
        if fault(r.body) is None:
            newest[r.feed_url] = json.loads(r.body)
    records = [x for page in newest.values() for x in page]

    def plain(value):
        try:
            return float(value)
        except (TypeError, ValueError):
            return value

    landed = jobs.ingest_changing_feed(spark, sf001)
    assert {k for r in records for k in r} <= set(landed.columns)
    columns = sorted(landed.columns)
    got = Counter(str([plain(r[c]) for c in columns]) for r in landed.collect())
    assert got == Counter(str([plain(r.get(c)) for c in columns]) for r in records)


def test_bodies_are_parsed_once(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/feed_captures.parquet")
    plan = judged_pages(pages, "page_id").where("fault is null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map<string,array<array<") + plan.count("MapType(StringType,ArrayType(ArrayType(") == 1


def test_loan_status_history(spark, sf0001):
    months = defaultdict(dict)
    for r in spark.read.parquet(f"{sf0001}/loan_statements.parquet").collect():
        loan, status = clean_literal(r.loan_number), clean_literal(r.loan_status)
        period = r.end_of_period[:10] if r.end_of_period and r.end_of_period[:1].isdigit() else None
        if loan and status and period:
            months[loan][period] = max(status, months[loan].get(period, ""))
    expected = []
    for loan, held in months.items():
        spell = None
        for period in sorted(held):
            if spell and spell[3] == held[period]:
                spell[2], spell[4] = period, spell[4] + 1
            else:
                spell = [loan, period, period, held[period], 1]
                expected.append(spell)
    got = [[r.loan_number, str(r.first_period), str(r.last_period), r.loan_status, r.periods] for r in jobs.loan_status_history(spark, sf0001).collect()]
    assert sorted(got) == sorted(expected)


def test_load_check_names_altered_amounts(spark, sf0001):
    bronze = spark.read.parquet(f"{sf0001}/loan_statements.parquet")
    silver = build_silver(bronze)
    assert lost_amounts(compare_load(bronze, silver)).count() == 0
    altered = silver.withColumn("repaid_to_ibrd", F.col("repaid_to_ibrd") + 0.01)
    assert [r.column_name for r in lost_amounts(compare_load(bronze, altered)).collect()] == ["repaid_to_ibrd"]
    assert checked_load(bronze, silver).count() == 8
    with pytest.raises(ValueError, match="repaid_to_ibrd"):
        checked_load(bronze, altered)
