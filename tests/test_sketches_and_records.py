"""Loan counts from monthly sketches against exact ones, and records landed as VARIANT against plain JSON."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from ledgerline import jobs
from ledgerline.operators.loan_sketches import loans_between, monthly_sketches
from ledgerline.oracle import REPORTED_LOANS_SQL
from tests.duck import duck_rows

def close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 0.5)


def test_loans_of_trailing_months(spark, sf001):
    loans = defaultdict(set)
    for region, month, loan in duck_rows(sf001, REPORTED_LOANS_SQL)[1]:
        loans[region, month.year * 12 + month.month].add(loan)
    found = {(r.region, r.month.year * 12 + r.month.month, r.months): r.approx_loans for r in jobs.distinct_loans_any_period(spark, sf001).collect()}
    assert set(found) == {(*k, n) for k in loans for n in (1, 3, 12)}
    for (region, month, months), estimate in found.items():
        assert close(estimate, len(set().union(*[loans.get((region, month - i), set()) for i in range(months)])))


def test_loans_of_any_period(spark):
    """Made-up statements with missing values."""
    rows = [("Asia", "2020-01-31T00:00:00.000", "LN1"), ("ASIA", "2020-02-29T00:00:00.000", "ln1 "), ("Asia", "2020-03-31T00:00:00.000", "LN2"),
            (None, "2020-02-29T00:00:00.000", "LN3"), ("Asia", None, "LN4"), ("Asia", "soon", "LN5"), ("Asia", "2020-02-29T00:00:00.000", None)]
    statements = spark.createDataFrame(rows, "region string, end_of_period string, loan_number string")
    sketches = monthly_sketches(statements.union(statements))
    assert loans_between(sketches, "2020-01-01", "2020-02-01").first().approx_loans == 2
    by_region = loans_between(sketches.union(sketches), "2020-01-31", "2020-12-31", ["region"]).collect()
    assert {tuple(r) for r in by_region} == {("ASIA", 2), (None, 1)}
    assert loans_between(sketches, "2021-01-01", "2021-12-31").first().approx_loans == 0


def test_sketches_of_many_loans_stay_close(spark):
    """Made-up loan numbers, too many for a sketch to hold; two months share half of theirs."""
    loans = [f"SELECT 'Asia' AS region, '2020-0{m}-28' AS end_of_period, 'LN' || id AS loan_number FROM range({a}, {a + 60_000})" for m, a in ((1, 0), (2, 30_000))]
    sketches = monthly_sketches(spark.sql(" UNION ALL ".join(loans)))
    for last, exact in (("2020-01-31", 60_000), ("2020-02-29", 90_000)):
        assert abs(loans_between(sketches, "2020-01-01", last).first().approx_loans - exact) < 0.04 * exact


def test_every_captured_record_is_landed(spark, sf001):
    landed = jobs.bronze_variant(spark, sf001)
    assert landed.count() == jobs.ingest_changing_feed(spark, sf001).count() > 0
