"""Hand-worked answers for eleven made-up feed records, through every layer.

The records are invented to pin down the rules: a loan listed twice, a tie
for a region's lead, a leader that rounds to zero, a negative leader, NULL
keys reached both as a token and by cleaning, Unicode whitespace, NaN,
cleaning order, rounding and a float residue. The expected rows were worked
out by hand from the rules, not produced by running the code.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.operators import reports
from ledgerline.plans.elt import run_elt

RECORDS = [
    {"loan_number": " ln001 ", "region": "africa", "country": "Côte d'Ivoire", "loan_status": "Repaying",
     "original_principal_amount": "1000", "repaid_to_ibrd": "200", "repaid_3rd_party": "50",
     "undisbursed_amount": "300", "extra": "x"},
    {"loan_number": "LN001", "region": "AFRICA", "country": "CÔTE  D'IVOIRE", "loan_status": "Repaying",
     "original_principal_amount": 1000, "repaid_to_ibrd": "750"},
    {"loan_number": "LN002", "region": " Africa", "country": "$Congo, Republic\nof", "loan_status": "Fully Paid",
     "original_principal_amount": "1000"},
    {"loan_number": "LN003", "region": "South Asia", "country": "Nepal", "loan_status": "Repaying",
     "original_principal_amount": "500", "repaid_to_ibrd": "500"},
    {"loan_number": "LN004", "region": "south\tasia", "country": "India", "loan_status": "Repaying",
     "original_principal_amount": "NaN", "repaid_to_ibrd": "40"},
    {"loan_number": "LN005", "region": "Europe", "country": "a ' b", "loan_status": "Repaying",
     "original_principal_amount": "100", "repaid_3rd_party": "125.5"},
    {"loan_number": "LN006", "region": " $, ", "country": "Peru", "loan_status": None,
     "original_principal_amount": "70"},
    {"region": "NA", "country": "Chile", "loan_status": "Repaying", "original_principal_amount": "30"},
    {"loan_number": "LN007", "region": "Pacific", "country": "Fiji", "loan_status": "Disbursing",
     "original_principal_amount": "1.004"},
    {"loan_number": "LN008", "region": "Pacific", "country": "Samoa", "loan_status": "Disbursing",
     "original_principal_amount": "1.002"},
    {"loan_number": "LN009", "region": "Residue", "country": "Tonga", "loan_status": "Repaying",
     "original_principal_amount": "0.8", "repaid_to_ibrd": "0.1", "repaid_3rd_party": "0.7"},
]

ROW_COUNT = 11
DEBT_BY_REGION = [
    ("AFRICA", 2000.0), (None, 100.0), ("PACIFIC", 2.01), ("RESIDUE", 0.0),
    ("EUROPE", -25.5), ("SOUTH ASIA", -40.0),
]
TOP_DEBTOR = [
    ("AFRICA", "CONGO REPUBLIC OF", 1000.0), ("AFRICA", "CÔTE DIVOIRE", 1000.0),
    (None, "PERU", 70.0), ("PACIFIC", "FIJI", 1.0), ("EUROPE", "A  B", -25.5),
]
ACTIVE_LOANS = [("CÔTE DIVOIRE", 1), ("FIJI", 1), ("SAMOA", 1), ("TONGA", 1), ("CHILE", 0)]


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_empty_table_reports(spark):
    from ledgerline.schema import SILVER_SCHEMA

    empty = spark.createDataFrame([], SILVER_SCHEMA)
    assert tuples(reports.loans_row_count(empty)) == [(0,)]
    assert tuples(reports.debt_by_region(empty)) == []
    assert tuples(reports.top_debtor_per_region(empty)) == []
    assert tuples(reports.active_loans_by_country(empty)) == []
