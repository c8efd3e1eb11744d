"""Each loan's latest statement, and current debt per region, on made-up rows."""

from __future__ import annotations

from ledgerline.operators.bronze_reports import current_debt_by_region, latest_statements

FIELDS = ("end_of_period", "loan_number", "region", "country", "loan_status",
          "original_principal_amount", "repaid_to_ibrd", "repaid_3rd_party", "undisbursed_amount")


def bronze(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


ROWS = [
    # LN1 is reported three months; the latest shows 600 left, in WEST.
    ("2020-01-31T00:00:00.000", "LN1", "East", "A", "Repaying", "1000", "100", None, None),
    ("2020-03-31T00:00:00.000", " ln1 ", "West", "A", "Repaying", "1000", "400", None, None),
    ("2020-02-29T00:00:00.000", "LN1", "East", "A", "Repaying", "1000", "200", None, None),
    # LN2's only readable period wins over an unreadable one.
    ("NaN", "LN2", "North", "B", "Repaying", "50", None, None, None),
    ("2019-12-31T00:00:00.000", "LN2", "East", "B", "Repaying", "70", "0", "10", None),
    # A row without a loan number is left out; a repeated row changes nothing.
    ("2021-01-31T00:00:00.000", None, "East", "C", "Repaying", "999", None, None, None),
    ("2021-01-31T00:00:00.000", "LN3", None, "C", "Repaying", "5", None, None, None),
    ("2021-01-31T00:00:00.000", "LN3", None, "C", "Repaying", "5", None, None, None),
]


def test_latest_statement_per_loan(spark):
    got = {r["loan_number"]: (r["region"], float(r["debt"])) for r in latest_statements(bronze(spark, ROWS)).collect()}
    assert got == {"LN1": ("WEST", 600.0), "LN2": ("EAST", 60.0), "LN3": (None, 5.0)}


def test_current_debt_by_region(spark):
    got = [tuple(r) for r in current_debt_by_region(bronze(spark, ROWS)).collect()]
    assert got == [("WEST", 1, 600.0), ("EAST", 1, 60.0), (None, 1, 5.0)]


def test_debt_by_period(spark):
    import datetime as dt

    from ledgerline.operators.bronze_reports import debt_by_period

    got = [tuple(r) for r in debt_by_period(bronze(spark, ROWS)).collect()]
    assert got == [
        (None, 1, 50.0),
        (dt.date(2019, 12, 31), 1, 60.0),
        (dt.date(2020, 1, 31), 1, 900.0),
        (dt.date(2020, 2, 29), 1, 800.0),
        (dt.date(2020, 3, 31), 1, 600.0),
        (dt.date(2021, 1, 31), 1, 1009.0),
    ]
