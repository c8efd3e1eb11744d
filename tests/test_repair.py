"""Missing values taken from a loan's other statements, on made-up rows."""

from __future__ import annotations

from ledgerline.operators.histories import repair_loan_statements
from tests.test_latest import bronze


def row(loan, period, region, country, principal):
    return (period, loan, region, country, "Repaying", principal, "10", None, None)


ROWS = [
    row("LN1", "2020-01-31T00:00:00.000", " ' ", "A", "100"),  # takes the earliest later region
    row("ln1", "2020-02-29T00:00:00.000", "West", "A", "300"),
    row("LN1", "2020-02-29T00:00:00.000", "East", None, "200"),  # takes the country of its own period
    row("LN1", "2020-03-31T00:00:00.000", None, "B", "NaN"),  # of two values in a period the smaller one
    row("LN1", "2020-03-31T00:00:00.000", None, "B", "NaN"),
    row("LN1", None, None, "C", "1"),  # rows without period or loan neither give nor get
    row("", "2020-01-31T00:00:00.000", None, "C", "1"),
    row(None, "2020-02-29T00:00:00.000", "North", "C", "1"),
    row("LN2", "2020-01-31T00:00:00.000", None, None, None),  # nothing is known
]


def test_repaired_rows(spark):
    columns = ("loan_number", "end_of_period", "region", "country", "original_principal_amount", "debt_remaining", "repaired")
    rows = repair_loan_statements(bronze(spark, ROWS)).select(*columns).collect()
    got = sorted((tuple(str(v) for v in r) for r in rows))
    assert got == sorted([
        ("LN1", "2020-01-31", "EAST", "A", "100.0", "90.0", "1"),
        ("LN1", "2020-02-29", "WEST", "A", "300.0", "290.0", "0"),
        ("LN1", "2020-02-29", "EAST", "A", "200.0", "190.0", "1"),
        ("LN1", "2020-03-31", "EAST", "B", "200.0", "190.0", "2"),
        ("LN1", "2020-03-31", "EAST", "B", "200.0", "190.0", "2"),
        ("LN1", "None", "None", "C", "1.0", "-9.0", "0"),
        ("None", "2020-01-31", "None", "C", "1.0", "-9.0", "0"),
        ("None", "2020-02-29", "NORTH", "C", "1.0", "-9.0", "0"),
        ("LN2", "2020-01-31", "None", "None", "None", "-10.0", "0"),
    ])
    assert repair_loan_statements(bronze(spark, ROWS).limit(0)).count() == 0


def test_complete_rows_are_not_shuffled(spark):
    plan = repair_loan_statements(bronze(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    complete = plan.partition("Union")[2].partition("Join")[0]
    assert "Scan" in complete and "Exchange" not in complete
