"""Exact totals and strict amounts, with expected values worked out by hand."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import cents, exact_sum, parse_amount
from ledgerline.operators.quality import invalid_amounts
from ledgerline.operators.reports import top_debtor_per_region
from ledgerline.schema import AMOUNT_COLUMNS


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0049999999999], "0.00"),
        ([-0.0049999999999], "0.00"),
        ([0.005], "0.01"),
        ([-0.005], "-0.01"),
        ([0.004, 0.001, -1.1e-13], "0.00"),
        ([-0.005, 1.1e-13], "0.00"),
        ([1e12, 0.25, 0.25], "1000000000000.50"),
        ([None], "None"),
    ],
)
def test_cents(spark, values, expected):
    rows = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v").alias("t"))
    assert str(rows.select(cents("t")).first()[0]).replace("-0.00", "0.00") == expected


def test_totals_keep_every_digit(spark):
    values = [1.4551915228366852e-11, 36126000.37, -0.1, 3.3e-13, 99999.12345678901]
    total = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v").alias("t")).first().t
    assert Fraction(total.upper) + Fraction(total.rest) == sum(Fraction(repr(v)) for v in values)


def test_nearly_equal_totals_are_no_tie(spark):
    rows = [("R", "A", 100.0), ("R", "B", 100.0), ("R", "B", 1.1e-13)]
    loans = spark.createDataFrame(rows, "region string, country string, debt_remaining double")
    assert [r.country for r in top_debtor_per_region(loans).collect()] == ["B"]


@pytest.mark.parametrize("text", ["12\u0085", "12\u2028", "12\u2029", "1,000", "inf", "1e999", "12 3"])
def test_listed_amounts_also_fail_the_load(spark, text):
    rows = spark.createDataFrame([(text, "5", None, "NaN")], ", ".join(f"{c} string" for c in AMOUNT_COLUMNS))
    assert [r.value for r in invalid_amounts(rows).collect()] == [text]
    with pytest.raises(Exception, match="not a finite number"):
        rows.select(parse_amount(F.col(AMOUNT_COLUMNS[0]))).collect()
