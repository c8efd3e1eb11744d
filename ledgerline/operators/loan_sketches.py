"""Distinct loans of any period, from small monthly sketches instead of the statements.

Distinct counts of months can't be added up, as most loans are in all of them. Sketches
can be merged, so one written per month and region answers every range of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import clean_text
from ledgerline.operators.histories import day

#: Registers of a sketch as a power of two: a standard error of about 1%, and at most 16 KB.
LG_REGISTERS = 14


def monthly_sketches(bronze: DataFrame) -> DataFrame:
    """A sketch of the loan numbers reported in each ``region`` and ``month`` (its last day).

    Rows without loan number or readable period are left out; a NULL region is a region.
    Sketches are merged within tasks before the shuffle. New months can be appended, and
    further statements of a month too, as readers merge all sketches they find.
    """
    rows = bronze.select(
        clean_text("region").alias("region"), F.last_day(day("end_of_period")).alias("month"), clean_text("loan_number").alias("loan_number")
    ).dropna(subset=["month", "loan_number"])
    return rows.groupBy("region", "month").agg(F.hll_sketch_agg("loan_number", F.lit(LG_REGISTERS)).alias("sketch"))


def loans_between(sketches: DataFrame, first: str, last: str, keys: Sequence[str] = ()) -> DataFrame:
    """About how many distinct loans were reported from ``first`` to ``last``, for each of ``keys``."""
    chosen = sketches.where(F.col("month").between(F.lit(first).cast("date"), F.last_day(F.lit(last).cast("date"))))
    return chosen.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("approx_loans"))


def loans_by_trailing_months(sketches: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """About how many distinct loans each region reported in the last 1, 3 and 12 months.

    One row for each region, month in which the region reported, and span ``months``. Each sketch is
    handed to the few months whose span covers it, so the work depends on the number of
    months and regions only.
    """
    spans_of = F.explode(F.array(*[F.lit(n) for n in spans])).alias("months")
    ahead = F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("ahead")
    covered = (
        sketches.select("*", spans_of).select("*", ahead)
        .withColumn("month", F.last_day(F.add_months("month", F.col("ahead"))))
        .groupBy("region", "month", "months")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_loans"), F.min("ahead").alias("_nearest"))
    )
    return covered.where("_nearest = 0").drop("_nearest")
