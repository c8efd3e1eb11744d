"""Reports straight from raw statement rows, cleaning and deriving on the way.

Each one reads only the columns it needs from the raw rows, cleans them and
derives ``debt_remaining`` in the same projection (see
``statement_measures``), then runs the ordinary report. Nothing is written in
between, so the plan is one scan, one narrow projection and the report's own
aggregate; the answers equal those of the report over the loaded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import cents, clean_text, exact_sum, round_cents
from ledgerline.operators import reports
from ledgerline.operators.silver import statement_measures
from ledgerline.schema import PAID_STATUS, TOP_K


def bronze_debt_by_region(bronze: DataFrame) -> DataFrame:
    """Remaining debt per cleaned region, rounded to cents, largest first."""
    return reports.debt_by_region(statement_measures(bronze, ["region"]))


def bronze_top_debtor_per_region(bronze: DataFrame) -> DataFrame:
    """Top debtor country (ties kept) per cleaned region, from raw rows."""
    return reports.top_debtor_per_region(statement_measures(bronze, ["region", "country"]))


def bronze_active_loans_by_country(
    bronze: DataFrame, k: int = TOP_K, paid_status: str = PAID_STATUS
) -> DataFrame:
    """Top ``k`` cleaned countries by distinct active cleaned loan numbers."""
    rows = statement_measures(bronze, ["loan_number", "country", "loan_status"])
    return reports.active_loans_by_country(rows, k, paid_status)


# Format of ``end_of_period`` in the raw rows.
PERIOD_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def latest_statements(bronze: DataFrame, text_columns=("region",)) -> DataFrame:
    """Each loan's latest statement: cleaned ``loan_number``, keys and debt.

    Summing every statement row counts a loan's debt once per month it was
    reported; a loan's current debt is the one on its latest statement. Rows
    without a loan number are left out. The latest row is the maximum of
    (period, keys..., exact debt), so a loan with two different rows for the
    same latest period takes the larger, repeatably; an unreadable period
    ranks below every real one. ``max`` of a struct is combined map-side, so
    the shuffle carries one partial row per loan per task.
    """
    rows = statement_measures(bronze, ["loan_number", *text_columns], keep=("end_of_period",))
    period = F.try_to_timestamp(F.col("end_of_period"), F.lit(PERIOD_FORMAT))
    latest = (
        rows.where(F.col("loan_number").isNotNull())
        .groupBy("loan_number")
        .agg(
            F.max(
                F.struct(
                    period.alias("period"),
                    *[F.col(c) for c in text_columns],
                    F.col("debt_remaining").alias("debt"),
                )
            ).alias("s")
        )
    )
    return latest.select("loan_number", "s.period", *[f"s.{c}" for c in text_columns], "s.debt")


def current_debt_by_region(bronze: DataFrame) -> DataFrame:
    """Per region, loans and their debt on each loan's latest statement.

    Columns ``region``, ``loans`` (distinct loans whose latest statement is
    in the region) and ``debt_remaining`` rounded to cents, largest first.
    """
    latest = latest_statements(bronze, ("region",))
    totals = latest.groupBy("region").agg(
        F.count(F.lit(1)).alias("loans"), exact_sum("debt").alias("_total")
    )
    rounded = cents("_total")
    return totals.orderBy(rounded.desc(), F.col("region").asc_nulls_first()).select(
        "region", "loans", round_cents("_total").alias("debt_remaining")
    )


def debt_by_period(bronze: DataFrame) -> DataFrame:
    """The portfolio over time: per statement period, loans and remaining debt.

    Columns ``period`` (the statement's month-end date; NULL when the text
    is missing or unreadable), ``loans`` (distinct cleaned loan numbers
    reported that period) and ``debt_remaining`` (every row of the period,
    rounded to cents), oldest period first. A loan has one statement per
    period, so unlike the totals over all rows this adds each loan once per
    month, apart from repeated rows.
    """
    rows = statement_measures(bronze, ["loan_number"], keep=("end_of_period",))
    period = F.to_date(F.try_to_timestamp(F.col("end_of_period"), F.lit(PERIOD_FORMAT)))
    totals = rows.groupBy(period.alias("period")).agg(
        F.count_distinct("loan_number").alias("loans"),
        exact_sum("debt_remaining").alias("_total"),
    )
    return totals.orderBy(F.col("period").asc_nulls_first()).select(
        "period", "loans", round_cents("_total").alias("debt_remaining")
    )


def loan_status_history(bronze: DataFrame) -> DataFrame:
    """From when to when every loan held each status, from its monthly statements.

    One row per spell, a longest run of a loan's successive periods with the same
    status: ``loan_number``, ``first_period``, ``last_period``, ``loan_status`` and
    ``periods``. Rows without number, status or readable period are left out; of
    several statuses in one period the last in code-point order holds. The windows
    run over one row per loan and period.
    """
    period = F.to_date(F.try_to_timestamp(F.col("end_of_period"), F.lit(PERIOD_FORMAT)))
    rows = bronze.select(
        clean_text("loan_number").alias("loan_number"), period.alias("period"), clean_text("loan_status").alias("loan_status")
    ).dropna()
    monthly = rows.groupBy("loan_number", "period").agg(F.max("loan_status").alias("loan_status"))
    by_period = Window.partitionBy("loan_number").orderBy("period")
    begins = F.coalesce(F.lag("loan_status").over(by_period) != F.col("loan_status"), F.lit(True)).cast("int")
    spells = monthly.withColumn("_begins", begins).withColumn("_spell", F.sum("_begins").over(by_period))
    return spells.groupBy("loan_number", "_spell").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.first("loan_status").alias("loan_status"),
        F.count(F.lit(1)).alias("periods"),
    ).drop("_spell")
