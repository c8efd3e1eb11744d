"""Streaming jobs over arriving feed pages: layers and running reports.

Each job has a ``start_*`` function that follows a landing folder and keeps what it
needs of every page in a work folder, and a ``read_*`` function that turns this into the
job's result, also while the stream runs. After all pages the result equals that of the
batch job over the same pages.

Pages are parsed, cleaned and reduced by built-in expressions: reports keep a few totals
per page, not its records. Start functions take ``max_files_per_trigger`` to bound
micro-batches and ``processing_time`` for a continuously running query (without it, the
query takes what is available and stops).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import add_totals, clean_text, exact_sum, is_valid_amount
from ledgerline.operators import reports
from ledgerline.operators.bronze_reports import PERIOD_FORMAT
from ledgerline.operators.silver import build_silver, statement_measures
from ledgerline.schema import AMOUNT_COLUMNS, FEED_RECORD_FIELDS, PAID_STATUS, SILVER_COLUMNS, TEXT_COLUMNS, TOP_K
from ledgerline.sources.feed import all_fields, judged_pages, records_as_columns, successful_pages
from ledgerline.streaming.sinks import FETCH, read_current, start_keeping
from ledgerline.streaming.source import read_page_stream

PAGE = (*FETCH, "fault")
DEBT_AMOUNTS = ("original_principal_amount", "repaid_to_ibrd", "repaid_3rd_party")


def page_records(pages: DataFrame, fields=None) -> DataFrame:
    """One row per record of every successful fetch; one with ``rows`` 0 for other pages.

    Columns: those of ``PAGE``, ``rows``, ``place`` in the page and one text column per
    field, or without ``fields`` the whole ``record`` as a map.
    """
    judged = judged_pages(successful_pages(pages), *FETCH)
    values = [F.col("record")[f].alias(f) for f in fields] if fields else ["record"]
    records = judged.select(*PAGE, F.posexplode_outer("records").alias("place", "record"))
    return records.select(*PAGE, F.col("place").isNotNull().cast("long").alias("rows"), "place", *values)


def _sound_amounts(records: DataFrame, amounts) -> DataFrame:
    """Bad amounts as NULL, and the fault of their rows."""
    bad = reduce(lambda a, b: a | b, [~is_valid_amount(c) for c in amounts])
    return records.withColumns(
        {"fault": F.when(bad, "bad amount").otherwise(F.col("fault"))}
        | {c: F.when(is_valid_amount(c), F.col(c)) for c in amounts}
    )


def _start(
    spark: SparkSession, landing_dir: str, work_dir: str, kept: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    return start_keeping(read_page_stream(spark, landing_dir, max_files_per_trigger), kept, work_dir, processing_time)


def start_bronze(spark: SparkSession, landing_dir: str, work_dir: str, **trigger) -> StreamingQuery:
    """Land the records of arriving pages unchanged, with every key they carry."""
    return _start(spark, landing_dir, work_dir, page_records, **trigger)


def read_bronze(spark: SparkSession, work_dir: str, fields=None) -> DataFrame:
    """Current bronze rows, every field as text; by default all fields that occur."""
    records = read_current(spark, work_dir).select("record")
    return records_as_columns(records, fields or all_fields(records, FEED_RECORD_FIELDS) or FEED_RECORD_FIELDS)


def _silver(pages: DataFrame) -> DataFrame:
    records = page_records(pages, TEXT_COLUMNS + AMOUNT_COLUMNS)
    return build_silver(_sound_amounts(records, AMOUNT_COLUMNS), keep=(*PAGE, "rows"))


def start_silver(spark: SparkSession, landing_dir: str, work_dir: str, **trigger) -> StreamingQuery:
    """Turn arriving pages into silver rows."""
    return _start(spark, landing_dir, work_dir, _silver, **trigger)


def read_silver(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current silver rows, one per current bronze row."""
    return read_current(spark, work_dir).select(*SILVER_COLUMNS)


def _debts(keys) -> Callable[[DataFrame], DataFrame]:
    def kept(pages: DataFrame) -> DataFrame:
        records = _sound_amounts(page_records(pages, (*keys, *DEBT_AMOUNTS)), DEBT_AMOUNTS)
        debts = statement_measures(records, keys, keep=(*PAGE, "rows"))
        return debts.groupBy(*PAGE, *keys).agg(F.sum("rows").alias("rows"), exact_sum("debt_remaining").alias("total"))

    return kept


def _running_debt(spark: SparkSession, work_dir: str, keys) -> DataFrame:
    return read_current(spark, work_dir).groupBy(*keys).agg(add_totals("total").alias("_total"))


def start_debt_by_region(spark: SparkSession, landing_dir: str, work_dir: str, **trigger) -> StreamingQuery:
    """Keep the remaining debt per region of every page."""
    return _start(spark, landing_dir, work_dir, _debts(["region"]), **trigger)


def read_debt_by_region(spark: SparkSession, work_dir: str) -> DataFrame:
    """Debt per region, rounded to cents, largest first."""
    return reports.ordered_totals(_running_debt(spark, work_dir, ["region"]), ["region"])


def start_top_debtor_per_region(spark: SparkSession, landing_dir: str, work_dir: str, **trigger) -> StreamingQuery:
    """Keep the remaining debt per region and country of every page."""
    return _start(spark, landing_dir, work_dir, _debts(["region", "country"]), **trigger)


def read_top_debtor_per_region(spark: SparkSession, work_dir: str) -> DataFrame:
    """The country or tied countries with the most debt in each region."""
    return reports.top_debtors(_running_debt(spark, work_dir, ["region", "country"]))


def start_row_counts(spark: SparkSession, landing_dir: str, work_dir: str, **trigger) -> StreamingQuery:
    """Keep the number of records per cleaned region of every page."""

    def kept(pages: DataFrame) -> DataFrame:
        records = page_records(pages, ("region",)).withColumn("region", clean_text("region"))
        return records.groupBy(*PAGE, "region").agg(F.sum("rows").alias("rows"))

    return _start(spark, landing_dir, work_dir, kept, **trigger)


def read_row_count(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row, ``row_count``: the number of current bronze rows."""
    return read_current(spark, work_dir).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"))


def read_rows_by_region(spark: SparkSession, work_dir: str) -> DataFrame:
    """Number of current silver rows per region; NULL is a region of its own."""
    return read_current(spark, work_dir).groupBy("region").agg(F.sum("rows").alias("row_count"))


def start_active_loans_by_country(
    spark: SparkSession, landing_dir: str, work_dir: str, paid_status: str = PAID_STATUS, **trigger
) -> StreamingQuery:
    """Keep the distinct active loans per country of every page."""

    def kept(pages: DataFrame) -> DataFrame:
        texts = ("country", "loan_number", "loan_status")
        records = _sound_amounts(page_records(pages, (*texts, *DEBT_AMOUNTS)), DEBT_AMOUNTS)
        rows = statement_measures(records, texts, keep=(*PAGE, "rows"))
        active = F.coalesce(reports.is_active(paid_status), F.lit(False))
        loans = [F.when(active, F.col(c)).alias(c) for c in ("country", "loan_number")]
        rows = rows.select(*PAGE, F.when(active, F.col("rows")).otherwise(0).alias("rows"), *loans)
        return rows.groupBy(*PAGE, "country", "loan_number").agg(F.sum("rows").alias("rows"))

    return _start(spark, landing_dir, work_dir, kept, **trigger)


def read_active_loans_by_country(spark: SparkSession, work_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the most distinct active loans."""
    return reports.top_counts(reports.distinct_loans(read_current(spark, work_dir), ["country"]), k)


LOAN_COLUMNS = tuple(c for c in SILVER_COLUMNS if c != "loan_number")


def start_current_loans(spark: SparkSession, landing_dir: str, work_dir: str, **trigger) -> StreamingQuery:
    """Keep each loan's latest statement of every page."""

    def kept(pages: DataFrame) -> DataFrame:
        fields = ("end_of_period", *TEXT_COLUMNS, *AMOUNT_COLUMNS)
        records = _sound_amounts(page_records(pages, fields), AMOUNT_COLUMNS)
        rows = build_silver(records, keep=(*PAGE, "place", "end_of_period"))
        period = F.to_date(F.try_to_timestamp("end_of_period", F.lit(PERIOD_FORMAT)))
        latest = F.max(F.struct(period.alias("end_of_period"), "place", *LOAN_COLUMNS)).alias("latest")
        return rows.groupBy(*PAGE, "loan_number").agg(F.count("loan_number").alias("rows"), latest)

    return _start(spark, landing_dir, work_dir, kept, **trigger)


def read_current_loans(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per loan, from its latest statement.

    A missing period counts as the oldest. Of equal periods the one fetched last
    holds, then the larger page id and the later place in the page.
    """
    order = F.struct("latest.end_of_period", "fetched_at", "page_id", "latest")
    loans = read_current(spark, work_dir).groupBy("loan_number").agg(F.max(order)["latest"].alias("latest"))
    return loans.select("loan_number", "latest.end_of_period", *[f"latest.{c}" for c in LOAN_COLUMNS])
