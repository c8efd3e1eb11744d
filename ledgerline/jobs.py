"""Runnable jobs: each reads the tables in a folder and returns its result.

Every table job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``feed_pages``, ``loan_statements`` and ``loan_ledger``
(``<name>.parquet``). Jobs that write (layers, tables, stream state) put
their output in a fresh folder under the cluster's ``spark.checkpoint.dir``
or a fresh catalog table, so concurrent and repeated runs never collide.
All results are lazy DataFrames; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import bronze_reports, histories, loan_sketches, quality, reports
from ledgerline.operators.silver import build_silver
from ledgerline.plans import elt
from ledgerline.plans.workspace import fresh_dir, fresh_table_name, written
from ledgerline.schema import INGEST_ROW_CAP, STATEMENT_FIELDS, TEXT_COLUMNS, AMOUNT_COLUMNS
from ledgerline.sinks.jdbc import publish_to_database
from ledgerline.sinks.records import land_variant_records, read_variant_records
from ledgerline.sinks.statements import create_statements_table, merge_pages, read_statements_table
from ledgerline.sinks.table import refresh_table, replace_loans_table
from ledgerline.sources import feed
from ledgerline.sources.http import fetch_pages, land_pages, page_urls
from ledgerline.streaming.source import FEED_PAGE_SCHEMA
from ledgerline.sources.csv_layer import read_csv_layer, write_csv_layer


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "loan_ledger")


def _statements(spark, tables_dir):
    return read_table(spark, tables_dir, "loan_statements")


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_pages")


# Reports over the loaded loans table.


def loans_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loans_row_count(_ledger(spark, tables_dir))


def debt_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.debt_by_region(_ledger(spark, tables_dir))


def top_debtor_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_debtor_per_region(_ledger(spark, tables_dir))


def active_loans_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_loans_by_country(_ledger(spark, tables_dir))


def debt_by_region_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.debt_by_region_country(_ledger(spark, tables_dir))


def debt_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.debt_rollup(_ledger(spark, tables_dir))


def debt_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.debt_by_country(_ledger(spark, tables_dir))


def top_countries_by_debt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries_by_debt(_ledger(spark, tables_dir))


def active_loans_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_loans_by_region(_ledger(spark, tables_dir))


def active_debt_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_debt_by_region(_ledger(spark, tables_dir))


def loans_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loans_by_status(_ledger(spark, tables_dir))


def paid_loans_with_debt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.paid_loans_with_debt(_ledger(spark, tables_dir))


def overpaid_loans_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overpaid_loans_by_country(_ledger(spark, tables_dir))


def approx_distinct_loans_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_loans_by_region(_ledger(spark, tables_dir))


def approx_active_loans_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_active_loans_by_country(_ledger(spark, tables_dir))


# Raw statement rows: silver, reports from raw rows, data quality.


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from the raw rows, written as a CSV folder and read back typed."""
    bronze = _statements(spark, tables_dir)
    return elt.silver_layer(bronze, fresh_dir(spark, "silver"))


def bronze_debt_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_reports.bronze_debt_by_region(_statements(spark, tables_dir))


def bronze_top_debtor_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_reports.bronze_top_debtor_per_region(_statements(spark, tables_dir))


def bronze_active_loans_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_reports.bronze_active_loans_by_country(_statements(spark, tables_dir))


def current_debt_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_reports.current_debt_by_region(_statements(spark, tables_dir))


def debt_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_reports.debt_by_period(_statements(spark, tables_dir))


def silver_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.silver_width_violations(_statements(spark, tables_dir))


def invalid_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_amounts(_statements(spark, tables_dir))


def text_cleaning_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.text_cleaning_map(_statements(spark, tables_dir))


def repeated_bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_rows(_statements(spark, tables_dir))


def land_bronze_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows written as a headed CSV folder and read back as text."""
    path = fresh_dir(spark, "bronze")
    write_csv_layer(_statements(spark, tables_dir).select(*STATEMENT_FIELDS), path)
    return read_csv_layer(spark, path, STATEMENT_FIELDS)


def refresh_loans_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from the raw rows loaded into a new typed table; its row count."""
    silver = build_silver(_statements(spark, tables_dir))
    return refresh_table(spark, silver, fresh_table_name("loans"))


def loan_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_reports.loan_status_history(_statements(spark, tables_dir))


def cash_flow_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.cash_flow_by_month(_statements(spark, tables_dir))


def unusual_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.unusual_repayments(_statements(spark, tables_dir))


def loans_open_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.loans_open_by_day(_statements(spark, tables_dir))


def debt_as_of_signing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.debt_as_of_signing(_statements(spark, tables_dir))


def repair_loan_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.repair_loan_statements(_statements(spark, tables_dir))


def distinct_loans_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sketches written as a table, and the loans of the last 1, 3 and 12 months read from them."""
    sketches = written(loan_sketches.monthly_sketches(_statements(spark, tables_dir)), "loan-sketches")
    return loan_sketches.loans_by_trailing_months(sketches)


def verify_loaded_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans table loaded from the raw rows, compared with them column by column.

    A lost or altered amount fails the job.
    """
    bronze = _statements(spark, tables_dir)
    loans = replace_loans_table(spark, build_silver(bronze), fresh_table_name("loans"))
    return quality.checked_load(bronze, loans)


# Feed pages.


def feed_body_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_body_failures(read_table(spark, tables_dir, "feed_captures"))


def feed_field_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_field_history(read_table(spark, tables_dir, "feed_captures"))


def merge_loan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table of all raw statement rows by month, brought up to date from the feed pages."""
    path = fresh_dir(spark, "statements")
    create_statements_table(_statements(spark, tables_dir), path)
    merge_pages(_pages(spark, tables_dir), path)
    return read_statements_table(spark, path)


def ingest_changing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze landed from a feed with new fields and broken pages, which go to a quarantine."""
    base = fresh_dir(spark, "changing-feed")
    return elt.ingest_changing_feed(read_table(spark, tables_dir, "feed_captures"), f"{base}/bronze", f"{base}/quarantine")


def bronze_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the changing feed landed as VARIANT, with all their keys, and read back as JSON text."""
    path = fresh_dir(spark, "variant-records")
    land_variant_records(read_table(spark, tables_dir, "feed_captures"), path)
    return read_variant_records(spark, path)


def parse_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.parse_feed_pages(_pages(spark, tables_dir))


def feed_page_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_page_failures(_pages(spark, tables_dir))


def required_fields_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.required_fields_present(_pages(spark, tables_dir), TEXT_COLUMNS + AMOUNT_COLUMNS)


def ingest_feed_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze landed from the feed pages as a CSV folder and read back."""
    return elt.ingest_bronze(_pages(spark, tables_dir), fresh_dir(spark, "bronze"))


def ingest_with_row_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze from the feed pages, capped at the feed's record quota."""
    return elt.ingest_bronze(_pages(spark, tables_dir), limit=INGEST_ROW_CAP)


def elt_loan_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run; returns the new loans table (its row count and reports are written beside the layers)."""
    base = fresh_dir(spark, "run")
    result = elt.run_elt(
        _pages(spark, tables_dir),
        bronze_path=f"{base}/bronze",
        silver_path=f"{base}/silver",
        table=fresh_table_name("loans"),
        reports_path=f"{base}/reports",
    )
    return result.loans


# External systems: the feed over HTTP and a SQL database.


def publish_loans_to_sql_database(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table: str = "loans",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Silver from the raw rows published into ``table`` of the database at ``url``."""
    return publish_to_database(build_silver(_statements(spark, tables_dir)), url, table, properties)


def fetch_feed(
    spark: SparkSession,
    base_url: str,
    total_records: int,
    page_size: int,
    landing_dir: str,
    slices: int | None = None,
) -> DataFrame:
    """Fetch every page of the feed, land the responses and return them.

    Fails when a page still answers with an HTTP error after its retries.
    The landed folder is what the streams read.
    """
    pages = fetch_pages(page_urls(spark, base_url, total_records, page_size), slices=slices)
    land_pages(pages, landing_dir)
    return spark.read.schema(FEED_PAGE_SCHEMA).parquet(landing_dir)
