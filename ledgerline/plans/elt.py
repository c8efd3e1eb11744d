"""The whole run: feed pages to bronze, silver, the loans table and reports.

Every step is a Spark job over distributed data; the driver only issues
DDL and collects tiny validation results. Layers are written to storage
between steps, which cuts the lineage, lets each step be rerun on its own and
means a lost executor costs at most the step it was running.

    feed pages -> bronze CSV -> silver CSV -> loans table -> row count
                                                           -> debt by region
                                                           -> top debtor per region
                                                           -> active loans by country

Errors propagate: a bad page body, a bad amount or an over-long value fails
the run before the loans table is touched.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.operators.quality import require_valid
from ledgerline.operators.silver import build_silver
from ledgerline.plans.workspace import fresh_dir, written
from ledgerline.schema import (
    AMOUNT_COLUMNS,
    FEED_RECORD_FIELDS,
    PAID_STATUS,
    SILVER_COLUMNS,
    STATEMENT_FIELDS,
    TEXT_COLUMNS,
    TOP_K,
)
from ledgerline.sinks.table import replace_loans_table
from ledgerline.sources.csv_layer import read_csv_layer, write_csv_layer
from ledgerline.sources.feed import (
    all_fields,
    column_names,
    fields_present,
    judged_pages,
    record_maps,
    records_as_columns,
    replaced_page_ids,
    successful_pages,
    unrecovered_urls,
)

log = logging.getLogger(__name__)


def cap_rows(df: DataFrame, n: int | None, order_by=None) -> DataFrame:
    """At most ``n`` rows of ``df``; all of them when ``n`` is None.

    Without ``order_by`` the rows kept are whichever come first, as with the
    feed's own record cap; with it the choice is repeatable.
    """
    if n is None:
        return df
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def ingest_bronze(
    pages: DataFrame,
    path: str | None = None,
    limit: int | None = None,
    strict: bool = False,
    fields=None,
) -> DataFrame:
    """Land the feed's records unchanged as the bronze layer.

    Per feed URL only the successful fetch with the latest ``fetched_at``
    counts; each record of its JSON array becomes one all-text row. With
    ``strict``, a URL whose latest attempt failed stops the run. ``limit``
    caps the number of records (the feed's quota workaround; off by
    default). With ``path`` the rows are written there as a headed CSV
    folder, replacing it, and the folder is read back and returned; empty
    strings and NULLs stay apart in the folder, so every value reads back as
    the feed sent it. ``fields`` names the keys to land, by default all that records
    carry. Each body is parsed once, into maps that are written to the work folder.
    """
    if strict:
        require_valid(unrecovered_urls(pages), "feed pages whose latest fetch failed")
    return land_records(written(record_maps(pages), "records"), path, limit, fields)


def land_records(records: DataFrame, path: str | None = None, limit: int | None = None, fields=None) -> DataFrame:
    """Bronze rows from ``records``, a written table of maps; see ``ingest_bronze``.

    Known fields come first, in feed order. Without any record the columns are the known ones.
    """
    fields = fields or all_fields(records, FEED_RECORD_FIELDS) or FEED_RECORD_FIELDS
    bronze = cap_rows(records_as_columns(records, fields), limit)
    if path is None:
        return bronze
    write_csv_layer(bronze, path, keep_empty=True)
    return read_csv_layer(records.sparkSession, path, column_names(fields), keep_empty=True)


def ingest_changing_feed(pages: DataFrame, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Land a feed that gains fields and sometimes sends broken pages.

    A successful fetch with a broken body goes to the quarantine folder
    (Parquet: ``page_id``, ``reason`` and the unchanged ``body``) and never
    replaces a sound one. Of each URL's sound fetches the latest is landed, with
    a column for every key that any record carries; keys beyond the statement
    fields are named in the log. Both folders are replaced. Sound bodies are parsed once.
    """
    judged = judged_pages(successful_pages(pages), "page_id", "feed_url", "fetched_at", "body")
    judged = written(judged.withColumn("body", F.expr("if(fault is null, null, body)")), "pages")
    judged.where("fault is not null").select("page_id", F.col("fault").alias("reason"), "body").write.mode("overwrite").parquet(quarantine_path)
    sound = judged.where("fault is null")
    replaced = replaced_page_ids(sound.select("page_id", "feed_url", "fetched_at"))
    records = sound.join(replaced, "page_id", "left_anti").select(F.explode("records").alias("record"))
    fields = all_fields(records, STATEMENT_FIELDS)
    if new := [f for f in fields if f not in STATEMENT_FIELDS]:
        log.warning("feed records carry new fields: %s", ", ".join(new))
    return land_records(records, bronze_path, fields=fields)


def check_required_fields(records: DataFrame, fields=TEXT_COLUMNS + AMOUNT_COLUMNS) -> None:
    """Fail when no landed record carries one of the fields silver needs."""
    require_valid(fields_present(records, fields).where(F.col("with_key") == 0), "no feed record carries field")


def silver_layer(bronze: DataFrame, path: str | None = None) -> DataFrame:
    """Build silver from bronze; with ``path``, write it as CSV and read it back typed."""
    silver = build_silver(bronze)
    if path is None:
        return silver
    write_csv_layer(silver, path)
    return read_silver(bronze.sparkSession, path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver CSV folder, casting the amounts by column name.

    Every column is read as text first (so a header in another order fails
    rather than binding by position) and the six amounts are cast strictly.
    Cleaned text holds no line breaks, so the files are read splittable.
    """
    text = read_csv_layer(spark, path, SILVER_COLUMNS, multi_line=False)
    return text.select(
        *TEXT_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in SILVER_COLUMNS if c not in TEXT_COLUMNS],
    )


@dataclass
class RunResult:
    """What a whole run leaves behind: the table, and its written row count and reports."""

    loans: DataFrame
    row_count: DataFrame
    debt_by_region: DataFrame
    top_debtor_per_region: DataFrame
    active_loans_by_country: DataFrame


def run_elt(
    pages: DataFrame,
    bronze_path: str,
    silver_path: str,
    table: str,
    k: int = TOP_K,
    paid_status: str = PAID_STATUS,
    strict: bool = False,
    limit: int | None = None,
    check_fields: bool = True,
    reports_path: str | None = None,
) -> RunResult:
    """Run the whole pipeline from fetched feed pages to the three reports.

    The bronze and silver folders are replaced. Every silver row is checked
    against the table's widths and every amount parsed strictly while the
    rows load into a staging table, and the loans table is replaced only
    after all of them have loaded. ``check_fields`` first makes sure each
    field silver needs occurs in some record. Each page body is parsed once. The row count and the three reports are written below ``reports_path``,
    by default a fresh work folder, and read back. Rerunning on the same pages gives the same table and reports.
    """
    spark = pages.sparkSession
    if strict:
        require_valid(unrecovered_urls(pages), "feed pages whose latest fetch failed")
    records = written(record_maps(pages), "records")
    if check_fields:
        check_required_fields(records)
    bronze = land_records(records, bronze_path, limit)
    silver = silver_layer(bronze, silver_path)
    loans = replace_loans_table(spark, silver, table)
    made = {
        "row_count": reports.loans_row_count(loans),
        "debt_by_region": reports.debt_by_region(loans),
        "top_debtor_per_region": reports.top_debtor_per_region(loans),
        "active_loans_by_country": reports.active_loans_by_country(loans, k, paid_status),
    }
    base = reports_path or fresh_dir(spark, "reports")
    for name, report in made.items():
        # One small file, so the rows read back in the report's order.
        report.coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}")
    return RunResult(loans=loans, **{name: spark.read.parquet(f"{base}/{name}") for name in made})
