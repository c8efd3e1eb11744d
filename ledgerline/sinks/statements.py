"""The table of loan statements by month, kept up to date from fetched feed pages.

Parquet files in one folder per statement month. Each row that came from a page remembers
its fetch, so pages can be merged in any order, again, or split over runs in any way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.histories import day
from ledgerline.operators.silver import build_silver
from ledgerline.plans.workspace import written
from ledgerline.schema import AMOUNT_COLUMNS, SILVER_COLUMNS, TEXT_COLUMNS, all_string_schema
from ledgerline.sources.feed import body_records, successful_pages

KEY = ("loan_number", "end_of_period")
FETCH = ("fetched_at", "page_id", "place")
VALUES = tuple(c for c in SILVER_COLUMNS if c not in KEY)
SCHEMA = ", ".join([
    "loan_number string, end_of_period date",
    *[f"{c} {'string' if c in TEXT_COLUMNS else 'double'}" for c in VALUES],
    "fetched_at timestamp, page_id long, place int, month string",
])


def _write(rows: DataFrame, path: str, mode: str) -> None:
    """Write whole months; other months keep their files. A large month is split over tasks."""
    rows = rows.withColumn("month", F.date_format("end_of_period", "yyyy-MM")).hint("rebalance", "month")
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def create_statements_table(bronze: DataFrame, path: str) -> None:
    """Write all raw statement rows, as silver with their period, to a new folder."""
    silver = build_silver(bronze.withColumn("end_of_period", day("end_of_period")), keep=("end_of_period",))
    fetch = [F.lit(None).cast(t).alias(c) for c, t in zip(FETCH, ("timestamp", "long", "int"))]
    _write(silver.select(*KEY, *VALUES, *fetch), path, "errorifexists")


def read_statements_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows: loan number, period and the other silver columns."""
    return spark.read.schema(SCHEMA).parquet(path).select(*KEY, *VALUES)


def merge_pages(pages: DataFrame, path: str) -> list[str]:
    """Merge the records of all successful fetches into the table; return the months rewritten.

    A record replaces all rows of its loan and period, its NULLs included, or is added. Of several
    records, in these pages or merged before, the one fetched last counts, then that of the
    larger page id, then the last in its page. Records without loan number or period are left
    out. Months without news keep their files. The new months are complete in the work folder
    before any file of the table is replaced.
    """
    spark = pages.sparkSession
    fields = ("end_of_period", *TEXT_COLUMNS, *AMOUNT_COLUMNS)
    records = F.posexplode(body_records(F.col("body"), all_string_schema(fields).simpleString())).alias("place", "record")
    records = successful_pages(pages).select("fetched_at", "page_id", records).select(*FETCH, "record.*")
    silver = build_silver(records.withColumn("end_of_period", day("end_of_period")), keep=("end_of_period", *FETCH))
    latest = silver.dropna(subset=list(KEY)).groupBy(*KEY).agg(F.max(F.struct(*FETCH, *VALUES)).alias("new"))
    table = spark.read.schema(SCHEMA).parquet(path)
    held = table.where("page_id is not null").select(*KEY, F.struct(*FETCH).alias("held"))
    order = F.struct(*[F.col(f"new.{c}").alias(c) for c in FETCH])
    news = latest.join(held, list(KEY), "left").where(F.col("held").isNull() | (order > F.col("held")))
    news = written(news.select(*KEY, "new.*"), "news")
    months = [r.month for r in news.select(F.date_format("end_of_period", "yyyy-MM").alias("month")).distinct().collect()]
    if months:
        kept = table.where(F.col("month").isin(months)).join(news, list(KEY), "left_anti").drop("month")
        _write(written(kept.unionByName(news), "months"), path, "overwrite")
    return sorted(months)
