"""The typed loans table: create, load by position, replace safely.

The table has ten columns: four ``VARCHAR(n)`` text columns and six doubles.
Rows are inserted with ``insertInto``, which binds by position and enforces
the declared widths (an over-long value fails the insert; nothing is ever
truncated). Amount text is parsed strictly before it gets here, so a bad
amount fails the job too.

Replacing is done through a staging table: the new rows are loaded into a
fresh table first, and only when every row has loaded is the old table renamed
aside and the staging table renamed in its place. A failed load or rename
therefore leaves the previous table readable. Between the two renames there is
a short gap in which the name does not resolve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.reports import loans_row_count
from ledgerline.plans.workspace import fresh_table_name
from ledgerline.schema import SILVER_COLUMNS, loans_table_ddl_columns


def create_loans_table(spark: SparkSession, table: str) -> None:
    """Create the empty typed loans table (Parquet) under ``table``."""
    spark.sql(f"CREATE TABLE {table} ({loans_table_ddl_columns()}) USING parquet")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop ``table`` if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def load_by_position(silver: DataFrame, table: str) -> None:
    """Append silver rows to ``table``, binding columns by position.

    The frame must have exactly the ten silver columns in load order;
    anything else is refused before a row is written.
    """
    if tuple(silver.columns) != SILVER_COLUMNS:
        raise ValueError(
            f"rows to load must have columns {', '.join(SILVER_COLUMNS)} in that order, "
            f"got {', '.join(silver.columns)}"
        )
    silver.write.insertInto(table)


def _rename(spark: SparkSession, table: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {table} RENAME TO {to}")


def replace_loans_table(spark: SparkSession, silver: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with ``silver`` and return the new table.

    All rows are validated by loading them into a staging table; the old
    table is only dropped once the new one has taken its name.
    """
    staging = fresh_table_name(f"{table.split('.')[-1]}_staging")
    if "." in table:
        staging = f"{table.rsplit('.', 1)[0]}.{staging}"
    create_loans_table(spark, staging)
    try:
        load_by_position(silver, staging)
    except Exception:
        drop_table(spark, staging)
        raise
    aside = f"{staging}_old" if spark.catalog.tableExists(table) else None
    if aside:
        _rename(spark, table, aside)
    try:
        _rename(spark, staging, table)
    except Exception:
        if aside:
            _rename(spark, aside, table)
        drop_table(spark, staging)
        raise
    if aside:
        drop_table(spark, aside)
    return spark.table(table)


def refresh_table(spark: SparkSession, silver: DataFrame, table: str) -> DataFrame:
    """Replace the loans table with ``silver`` and report its row count.

    Returns one row, ``row_count``, counted from the table after the load.
    """
    return loans_row_count(replace_loans_table(spark, silver, table))
