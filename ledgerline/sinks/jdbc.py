"""Publish silver rows into a typed table of an external SQL database.

The table gets the loans-table types: ``VARCHAR(10)``, ``VARCHAR(30)``,
``VARCHAR(30)``, ``VARCHAR(15)`` and six 8-byte floats. Every row is checked
in Spark before the database is touched: a text value longer than its
column, or an amount that is not a finite number, fails the publish with
the earlier table still in place. The rows are then written in parallel,
one connection per partition and batched inserts, replacing the table.

Spark's JDBC writer replaces a table by dropping and recreating it; a
failure in the middle of the insert (a lost connection) leaves a partial
table, and the publish is rerun. Reading the table back goes through one
connection, as the table has no numeric column to split reads on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quality import require_valid
from ledgerline.schema import COLUMN_WIDTHS, SILVER_COLUMNS

# Rows sent per insert batch and connections (partitions) written at once.
BATCH_ROWS = 10_000
MAX_CONNECTIONS = 32


def text_column_types(widths=COLUMN_WIDTHS) -> str:
    """Declared types of the text columns, in Spark's DDL syntax."""
    return ", ".join(f"{c} VARCHAR({w})" for c, w in widths.items())


def over_width_values(silver: DataFrame, widths=COLUMN_WIDTHS) -> DataFrame:
    """Per text column, how many values are longer than the column allows.

    One global aggregate: a single row, with a count per column, leaves the
    executors. It also counts every amount, which parses each of them, so a
    bad amount fails here rather than during the insert.
    """
    amounts = [c for c in SILVER_COLUMNS if c not in widths]
    counts = silver.agg(
        *[F.count(F.when(F.length(c) > w, True)).alias(c) for c, w in widths.items()],
        *[F.count(c).alias(f"_n_{c}") for c in amounts],
    ).collect()[0]
    return silver.sparkSession.createDataFrame(
        [(c, widths[c], int(counts[c])) for c in widths if counts[c]],
        "column_name string, width int, values long",
    )


def publish_to_database(
    silver: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    widths=COLUMN_WIDTHS,
    max_connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Replace ``table`` in the database at ``url`` with ``silver``; read it back.

    ``properties`` carry the driver class and credentials. Widths and
    amounts are validated by ``over_width_values``; only then is the table
    replaced, with at most ``max_connections`` partitions writing at once.
    The returned frame reads the published table.
    """
    if tuple(silver.columns) != SILVER_COLUMNS:
        raise ValueError(f"rows to publish must have columns {', '.join(SILVER_COLUMNS)}")
    require_valid(over_width_values(silver, widths), "values too long for the database table")
    props = dict(properties or {})
    write_props = {
        **props,
        "createTableColumnTypes": text_column_types(widths),
        "batchsize": str(BATCH_ROWS),
        "isolationLevel": "READ_COMMITTED",
        "numPartitions": str(max_connections),
    }
    silver.write.jdbc(url, table, mode="overwrite", properties=write_props)
    return silver.sparkSession.read.jdbc(url, table, properties=props).select(*SILVER_COLUMNS)
