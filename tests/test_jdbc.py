"""Publishing silver into a SQL database, here an embedded Derby database.

Derby runs inside the test's own JVM, so only a local session can reach it.
Spark's Derby dialect binds a NULL string as a CLOB, which Derby refuses
for VARCHAR columns, so these rows carry no NULL text; NULL amounts are
included.
"""

from __future__ import annotations

import pytest

from ledgerline.operators.silver import build_silver
from ledgerline.sinks.jdbc import publish_to_database
from tests.conftest import rows_of, sort_key

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
FIELDS = (
    "loan_number region country loan_status original_principal_amount repaid_to_ibrd "
    "repaid_3rd_party undisbursed_amount"
).split()


def bronze(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


ROWS = [
    ("LN0000000A", "East", "Arland", "Repaying", "1000", "250.5", None, "0"),
    (" ln0000000b", "east ", "Côte d'Azur", "Fully Paid", "99.99", None, "NaN", None),
    ("LN0000000A", "East", "Arland", "Repaying", "1000", "250.5", None, "0"),
    ("LN0000000C", "West", "A" * 30, "Disbursing", "-5", "1e3", "2", "7"),
]


def test_publish_replaces_table_and_reads_back(spark, scratch_dir):
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    silver = build_silver(bronze(spark, ROWS))
    publish_to_database(build_silver(bronze(spark, ROWS[:1])), url, "loans", DERBY)
    got = publish_to_database(silver, url, "loans", DERBY)
    assert sorted(rows_of(got.collect()), key=sort_key) == sorted(rows_of(silver.collect()), key=sort_key)
    assert got.count() == 4


def test_declared_widths(spark, scratch_dir):
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    publish_to_database(build_silver(bronze(spark, ROWS)), url, "loans", DERBY)
    query = (
        "(SELECT COLUMNNAME, CAST(COLUMNDATATYPE AS VARCHAR(64)) AS T FROM SYS.SYSCOLUMNS C "
        "JOIN SYS.SYSTABLES T ON C.REFERENCEID = T.TABLEID WHERE T.TABLENAME = 'LOANS') AS cols"
    )
    types = {r[0].lower(): r[1] for r in spark.read.jdbc(url, query, properties=DERBY).collect()}
    assert types["loan_number"] == "VARCHAR(10)"
    assert types["region"] == "VARCHAR(30)"
    assert types["loan_status"] == "VARCHAR(15)"
    assert types["debt_remaining"].startswith("DOUBLE")


def test_over_width_fails_and_keeps_old_table(spark, scratch_dir):
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    publish_to_database(build_silver(bronze(spark, ROWS)), url, "loans", DERBY)
    too_long = [("LN00000000XY", "East", "Arland", "Repaying", "1", "0", "0", "0")]
    with pytest.raises(ValueError, match="too long"):
        publish_to_database(build_silver(bronze(spark, too_long)), url, "loans", DERBY)
    assert spark.read.jdbc(url, "loans", properties=DERBY).count() == 4


def test_bad_amount_fails_before_the_table_is_touched(spark, scratch_dir):
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    publish_to_database(build_silver(bronze(spark, ROWS)), url, "loans", DERBY)
    bad = [("LN0000000Z", "East", "Arland", "Repaying", "12abc", "0", "0", "0")]
    with pytest.raises(Exception, match="not a finite number"):
        publish_to_database(build_silver(bronze(spark, bad)), url, "loans", DERBY)
    assert spark.read.jdbc(url, "loans", properties=DERBY).count() == 4
