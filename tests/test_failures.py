"""Loads that must fail, values that must survive, and ties at the cut-off.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest

from ledgerline.operators import reports
from ledgerline.operators.silver import build_silver
from ledgerline.plans.elt import read_silver, silver_layer
from ledgerline.schema import SILVER_COLUMNS, STATEMENT_FIELDS
from ledgerline.sinks.table import refresh_table, replace_loans_table
from ledgerline.sources.csv_layer import NULL_MARK, read_csv_layer, write_csv_layer

NEEDED = ("loan_number", "region", "country", "loan_status", "original_principal_amount",
          "repaid_to_ibrd", "repaid_3rd_party", "undisbursed_amount")


def raw(spark, rows, fields=NEEDED):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))


def row(country="Peru", principal="10", loan="LN1"):
    return (loan, "West", country, "Repaying", principal, None, None, None)


def test_width_limit_and_failed_reload_keeps_table(spark):
    fits = build_silver(raw(spark, [row("x" * 30)]))
    assert refresh_table(spark, fits, "width_loans").collect()[0]["row_count"] == 1
    too_long = build_silver(raw(spark, [row("x" * 31), row()]))
    with pytest.raises(Exception):
        replace_loans_table(spark, too_long, "width_loans")
    kept = spark.table("width_loans").collect()
    assert [r["country"] for r in kept] == ["X" * 30]


def test_formatted_amount_fails(spark):
    with pytest.raises(Exception, match="not a finite number"):
        build_silver(raw(spark, [row(principal="$1,000")])).collect()


def test_infinite_amount_fails(spark):
    with pytest.raises(Exception, match="not a finite number"):
        build_silver(raw(spark, [row(principal="1e400")])).collect()


def test_missing_column_is_named(spark):
    fields = tuple(f for f in NEEDED if f != "region")
    rows = [tuple(v for f, v in zip(NEEDED, row()) if f != "region")]
    with pytest.raises(ValueError, match="region"):
        build_silver(raw(spark, rows, fields))


def test_text_survives_csv_layers(spark, scratch_dir):
    rows = [("007", "West", 'a "b"', "Repaying", "1", None, None, "")]
    bronze_path = f"{scratch_dir}/bronze"
    write_csv_layer(raw(spark, rows), bronze_path)
    bronze = read_csv_layer(spark, bronze_path, NEEDED)
    assert bronze.collect()[0]["loan_number"] == "007"
    assert bronze.collect()[0]["undisbursed_amount"] is None
    silver = silver_layer(bronze, f"{scratch_dir}/silver").collect()[0]
    assert silver["loan_number"] == "007"
    assert silver["country"] == 'A "B"'


def test_empty_keeping_layer_refuses_its_null_mark(spark, scratch_dir):
    df = raw(spark, [("LN1",), (NULL_MARK,)], ("loan_number",))
    with pytest.raises(Exception, match="NULL mark"):
        write_csv_layer(df, f"{scratch_dir}/marked", keep_empty=True)
    write_csv_layer(df, f"{scratch_dir}/plain")
    assert read_csv_layer(spark, f"{scratch_dir}/plain", ["loan_number"]).count() == 2


def test_ragged_silver_line_fails(spark, scratch_dir):
    path = f"{scratch_dir}/ragged"
    import os

    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as f:
        f.write(",".join(SILVER_COLUMNS) + "\n")
        f.write("LN1,WEST,PERU,REPAYING,1,0,0,0,0\n")
    with pytest.raises(Exception):
        read_silver(spark, path).collect()


def test_top_ten_tie_goes_by_name(spark):
    names = [f"Country {chr(ord('L') - i)}" for i in range(12)]
    rows = [row(country=n, loan=f"LN{i}") for i, n in enumerate(names)]
    top = reports.active_loans_by_country(build_silver(raw(spark, rows)))
    got = [r["country"] for r in top.collect()]
    assert got == sorted(n.upper() for n in names)[:10]


def test_statement_field_count():
    assert len(STATEMENT_FIELDS) == 33


def test_old_table_survives_a_failed_rename(spark, monkeypatch):
    from ledgerline.plans.workspace import fresh_table_name
    from ledgerline.schema import SILVER_SCHEMA
    from ledgerline.sinks import table as sink

    name, rename, calls = fresh_table_name("kept"), sink._rename, []
    row = ("LN1", "R", "C", "S", 1.0, 0.0, 0.0, 0.0, 0.0, 1.0)
    sink.replace_loans_table(spark, spark.createDataFrame([row], SILVER_SCHEMA), name)

    def failing(session, table, to):
        calls.append(to)
        if len(calls) == 2:
            raise RuntimeError("made-up catalog failure")
        rename(session, table, to)

    monkeypatch.setattr(sink, "_rename", failing)
    with pytest.raises(RuntimeError, match="catalog failure"):
        sink.replace_loans_table(spark, spark.createDataFrame([row, row], SILVER_SCHEMA), name)
    assert spark.table(name).count() == 1
    monkeypatch.undo()
    assert sink.replace_loans_table(spark, spark.createDataFrame([row, row], SILVER_SCHEMA), name).count() == 2


def test_whole_run_writes_its_reports(spark, sf0001, scratch_dir):
    from ledgerline.plans.elt import run_elt
    from ledgerline.plans.workspace import fresh_table_name

    pages, name = spark.read.parquet(f"{sf0001}/feed_pages.parquet"), fresh_table_name("run")
    for _ in range(2):  # a second run replaces all that the first one left
        run = run_elt(pages, f"{scratch_dir}/bronze", f"{scratch_dir}/silver", name, reports_path=f"{scratch_dir}/reports")
    written = {r: spark.read.parquet(f"{scratch_dir}/reports/{r}") for r in ("row_count", "debt_by_region", "top_debtor_per_region", "active_loans_by_country")}
    assert written["row_count"].first()[0] == run.loans.count() > 0
    assert all(report.count() for report in written.values())
