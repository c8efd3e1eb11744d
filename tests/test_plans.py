"""Plan shape: the silver projection never shuffles or calls Python, and
scans read only the columns a report needs."""

from __future__ import annotations

from ledgerline import jobs
from ledgerline.operators import bronze_reports, reports
from ledgerline.operators.silver import build_silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_one_narrow_projection(spark, sf0001):
    plan = plan_of(build_silver(jobs.read_table(spark, sf0001, "loan_statements")))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_amounts_are_parsed_at_most_twice(spark, sf0001):
    silver = build_silver(jobs.read_table(spark, sf0001, "loan_statements"))
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(trim(undisbursed_amount") == 2  # once to judge it, once for the value


def test_reports_stay_in_the_jvm(spark, sf0001):
    ledger = jobs.read_table(spark, sf0001, "loan_ledger")
    for df in (
        reports.debt_by_region(ledger),
        reports.top_debtor_per_region(ledger),
        reports.active_loans_by_country(ledger),
    ):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf0001):
    ledger = jobs.read_table(spark, sf0001, "loan_ledger")
    plan = plan_of(reports.debt_by_region(ledger))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.startswith("struct<region:string,debt_remaining:double>")
    statements = jobs.read_table(spark, sf0001, "loan_statements")
    plan = plan_of(bronze_reports.bronze_debt_by_region(statements))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "project_name" not in read_schema and "region" in read_schema


def test_active_filter_reaches_the_scan(spark, sf0001):
    ledger = jobs.read_table(spark, sf0001, "loan_ledger")
    plan = plan_of(reports.active_loans_by_country(ledger))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "debt_remaining" in pushed and "loan_status" in pushed
