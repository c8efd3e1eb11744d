"""Questions about how loans develop over time, answered from their monthly statements.

Rows are first reduced to one for each loan and period, so windows run over a loan's few
months, whatever the number of rows. Everything else is an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import clean_text, exact_sum, is_blank, is_missing, parse_amount, round_cents, zero_if_null
from ledgerline.operators.silver import build_silver, debt_remaining, statement_measures
from ledgerline.schema import EXACT_MONEY, SILVER_COLUMNS

REPAID = ("repaid_to_ibrd", "repaid_3rd_party")


def day(text: str) -> Column:
    """The date at the start of a raw text; NULL when there is none."""
    return F.to_date(F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")))


def loan_movements(bronze: DataFrame) -> DataFrame:
    """How every loan's running amounts changed since its previous statement.

    Rows of one loan and period are one statement with the largest known amounts. An amount
    missing there is that of the last earlier statement that has it, else 0. Columns:
    ``loan_number``, ``end_of_period``, ``loan_type`` (raw text, the last in code-point order),
    ``principal``, and the movements ``disbursed`` and ``repaid`` as decimals. A loan's first
    statement has no movement and no row.
    """
    amounts = ("original_principal_amount", "disbursed_amount", *REPAID)
    rows = bronze.select(
        clean_text("loan_number").alias("loan_number"), day("end_of_period").alias("end_of_period"), "loan_type",
        *[parse_amount(c, c).cast(EXACT_MONEY).alias(c) for c in amounts],
    ).dropna(subset=["loan_number", "end_of_period"])
    monthly = rows.groupBy("loan_number", "end_of_period").agg(*[F.max(c).alias(c) for c in ("loan_type", *amounts)])
    by_period = Window.partitionBy("loan_number").orderBy("end_of_period")
    zero = F.lit(0).cast(EXACT_MONEY)
    known = monthly.select(
        "loan_number", "end_of_period", "loan_type",
        *[F.coalesce(F.last(c, ignorenulls=True).over(by_period), zero).alias(c) for c in amounts],
    )
    moved = {c: F.col(c) - F.lag(c).over(by_period) for c in amounts[1:]}
    return known.select(
        "loan_number", "end_of_period", "loan_type", F.col("original_principal_amount").alias("principal"),
        moved["disbursed_amount"].alias("disbursed"), (moved[REPAID[0]] + moved[REPAID[1]]).alias("repaid"),
    ).where(F.col("repaid").isNotNull())


def cash_flow_by_month(bronze: DataFrame) -> DataFrame:
    """Money paid out and repaid in each statement month, and the number of loans with a movement."""
    totals = [F.round(F.sum(c), 2).cast("double").alias(c) for c in ("disbursed", "repaid")]
    return loan_movements(bronze).groupBy("end_of_period").agg(F.count("*").alias("loans"), *totals)


def twice_medians(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Twice the exact median of a whole-number column for each group, NULL a group too.

    Equal values are counted first, so a window sees one row for each different value.
    """
    counts = rows.groupBy(group, value).agg(F.count("*").alias("n"))
    below = F.sum("n").over(Window.partitionBy(group).orderBy(value))
    counts = counts.select(group, value, below.alias("upto"), F.sum("n").over(Window.partitionBy(group)).alias("all"))
    middle = [F.min(F.when(F.col("upto") >= F.floor((F.col("all") + i) / 2), F.col(value))) for i in (1, 2)]
    return counts.groupBy(F.col(group).alias(f"{name}_group")).agg((middle[0] + middle[1]).alias(name))


def unusual_repayments(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Statements whose repayment is far from what is usual for their loan type.

    ``share`` is the repaid movement divided by the principal, to four decimals. It is unusual
    when it differs from its loan type's median ``usual_share`` by more than ``k`` times ``spread``,
    the median of these differences. All are compared as whole numbers. Statements with a
    principal of 0 or less are left out.
    """
    size = "CAST({} AS DECIMAL(26, 6))"
    part = f"CAST((20000 * {size.format('abs(repaid)')} + {size.format('principal')}) div (2 * {size.format('principal')}) AS BIGINT)"
    shares = loan_movements(bronze).where("principal > 0").withColumn("part", F.signum("repaid").cast("long") * F.expr(part))
    usual = twice_medians(shares, "loan_type", "part", "usual")
    shares = shares.join(usual, F.col("loan_type").eqNullSafe(F.col("usual_group"))).withColumn("off", F.abs(2 * F.col("part") - F.col("usual")))
    spread = twice_medians(shares, "loan_type", "off", "spread")
    found = shares.join(spread, F.col("loan_type").eqNullSafe(F.col("spread_group"))).where(2 * F.col("off") > k * F.col("spread"))
    return found.select(
        "loan_number", "end_of_period", "loan_type", (F.col("part") / 10000).alias("share"),
        (F.col("usual") / 20000).alias("usual_share"), (F.col("spread") / 40000).alias("spread"),
    )


def loans_open_by_day(bronze: DataFrame) -> DataFrame:
    """Number of open loans on each day from the first signing to the last known date.

    A loan is open from its signing date up to, not including, its closing date. Each date is
    that of the latest statement that has it. Loans are turned into daily changes, which are
    added up within each month and on top of the months before.
    """
    period = day("end_of_period")

    def latest(column: str) -> Column:
        date = day(column)
        return F.max(F.when(date.isNotNull(), F.struct(period.alias("period"), date.alias("date"))))["date"]

    loans = bronze.groupBy(clean_text("loan_number").alias("loan_number")).agg(
        latest("agreement_signing_date").alias("signed"), latest("closed_date_most_recent").alias("closed")
    ).where("loan_number is not null and signed is not null")
    events = F.array(
        F.struct(F.col("signed").alias("day"), F.when(F.col("closed") <= F.col("signed"), 0).otherwise(1).alias("change")),
        F.struct(F.col("closed").alias("day"), F.when(F.col("closed") <= F.col("signed"), 0).otherwise(-1).alias("change")),
    )
    changes = loans.select(F.inline(events)).where("day is not null").groupBy("day").agg(F.sum("change").alias("change"))
    # The first day is a signing: a loan that closes before it is signed widens the range at its end only.
    span = loans.agg(F.min("signed").alias("first"), F.max(F.greatest("signed", "closed")).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    days = days.join(changes, "day", "left").select("day", F.trunc("day", "month").alias("month"), F.coalesce("change", F.lit(0)).alias("change"))
    months = days.groupBy("month").agg(F.sum("change").alias("change"))
    before = F.sum("change").over(Window.orderBy("month")) - F.col("change")
    so_far = F.sum("change").over(Window.partitionBy("month").orderBy("day"))
    return days.join(months.select("month", before.alias("before")), "month").select("day", (F.col("before") + so_far).alias("open_loans"))


def debt_as_of_signing(bronze: DataFrame) -> DataFrame:
    """What a loan's country owed by the last statements before the loan was signed.

    One row for each different ``loan_number``, ``country`` and ``signed_on``. Every country's debts
    are gathered by period, of which there is one a month, and looked up by date; ``known_on``
    and ``country_debt`` are NULL when there is no earlier period.
    """
    rows = statement_measures(bronze, ["country"], keep=("end_of_period",)).withColumn("period", day("end_of_period"))
    debts = rows.dropna(subset=["country", "period"]).groupBy("country", "period").agg(exact_sum("debt_remaining").alias("debt"))
    known = debts.groupBy("country").agg(F.collect_list(F.struct("period", round_cents("debt").alias("debt"))).alias("debts"))
    signed = bronze.select(
        clean_text("loan_number").alias("loan_number"), clean_text("country").alias("country"), day("agreement_signing_date").alias("signed_on")
    ).dropna().distinct()
    last = F.array_max(F.filter("debts", lambda d: d["period"] < F.col("signed_on")))
    found = signed.join(known, "country", "left").withColumn("last", last)
    return found.select("loan_number", "country", "signed_on", F.col("last.period").alias("known_on"), F.col("last.debt").alias("country_debt"))


def repair_loan_statements(bronze: DataFrame) -> DataFrame:
    """Silver rows whose missing region, country or principal comes from the loan's other statements.

    A missing value is that of the latest period up to the row's own that has one, else of the
    earliest later one; of several values in a period the smallest. ``debt_remaining`` follows
    the repaired principal, and ``repaired`` counts the values filled in. Rows without loan
    number or period neither give nor get values.
    """
    keys, fields = ["loan_number", "end_of_period"], ("region", "country", "original_principal_amount")
    # Told from the raw texts, so that selecting rows doesn't clean them a second time.
    lacking = is_blank("region") | is_blank("country") | is_missing("original_principal_amount")
    dated = ~is_blank("loan_number") & day("end_of_period").isNotNull()
    marked = bronze.withColumns({"end_of_period": day("end_of_period"), "dated": dated, "to_repair": lacking & dated})
    silver = build_silver(marked, keep=("end_of_period", "dated", "to_repair"))
    monthly = silver.where("dated").groupBy(*keys).agg(*[F.min(c).alias(c) for c in fields], F.bool_or("to_repair").alias("to_repair"))
    by_period = Window.partitionBy("loan_number").orderBy("end_of_period")
    later = by_period.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = [F.coalesce(F.last(c, ignorenulls=True).over(by_period), F.first(c, ignorenulls=True).over(later)).alias(f"known_{c}") for c in fields]
    known = monthly.select(*keys, *known, "to_repair").where("to_repair").drop("to_repair")
    # Only rows that lack a value are joined; all others stay where they were read.
    rows = silver.where("to_repair").join(known, keys, "left")
    filled = sum((F.col(c).isNull() & F.col(f"known_{c}").isNotNull()).cast("int") for c in fields)
    rows = rows.withColumn("repaired", filled).withColumns({c: F.coalesce(c, f"known_{c}") for c in fields})
    rows = rows.withColumn("debt_remaining", debt_remaining(zero_if_null("original_principal_amount"), F.col("total_repaid")))
    columns = [*keys, *[c for c in SILVER_COLUMNS if c != "loan_number"], "repaired"]
    return silver.where("not to_repair").withColumn("repaired", F.lit(0)).select(*columns).union(rows.select(*columns))
