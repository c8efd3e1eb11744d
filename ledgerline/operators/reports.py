"""Reports over the loans table: debt totals, leaders, active-loan counts.

Every report is a grouped aggregate over one table. Sums run in exact decimal
arithmetic (see ``ledgerline.functions.money``) so totals, ranks and ties do
not depend on partitioning; only the rounded result is returned as double.
Groups follow SQL: a NULL key forms its own group, and ties in the output
order are broken by the grouping keys ascending with NULL first.

Nothing is deduplicated. A loan with several statement rows adds every row
to the debt totals, which can overstate current debt; distinct-loan counts
count a loan once however many rows qualify.

Skew: one country can hold a large share of rows. Sums are combined map-side
before the shuffle, and distinct counts are planned by Spark as a two-level
aggregate keyed by (group, loan), so a hot group never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import add_totals, cents, clean_literal, exact_sum, round_cents
from ledgerline.schema import PAID_STATUS, TOP_K


def _keys_first(keys) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def is_active(paid_status: str = PAID_STATUS) -> Column:
    """True for a row that still carries debt and is not fully paid.

    ``debt_remaining > 0`` keeps any positive float residue. The paid status
    is cleaned like the column (``Fully Paid`` becomes ``FULLY PAID``) and
    compared exactly; a NULL status is not active.
    """
    paid = clean_literal(paid_status)
    status = F.col("loan_status")
    cond = (F.col("debt_remaining") > 0) & status.isNotNull()
    if paid is not None:
        cond = cond & (status != F.lit(paid))
    return cond


def active_rows(loans: DataFrame, paid_status: str = PAID_STATUS) -> DataFrame:
    """Rows that still carry debt and are not fully paid (see ``is_active``)."""
    return loans.where(is_active(paid_status))


def loans_row_count(loans: DataFrame) -> DataFrame:
    """One row: the number of rows in the table, repeats and all-NULL rows included."""
    return loans.agg(F.count(F.lit(1)).alias("row_count"))


def debt_totals(loans: DataFrame, keys, measure: str = "debt_remaining") -> DataFrame:
    """Exact decimal total of ``measure`` per group, as column ``_total``."""
    return loans.groupBy(*keys).agg(exact_sum(measure).alias("_total"))


def debt_by_keys(loans: DataFrame, keys, measure: str = "debt_remaining") -> DataFrame:
    """Remaining debt per group, rounded to cents, largest first."""
    return ordered_totals(debt_totals(loans, keys, measure), keys, measure)


def ordered_totals(totals: DataFrame, keys, measure: str = "debt_remaining") -> DataFrame:
    """Exact totals (column ``_total``) rounded to cents, largest first."""
    rounded = cents("_total")
    return totals.orderBy(rounded.desc(), *_keys_first(keys)).select(
        *keys, round_cents("_total").alias(measure)
    )


def debt_by_region(loans: DataFrame) -> DataFrame:
    """Total remaining debt per region, rounded to cents, largest first.

    No status filter: paid and overpaid rows count too, and every row of a
    loan is added.
    """
    return debt_by_keys(loans, ["region"])


def debt_by_country(loans: DataFrame) -> DataFrame:
    """Total remaining debt per country, rounded to cents, largest first."""
    return debt_by_keys(loans, ["country"])


def top_countries_by_debt(loans: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the largest total remaining debt.

    Ranked on the unrounded total, ties by country; Spark plans the sorted
    limit as a top-k per partition, so only ``k`` rows per task move.
    """
    totals = debt_totals(loans, ["country"])
    return (
        totals.orderBy(F.col("_total").desc(), F.col("country").asc_nulls_first())
        .limit(k)
        .select("country", round_cents("_total").alias("debt_remaining"))
    )


def debt_rollup(loans: DataFrame) -> DataFrame:
    """Remaining debt and rows by region, country and status, with all subtotals.

    ``level`` tells a subtotal from a group whose key is NULL: 0 is the whole table, 1 a
    region, 2 a country in it, 3 a status in that. Each subtotal stands before its parts.
    The table is read and summed once; subtotals are added up from the exact sums of the
    smallest groups. An empty table gives no rows.
    """
    keys = ["region", "country", "loan_status"]
    smallest = loans.groupBy(*keys).agg(exact_sum("debt_remaining").alias("_total"), F.count("*").alias("_rows"))
    rolled = smallest.rollup(*keys).agg(
        (3 - F.bit_count(F.grouping_id())).alias("level"), F.sum("_rows").alias("row_count"), add_totals("_total").alias("_total")
    )
    return rolled.orderBy(*_keys_first(keys), "level").select(
        *keys, "level", "row_count", round_cents("_total").alias("debt_remaining")
    )


def _rank_in_region(totals: DataFrame) -> Column:
    by_debt = Window.partitionBy("region").orderBy(F.col("_total").desc())
    return F.rank().over(by_debt)


def debt_by_region_country(loans: DataFrame) -> DataFrame:
    """League table of debt per region and country, with the rank in the region.

    ``rank`` counts the countries of the region with a strictly larger
    unrounded total, plus one: ties share a rank and gaps follow. The window
    sees one row per country after the aggregate, not the statement rows.
    """
    totals = debt_totals(loans, ["region", "country"])
    ranked = totals.withColumn("rank", _rank_in_region(totals).cast("int"))
    return ranked.orderBy(
        F.col("region").asc_nulls_first(), F.col("rank"), F.col("country").asc_nulls_first()
    ).select("region", "country", round_cents("_total").alias("debt_remaining"), "rank")


def top_debtor_per_region(loans: DataFrame) -> DataFrame:
    """The country or tied countries with the most remaining debt in each region.

    Countries are ranked on the unrounded total and every country tied at the
    top stays. The zero filter applies after ranking and to the rounded
    value: a region whose leader rounds to 0 has no row, and no runner-up
    takes its place. A negative leader stays. No status filter.
    """
    return top_debtors(debt_totals(loans, ["region", "country"]))


def top_debtors(totals: DataFrame) -> DataFrame:
    """Leaders of exact (region, country) totals (column ``_total``), as above."""
    leaders = totals.withColumn("_rank", _rank_in_region(totals)).where(F.col("_rank") == 1)
    rounded = cents("_total")
    return (
        leaders.where(rounded != 0)
        .orderBy(rounded.desc(), F.col("region").asc_nulls_first(), F.col("country").asc_nulls_first())
        .select("region", "country", round_cents("_total").alias("debt_remaining"))
    )


def distinct_loans(loans: DataFrame, keys, alias: str = "count_of_loans") -> DataFrame:
    """Distinct non-NULL loan numbers per group; a group of NULL loans counts 0."""
    return loans.groupBy(*keys).agg(F.count_distinct("loan_number").alias(alias))


def active_loans_by_country(
    loans: DataFrame, k: int = TOP_K, paid_status: str = PAID_STATUS
) -> DataFrame:
    """The ``k`` countries with the most distinct active loans.

    A loan counts once however many of its rows are active. Exactly
    ``min(k, countries)`` rows, ties broken by country, NULL first.
    """
    return top_counts(distinct_loans(active_rows(loans, paid_status), ["country"]), k)


def top_counts(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the largest ``count_of_loans``, ties by country."""
    return counts.orderBy(F.col("count_of_loans").desc(), F.col("country").asc_nulls_first()).limit(k)


def active_loans_by_region(loans: DataFrame, paid_status: str = PAID_STATUS) -> DataFrame:
    """Distinct active loans per region, most first."""
    counts = distinct_loans(active_rows(loans, paid_status), ["region"])
    return counts.orderBy(F.col("count_of_loans").desc(), F.col("region").asc_nulls_first())


def active_debt_by_region(loans: DataFrame, paid_status: str = PAID_STATUS) -> DataFrame:
    """Remaining debt per region over active rows only, largest first."""
    return debt_by_keys(active_rows(loans, paid_status), ["region"])


def loans_by_status(loans: DataFrame) -> DataFrame:
    """Distinct loans and rows per stored status; a loan under two statuses counts in both."""
    counts = loans.groupBy("loan_status").agg(
        F.count_distinct("loan_number").alias("loans"), F.count(F.lit(1)).alias("row_count")
    )
    return counts.orderBy(F.col("loans").desc(), F.col("loan_status").asc_nulls_first())


def paid_loans_with_debt(loans: DataFrame, paid_status: str = PAID_STATUS) -> DataFrame:
    """Per country, loans marked fully paid whose rows still show positive debt."""
    paid = clean_literal(paid_status)
    rows = loans.where((F.col("loan_status") == F.lit(paid)) & (F.col("debt_remaining") > 0))
    counts = rows.groupBy("country").agg(
        F.count_distinct("loan_number").alias("loans"), exact_sum("debt_remaining").alias("_total")
    )
    return counts.orderBy(F.col("loans").desc(), F.col("country").asc_nulls_first()).select(
        "country", "loans", round_cents("_total").alias("debt_remaining")
    )


def overpaid_loans_by_country(loans: DataFrame) -> DataFrame:
    """Per country, loans repaid beyond their principal and the amount overpaid."""
    rows = loans.where(F.col("debt_remaining") < 0)
    counts = rows.groupBy("country").agg(
        F.count_distinct("loan_number").alias("loans"),
        exact_sum(-F.col("debt_remaining")).alias("_total"),
    )
    rounded = cents("_total")
    return counts.orderBy(rounded.desc(), F.col("country").asc_nulls_first()).select(
        "country", "loans", round_cents("_total").alias("overpaid")
    )


# Relative standard error asked of the distinct-count sketch. HyperLogLog++
# at 1% keeps every estimate well inside a 15% bound (about 15 standard
# errors), uses 2^14 registers per group and is exact for 0 or 1 loans.
APPROX_RSD = 0.01


def approx_distinct_loans(loans: DataFrame, keys, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-NULL loan numbers per group, by HyperLogLog++.

    The sketch is merged map-side, so the shuffle carries one fixed-size
    sketch per group per task instead of one row per loan.
    """
    return loans.groupBy(*keys).agg(
        F.approx_count_distinct("loan_number", rsd).alias("approx_loans")
    )


def approx_distinct_loans_by_region(loans: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct loans per region, all statuses."""
    return approx_distinct_loans(loans, ["region"], rsd).orderBy(
        F.col("approx_loans").desc(), F.col("region").asc_nulls_first()
    )


def approx_active_loans_by_country(
    loans: DataFrame, paid_status: str = PAID_STATUS, rsd: float = APPROX_RSD
) -> DataFrame:
    """Approximate distinct active loans per country, for very large tables."""
    return approx_distinct_loans(active_rows(loans, paid_status), ["country"], rsd).orderBy(
        F.col("approx_loans").desc(), F.col("country").asc_nulls_first()
    )
