"""Column lists, widths and value conventions of the loan-statement data.

Everything here is plain data shared by the transforms, the reports and the
sinks, so that a column name or a width is stated once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one loan-statement record, in feed order. Every field is text in
# the raw (bronze) layer.
STATEMENT_FIELDS = (
    "end_of_period",
    "loan_number",
    "region",
    "country_code",
    "country",
    "borrower",
    "guarantor_country_code",
    "guarantor",
    "loan_type",
    "loan_status",
    "interest_rate",
    "currency_of_commitment",
    "project_id",
    "project_name",
    "original_principal_amount",
    "cancelled_amount",
    "undisbursed_amount",
    "disbursed_amount",
    "repaid_to_ibrd",
    "due_to_ibrd",
    "exchange_adjustment",
    "borrower_s_obligation",
    "sold_3rd_party",
    "repaid_3rd_party",
    "due_3rd_party",
    "loans_held",
    "first_repayment_date",
    "last_repayment_date",
    "agreement_signing_date",
    "board_approval_date",
    "effective_date_most_recent",
    "closed_date_most_recent",
    "last_disbursement_date",
)

# A rare free-text key some feed records carry besides the statement fields.
EXTRA_FEED_FIELDS = ("x_note",)

# Columns of a bronze row landed from the feed.
FEED_RECORD_FIELDS = STATEMENT_FIELDS + EXTRA_FEED_FIELDS

# The four text columns that silver keeps and cleans.
TEXT_COLUMNS = ("loan_number", "region", "country", "loan_status")

# The four amount columns that silver keeps and parses.
AMOUNT_COLUMNS = (
    "original_principal_amount",
    "repaid_to_ibrd",
    "repaid_3rd_party",
    "undisbursed_amount",
)

# The two measures silver derives per row.
DERIVED_COLUMNS = ("total_repaid", "debt_remaining")

# Silver and loans-table columns, in load order (the load is positional).
SILVER_COLUMNS = TEXT_COLUMNS + AMOUNT_COLUMNS + DERIVED_COLUMNS

# Character limits of the text columns in the typed loans table.
COLUMN_WIDTHS = {
    "loan_number": 10,
    "region": 30,
    "country": 30,
    "loan_status": 15,
}

# Texts that a headed-CSV reader with default settings treats as a missing
# value: the empty string plus these exact tokens.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Status that marks a loan as settled, as the reports are given it; it is
# cleaned like the column before comparison.
PAID_STATUS = "Fully Paid"

# Number of rows the top-k reports keep.
TOP_K = 10

# Record cap of the original ingestion (a free-tier quota of the feed).
INGEST_ROW_CAP = 50000

# Exact decimal type money is summed in, so totals do not depend on how rows
# are partitioned: 26 integer digits, 12 fractional.
EXACT_MONEY = T.DecimalType(38, 12)

# Type of what lies past the twelfth decimal. Doubles hold 17 digits at most, so
# only amounts below this bound have any there.
SMALL_MONEY = T.DecimalType(37, 30)
SMALL_BELOW = 1e6


def all_string_schema(names) -> T.StructType:
    """A schema of nullable string columns with the given names, in order."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def loans_table_ddl_columns() -> str:
    """Column list of the typed loans table, as SQL DDL."""
    parts = []
    for name in SILVER_COLUMNS:
        if name in COLUMN_WIDTHS:
            parts.append(f"{name} VARCHAR({COLUMN_WIDTHS[name]})")
        else:
            parts.append(f"{name} DOUBLE")
    return ", ".join(parts)


SILVER_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in TEXT_COLUMNS]
    + [T.StructField(n, T.DoubleType(), True) for n in AMOUNT_COLUMNS]
    + [T.StructField(n, T.DoubleType(), False) for n in DERIVED_COLUMNS]
)
