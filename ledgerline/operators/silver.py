"""Bronze to silver: select, clean and derive the ten silver columns.

The whole transform is one projection of built-in expressions. It causes no
shuffle, runs under whole-stage code generation and never calls Python per
row, so it scales with the number of input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import clean_text, parse_amount, zero_if_null
from ledgerline.schema import AMOUNT_COLUMNS, SILVER_COLUMNS, TEXT_COLUMNS


def _require_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"bronze rows lack required columns: {', '.join(missing)}")


def total_repaid(repaid_to_ibrd: Column, repaid_3rd_party: Column) -> Column:
    """Repayments to the bank plus to third parties, a missing one read as 0."""
    return zero_if_null(repaid_to_ibrd) + zero_if_null(repaid_3rd_party)


def debt_remaining(principal: Column, repaid: Column) -> Column:
    """Principal less total repaid, a missing principal read as 0.

    Undisbursed amounts are not subtracted. Debt can be negative, and float
    arithmetic can leave a tiny positive residue that still counts as debt.
    """
    return zero_if_null(principal) - repaid


def build_silver(bronze: DataFrame, keep=()) -> DataFrame:
    """Silver rows from bronze statement rows: one output row per input row.

    The four text columns are cleaned (see ``clean_text``), the four amounts
    parsed strictly (bad text fails the job), and ``total_repaid`` and
    ``debt_remaining`` derived with missing amounts read as 0. The stored
    amounts keep their NULLs. Nothing is filtered or deduplicated, so a loan
    with several statements contributes every one of them to later totals.
    Columns named in ``keep`` are carried through in front, unchanged.
    """
    _require_columns(bronze, TEXT_COLUMNS + AMOUNT_COLUMNS)
    text = [clean_text(c).alias(c) for c in TEXT_COLUMNS]
    amounts = [parse_amount(c, c).alias(c) for c in AMOUNT_COLUMNS]
    typed = bronze.select(*keep, *text, *amounts)
    repaid = total_repaid(F.col("repaid_to_ibrd"), F.col("repaid_3rd_party"))
    return typed.select(
        *keep,
        *TEXT_COLUMNS,
        *AMOUNT_COLUMNS,
        repaid.alias("total_repaid"),
        debt_remaining(F.col("original_principal_amount"), repaid).alias("debt_remaining"),
    ).select(*keep, *SILVER_COLUMNS)


def raw_debt_remaining() -> Column:
    """``debt_remaining`` computed from the raw amount texts of a bronze row."""
    principal = parse_amount("original_principal_amount", "original_principal_amount")
    repaid = total_repaid(
        parse_amount("repaid_to_ibrd", "repaid_to_ibrd"),
        parse_amount("repaid_3rd_party", "repaid_3rd_party"),
    )
    return debt_remaining(principal, repaid)


def statement_measures(bronze: DataFrame, text_columns, keep=()) -> DataFrame:
    """Cleaned key columns and ``debt_remaining`` straight from bronze rows.

    The narrow form of ``build_silver`` that reports over raw rows use: only
    the named text columns and the three amounts debt depends on are read, so
    column pruning reaches the scan. Columns named in ``keep`` come first.
    """
    return bronze.select(
        *keep,
        *[clean_text(c).alias(c) for c in text_columns],
        raw_debt_remaining().alias("debt_remaining"),
    )
