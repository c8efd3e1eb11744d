"""Data-quality reports on raw statement rows, run before anything is loaded.

Each report is one narrow projection followed by a single grouped aggregate,
so only the distinct offending values (with their counts) are shuffled, never
whole rows. Several columns are checked in one pass by exploding an array of
(column, value) pairs per row, rather than scanning the input once per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import clean_text, exact_sum, is_missing, is_valid_amount, round_cents
from ledgerline.plans.workspace import written
from ledgerline.schema import AMOUNT_COLUMNS, COLUMN_WIDTHS, EXACT_MONEY, STATEMENT_FIELDS, TEXT_COLUMNS


def _pairs(columns, value_of) -> F.Column:
    """An array of (column_name, value) structs, one per named column."""
    return F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), value_of(c).alias("value"))
            for c in columns
        ]
    )


def silver_width_violations(bronze: DataFrame, widths=COLUMN_WIDTHS) -> DataFrame:
    """Cleaned text values longer than the loans table allows.

    One row per distinct (column_name, value) over its limit, with the
    value's length in characters and the number of input rows producing it.
    An empty result means the load may proceed.
    """
    cleaned = bronze.select(
        F.explode(_pairs(list(widths), lambda c: clean_text(c))).alias("p")
    ).select("p.column_name", "p.value")
    limit = F.coalesce(
        *[F.when(F.col("column_name") == c, F.lit(w)) for c, w in widths.items()]
    )
    too_long = cleaned.where(F.length("value") > limit)
    return (
        too_long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "value", F.length("value").cast("int").alias("length"), "rows")
        .orderBy("column_name", "value")
    )


def invalid_amounts(bronze: DataFrame, columns=AMOUNT_COLUMNS) -> DataFrame:
    """Amount texts that are neither missing nor a finite decimal number.

    One row per distinct (column_name, value), such as ``$1,000`` or ``inf``,
    with its number of rows. Silver refuses to build while any row exists.
    """
    bad = bronze.select(
        F.explode(
            F.array(
                *[
                    F.when(~is_valid_amount(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                    for c in columns
                ]
            )
        ).alias("p")
    ).where(F.col("p").isNotNull())
    return (
        bad.groupBy("p.column_name", "p.value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("column_name", "value")
    )


def text_cleaning_map(bronze: DataFrame, columns=("region", "country", "loan_status")) -> DataFrame:
    """Every raw spelling of the named text columns and what cleaning makes of it.

    One row per distinct (column_name, raw_value), NULL included, compared
    byte-exact, with the cleaned value and the number of rows holding it.
    Raw values are counted first and cleaned once per distinct value.
    """
    raw = bronze.select(F.explode(_pairs(columns, F.col)).alias("p")).select(
        F.col("p.column_name").alias("column_name"), F.col("p.value").alias("raw_value")
    )
    counts = raw.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "column_name", "raw_value", clean_text("raw_value").alias("cleaned"), "rows"
    ).orderBy("column_name", F.col("raw_value").asc_nulls_first())


def repeated_rows(bronze: DataFrame, columns=STATEMENT_FIELDS) -> DataFrame:
    """Raw rows that occur more than once, identical in every column.

    NULL equals NULL and text is compared byte-exact. One row per distinct
    repeated row: its raw ``loan_number`` and ``end_of_period`` and
    ``copies``, in no order. Rows are grouped by two 64-bit hashes of all
    their columns, so only hashes and the two reported fields are shuffled.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    keys = [F.xxhash64(F.lit(seed), nulls, *[F.col(c) for c in columns]).alias(f"_h{seed}") for seed in (1, 2)]
    counts = bronze.select(*keys, F.struct("loan_number", "end_of_period").alias("_row"))
    counts = counts.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("copies"), F.first("_row").alias("_row"))
    return counts.where(F.col("copies") >= 2).select("_row.loan_number", "_row.end_of_period", "copies")


def compare_load(bronze: DataFrame, loans: DataFrame) -> DataFrame:
    """Values and totals of the loaded table beside those of the raw rows, by column.

    One row for each text and amount column: ``source_values`` (raw values that
    aren't missing), ``loaded_values`` and, for amounts, ``source_total`` and
    ``loaded_total`` rounded to cents. The raw totals are summed from the text as
    decimals, apart from the parser that the load uses.
    """

    def counted(df: DataFrame, present, total, side: str) -> DataFrame:
        columns = TEXT_COLUMNS + AMOUNT_COLUMNS
        aggs = [F.count(F.when(present(c), 1)).alias(f"n_{c}") for c in columns]
        aggs += [total(c).alias(f"t_{c}") for c in AMOUNT_COLUMNS]
        totals = {c: F.col(f"t_{c}") if c in AMOUNT_COLUMNS else F.lit(None).cast("double") for c in columns}
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias(f"{side}_values"), totals[c].alias(f"{side}_total")) for c in columns]
        return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    def raw_total(c: str):
        amount = F.trim(F.col(c), F.lit(" \t\n\r\f\u000b")).try_cast(EXACT_MONEY)
        return F.round(F.sum(F.when(~is_missing(c), amount)), 2).cast("double")

    source = counted(bronze, lambda c: ~is_missing(c), raw_total, "source")
    loaded = counted(loans, lambda c: F.col(c).isNotNull(), lambda c: round_cents(exact_sum(c)), "loaded")
    return source.join(loaded, "column_name").select("column_name", "source_values", "loaded_values", "source_total", "loaded_total")


def lost_amounts(comparison: DataFrame) -> DataFrame:
    """The failed checks of ``compare_load``: amount columns whose count or total changed."""
    same = (F.col("source_values") == F.col("loaded_values")) & F.col("source_total").eqNullSafe(F.col("loaded_total"))
    return comparison.where(F.col("column_name").isin(*AMOUNT_COLUMNS) & ~same)


def require_valid(report: DataFrame, what: str) -> None:
    """Raise when a validation report has any row, showing a few of them."""
    sample = report.limit(5).collect()
    if sample:
        shown = "; ".join(str(r.asDict()) for r in sample)
        raise ValueError(f"{what}: {shown}")


def checked_load(bronze: DataFrame, loans: DataFrame) -> DataFrame:
    """``compare_load``, written; a column whose amounts were lost or altered fails the job."""
    compared = written(compare_load(bronze, loans), "load-check")
    require_valid(lost_amounts(compared), "amounts lost or altered in the loaded table")
    return compared
