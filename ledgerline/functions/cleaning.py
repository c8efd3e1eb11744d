"""Column expressions that clean raw text and parse raw amounts.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import MISSING_TOKENS

# One character class matching exactly the characters Python's str.isspace()
# accepts: ASCII controls 09-0D and 1C-1F, space, NEL, and the Unicode
# separator categories (Zs, Zl, Zp). Java's \s alone misses most of them.
UNICODE_WHITESPACE_RUN = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]+"

# Text that cleaning turns into the empty string: only dollar signs, commas,
# single quotes and whitespace.
NOTHING_LEFT = r"^[\x09-\x0D\x1C-\x20\x85\p{Z}$,']*$"

# Decimal text accepted as an amount: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, optional edge spaces. It
# ends in \z, as $ would also accept a line terminator such as U+0085.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the raw text is NULL or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_blank(c) -> Column:
    """True when ``clean_text`` turns the raw text into NULL; much cheaper than cleaning it."""
    c = _col(c)
    return is_missing(c) | c.rlike(NOTHING_LEFT)


def clean_text(c) -> Column:
    """Clean one raw text field, applying each step once, in this order.

    A NULL or missing-value token becomes NULL. Otherwise every ``$`` and
    comma is deleted, each run of Unicode whitespace becomes one space, ASCII
    single quotes are deleted, edge spaces are trimmed and the text is
    upper-cased. Text that ends up empty is NULL. The order matters: quotes
    go after whitespace is collapsed, so ``a ' b`` becomes ``A  B``.
    """
    c = _col(c)
    # Deleting characters with replace() is several times cheaper per row
    # than translate(), which rebuilds the string one character at a time.
    cleaned = F.replace(F.replace(c, F.lit("$"), F.lit("")), F.lit(","), F.lit(""))
    cleaned = F.regexp_replace(cleaned, UNICODE_WHITESPACE_RUN, " ")
    cleaned = F.replace(cleaned, F.lit("'"), F.lit(""))
    # After the collapse the only whitespace left is the plain space, which
    # is all trim() removes.
    cleaned = F.upper(F.trim(cleaned))
    # The result is empty exactly when the raw text holds nothing but the
    # deleted characters and whitespace. Testing that on the raw text keeps
    # the cleaning chain a single expression; nullif() would evaluate it
    # twice per row.
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(cleaned)


def clean_literal(value: str | None) -> str | None:
    """Clean a Python string the way clean_text cleans a column.

    Used for parameters that are compared with cleaned columns, such as the
    paid status, so that ``Fully Paid`` matches the stored ``FULLY PAID``.
    """
    import re

    if value is None or value in MISSING_TOKENS:
        return None
    text = value.replace("$", "").replace(",", "")
    text = re.sub(r"\s+", " ", text)
    text = text.replace("'", "")
    text = text.strip(" ").upper()
    return text or None


def is_valid_amount(c) -> Column:
    """True when raw amount text is missing or a finite decimal number."""
    c = _col(c)
    parsed = F.when(c.rlike(DECIMAL_TEXT), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("double"))
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return is_missing(c) | finite


def parse_amount(c, name: str | None = None) -> Column:
    """Parse raw amount text as a double, failing the job on bad text.

    NULL and missing-value tokens give NULL. Any other text must be a finite
    decimal number; otherwise the task raises an error naming the column and
    the value, so a bad amount can never load as NULL or infinity.
    """
    c = _col(c)
    label = name or "amount"
    value = F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("double")
    error = F.raise_error(
        F.concat(F.lit(f"invalid {label}: '"), c, F.lit("' is not a finite number"))
    ).cast("double")
    # NaN ranks above infinity, so one comparison tells finite numbers.
    finite = c.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(float("inf")))
    return F.when(is_missing(c), F.lit(None).cast("double")).when(finite, value).otherwise(error)


def zero_if_null(c) -> Column:
    """Read a missing number as 0 inside an expression, keeping NaN out."""
    return F.coalesce(_col(c), F.lit(0.0))
