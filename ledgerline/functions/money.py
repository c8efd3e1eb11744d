"""Money expressions: exact totals and rounding to cents.

Amounts are stored as doubles. A distributed sum of doubles depends on the
order rows meet in, which varies with partitioning, and could split or merge
ties between totals. Each value is therefore cast to a wide decimal before it
is summed, totals are compared and ranked in decimal, and only the rounded
result goes back to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import EXACT_MONEY, SMALL_BELOW, SMALL_MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _add(a: Column, b: Column, scale: int) -> Column:
    """Sum of two decimals with ``scale`` decimals; at 38 digits Spark would drop the last one."""
    return a.cast(T.DecimalType(37, scale)) + b.cast(T.DecimalType(37, scale))


def exact_sum(c) -> Column:
    """Exact sum of a double column, as a struct that orders and compares like its value.

    ``upper`` is the total cut down to twelve decimals and ``rest`` (from zero to
    below one unit of the twelfth) what lies past them. Only small amounts have
    digits there, up to the thirtieth decimal.
    """
    value = _col(c)
    upper = value.cast(EXACT_MONEY)
    fine = _add(value, -upper, 30)
    rest = F.sum(F.when(F.abs(value) < SMALL_BELOW, fine).otherwise(F.lit(0).cast(SMALL_MONEY)))
    return _total(F.sum(upper), rest)


def _total(upper: Column, rest: Column) -> Column:
    carried = F.floor(rest, F.lit(12))
    return F.struct(_add(upper, carried, 12).alias("upper"), _add(rest, -carried, 30).alias("rest"))


def add_totals(c) -> Column:
    """Exact sum of a column of exact totals, as ``exact_sum`` of all their values gives it."""
    total = _col(c)
    return _total(F.sum(total["upper"]), F.sum(total["rest"]))


def cents(c) -> Column:
    """An exact total rounded to two places, halves away from zero, as decimal."""
    total = _col(c)
    upper, rest = total["upper"], total["rest"]
    # A negative total with a rest lies nearer to zero than its upper part.
    step = F.lit("0.000000000001")
    return F.round(F.when((upper < 0) & (rest > 0), _add(upper, step, 12)).otherwise(upper), 2)


def round_cents(c) -> Column:
    """An exact total rounded to two places as double."""
    return cents(c).cast("double")
