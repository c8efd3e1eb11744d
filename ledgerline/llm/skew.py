"""Joins whose keys can be held by a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common when more than one row in this many holds it, so there are fewer common keys than this.
COMMON = 1000


def join_counted(rows: DataFrame, facts: DataFrame, keys: list[str], count: str, how: str = "left") -> DataFrame:
    """``rows`` joined with ``facts`` so that no task gets all rows of a common key.

    ``facts`` has one row for each key, with the number ``count`` of ``rows`` that hold it. The
    facts of common keys, fewer than ``COMMON`` of them, are broadcast to where their rows
    are; all other rows meet their facts in a shuffle. ``how`` is ``left`` or ``inner``.
    ``rows`` is read twice, so it should be a written table.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    common = facts.where(F.col(count) * COMMON > total)
    if total < COMMON or common.isEmpty():
        return rows.join(facts, keys, how)
    common = F.broadcast(common)
    rest = rows.join(common.select(*keys), keys, "left_anti")
    return rows.join(common, keys).unionByName(rest.join(facts.where(F.col(count) * COMMON <= total), keys, how))
