"""Mix documents of several sources to target weights by weighted fair queueing.

Each source's documents are shuffled. A document's virtual finish time is the
number of its source's words up to its end, divided by the source's target. Taking
documents in the order of these times, until the budget is used up, draws from all
sources evenly at their target rates.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one step of a running total handles together, about.
BUCKET_ROWS = 10_000


def cyclic_weights(sources: list[str | None], weights: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources in code-point order, NULL last."""
    return dict(zip(sorted(sources, key=lambda s: (s is None, s or "")), cycle(weights)))


def share_out(sizes: dict, weights: dict, budget: float, max_repeats: float) -> dict:
    """Target words of each source: the budget by weight, at most ``max_repeats`` times its size.

    What a full source can't take is shared among the others by weight, again and
    again until none is above its limit.
    """
    targets: dict = {}
    left, rest = {s for s in sizes if weights.get(s)}, float(budget)
    while left:
        unit = rest / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * unit > max_repeats * sizes[s]}
        if not full:
            return {s: 0.0 for s in sizes} | targets | {s: weights[s] * unit for s in left}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        rest, left = budget - sum(targets.values()), left - full
    return {s: 0.0 for s in sizes} | targets


def _running_total(df: DataFrame, keys: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """``df`` with ``upto``: the sum of ``size`` up to each row in (bucket, order) within ``keys``.

    Buckets are summed on their own and then given the total of those before them,
    so no task sees a whole source.
    """
    df = df.withColumn("bucket", bucket)
    sums = df.groupBy(*keys, "bucket").agg(F.sum("size").alias("in_bucket"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, "bucket", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("before"))
    inner = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("inner", F.sum("size").over(inner))
        .join(sums, [*keys, "bucket"])
        .withColumn("upto", F.col("inner") + F.col("before"))
        .drop("bucket", "inner", "before")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    *,
    weights: dict[str | None, float] | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The mix, and the sources with their sizes and targets.

    ``size`` is a document's number of words. ``weights`` by source default to 1,
    2 and 3 in turn; a source left out of them gets nothing. The budget is
    ``share`` of all words. The mix has one row for each taken copy of a document:
    ``row`` (a struct of all its columns), ``size``, ``repeat`` (0 for the first
    copy) and ``finish``, the virtual time that orders the mix. Empty and NULL
    texts have no words and aren't taken. A NULL source is a source of its own.
    Documents are shuffled by a hash of id, size and all orderable columns, so reruns
    agree; identical rows are interchangeable. An empty table gives no rows.

    The table of sources has ``source``, ``source_size`` and ``target``. It is read on
    the driver: one row for each source, of which ``weights`` names each.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    plain = [F.col(f"`{f.name}`") for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    rows = docs.select(
        row.alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"),
        size.alias("size"), F.xxhash64(F.lit(seed), *plain).alias("luck"),
    )
    found = {r.source: (r.words or 0, r.n) for r in rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    sizes = {s: words for s, (words, _) in found.items()}
    targets = share_out(sizes, weights or cyclic_weights(list(found)), share * sum(sizes.values()), max_repeats)
    table = docs.sparkSession.createDataFrame(
        [(i, s, sizes[s], targets[s], -(-found[s][1] // BUCKET_ROWS)) for i, s in enumerate(found)],
        "source_id int, source string, source_size long, target double, buckets long",
    )
    budget = sum(targets.values())

    part = F.floor(F.shiftrightunsigned("luck", 11) / F.lit(float(1 << 53)) * F.col("buckets"))
    known = rows.where("size > 0").join(table.where("target > 0").withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    queued = _running_total(known.drop("source", "name"), ["source_id"], part, ["luck", "id"])

    again = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    copies = (
        queued.withColumn("repeat", again)
        .withColumn("upto", F.col("upto") + F.col("repeat") * F.col("source_size"))
        .where("upto - size < target")
        .withColumn("finish", F.col("upto") / F.col("target"))
        .drop("upto")
    )
    steps = max(1, sum(n for _, n in found.values()) // BUCKET_ROWS)
    timed = _running_total(copies, [], F.floor(F.col("finish") * steps), ["finish", "source_id", "luck", "id"])
    mix = timed.where(F.col("upto") <= budget).select("row", "size", "repeat", "finish")
    return mix, table.select("source", "source_size", "target")
