"""How filters interact: what each removes in every order in which they can be applied.

A document's failures are one bit mask, so all documents shrink to a count for each mask. A
recursive query extends every order of filters by each unused letter and carries the bits of
those applied so far along with each mask. A mask with a bit applied earlier is gone; the
others are removed at the level that applies their first bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.lines import digest
from ledgerline.llm.skew import join_counted
from ledgerline.llm.texts import SPACES, staged

#: Every prefix of an order and every mask: whether a document with this mask fails the
#: prefix's last filter, and whether an earlier one or this one removes it.
PREFIXES = """
WITH RECURSIVE steps (prefix, step, bit, earlier, applied, mask) AS (
    SELECT CAST('' AS STRING), 0, 0, 0, 0, CAST(id AS INT) FROM range(0, {masks}, 1, 1)
    UNION ALL
    SELECT concat(prefix, letter.name), step + 1, letter.bit, applied, applied | letter.bit, mask
    FROM (SELECT *, explode(filter({letters}, x -> applied & x.bit = 0)) AS letter FROM steps)
)
SELECT prefix, step, right(prefix, 1) AS letter, mask,
       mask & applied = 0 AS kept,
       mask & bit != 0 AND mask & earlier = 0 AS removed,
       mask & bit != 0 AND mask & earlier != 0 AS redundant,
       mask = bit AS only_here
FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone, as conditions under which it fails; NULL counts as empty.

    ``A``: under 100 words. ``B``: under 80% of the words are distinct. ``C``: over 10% of the
    characters are A-Z. ``D``: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """What five filters do to each part of ``docs`` in all 120 orders.

    Filters ``A`` to ``D`` are those of ``text_failures``; ``E`` fails a text that a smaller
    id has too, whether or not that document was removed. ``labels`` has ``quality`` and
    ``toxic`` for some ids. One row per ``part`` (NULL becomes an empty string),
    ``filter_order`` and ``step``, with longs that count the part's documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail its filter but were gone),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here
    with quality or toxic 1) and ``shapley``, all that its filter removes over the 120 orders.

    A NULL id counts as the largest. Rows of one id and text are no repeats of each other, and
    all count. Of several labels for an id the largest hold. Other columns are not read. An
    empty table gives no rows.
    """
    text = F.col(f"`{text_col}`")
    flags = text_failures(text)
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(flags.values())), F.lit(0))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        digest(F.coalesce(text, F.lit(""))).alias("text_key"),
        mask.alias("mask"),
    )
    rows = staged(rows.join(known, "id", "left"), "failures")
    order = F.struct(F.col("id").isNull().alias("none"), "id")
    texts = rows.groupBy("text_key").agg(F.min(order).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    repeat = F.coalesce(order > F.col("first"), F.lit(False))
    cells = (
        join_counted(rows, texts, ["text_key"], "copies")
        .groupBy("part", F.col("mask").bitwiseOR(F.when(repeat, 1 << len(flags)).otherwise(0)).alias("mask"))
        .agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    return order_metrics(cells, [*flags, "E"])


def order_metrics(cells: DataFrame, names: list[str]) -> DataFrame:
    """The rows of ``audit_filters`` from counts per part and mask.

    ``cells`` has ``part``, ``mask`` (bit i: fails filter i of ``names``, single letters), ``n``,
    ``good`` and ``toxic``. Masks are compared, not documents, so the size of the work depends
    on the number of parts only.
    """
    letters = ", ".join(f"struct('{name}' AS name, {1 << i} AS bit)" for i, name in enumerate(names))
    prefixes = staged(cells.sparkSession.sql(PREFIXES.format(masks=1 << len(names), letters=f"array({letters})")), "orders")

    def total(condition: str, count: str = "n") -> Column:
        return F.sum(F.when(F.col(condition), F.col(count)).otherwise(0))

    found = prefixes.join(cells, "mask").groupBy("part", "prefix", "step", "letter").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("only_here").alias("unique_fails"), total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"),
    )
    # A prefix stands for every order that begins with it.
    orders_with = F.element_at(F.array(*[F.lit(_factorial(len(names) - i - 1)) for i in range(len(names))]), F.col("step"))
    shapley = found.groupBy("part", "letter").agg(F.sum(F.col("removed") * orders_with).alias("shapley"))
    orders = prefixes.where(F.col("step") == len(names)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
    orders = orders.withColumn("prefix", F.expr("left(filter_order, step)"))
    return orders.join(found.drop("step"), "prefix").join(shapley, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def _factorial(n: int) -> int:
    return 1 if n < 2 else n * _factorial(n - 1)
