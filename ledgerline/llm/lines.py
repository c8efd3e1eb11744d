"""Lines that many documents share: native column expressions and line counts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.skew import join_counted
from ledgerline.llm.texts import SPACES, staged


def split_lines(text: Column) -> Column:
    """Lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def digest(value: Column) -> Column:
    """96 bits that stand for a string: its XXH64 and CRC-32."""
    return F.struct(F.xxhash64(value).alias("x"), F.crc32(value).alias("c"))


def frequent_lines(texts: DataFrame, groups: list[str], count: Column, min_docs: int) -> DataFrame:
    """Line digests that at least ``min_docs`` documents of a group hold, and their number ``docs``.

    ``texts`` has ``lines``, an array of structs with a digest ``key`` that is NULL
    where a line doesn't count. A text counts a line once, however often it holds it.
    """
    keys = F.array_distinct(F.filter(F.col("lines.key"), lambda k: k.isNotNull()))
    held = texts.select(*groups, count.alias("n"), F.explode(keys).alias("key"))
    return held.groupBy(*groups, "key").agg(F.sum("n").alias("docs")).where(F.col("docs") >= min_docs)


def drop_frequent_lines(docs: DataFrame, text_col: str = "text", *, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines are compared by ``line_key``; keys under ``min_chars`` code points always
    stay. The other lines are joined again in their order. ``n_lines`` and
    ``n_dropped`` (long) are added, replacing columns of these names; all other
    columns stay. Every row counts as a document, repeated rows too. A NULL text
    becomes an empty one. An empty table gives no rows.

    Equal texts are treated once: their lines are hashed, weighted with the number of
    copies, and the places of dropped lines are joined back to the documents.
    """
    docs = docs.drop("n_lines", "n_dropped")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))

    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.struct(F.when(F.char_length(key) >= min_chars, digest(key)).alias("key"))

    forms = docs.select(digest(text).alias("text_key"), F.transform(split_lines(text), hashed).alias("lines"))
    forms = staged(forms.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("lines").alias("lines")), "lines")
    frequent = staged(frequent_lines(forms, [], F.col("copies"), min_docs), "frequent-lines")
    places = forms.select("text_key", F.posexplode("lines.key").alias("place", "key"))
    dropped = join_counted(places, frequent, ["key"], "docs", "inner").groupBy("text_key").agg(F.collect_list("place").alias("dropped"))
    # Read from a table, this side of the join leaves Spark free to split a text with many copies.
    dropped = staged(dropped, "dropped-lines")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = docs.select(row.alias("row"), digest(text).alias("text_key")).join(dropped, "text_key", "left")
    lines = split_lines(F.col("row").getField(text_col))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    )
    return found.withColumn("lines", lines).select(
        *[kept.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
