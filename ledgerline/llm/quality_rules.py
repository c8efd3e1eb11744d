"""Quality rules: counts within a text, and lines repeated across a host's documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.lines import digest, frequent_lines, line_key, split_lines
from ledgerline.llm.skew import join_counted
from ledgerline.llm.texts import SPACES, staged, text_blocks, word_count

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = len(ids) - window + 1
    mixed = np.zeros(runs, np.uint64)
    for i in range(window):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + runs]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(mixed, twice))
    edge = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def text_counts(text: Column) -> Column:
    """The counts of ``COUNTS`` as a struct of longs; all zero for NULL and empty texts."""
    spaces, symbols = np.zeros(256, bool), np.zeros(256, bool)
    spaces[list(SPACES.encode())] = True
    symbols[list(SYMBOLS.encode())] = True

    def of_batch(texts: pa.Array) -> pa.Array:
        found = []
        for data, ends in text_blocks(texts):
            raw, at = data.tobytes(), ends.tolist()
            chars = np.concatenate(([0], np.cumsum(((data & 0xC0) != 0x80) & ~spaces[data])))[ends]
            marks = np.concatenate(([0], np.cumsum(symbols[data])))[ends]
            for i, (a, b) in enumerate(zip(at, at[1:])):
                one = raw[a:b]
                words = one.split()
                found.append((len(words), int(chars[i + 1] - chars[i]), int(marks[i + 1] - marks[i]), repeated_lines(one), repeated_words(words)))
        columns = zip(*found) if found else [[]] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)

    return F.arrow_udf(of_batch, ", ".join(f"{c} long" for c in COUNTS))(text)


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    *,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    max_host_docs: int = 50,
    min_left_percent: int = 20,
) -> DataFrame:
    """Counts and a verdict for every document.

    ``base_failed``: under ``min_words`` words, or over ``max_repeated_percent`` of
    them in repeated five-word runs. Otherwise the lines that over ``max_host_docs``
    documents of the document's host hold are taken as boilerplate. A document
    is rejected when under ``min_left_percent`` of its words are left. Copies count as
    documents, so a page repeated that often within its host goes with all its copies.

    Returns ``doc_id``, ``COUNTS``, ``n_boilerplate_words``, ``base_failed`` and
    ``kept`` for each row, repeated rows too. NULL texts count as empty, NULL hosts
    as one host. Other columns are not read. An empty table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    known = [F.coalesce(F.col(f"`{host_col}`").cast("string"), F.lit("")).alias("host"), digest(text).alias("text_key")]
    counted = staged(docs.select(F.col(f"`{id_col}`").alias("doc_id"), *known, text_counts(text).alias("c")).select("doc_id", "host", "text_key", "c.*"), "counts")

    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.struct(F.when(key != "", digest(key)).alias("key"), word_count(line).alias("words"))

    forms = docs.select(*known, F.transform(split_lines(text), hashed).alias("lines"))
    forms = staged(forms.groupBy("host", "text_key").agg(F.count("*").alias("copies"), F.first("lines").alias("lines")), "lines")
    frequent = staged(frequent_lines(forms, ["host"], F.col("copies"), max_host_docs + 1), "frequent-lines")
    lines = forms.select("host", "text_key", "copies", F.explode("lines").alias("l")).select("host", "text_key", "copies", "l.key", "l.words")
    lost = join_counted(lines, frequent, ["host", "key"], "docs", "inner").groupBy("host", "text_key")
    lost = staged(lost.agg(F.first("copies").alias("copies"), F.sum("words").alias("lost")), "lost-words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        join_counted(counted, lost, ["host", "text_key"], "copies")
        .withColumn("n_boilerplate_words", F.coalesce("lost", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (100 * left >= min_left_percent * F.col("n_words")))
        .select("doc_id", *COUNTS, "n_boilerplate_words", "base_failed", "kept")
    )
