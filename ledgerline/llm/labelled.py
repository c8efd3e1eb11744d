"""Bounded, reproducible samples of labelled texts for training classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a text used for training; a longer one gives a stretch of that length from its inside.
MAX_TRAINING_CHARS = 50_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: Column, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[list[bytes], np.ndarray]:
    """Up to ``per_class`` texts of label 0 and of label 1, as UTF-8, with their labels.

    Ids are drawn by their hash from ``labels``; only the texts of these few ids are
    read to the driver, with at most ``MAX_TRAINING_CHARS`` characters each. Other columns
    are not read. NULL texts count as empty, and ids that are NULL or have no document give
    no text.
    """
    known = labels.select(F.col(id_col).alias("key"), label.cast("int").alias("label")).where("key is not null")
    drawn = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(per_class)
        drawn = part if drawn is None else drawn.union(part)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    beyond = F.greatest(F.char_length(text) - MAX_TRAINING_CHARS, F.lit(0))
    start = F.pmod(F.xxhash64(f"`{id_col}`"), beyond + 1).cast("int") + 1
    texts = docs.select(F.col(f"`{id_col}`").alias("key"), F.substring(text, start, F.lit(MAX_TRAINING_CHARS)).alias("text"))
    rows = texts.join(F.broadcast(drawn), "key").toPandas().sort_values(["key", "text"])
    return [t.encode() for t in rows["text"]], rows["label"].to_numpy(np.int64)
