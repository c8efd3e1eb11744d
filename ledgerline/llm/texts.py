"""Helpers shared by the text operators: word patterns, row keys, Arrow text blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.workspace import fresh_dir

#: The six ASCII white-space characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text handled at a time inside a task, so work arrays stay small.
BLOCK_BYTES = 1 << 21


def word_count(text: Column) -> Column:
    """Number of words, zero for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive rows of a string or binary array as (UTF-8 bytes, row offsets).

    A block holds whole rows of about ``max_bytes`` together, at least one. NULL
    is an empty text.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words of a UTF-8 text, repeats included.

    A-Z count as lower case, words are joined by one space. Fewer words make one run of
    all of them; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(size, len(words))
    runs = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], 42) for a, b in runs], np.uint64)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the shared work folder and read back.

    It cuts the lineage: later jobs read files that outlive any executor.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_PLACE_CODES = np.random.default_rng(2).integers(1, 1 << 63, 1 << 12, np.uint64) | np.uint64(1)
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 0 for i in range(128)]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a block, and the offsets of each text's words.

    Words are runs of letters and digits, without regard to A-Z's case. All
    characters beyond ASCII count as letters.
    """
    plain = _LETTERS[data]
    letter = plain != 0
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & letter)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(data))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    codes = _BYTE_CODES[plain] * _PLACE_CODES[place & (len(_PLACE_CODES) - 1)] * letter
    hashes = np.add.reduceat(codes, starts)
    return hashes ^ (hashes >> np.uint64(31)), np.searchsorted(starts, ends)
