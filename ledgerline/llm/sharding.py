"""Reproducible global shuffle of documents into shards of equal row counts.

Documents are numbered in the order of their id. A keyed Feistel permutation maps
each number to its place in the shuffle, so shard and slot are computed per row,
without sorting by a random key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import staged

ROUNDS = 4


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit words with multiplications and shifts."""
    x = (x ^ np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Places of row numbers 0 to total - 1 in a keyed permutation of that range.

    The Feistel network permutes the next larger even number of bits. A result
    outside the range goes through it again until it falls inside (cycle walking),
    which keeps the mapping one to one.
    """
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> half, x & low
        for r in range(ROUNDS):
            left, right = right, left ^ (_mix(right, (seed * ROUNDS + r + 1) % (1 << 64)) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(total)]
    return out.astype(np.int64)


def permuted(number: Column, total: int, seed: int) -> Column:
    """``permute`` for a column of row numbers."""
    return F.arrow_udf(lambda x: pa.array(permute(x.to_numpy(zero_copy_only=False), total, seed)), "long")(number)


def shard_documents(
    docs: DataFrame, shards: int, id_col: str = "doc_id", *, seed: int = 0
) -> DataFrame:
    """``docs`` with ``shard`` (int, from 0) and ``slot`` (long, from 0 in each shard).

    Shard sizes differ by one row at most. Rows are numbered by ``id_col``, NULLs
    first, and then by a hash of all columns but maps, so reruns agree; identical rows
    are interchangeable. Columns already called shard
    or slot are replaced. An empty table gives no rows. The rows are written once
    under the work folder, where their range partition and place are recorded.
    """
    docs = docs.drop("shard", "slot")
    plain = [F.col(f"`{f.name}`") for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    order = [F.col(f"`{id_col}`"), F.xxhash64(*plain)]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = staged(ranged.select(row, F.spark_partition_id().alias("part"), place.alias("place")), "ranged")
    sizes = ranged.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = ranged.count()
    spot = permuted(F.col("start") + F.col("place"), total, seed)
    return ranged.join(starts, "part").select("row", spot.alias("spot")).select(
        "row.*", (F.col("spot") % shards).cast("int").alias("shard"), F.floor(F.col("spot") / shards).alias("slot")
    )
