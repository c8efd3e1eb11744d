"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when more than half of the text's word
shingles have it set in their XXH64 hash. Texts whose fingerprints differ in few
bits are linked, and linked texts form a group.

Pairs are found by the pigeonhole rule: the 64 bits are cut into ``max_bits + 2``
blocks, so two fingerprints that differ in at most ``max_bits`` bits agree on at
least two whole blocks. Fingerprints are joined on every pair of blocks and
their distance is checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.texts import shingle_hashes, text_blocks

#: Most fingerprints compared in one go; larger blocks are split into pairs of parts.
PART_ROWS = 4096


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of one UTF-8 text as a signed 64-bit number.

    A-Z count as lower case. A text with fewer words than ``shingle`` is one
    shingle; one without words has fingerprint zero.
    """
    hashes = shingle_hashes(text, shingle)
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a long; NULL counts as an empty text."""

    def of_batch(texts: pa.Array) -> pa.Array:
        found = []
        for data, ends in text_blocks(texts):
            raw, at = data.tobytes(), ends.tolist()
            found += [simhash(raw[a:b], shingle) for a, b in zip(at, at[1:])]
        return pa.array(found, pa.int64())

    return F.arrow_udf(of_batch, "long")(text)


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def block_masks(max_bits: int) -> list[int]:
    """Bit masks, as signed longs, of every pair of the ``max_bits + 2`` blocks."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def close_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (larger, smaller) that tie together the close fingerprints of one part.

    They connect exactly what all close pairs would, with one link less than
    there are members in each connected set.
    """
    links = []
    rest = np.unique(prints)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        todo = [root]
        while todo and len(rest):
            apart = (rest ^ todo.pop()).view(np.uint64)  # signed numbers would be counted by their absolute value
            near = np.bitwise_count(apart) <= max_bits
            if near.any():
                found = rest[near]
                todo += list(found)
                links += [(int(x), int(root)) for x in found]
                rest = rest[~near]
    return links


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, low) between distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one long column, ``fingerprint``, without repeats. A block value
    that many fingerprints share is split into parts, and every pair of parts is
    compared in a task of its own, so no task holds more than two parts.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("m"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(block_masks(max_bits))])
    keyed = prints.select("fingerprint", F.explode(masks).alias("k")).select("fingerprint", "k.m", "k.v")
    shared = (
        keyed.groupBy("m", "v").agg(F.count("*").alias("n")).where("n > 1")
        .select("m", "v", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = (
        keyed.join(shared, ["m", "v"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("m", "v", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )

    def link(batch: pa.Array) -> pa.Array:
        values, ends = batch.flatten().to_numpy(), np.concatenate(([0], np.cumsum(batch.value_lengths().to_numpy())))
        found = [close_links(values[a:b], max_bits) for a, b in zip(ends.tolist(), ends[1:].tolist())]
        return pa.array([[{"node": a, "low": b} for a, b in x] for x in found], pa.list_(pa.struct([("node", pa.int64()), ("low", pa.int64())])))

    linked = F.arrow_udf(link, "array<struct<node:long,low:long>>")(F.col("prints"))
    return pairs.select(F.explode(linked).alias("l")).select("l.node", "l.low").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """The columns of ``near_duplicates`` and ``root``, the smallest fingerprint of the group.

    Only ``root`` is unique to a group: ids may be NULL or repeated.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        fingerprint(F.col(text_col), shingle).alias("fingerprint"),
    ).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), max_bits))
    placed = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("low", "fingerprint").alias("root")
    )
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(lowest, "root").select("fingerprint", "root", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per document: ``doc_id``, ``text_hash`` (64-bit hash of the
    text, which tells rows of one id apart), ``fingerprint`` (long) and
    ``component_id``, the smallest id that links reach, the document's own
    included. Documents with equal fingerprints are always linked, so empty and
    NULL texts form one group. A NULL id is never the smallest unless the group
    has no other. Repeated rows each give a row. Other columns are not read. An
    empty table gives no rows.
    """
    return _grouped(docs, id_col, text_col, shingle, max_bits).drop("root")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest id stays; among rows of that id, the one with
    the smallest text hash. Of rows that share id and text, the one whose columns,
    written as JSON, have the smallest hash stays, so reruns keep the same row. A NULL id
    counts as the largest.
    """
    groups = _grouped(docs, id_col, text_col, shingle, max_bits)
    groups = groups.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("n")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("z"), "doc_id", "text_hash")
    keep = groups.groupBy("root").agg(F.min(order).alias("k")).select("root", "k.doc_id", "k.text_hash", F.lit(True).alias("first"))
    same_group = [groups[c].eqNullSafe(keep[c]) for c in ("root", "doc_id", "text_hash")]
    judged = groups.join(keep, same_group, "left").select(groups.doc_id, groups.text_hash, "n", F.col("first").isNotNull().alias("first"))
    gone, repeated = judged.where("not first or n > 1"), judged.where("first and n > 1")

    def same(side: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(side.doc_id) & (F.xxhash64(docs[text_col]) == side.text_hash)

    once = docs.join(gone, same(gone), "left_anti")
    twice = docs.join(repeated, same(repeated), "left_semi").select(F.struct("*").alias("row"))
    json = F.to_json("row")
    twice = twice.groupBy(F.col("row")[id_col], F.xxhash64(F.col("row")[text_col])).agg(
        F.min_by("row", F.struct(F.xxhash64(json), F.sha2(json, 256))).alias("row")
    )
    return once.union(twice.select("row.*"))
