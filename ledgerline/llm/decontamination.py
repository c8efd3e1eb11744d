"""Find documents that hold benchmark passages, also reworded ones.

Documents are read as passages of words. Their TF-IDF weights, over hashed words, are
reduced to latent semantic vectors by a randomised singular value decomposition whose
products are summed on the cluster. Passages whose vectors lie close to a benchmark
item's are candidates. A candidate counts when the longest common subsequence of words
covers most of the item, and its closing words, where an answer stands, are there too.

Vectors of fixed passages say little about items much shorter or longer, so items are
also looked up by their words. A copy lacks at most a known number of the item's words;
of that number plus ``n`` of its rarest words, at least ``n`` are therefore in it. Every
place that holds so many is a candidate, whatever the item's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.skew import join_counted
from ledgerline.llm.texts import staged, text_blocks, word_hashes

TERMS = 256
UNIT = 16
#: Benchmark items, and bytes of them, looked for in one pass over the documents.
ITEM_BLOCK = 5000
ITEM_BYTES = 1 << 23


def term_weights(hashes: np.ndarray, unit: np.ndarray, units: int) -> np.ndarray:
    """Counts of hashed terms in each unit of words."""
    ids = unit * TERMS + (hashes % np.uint64(TERMS)).astype(np.int64)
    return np.bincount(ids, minlength=units * TERMS).reshape(units, TERMS).astype(np.float32)


def units_of(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The unit of ``size`` words that each word belongs to, and the offsets of each text's units."""
    words = np.diff(offsets)
    first = np.concatenate(([0], np.cumsum(-(-words // size))))
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], words)
    return np.repeat(first[:-1], words) + place // size, first


def _passages(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Term counts of all passages of a partition, some hundred at a time."""
    for batch in batches:
        for data, ends in text_blocks(batch.column(0)):
            hashes, offsets = word_hashes(data, ends)
            unit, _ = units_of(offsets, size)
            for first in range(0, int(unit[-1]) + 1 if len(unit) else 0, 512):
                a, b = np.searchsorted(unit, (first, first + 512))
                yield term_weights(hashes[a:b], unit[a:b] - first, int(unit[b - 1]) - first + 1)


def _summed(docs: DataFrame, text: Column, product, size: int) -> np.ndarray:
    """Sum over all passages of ``product``, a matrix with a row for each term."""

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for counts in _passages(batches, size):
            part = product(counts).astype(np.float64)
            total = part if total is None else total + part
        if total is not None:
            at = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "value"])

    sums = docs.select(text.alias("text")).mapInArrow(of_part, "at long, value double")
    found = sums.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return found["value"].to_numpy().reshape(TERMS, -1) if len(found) else np.zeros((TERMS, 1))


def fit_latent_space(docs: DataFrame, text: Column, *, dim: int = 96, size: int = 32, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Weights (terms x dimensions) that turn term counts into latent vectors, and each term's rarity.

    Two passes over all documents: passages that hold each term, and the product of
    the TF-IDF matrix with its transpose and a random matrix. Only these sums, of a
    fixed size, come to the driver, where they give the leading singular vectors.
    """
    held = _summed(docs, text, lambda c: np.column_stack(((c > 0).sum(0), np.full(TERMS, len(c)))), size)
    idf = np.log((1 + held[:, -1]) / (1 + held[:, 0])).astype(np.float32) + 0.1
    draw = np.random.default_rng(seed).normal(size=(TERMS, dim + 16)).astype(np.float32)

    def product(counts: np.ndarray) -> np.ndarray:
        weighed = counts * idf
        return weighed.T @ (weighed @ draw)

    sketch = _summed(docs, text, product, size)
    if sketch.shape[1] == 1:
        return draw[:, :dim] * idf[:, None], idf
    inner = draw.T.astype(np.float64) @ sketch
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > values[-1] * 1e-9
    left, sigma, _ = np.linalg.svd(sketch @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    dim = min(dim, int((sigma > sigma[0] * 1e-6).sum()))
    return (idf[:, None] * left[:, :dim] / sigma[:dim]).astype(np.float32), idf


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for y in b:
        hit = row & places.get(y, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


@dataclass
class RareWords:
    """The rarest words of every item, sorted by hash, and how many of them a copy holds at least."""

    keys: np.ndarray
    first: np.ndarray
    items: np.ndarray
    least: np.ndarray
    reach: np.ndarray

    def places(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, word) wherever enough rare words of an item stand within its reach."""
        key = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[key] == hashes)
        key = key[hits]
        many = self.first[key + 1] - self.first[key]
        ends = np.cumsum(many)
        item = self.items[np.arange(many.sum()) + np.repeat(self.first[key] - ends + many, many)]
        word = np.repeat(hits, many)
        order = np.argsort(item, kind="stable")
        item, word = item[order], word[order]
        text = np.searchsorted(offsets, word, "right") - 1
        last = np.arange(len(item)) + self.least[item] - 1
        inside = last < len(item)
        last = np.where(inside, last, 0)
        near = inside & (item[last] == item) & (text[last] == text) & (word[last] - word < self.reach[item])
        return zip(text[near].tolist(), item[near].tolist(), word[near].tolist())


def rare_words(words: list[np.ndarray], rarity: np.ndarray, min_common: float) -> RareWords:
    """The words to look items up by; ``rarity`` of terms decides the effort, not what is found."""
    sizes = np.array([len(w) for w in words])
    need = np.ceil(min_common * sizes - 1e-9).astype(int)
    least = np.maximum(1, need // 4)
    known, shared = np.unique(np.concatenate([np.unique(w) for w in words]), return_counts=True)
    chosen = []
    for w, n in zip(words, sizes - need + least):
        order = np.lexsort((w, shared[np.searchsorted(known, w)], -rarity[(w % np.uint64(TERMS)).astype(int)]))
        chosen.append(np.unique(w[order[:n]]))
    hashes, items = np.concatenate(chosen), np.repeat(np.arange(len(words)), [len(c) for c in chosen])
    order = np.argsort(hashes, kind="stable")
    keys, first = np.unique(hashes[order], return_index=True)
    return RareWords(keys, np.append(first, len(hashes)), items[order], least, sizes + np.maximum(1, sizes // 4))


@dataclass
class Benchmark:
    """Items as word hashes with their latent vectors and rare words."""

    ids: list
    words: list[list[int]]
    vectors: np.ndarray
    rare: RareWords | None
    space: np.ndarray
    min_cosine: float
    min_common: float

    def share_held(self, words: list[int], near: list[int]) -> float:
        """Share of an item's words that a passage holds in order; zero if too few or without the answer."""
        there = set(near)
        if sum(w in there for w in words) / len(words) < self.min_common:
            return 0.0
        share = common_subsequence(words, near) / len(words)
        answer = words[-max(1, len(words) // 5) :]
        return share if share >= self.min_common and 2 * common_subsequence(answer, near) >= len(answer) else 0.0

    def found_in(self, data: np.ndarray, ends: np.ndarray) -> list[list[tuple]]:
        """For each text of a block the items it holds: (item, share in common, cosine)."""
        hashes, offsets = word_hashes(data, ends)
        unit, first = units_of(offsets, UNIT)
        found: list[dict] = [{} for _ in range(len(ends) - 1)]
        if not len(unit) or not self.ids:
            return [[] for _ in found]
        vectors = np.empty((first[-1], self.space.shape[1]), np.float32)
        for a in range(0, int(first[-1]), 512):
            b = min(a + 512, int(first[-1]))
            i, j = np.searchsorted(unit, (a, b))
            vectors[a:b] = term_weights(hashes[i:j], unit[i:j] - a, b - a) @ self.space
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        double = vectors.copy()  # passages of two units, begun at every unit
        double[:-1] += np.where((owner[1:] == owner[:-1])[:, None], vectors[1:], 0)
        double /= np.maximum(np.linalg.norm(double, axis=1, keepdims=True), 1e-12)
        for a in range(0, len(double), 4096):
            cosines = double[a : a + 4096] @ self.vectors.T
            for u, item in zip(*np.nonzero(cosines >= self.min_cosine)):
                cosine, u = float(cosines[u, item]), int(u) + a
                text, words = int(owner[u]), self.words[item]
                start = int(offsets[text]) + (u - int(first[text])) * UNIT
                near = hashes[max(int(offsets[text]), start - len(words)) : min(int(offsets[text + 1]), start + 2 * UNIT + len(words))]
                share = self.share_held(words, near.tolist())
                if share:
                    found[text][int(item)] = max(found[text].get(int(item), (0.0, 0.0)), (share, cosine))
        for text, item, word in self.rare.places(hashes, offsets):
            if found[text].get(item, (0.0,))[0] == 1:
                continue
            reach = int(self.rare.reach[item])
            near = hashes[max(int(offsets[text]), word - reach + 1) : min(int(offsets[text + 1]), word + reach)]
            share = self.share_held(self.words[item], near.tolist())
            if share > found[text].get(item, (0.0,))[0]:
                vector = term_weights(near, np.zeros(len(near), np.int64), 1)[0] @ self.space
                found[text][item] = (share, float(vector @ self.vectors[item] / max(np.linalg.norm(vector), 1e-12)))
        return [[(self.ids[i], *x) for i, x in sorted(items.items())] for items in found]


def encode_items(ids: list, texts: list[str], space: np.ndarray, rarity: np.ndarray, min_cosine: float, min_common: float) -> Benchmark:
    """Benchmark items ready for the search; items without words are left out."""
    words = []
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        words.append(word_hashes(data, np.array([0, len(data)]))[0])
    known = [i for i, w in enumerate(words) if len(w)]
    vectors = np.array([term_weights(words[i], np.zeros(len(words[i]), np.int64), 1)[0] @ space for i in known]).reshape(len(known), space.shape[1])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    rare = rare_words([words[i] for i in known], rarity, min_common) if known else None
    return Benchmark([ids[i] for i in known], [words[i].tolist() for i in known], vectors, rare, space, min_cosine, min_common)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    *,
    min_cosine: float = 0.45,
    min_common: float = 0.7,
    item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """``docs`` with ``matches``: the benchmark items each document holds.

    ``matches`` is an array of (item_id, common, cosine), empty for clean documents;
    a column of this name is replaced, all others stay. ``common`` is the share of
    the item's words found in order, without regard to case. NULL and empty texts match nothing,
    items without words are never found, and a repeated item is reported once. An item is found
    at any length if a passage up to a quarter longer holds it; one with more words in
    between only if its vector is within ``min_cosine`` of the passage's. Without
    documents there are no rows.

    The benchmark may have any size. Only a block of about ``item_block`` items or
    ``ITEM_BYTES`` bytes is on the driver at a time. Each further block takes a pass over
    the documents; what the blocks find is written as tables and joined by text.
    """
    docs = docs.drop("matches")
    text = F.lower(F.col(f"`{text_col}`"))
    item_type = benchmark.schema[item_col].dataType
    schema = f"array<struct<item_id:{item_type.simpleString()},common:double,cosine:double>>"
    match_type = pa.struct([("item_id", to_arrow_type(item_type)), ("common", pa.float64()), ("cosine", pa.float64())])
    items = benchmark.select(F.col(item_col).alias("item"), F.lower("text").alias("text")).where("text is not null").distinct()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-count // item_block), -(-size // ITEM_BYTES), 1)
    space, rarity = fit_latent_space(docs, text)

    def search(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        known = encode_items([r.item for r in rows], [r.text for r in rows], space, rarity, min_cosine, min_common)

        def of_batch(texts: pa.Array) -> pa.Array:
            found = [x for data, ends in text_blocks(texts) for x in known.found_in(data, ends)]
            return pa.array([[dict(zip(("item_id", "common", "cosine"), m)) for m in x] for x in found], pa.list_(match_type))

        return F.arrow_udf(of_batch, schema)(text)

    if blocks == 1:
        return docs.withColumn("matches", search(0))
    key = F.sha2(F.col(f"`{text_col}`"), 256).alias("text_key")
    found = None
    for block in range(blocks):
        part = docs.select(key, search(block).alias("found")).where(F.size("found") > 0)
        part = staged(part.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("found").alias("found")), "benchmark-block")
        found = part if found is None else found.union(part)
    facts = found.groupBy("text_key").agg(F.max("copies").alias("copies"), F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    joined = join_counted(docs.select(key, F.struct("*").alias("row")), facts.checkpoint(), ["text_key"], "copies")
    return joined.select("row.*", F.coalesce("found", F.array().cast(schema)).alias("matches"))
