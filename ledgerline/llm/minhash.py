"""Near-duplicate documents by the share of word shingles they have in common.

Candidates come from a fast similarity sketch. In each round every shingle of a text is
hashed into one of ``SKETCH`` places, which keeps the smallest hash of the first round that
reaches it. From round ``SKETCH`` on all shingles go to the same place, the next one, so
every place is filled after at most twice as many rounds. Two texts agree at a place with a
probability equal to the share of their shingles that they have in common.

Bands of places form buckets, and texts that meet in one are compared on their whole sets of
shingles. A text pair at 85% misses all ``BANDS`` bands with a probability of 4 in 100 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.skew import join_counted
from ledgerline.llm.texts import shingle_hashes, staged, text_blocks

BANDS, BAND = 36, 6
SKETCH = BANDS * BAND
#: Shingles of one side of a comparison, about; larger groups of texts are compared part by part.
PART_SHINGLES = 1 << 20

_EMPTY = np.uint64((1 << 64) - 1)
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, 2 * SKETCH, np.uint64)
_BAND_CODES = np.random.default_rng(8).integers(1, 1 << 63, (BANDS, BAND), np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SKETCH`` hashes for each set of shingle hashes; none may be empty."""
    found = np.full((len(sets), SKETCH), _EMPTY)
    live = np.arange(len(sets))
    flat, owner = np.concatenate(sets), np.repeat(live, [len(s) for s in sets])
    for turn in range(2 * SKETCH):
        hashes = mixed(flat ^ _SEEDS[turn])
        place = hashes % np.uint64(SKETCH) if turn < SKETCH else np.full(len(flat), turn - SKETCH, np.uint64)
        least = np.full(len(live) * SKETCH, _EMPTY)
        np.minimum.at(least, owner * SKETCH + place.astype(np.int64), hashes)
        now = found[live]
        now = np.where(now == _EMPTY, least.reshape(now.shape), now)
        found[live] = now
        open_rows = (now == _EMPTY).any(1)
        if not open_rows.any():
            break
        if not open_rows.all():
            stay = open_rows[owner]
            flat, owner = flat[stay], (np.cumsum(open_rows) - 1)[owner[stay]]
            live = live[open_rows]
    return found


def sketch(text: Column, shingle: int) -> Column:
    """Size and key of a text's set of shingles, and one value for each band.

    Equal sets have equal keys. Texts without words have size and key 0 and no bands.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        sizes, keys, bands = [], [], []
        for data, ends in text_blocks(texts):
            raw, at = data.tobytes(), ends.tolist()
            sets = [np.unique(shingle_hashes(raw[a:b], shingle)) for a, b in zip(at, at[1:])]
            sizes += map(len, sets)
            keys += [int(mixed(mixed(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else 0 for s in sets]
            filled = [s for s in sets if len(s)]
            if filled:
                values = sketches(filled).reshape(-1, BANDS, BAND)
                values = iter(mixed((values * _BAND_CODES).sum(2, dtype=np.uint64)).view(np.int64))
            bands += [next(values) if len(s) else [] for s in sets]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip((sizes, keys, bands), kinds)], ["n", "key", "bands"])

    return F.arrow_udf(of_batch, "n long, key long, bands array<long>")(text)


def similar_links(keys: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (larger, smaller key) that tie together the similar sets among ``sets``.

    Two sets are similar when the shingles they share are at least ``percent`` % of those in
    either. The links connect exactly what all similar pairs would. The first set is a good
    start: what is similar to it needs no further comparison with each other.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[flat] > 1  # others are in no intersection
    owner = np.repeat(np.arange(len(sets)), sizes)[shared]
    flat = flat[shared]
    ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    members = [flat[a:b] for a, b in zip(ends, ends[1:])]
    mark = np.zeros(len(counts), bool)
    rest, links = np.arange(len(sets)), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        todo, stale = [root], True
        while todo and len(rest):
            if stale:
                pool = np.concatenate([members[i] for i in rest])
                edges = np.concatenate(([0], np.cumsum([len(members[i]) for i in rest])))
                stale = False
            one = todo.pop()
            mark[members[one]] = True
            common = np.concatenate(([0], np.cumsum(mark[pool], dtype=np.int64)))
            common = common[edges[1:]] - common[edges[:-1]]
            mark[members[one]] = False
            near = 100 * common >= percent * (sizes[one] + sizes[rest] - common)
            if near.any():
                todo += rest[near].tolist()
                links += [(max(keys[i], keys[root]), min(keys[i], keys[root])) for i in rest[near]]
                rest, stale = rest[~near], True
    return links


def _candidates(forms: DataFrame) -> DataFrame:
    """Which sets to compare: ``hub`` and ``key`` of every set that shares a bucket with others.

    All sets of a bucket are compared at one hub, the member that meets most others in all
    its buckets. The buckets of a group of near copies mostly have the same hub, so the
    group is compared once and not in every band.
    """
    bands = staged(forms.select("key", "n", F.explode("bands").alias("band")), "bands")
    buckets = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    bands = staged(join_counted(bands, buckets, ["band"], "members", "inner"), "shared-bands")
    met = bands.groupBy("key").agg(F.sum("members").alias("met"))
    hubs = bands.join(met, "key").groupBy("band").agg(F.max(F.struct("met", "key"))["key"].alias("hub"), F.count("*").alias("members"))
    return join_counted(bands.drop("members"), hubs, ["band"], "members", "inner").select("hub", "key", "n").distinct()


def link_similar(docs: DataFrame, forms: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (node, low) between the keys of similar sets.

    ``docs`` has ``id``, ``text_key`` and ``text``, ``forms`` the ``id`` and ``text_key`` of one
    document for each set.
    """
    ties = staged(_candidates(forms), "ties")
    parts = ties.groupBy("hub").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"), F.count("*").alias("members"))
    ties = join_counted(ties, parts, ["hub"], "members", "inner")
    hubs = ties.groupBy("key").agg(F.collect_list(F.struct("hub", "parts")).alias("hubs"))
    hubs = hubs.join(forms.select("key", "id", "text_key"), "key")
    texts = docs.join(hubs, docs.id.eqNullSafe(hubs.id) & (docs.text_key == hubs.text_key)).select("key", "text", F.explode("hubs").alias("h"))
    part = F.pmod(F.xxhash64("key"), F.col("h.parts")).cast("int")
    pairs = texts.withColumn("part", part).select(
        "h.hub", "key", "text", "part", F.explode(F.sequence(F.lit(0), F.col("h.parts") - 1)).alias("other")
    )
    pairs = pairs.select(
        "hub", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), (F.col("key") != F.col("hub")).alias("later"), "key", "text"
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *places, keys, texts = batch.columns
            yield from zip(zip(*(p.to_pylist() for p in places[:3])), keys.to_pylist(), texts)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows(batches), lambda r: r[0]):
            sets = {}
            for _, key, text in group:
                if key not in sets:  # repeated rows
                    sets[key] = np.unique(shingle_hashes(text.as_py(), shingle))
            links = similar_links(list(sets), list(sets.values()), percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["node", "low"])

    place = ["hub", "a", "b"]
    return pairs.repartition(*place).sortWithinPartitions(*place, "later", "key").mapInArrow(link, "node long, low long").distinct()


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 5, min_percent: int = 80
) -> DataFrame:
    """The group of every document whose word shingles are nearly those of others.

    Two documents are linked when they share at least ``min_percent`` % of all distinct
    shingles of both. Words are split at white space, and A-Z count as lower case. With fewer
    words than ``shingle`` the whole sequence is one shingle. Returns one row per document:
    ``doc_id``, ``n_shingles`` (long), ``component_id``, the smallest id that links reach, its own
    included, and ``kept``, whether that is its own.

    Documents without words are linked with nothing. Repeated rows each give a row and are
    linked. A NULL id is never the smallest unless its group has no other, and then it is
    kept. Other columns are not read. An empty table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    rows = staged(docs.select("id", "text_key", sketch(F.col("text").cast("string"), shingle).alias("s")).select("id", "text_key", "s.*"), "sketches")
    order = F.struct(F.col("id").isNull().alias("none"), "id", "text_key")
    forms = rows.where("n > 0").groupBy("key").agg(
        F.min(order).alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    forms = staged(forms.select("key", "first.id", "first.text_key", "copies", "n", "bands"), "sets")
    links = connected_components(link_similar(docs, forms, shingle, min_percent))
    placed = forms.select("key", "id", "copies").join(links, forms.key == links.node, "left")
    placed = staged(placed.select("key", "id", "copies", F.coalesce("low", "key").alias("root")), "roots")
    lowest = placed.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("members"))
    groups = staged(join_counted(placed, lowest, ["root"], "members", "inner").select("key", "copies", "component_id"), "groups")
    found = join_counted(rows.select("id", "n", "key"), groups, ["key"], "copies")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
