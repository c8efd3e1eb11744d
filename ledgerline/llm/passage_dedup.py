"""Remove passages that already occur earlier in the corpus, keeping the first.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or further up in the same one.

A suffix array of the whole corpus fits no machine, so suffixes are first dealt out. Each
window of ``length`` bytes has an anchor, the short string within it that has the smallest
hash. Equal windows have equal anchors, so the windows around one anchor can be compared
apart from all others, and only around anchors that occur twice. There a suffix array, cut
at ``length`` bytes, gives every window's longest previous factor: its longest match with
the previous or next smaller position in suffix order.

The windows around a very common anchor are dealt out in parts. Each part has its own
suffix array, and the windows it finds no earlier match for are then compared between parts
by their 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_blocks

ANCHOR = 32
#: Bytes of windows sorted at a time in a task, about.
SORT_BYTES = 64 << 20
#: An anchor found this often in one block of texts is common, and its places are spread over many tasks.
COMMON = 256

_RATIO = 0x9E3779B97F4A7C15
_INVERSE = pow(_RATIO, -1, 1 << 64)
_powers = {_RATIO: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of a 64-bit number."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, 1 << 21), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:size]


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: text, first window's start in it, windows, anchor's hash."""
    size = min(ANCHOR, length)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_RATIO, len(data)), out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * _power(_INVERSE, len(data) - size + 1)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least, place, wide, width = hashes, np.arange(len(hashes), dtype=np.int32), 1, length - size + 1
    while wide < width:
        step = min(wide, width - wide)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        place = np.where(right, place[step:], place[:-step])
        wide += step
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(place)]
    valid = np.arange(len(place)) + length <= ends[text + 1]
    begins = valid.copy()
    begins[1:] &= (place[1:] != place[:-1]) | ~valid[:-1]
    starts, ids = np.flatnonzero(begins), np.cumsum(begins) - 1
    count = np.bincount(ids[valid], minlength=len(starts))
    return text[starts], starts - ends[text[starts]], count, hashes[place[starts]].view(np.int64)


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows at ``starts`` in the order of their bytes, and how many bytes each shares with the one before."""
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, length)[starts]).view(f"S{length}").ravel()
    order = np.argsort(windows, kind="stable")
    ordered = windows[order].view(np.uint8).reshape(-1, length)
    common = np.zeros(len(order), np.int32)
    for i in range(1, len(order), 2048):  # so that the work arrays fit the processor's cache
        rows = ordered[i - 1 : i + 2048]
        differs = rows[1:] != rows[:-1]
        at = differs.argmax(1)
        common[i : i + len(at)] = np.where(differs[np.arange(len(at)), at], at, length)
    return order, common


def _previous_smaller(order: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """Bytes shared with the nearest smaller position further up in ``order``; zero if under ``least``.

    Every window points to one above it. While that one has a larger position, the pointer
    jumps to where it points itself, and the match shrinks to the shortest on the way.
    """
    near, match = np.arange(len(order)) - 1, np.where(common >= least, common, 0)
    todo = np.flatnonzero(match)
    while len(todo := todo[(match[todo] > 0) & (order[near[todo]] > order[todo])]):
        over = near[todo]
        near[todo], match[todo] = near[over], np.minimum(match[todo], match[over])
    return match


def previous_factors(order: np.ndarray, common: np.ndarray, least: int = 1) -> np.ndarray:
    """The longest match of each window with one at a smaller position; zero if under ``least`` bytes."""
    after = np.append(common[1:], 0)[::-1]
    longest = np.maximum(_previous_smaller(order, common, least), _previous_smaller(order[::-1], after, least)[::-1])
    factors = np.empty_like(longest)
    factors[order] = longest
    return factors


def earlier_matches(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether each of its windows also starts earlier in the list or the text."""
    first: dict[bytes, int] = {}
    found: list = [None] * len(texts)
    for i, t in enumerate(texts):
        if first.setdefault(t, i) != i:
            found[i] = np.ones(len(t) - length + 1, bool)
    new = list(first.values())
    sizes = np.array([len(texts[i]) for i in new])
    ends = np.cumsum(sizes)
    counts = sizes - length + 1
    data = np.frombuffer(b"".join(texts[i] for i in new), np.uint8)
    starts = np.arange(counts.sum()) + np.repeat(ends - sizes - (np.cumsum(counts) - counts), counts)
    matched = previous_factors(*suffix_order(data, starts, length), least=length) == length
    for i, flags in zip(new, np.split(matched, np.cumsum(counts)[:-1])):
        found[i] = flags
    return found


def block_parts(anchor: np.ndarray, block: int) -> np.ndarray:
    """Where the places of a block's anchors are counted: zero, with all others of the anchor.

    Of an anchor that is common in the block only one place goes there, marked by -1; all
    others stay together as part ``block``.
    """
    _, first, which, count = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
    part = np.where(count[which] >= COMMON, block, 0)
    part[first[count >= COMMON]] = -1
    return part


def _repeated(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor and part: those whose anchor also stands elsewhere, with their final part.

    Part zero holds all places of an anchor. Where these are too many to sort at once, or some
    were left in their block, they get other parts of ``SORT_BYTES`` each. At most one part's
    rows are held back.
    """
    held, last, done = None, None, 0
    for batch in chain(batches, [None]):
        rows = batch if held is None else held if batch is None else pa.concat_batches([held, batch])
        if rows is None or not rows.num_rows:
            continue
        anchor, part, windows = (rows.column(i).to_numpy() for i in (0, 1, 4))
        base = np.maximum(part, 0)
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (base[1:] != base[:-1])))
        size = np.diff(np.append(first, len(anchor)))
        before = np.cumsum(windows) - windows
        before -= np.repeat(before[first], size)
        goes_on = (anchor[0], base[0]) == last
        if goes_on:
            before[: size[0]] += done
        end = first + size - 1
        total = before[end] + windows[end]
        split = (part[first] != 0) | (total * length > SORT_BYTES)
        split[0] |= goes_on
        part = np.where(np.repeat(split, size), base + 1 + before * length // SORT_BYTES, 0)
        ready = len(anchor) if batch is None or split[-1] else int(first[-1])
        held = rows.slice(ready) if ready < len(anchor) else None
        last, done = ((anchor[-1], base[-1]), int(total[-1])) if held is None else (None, 0)
        rows = rows.set_column(1, "part", pa.array(part))
        yield rows.take(pa.array(np.flatnonzero(np.repeat(split | (size > 1), size)[:ready])))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 100) -> DataFrame:
    """What is left of every text without passages that occur earlier.

    Returns one row per document: ``doc_id``, ``kept`` (binary: a passage can begin
    within a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (long). NULL texts
    are empty, texts under ``length`` bytes stay whole. The order is that of the ids, a
    NULL id first; other texts of the same id follow in the order of their hash. Rows
    equal in id and text are one document and are treated alike. Other columns are not
    read. An empty table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text.cast("binary").alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text"))
    rank = F.coalesce("doc_id", F.lit(-(1 << 63)))
    firsts = docs.groupBy("key").agg(F.min(rank).alias("first"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row = batch.column(0).to_numpy(), 0
            for data, ends in text_blocks(batch.column(1).cast(pa.string())):
                owner, start, count, anchor = anchors(data, ends, length)
                part = block_parts(anchor, int(keys[row]) >> 2 & (1 << 60) - 1 | 1)
                columns = [anchor, part, keys[row + owner], start, count]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "part", "key", "start", "windows"])
                row += len(ends) - 1

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def judged() -> pa.RecordBatch:
            found: list[tuple] = []
            # Parts of one anchor may stand one after the other, and a repeated row's place in both.
            place = itemgetter(0, 2, 3, 4)
            once = [next(rows) for _, rows in groupby(sorted(held, key=place), place)]
            flags = earlier_matches([r[5] for r in once], length) if once else []
            for (_, part, rank, key, start, piece), matched in zip(once, flags):
                edge = np.flatnonzero(np.diff(np.concatenate(([0], matched, [0])))).tolist()
                found += [(None, rank, key, start + a, start + b + length - 1) for a, b in zip(edge[::2], edge[1::2])]
                if part:
                    new = np.flatnonzero(~matched).tolist()
                    found += [(xxhash.xxh3_128_digest(piece[a : a + length]), rank, key, start + a, start + a + length) for a in new]
            columns = zip(*found) if found else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, match_types)], ["window", "rank", "key", "start", "stop"])

        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORT_BYTES and row[:2] != held[-1][:2]:
                    yield judged()
                    held, size = [], 0
                held.append(row)
                size += (len(row[5]) - length + 1) * length
        yield judged()

    match_types = [pa.binary()] + [pa.int64()] * 4

    # All three joins read the texts dealt out by key, which Spark shuffles once.
    first_docs = docs.join(firsts, "key").where(~(rank > F.col("first")))
    spans = first_docs.select("key", F.col("text").cast("string")).mapInArrow(find_anchors, "anchor long, part long, key long, start long, windows long")
    spans = (
        spans.repartition("anchor", F.greatest("part", F.lit(0))).sortWithinPartitions("anchor", "part", "key", "start")
        .mapInArrow(lambda rows: _repeated(rows, length), spans.schema)
        .groupBy("key").agg(F.collect_list(F.struct("anchor", "part", "start", "windows")).alias("spans"))
    )

    def cut(s):
        piece = F.substring("text", (s.start + 1).cast("int"), (s.windows + length - 1).cast("int"))
        return F.struct(s.anchor.alias("anchor"), s.part.alias("part"), s.start.alias("start"), piece.alias("piece"))

    pieces = (
        docs.join(firsts.join(spans, "key"), "key").where(~(rank > F.col("first")))
        .select(rank.alias("rank"), "key", F.explode(F.transform("spans", cut)).alias("p"))
        .select("p.anchor", "p.part", "rank", "key", "p.start", "p.piece")
    )
    # Matches have no window hash and stay with their text; of equal windows all but the first are matches too.
    same = Window.partitionBy("window", F.when(F.col("window").isNull(), F.col("key"))).orderBy("rank", "key", "start")
    matches = (
        pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "rank", "key", "start")
        .mapInArrow(find_matches, "window binary, rank long, key long, start long, stop long")
        .withColumn("place", F.rank().over(same)).where("window is null or place > 1")
        .groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    )

    def keep(texts: pa.Array, cuts: pa.Array, copies: pa.Array) -> pa.Array:
        found = []
        for t, c, copy in zip(texts, cuts, copies):
            t, at, left, runs = t.as_py(), 0, [], 0
            if copy.as_py():
                c = [{"start": 0, "stop": len(t)}] if len(t) >= length else []
            else:
                c = sorted(c.as_py() or [], key=lambda x: x["start"])
            end = -1
            for x in c:
                if x["start"] > end:
                    runs += 1
                    left.append(t[at : x["start"]])
                end = at = max(end, x["stop"])
            left.append(t[at:])
            found.append((b"".join(left), runs))
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.int64())], ["kept", "n_spans"])

    plan = firsts.join(matches, "key", "left")
    left = F.arrow_udf(keep, "kept binary, n_spans long")("text", "cuts", rank > F.col("first"))
    return (
        docs.join(plan, "key").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), left.alias("k"))
        .select("doc_id", "k.kept", "n_bytes", (F.col("n_bytes") - F.octet_length("k.kept")).alias("n_removed"), "k.n_spans")
    )
