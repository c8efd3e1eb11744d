"""Hard negatives for contrastive training: near vectors of another label, just below a positive.

Rows are dealt out in parts, and every part meets all anchors. A part is searched like an
inverted index with a threshold. By the norms of their first dimensions, these can't lift any
pair over the threshold alone, so the index leaves them out. Partial scores are added up over
the indexed dimensions, pairs that the left-out norms can't bring to the threshold are
dropped, and the others get their whole score. The threshold falls until each window has its
rows or has been searched down to its lower end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows held in a task's memory, and rows and anchors compared in one go.
PART_ROWS, CHUNK_ROWS, CHUNK_ANCHORS = 1 << 17, 1 << 13, 1 << 8

FOUND = "anchor long, positive long, positive_score long, id long, score long"


def whole_vectors(vectors: pa.Array, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    found = np.zeros((len(sizes), sizes.max(initial=0)))
    found[np.arange(found.shape[1]) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    return found


def head_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of the first 0, 1, 2, ... dimensions of each vector, rounded up a little."""
    squares = np.cumsum(np.square(vectors), 1)
    return np.sqrt(np.concatenate((np.zeros((len(vectors), 1)), squares), 1)) * (1 + 1e-9)


def first_of(window: np.ndarray, score: np.ndarray, ids: np.ndarray, want: int) -> tuple[np.ndarray, ...]:
    """The first ``want`` rows of each window: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, window))
    window, score, ids = window[order], score[order], ids[order]
    place = np.arange(len(window)) - np.searchsorted(window, window)
    return window[place < want], score[place < want], ids[place < want]


def search(rows: tuple, anchors: tuple, windows: tuple, same: bool, want: int) -> tuple[np.ndarray, ...]:
    """Window, score and id of the first ``want`` rows in each window.

    ``rows`` and ``anchors`` are ids, labels and vectors. ``windows`` are the places of their
    anchors, lowest and highest scores; they take rows of the anchor's label (``same``) or of others.
    """
    ids, labels, vectors = rows
    anchor_ids, anchor_labels, points = anchors
    owner, low, high = windows
    width = min(vectors.shape[1], points.shape[1])
    vectors, points = vectors[:, :width], points[:, :width]
    heads, point_heads = head_norms(vectors), head_norms(points)
    found = tuple(np.empty(0, kind) for kind in (np.int64, np.float64, np.int64))
    for first in range(0, len(ids), CHUNK_ROWS):
        part = slice(first, first + CHUNK_ROWS)
        floor = low.copy()
        last = np.flatnonzero(np.bincount(found[0], minlength=len(owner)) == want)
        # A full window takes no score below its last one.
        floor[last] = np.maximum(low[last], found[1][np.searchsorted(found[0], last, "right") - 1])
        reach = point_heads[owner, -1] * heads[part, -1].max()
        left = np.flatnonzero((floor <= high) & (floor <= reach))
        threshold = np.minimum(high, reach) / 2
        while len(left):
            threshold = np.where(threshold <= reach / 16, floor, np.maximum(threshold, floor))
            at, least = owner[left], threshold[left]
            covered = heads[part].max(0) * point_heads[at].max(0) < least.min()
            cut = max(0, np.count_nonzero(covered) - 1)
            used, place = np.unique(at, return_inverse=True)
            partial = points[used, cut:] @ vectors[part, cut:].T
            rest = point_heads[used, cut, None] * heads[part][None, :, cut]
            fits = (partial + rest)[place] >= least[:, None]
            fits &= (partial - rest)[place] <= high[left][:, None]
            fits &= (labels[part] == anchor_labels[at][:, None]) == same
            if same:
                fits &= ids[part] != anchor_ids[at][:, None]
            i, j = np.nonzero(fits)
            score = partial[place[i], j] + np.einsum("ij,ij->i", points[at[i], :cut], vectors[part][j, :cut])
            inside = (score >= least[i]) & (score <= high[left][i])
            i, j, score = i[inside], j[inside], score[inside]
            done = (np.bincount(i, minlength=len(left)) >= want) | (least <= floor[left])
            new = done[i]
            found = tuple(np.concatenate(pair) for pair in zip(found, (left[i[new]], score[new], ids[part][j[new]])))
            left, threshold = left[~done], threshold / 2
        found = first_of(*found, want)
    return found


def _matches(rows: DataFrame, anchors: DataFrame, parts: int, scale: float, same: bool, want: int) -> DataFrame:
    """The first ``want`` rows in every window of every anchor, with their ``rank``.

    ``anchors`` has the columns of ``rows`` and ``windows``, structs of ``positive``, ``low`` and ``high``.
    """
    rows = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), F.lit(False).alias("asks"), "*", F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.lit(True).alias("asks"), "id", "label", "vector", "windows")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Runs of one part and kind, each id once."""
        last = None
        for batch in batches:
            part, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (asks[1:] != asks[:-1]) | (part[1:] != part[:-1])
            new[:1] = last != (part[0], asks[0], ids[0]) if len(ids) else True
            if len(ids):
                last = (part[-1], asks[-1], ids[-1])
            edges = np.flatnonzero(np.diff(part * 2 + asks)) + 1
            for a, b in zip([0, *edges], [*edges, len(ids)]):
                one = batch.take(pa.array(np.flatnonzero(new[a:b]) + a))
                if len(one):
                    label, vector = one.column(3).to_numpy(), whole_vectors(one.column(4), scale)
                    yield part[a], asks[a], (one.column(2).to_numpy(), label, vector), one.column(5)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, joined = [], None, None
        for part, asks, vectors, windows in blocks(batches):
            if part != current:
                held, current, joined = [], part, None
            if not asks:
                held.append(vectors)
                continue
            if not held:
                continue
            if joined is None:
                wide = max(v.shape[1] for *_, v in held)
                held = [(i, label, np.pad(v, ((0, 0), (0, wide - v.shape[1])))) for i, label, v in held]
                joined = tuple(np.concatenate(c) for c in zip(*held))
            for first in range(0, len(windows), CHUNK_ANCHORS):
                some = windows[first : first + CHUNK_ANCHORS]
                anchors = tuple(v[first : first + CHUNK_ANCHORS] for v in vectors)
                owner = np.repeat(np.arange(len(some)), some.value_lengths().to_numpy())
                positive, low, high = (c.to_numpy(zero_copy_only=False) for c in some.flatten().flatten())
                window, score, ids = search(joined, anchors, (owner, low, high), same, want)
                known = np.where(np.isfinite(high), high, 0)[window].astype(np.int64)
                columns = [anchors[0][owner[window]], positive[window], known, ids, score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive", "positive_score", "id", "score"])

    order = ["part", "asks", "id", F.desc("label"), F.desc("vector")]
    found = rows.unionByName(asked).repartition(parts, "part").sortWithinPartitions(*order).mapInArrow(find, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= want)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    *,
    scale: float = 256,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """The nearest rows of other labels that score at most as high as an anchor's positive.

    Components become whole numbers, ``scale`` times the component rounded down, and a score
    is the inner product of two rows. Higher scores come first, then smaller ids. An anchor's
    positives are its first ``positives`` other rows of its label. For each of them, the first
    ``negatives`` rows of other labels that have from ``min_percent`` % to 100% of the positive's score
    are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. A positive with a score below zero has none.

    Rows without id, label or vector, or with a component that is NULL or not finite, take no
    part. Shorter vectors are filled up with zeros. Of several rows with one id, the one with
    the largest label, then vector, counts. Scores are exact up to 2**53. Other columns are not
    read. An empty table gives no rows.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), F.col(f"`{vector_col}`").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).dropna().where(usable)
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    parts = max(-(-rows.count() // PART_ROWS), rows.sparkSession.sparkContext.defaultParallelism)

    def window(positive: Column, low: Column, high: Column) -> Column:
        return F.struct(positive.alias("positive"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    anything = window(F.lit(0).cast("long"), F.lit(float("-inf")), F.lit(float("inf")))
    near = _matches(rows, anchors.withColumn("windows", F.array(anything)), parts, scale, True, positives)
    lowest = F.ceil(F.col("score") * min_percent / 100)
    windows = near.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window(F.col("id"), lowest, F.col("score"))).alias("windows"))
    found = _matches(rows, anchors.join(windows, "id"), parts, scale, False, negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
