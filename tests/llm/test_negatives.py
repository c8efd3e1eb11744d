"""Hard negatives against brute force on small, made-up vectors with ties and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as module
from ledgerline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int"


def brute(rows, want=5):
    known = [(i, np.floor(np.array(v, np.float64) * 256).astype(int), label) for i, v, label, *_ in rows if v and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for i, v, label in known:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in known if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:want]:
            negatives = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:want]
            found |= {(i, positive, rank, j, -p, -n) for rank, (n, j, _) in enumerate(negatives, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: random ones, a close group, equal ones, zeros, and unusable ones."""
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(150, 8)), *(np.ones(8) + rng.normal(size=(80, 8)) / 20), *[np.ones(8)] * 20, *[np.zeros(8)] * 12]
    rows = [(i, [float(x) for x in np.float32(v)], int(rng.integers(0, 3)), "clash", 9) for i, v in enumerate(vectors)]
    return rows + [(300, None, 1, "", 0), (310, [1.0] * 8, None, "", 0), (320, [1.0, None] * 4, 1, "", 0), (330, [float("nan")] * 8, 1, "", 0), (340, [float("inf")] * 8, 1, "", 0), (350, [0.5] * 8, 77, "", 0)]


@pytest.mark.parametrize("chunk", [1 << 13, 7])
def test_equal_brute_force(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(module, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(module, "CHUNK_ANCHORS", chunk)
    frame = spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(5)
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute(rows)
    assert len(found) > 100


def test_few_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") >= 0).count() == 0
    two = spark.createDataFrame([(0, [1.0], 1, "", 0), (1, [1.0], 2, "", 0)], SCHEMA)
    assert hard_negatives(two, F.col("vec_id") == 0).count() == 0
