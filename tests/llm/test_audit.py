"""The filter audit against brute force over small, made-up texts with odd rows."""

import random
import re
from itertools import permutations

import pytest

from ledgerline.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, mask int, quality string"


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of every kind of failure, with copies, blanks, NULLs and repeated rows."""
    rng = random.Random(4)

    def text():
        pool = [f"é{i}" if i % 9 == 0 else f"w{i}" for i in range(rng.choice([60, 5000]))]
        found = [rng.choice(pool) for _ in range(rng.choice([20, 99, 100, 130]))]
        found = [w.upper() if rng.random() < rng.choice([0, 0.4]) else w for w in found]
        return rng.choice(["", " \n"]) + rng.choice([" ", "\t\n"]).join(found) + rng.choice(["", " ", " #", "|"])

    texts = [text() for _ in range(80)] + ["", None, " \t", "A", "a b " * 60]
    rows = [(i, t, rng.choice(["en", "de", "", None]), 7, "clash") for i, t in enumerate(texts + texts[:30] + ["", None])]
    return rows + rows[-3:] + [(None, texts[0], "en", 7, "clash"), (None, "only here", "en", 7, "clash")]


def test_equals_brute_force(spark, rows):
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 100, 2)] + [(3, None, 1), (3, 1, None)]
    known = {i: (q, t) for i, q, t in labels} | {3: (1, 1)}
    last = 1 << 60
    first = {}
    for i, t, *_ in rows:
        first[t or ""] = min(first.get(t or "", last), last if i is None else i)
    docs = []
    for i, t, lang, *_ in rows:
        fails = failures(t or "") | {"E": (last if i is None else i) > first[t or ""]}
        docs.append((lang or "", {k for k, v in fails.items() if v}, known.get(i, (0, 0))))
    expected, shapley = {}, {}
    for part in {d[0] for d in docs}:
        inside = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = [d for d in inside if name in d[1]]
                good, toxic = (sum(d[2][k] == 1 for d in gone) for k in (0, 1))
                alone = sum(d[1] == {name} for d in inside)
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing) - sum(name in d[1] for d in inside if not set(order[: step - 1]) & d[1]), alone, good, toxic)
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    found = audit_filters(
        spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).collect()
    assert len(found) == len(expected)
    for r in found:
        key = (r.part, r.filter_order, r.step)
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[key], key
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert all(any(k in d[1] for d in docs) for k in "ABCDE")


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
