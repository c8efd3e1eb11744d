"""Deduplication operators against brute force on small, made-up texts with odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import minhash, passage_dedup
from ledgerline.llm.lines import drop_frequent_lines
from ledgerline.llm.minhash import similar_groups
from ledgerline.llm.passage_dedup import previous_factors, remove_repeats, suffix_order
from ledgerline.llm.simhash import close_links, drop_near_duplicates, fingerprint_hex, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, n_lines int"


def words(rng, n, of=400):
    return " ".join(f"W{rng.randrange(of)}é" if rng.random() < 0.1 else f"w{rng.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, empty, blank, NULL and long ones."""
    rng = random.Random(5)
    base, shared = words(rng, 300), words(rng, 40)
    texts = [base, base, None, "", " \n\t", "one", "two words", "a b c d", "A b  c\nd", words(rng, 20_000), "ab" * 400, "x" * 99, "y" * 300]
    for i in range(25):
        near = base.split()
        near[rng.randrange(300)] = f"new{i}"
        texts.append(" ".join(near))
    texts += [f"{words(rng, 30)}\nHeader Line \n{shared}\n header line\n{words(rng, 30)}" for _ in range(15)]
    return [(i * 3, t, "clash", i) for i, t in enumerate(texts)]


def brute_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, rows):
    prints = {i: brute_fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).withColumn("hex", fingerprint_hex(F.col("fingerprint"))).collect()
    assert {r.doc_id: (r.hex, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "n_lines"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_links_count_the_highest_bit():
    low = -(1 << 63) + 1  # differs from zero in bits 63 and 0
    assert close_links(np.array([0, low], np.int64), 2) == [(0, low)]
    assert close_links(np.array([0, low], np.int64), 1) == []


def test_repeated_and_null_ids_keep_one_row(spark):
    odd = [(1, "same text here now", "", 0)] * 3 + [(None, "same text here now", "", 0), (None, None, None, None), (None, "", None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(odd, SCHEMA)).collect()
    assert [r.doc_id for r in kept if r.text] == [1]
    assert len(kept) == 2


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(3)
    texts = [words(rng, 50) for _ in range(6)]
    odd = [(i, t, "", 0) for i, t in zip([None, None, None, 7, 7, 8], texts)]
    kept = drop_near_duplicates(spark.createDataFrame(odd + odd[:4], SCHEMA)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_rows_of_one_id_and_text_keep_the_same_row(spark):
    odd = [(1, "same text here now", f"v{i}", i) for i in range(40)]
    kept = {tuple(drop_near_duplicates(spark.createDataFrame(odd, SCHEMA).repartition(n, "n_lines")).first()) for n in (1, 3, 7)}
    assert len(kept) == 1 and kept < set(odd)


@pytest.mark.parametrize("part_shingles", [1 << 20, 900])
def test_similar_groups_equal_all_pairs(spark, rows, monkeypatch, part_shingles):
    monkeypatch.setattr(minhash, "PART_SHINGLES", part_shingles)
    rng = random.Random(8)
    texts = [r[1] for r in rows]
    for _ in range(60):  # copies of copies, so that links form chains
        near = rng.choice(texts[-60:]) or "a b c"
        near = near.split()
        for _ in range(rng.randrange(6)):
            near[rng.randrange(len(near))] = f"n{rng.randrange(99)}"
        texts.append(" ".join(near))
    sets = {}
    for i, t in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {" ".join(found[a : a + 3]) for a in range(max(1, len(found) - 2))} if found else set()
    group, changed = {i: i for i in sets}, True
    near = [(a, b) for a in sets for b in sets if a > b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in near:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, bands string, n int")
    found = similar_groups(docs.repartition(5), shingle=3, min_percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 40


def test_similar_groups_with_repeated_and_null_ids(spark):
    odd = [(1, "one two three four", "", 0)] * 3 + [(None, "one two three four", "", 0), (None, "others", "", 0), (None, None, "", 0), (5, " ", "", 0)]
    found = similar_groups(spark.createDataFrame(odd, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (1, 1, True), (5, 5, True)]


def test_previous_factors_equal_brute_force():
    rng, length = random.Random(2), 6
    for _ in range(100):
        text = bytes(rng.choice(b"ab\0") for _ in range(60))
        share = lambda i, j: next((n for n in range(length) if text[i + n] != text[j + n]), length)
        expected = [max((share(i, j) for j in range(i)), default=0) for i in range(len(text) - length + 1)]
        order, common = suffix_order(np.frombuffer(text, np.uint8), np.arange(len(expected)), length)
        assert previous_factors(order, common).tolist() == expected
        assert previous_factors(order, common, 4).tolist() == [e if e >= 4 else 0 for e in expected]


@pytest.mark.parametrize("length, sort_bytes, common", [(100, 64 << 20, 32), (1500, 64 << 20, 32), (100, 20_000, 2), (100, 20_000, 1000)])
def test_passages_equal_brute_force(spark, rows, monkeypatch, length, sort_bytes, common):
    monkeypatch.setattr(passage_dedup, "SORT_BYTES", sort_bytes)
    monkeypatch.setattr(passage_dedup, "COMMON", common)
    rows = rows + [(1000, "before " + (rows[9][1] or "")[500:9000] + " after", "", 0)]
    seen, expected = set(), {}
    for i, t, *_ in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - length + 1):
            if raw[a : a + length] in seen:
                gone[a : a + length] = b"\1" * length
            seen.add(raw[a : a + length])
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        expected[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    found = remove_repeats(spark.createDataFrame(rows + rows[5:50], SCHEMA).repartition(5), length=length).collect()
    assert len(found) == len(rows) + 45 == len(set(found)) + 45
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_lines_equal_brute_force(spark, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    lines = {i: (t or "").split("\n") for i, t, *_ in rows}
    docs = {}
    for i, found in lines.items():
        for k in set(map(key, found)):
            docs.setdefault(k, set()).add(i)
    expected = {}
    for i, found in lines.items():
        kept = [x for x in found if not key(x) or len(docs[key(x)]) < 10]
        expected[i] = (len(found), len(found) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    found = drop_frequent_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in found} == expected
    assert max(e[1] for e in expected.values()) == 3


def test_line_removal_runs_without_python(spark, rows):
    plan = drop_frequent_lines(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates, similar_groups, remove_repeats, drop_frequent_lines])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
