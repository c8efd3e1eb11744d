"""Classifiers, rules, mixing, sharding, decontamination and token counts on small, made-up rows."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_matches, common_subsequence
from ledgerline.llm.jobs import source_mix, token_counts
from ledgerline.llm.labelled import labelled_sample
from ledgerline.llm.mixing import cyclic_weights, mix_sources, share_out
from ledgerline.llm.quality_neighbours import quality, train_quality
from ledgerline.llm.quality_rules import COUNTS, judge_quality
from ledgerline.llm.sharding import permute, shard_documents
from ledgerline.llm.texts import word_count
from ledgerline.llm.token_counts import MARK, count_pieces, token_count
from ledgerline.llm.toxicity import toxicity, train_toxicity

SCHEMA = "doc_id long, text string, source string, shard string, matches int"
ODD = [(None, None, None, None, None), (-1, "", "a", "x", 1), (-2, " \n ", None, "x", 1), (-2, " \n ", None, "x", 1), (-3, "w" * 50_000, "b", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up word salad of three sources, with odd rows."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(5, 90))), "abc"[min(2, i % 7)], None, i) for i in range(400)]
    return spark.createDataFrame(rows + ODD, SCHEMA).repartition(4)


def test_permutation_is_one_to_one():
    for total in (1, 2, 3, 5, 100, 1025):
        assert sorted(permute(np.arange(total), total, 7)) == list(range(total))


def test_shards_are_even_gapless_and_repeatable(spark, docs):
    found = shard_documents(docs, 7)
    assert found.columns == ["doc_id", "text", "source", "matches", "shard", "slot"]
    rows = found.collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 405 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    again = shard_documents(docs.repartition(9), 7).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))
    assert shard_documents(docs.limit(0), 7).count() == 0


def test_targets_share_out_the_excess():
    assert cyclic_weights([None, "b", "a"]) == {"a": 1, "b": 2, None: 3}
    found = share_out({"a": 100, "b": 10, "c": 100}, {"a": 1, "b": 2, "c": 1}, 210, 3)
    assert found == {"a": 90, "b": 30, "c": 90}


def test_mix_meets_its_targets(docs):
    mix, sources = mix_sources(docs, word_count(F.col("text")))
    rows = mix.select("row.doc_id", "row.source", "size", "repeat", "finish").collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r["size"]
    for s in sources.collect():
        assert abs(taken[s.source] - s.target) <= 90
    assert max(Counter((r.doc_id, r.repeat) for r in rows).values()) == 1
    again = mix_sources(docs.repartition(7), word_count(F.col("text")))[0].select("row.doc_id", "row.source", "size", "repeat", "finish")
    assert sorted(map(str, rows)) == sorted(map(str, again.collect()))
    assert mix_sources(docs.limit(0), word_count(F.col("text")))[0].count() == 0


def test_taken_words_are_told_for_each_row(spark, scratch_dir):
    rows = [(i, "w " * n, "a") for i, n in [(None, 5), (None, 7), (3, 11), (3, 13), (4, 17), (4, 17)]]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert sorted((r.size, r.taken) for r in source_mix(spark, scratch_dir).collect()) == [(n, n) for n in (5, 7, 11, 13, 17, 17)]


def test_rules_equal_brute_force(spark, docs):
    extra = [(1000 + i, f"menu home about {i % 2}\nMENU home\nmenu home about contact us now please read\n" + "own words " * (i % 3), "h", None, 0) for i in range(60)]
    extra += [(2000 + i, " ".join(f"good{k}" for k in range(30)), "one page", None, 0) for i in range(55)]
    rows = [tuple(r) for r in docs.collect()] + extra
    expected = Counter()
    for i, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        often = Counter(runs)
        covered = {k + j for k, r in enumerate(runs) if often[r] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[i, len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)] += 1
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = Counter((host, k) for _, text, host, *_ in rows for k in set(map(key, (text or "").split("\n"))) if k)
    boilerplate = {i: sum(len(x.split()) for x in (text or "").split("\n") if held[host, key(x)] > 50) for i, text, host, *_ in rows}
    found = judge_quality(spark.createDataFrame(rows, SCHEMA), max_host_docs=50).collect()
    assert {r.kept for r in found if r.doc_id in range(2000, 2055)} == {False} and sum(boilerplate.values()) > 1000
    assert Counter((r.doc_id, *(r[c] for c in COUNTS)) for r in found) == expected
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.n_boilerplate_words == boilerplate[r.doc_id]
        assert r.kept == (not r.base_failed and 5 * (r.n_words - r.n_boilerplate_words) >= r.n_words)
    assert judge_quality(docs.limit(0)).count() == 0


def test_common_subsequence_equals_the_table():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert common_subsequence(a, b) == row[-1]


def test_benchmark_items_are_found_also_reworded(spark, docs):
    rng = random.Random(8)
    items = [(i, " ".join(f"qé{rng.randrange(5000)}" for _ in range(rng.randrange(15, 50)))) for i in range(20)] + [(90, None), (91, "")]
    leaks = []
    for i, text in items[:20]:
        changed = text.split()
        if i % 2:
            changed[3] = "other"
        if i % 3 == 0:
            changed = [w.upper() for w in changed]
        leaks.append((5000 + i, " ".join(f"w{k * i % 900}" for k in range(60)) + " " + " ".join(changed) + "\nend", "a", "x", 1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(docs.union(spark.createDataFrame(leaks, SCHEMA)), benchmark).collect()
    assert {(r.doc_id, m.item_id) for r in found for m in r.matches} == {(5000 + i, i) for i in range(20)}
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.limit(0)).where("size(matches) > 0").count() == 0


def test_benchmark_in_blocks_finds_the_same(spark, docs):
    rng = random.Random(5)
    items = [(i if i else None, " ".join(f"q{rng.randrange(5000)}" for _ in range(20))) for i in range(30)]
    leaks = [(5000 + i, f"{items[i][1]} and {items[29 - i][1]}", "a", "x", 1) for i in range(30)]
    many = [(6000 + i, items[3][1], None, "x", 1) for i in range(1500)]  # one text held by most documents
    all_docs = docs.union(spark.createDataFrame(leaks + many, SCHEMA))
    benchmark = spark.createDataFrame(items + items[:5], "item_id long, text string")

    def found(**blocks):
        matches = benchmark_matches(all_docs, benchmark, **blocks)
        assert matches.columns == ["doc_id", "text", "source", "shard", "matches"]
        return Counter((r.doc_id, r.text, r.source, frozenset((m.item_id, m.common) for m in r.matches)) for r in matches.collect())

    whole = found()
    assert whole == found(item_block=7)
    assert sum(len(k[-1]) * n for k, n in whole.items()) == 60 + 1500


def test_items_are_found_by_their_repeated_words(spark, docs):
    item = [x for i in range(15) for x in (f"rare{i}", ("of", "the", "and")[i % 3])]
    changed = [f"new{w}" if w in {f"rare{i}" for i in range(8)} else w for w in item]
    leak = spark.createDataFrame([(5000, " ".join(changed), "a", "x", 1)], SCHEMA)
    found = benchmark_matches(docs.union(leak), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.matches[0].common) for r in found.where("size(matches) > 0").collect()] == [(5000, 22 / 30)]


def test_short_and_long_items_are_found(spark, docs):
    rng = random.Random(6)
    items = [(i, " ".join(f"v{rng.randrange(5000)}" for _ in range(n))) for i, n in enumerate([2, 4, 4, 5, 5, 6, 6, 8, 300, 1000, 1000, 2000])]
    leaks = [(5000 + i, " ".join(f"v{rng.randrange(5000)}" for _ in range(70 + i)) + f" {t} end of it", "a", "x", 1) for i, t in items]
    found = benchmark_matches(docs.union(spark.createDataFrame(leaks, SCHEMA)), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, m.item_id, m.common) for r in found.collect() for m in r.matches} == {(5000 + i, i, 1.0) for i, _ in items}


def test_token_counts_equal_all_splits(spark):
    pieces = {MARK: -3.0, MARK + "a": -2.0, "a": -2.5, "b": -2.2, "ab": -3.0, "aba": -3.1, "é": -4.0}
    unknown = min(pieces.values()) - 10

    def brute(word):
        word = MARK + word
        best = None
        for n in range(len(word)):
            for cuts in combinations(range(1, len(word)), n):
                parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
                if all(p in pieces or len(p) == 1 for p in parts):
                    score = sum(pieces.get(p, unknown * len(p.encode())) for p in parts)
                    tokens = sum(1 if p in pieces else len(p.encode()) for p in parts)
                    best = max(best or (-1e9, 0), (score, tokens))
        return best

    words = sorted({"".join(random.Random(i).choices("abé中", k=i % 7 + 1)) for i in range(80)})
    for word, count in zip(words, count_pieces([MARK + w for w in words], pieces)):
        assert count == brute(word)[1]
    texts = [(None,), ("",), ("ab a ab",)]
    found = spark.createDataFrame(texts, "t string").select(token_count(F.col("t"), pieces)).collect()
    assert [r[0] for r in found] == [0, 0, 2 * brute("ab")[1] + brute("a")[1]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_token_counts_are_near_the_tokenizer(spark, sf001):
    tokenizer = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    errors = [abs(r.n_tokens / max(1, len(tokenizer.encode(texts[r.doc_id]))) - 1) for r in token_counts(spark, sf001).collect()]
    assert len(errors) == len(texts) and np.mean(errors) < 0.01


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_pieces_are_weighed_on_whole_texts(spark, scratch_dir, monkeypatch):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    tokenizer = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=model)
    texts = ["the cat " * 3000 + "zebra\nzebra  é 中 " * 40, "", None, *[f"row {i}\n\tend" for i in range(1600)]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    seen = {}
    monkeypatch.setattr("ledgerline.llm.jobs.token_count", lambda text, pieces: seen.update(pieces) or F.lit(0))
    token_counts(spark, scratch_dir, model)
    used = Counter(i for t in texts if t for i in tokenizer.encode(t.replace("  ", " ")))
    spaces = sum(t.count("  ") for t in texts if t)
    used[tokenizer.PieceToId(MARK)] += spaces
    total = used.total() + 1
    assert {p: round(np.exp(v) * total, 3) for p, v in seen.items() if v > np.log(0.6 / total)} == {
        tokenizer.IdToPiece(i): n for i, n in used.items() if not tokenizer.IsByte(i)
    }


@pytest.mark.parametrize("name", ["toxic", "quality"])
def test_held_out_accuracy(spark, sf001, name):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.withColumn("label", F.lit("clash")).withColumn("key", F.lit(0))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    train, score = (train_toxicity, toxicity) if name == "toxic" else (train_quality, quality)
    model = train(*labelled_sample(docs, labels.where(~held), F.col(name), 1000))
    assert docs.limit(0).select(score(F.col("text"), model)).count() == 0
    judged = docs.join(labels.where(held), "doc_id").select(score(F.col("text"), model).alias("s"), F.col(name).alias("y")).toPandas()
    assert ((judged.s >= 0.5) == judged.y).mean() > 0.93
    odd = spark.createDataFrame(ODD, SCHEMA).select(score(F.col("text"), model).alias("s")).toPandas().s
    assert odd.between(0, 1).all()


def test_no_labels_give_an_open_verdict():
    assert train_toxicity([], np.empty(0)).score(np.empty(0, np.uint8), np.array([0, 0])) == [0.5]
    assert train_quality([], np.empty(0)).labels == [0.5]
