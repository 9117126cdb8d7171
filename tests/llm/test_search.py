"""Search, sharding and loop detection, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tidyledger.llm import loops, search, shards

WORDS = "the of and river stone light house walks over under green quiet morning letter paper window".split()
FOLDED = {letter: letter.lower() for letter in map(chr, range(65, 91))}


def made_up(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(int(pick.expovariate(0.3))) for _ in range(words))


ODD = [None, "", " \n\t", "...", "STONE0 Été é", "stone0 " * 5000, "x", made_up(3, 20_000)]


def plain_terms(text: str | None) -> list[str]:
    text = (text or "").translate(str.maketrans(FOLDED))
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_search(docs: list, queries: list, top: int) -> list:
    counts = [(id, Counter(plain_terms(text))) for id, text in docs]
    counts = [(id, c) for id, c in counts if c]
    total = sum(c.total() for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    best = []
    for item, text in queries:
        scores = []
        for id, c in counts:
            long = 75 + 25 * c.total() * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[word] + 1)))
                * (10**9 * c[word] // (1000 * c[word] + 12 * long))
                for word in plain_terms(text)
                if word in c
            )
            if score:
                scores.append((-score, id is not None, id or 0))
        best += [(item, i + 1, id if known else None, -s) for i, (s, known, id) in enumerate(sorted(scores)[:top])]
    return sorted(best, key=str)


@pytest.mark.parametrize("query_bytes", [1 << 18, 900])
def test_search_equals_scoring_everything(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)  # also in several passes
    texts = [made_up(i, 10 + i % 90) for i in range(300)]
    docs = [(i, text) for i, text in enumerate(texts + ODD + texts[:40])] + [(None, texts[0]), (5, texts[5])]
    queries = [(i, texts[i * 7]) for i in range(12)] + [(20, None), (21, ""), (22, "?"), (23, "Stone0 é nowhere"), (None, "the1 the1")]
    df = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, score long, key string")
    asked = spark.createDataFrame([(*row, 1) for row in queries], "item_id long, text string, rank int")
    got = search.search(df, asked, top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(docs, queries, 7)


def test_search_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    found = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search.search(empty, asked).collect() == [] and search.search(found, asked.limit(0)).collect() == []


def test_bounds_are_never_too_low():
    texts = [search.terms(made_up(i, 5 + i * 3).encode()) for i in range(120)]
    queries = search.Queries(texts[:20])
    held = Counter(word for words in texts for word in set(words))
    queries.weigh(held, len(texts), sum(map(len, texts)))
    seen = 0
    for bits, keys, lengths, data in next(search._index_batch(range(120), texts))[["bits", "keys", "lengths", "slices"]].values:
        bounds = queries.bounds(np.frombuffer(lengths, np.int64), bits, np.frombuffer(data, np.uint8).reshape(bits, -1))
        for column, key in enumerate(np.frombuffer(keys, np.int64)):
            exact = queries.scores(texts[key])
            assert (bounds[:, column] >= exact).all() and bounds[:, column].sum() < 2 * exact.sum()
            seen += 1
    assert seen == 120


def test_schedule_by_largest_first():
    assert shards.schedule([7, 6, 5, 4, 3, 2], 3) == [0, 1, 2, 2, 1, 0]
    assert shards.schedule([], 2) == []


def test_shards_are_even_and_keep_groups_whole(spark, tmp_path):
    pick = random.Random(2)
    rows = [(i, f"t{pick.randrange(300)}", "x") for i in range(600)] + [(7, "t7", "x"), (None, None, None), (9, None, None), (10, "", "")]
    sizes = {text: pick.randrange(1, 50) for _, text, _ in rows}
    data = [(id, text, other, sizes[text]) for id, text, other in rows]
    docs = spark.createDataFrame(data, "doc_id long, text string, shard string, bytes int")
    placed = shards.assign_shards(docs, 4, docs["text"], docs["bytes"], ["doc_id", "text"])
    got = placed.collect()
    assert placed.columns == ["doc_id", "text", "bytes", "shard", "slot"]
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((r[0], r[1]) for r in rows)
    where, load, slots = {}, Counter(), {}
    for r in got:
        assert where.setdefault(r["text"], r["shard"]) == r["shard"]
        load[r["shard"]] += r["bytes"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(load.values()) - min(load.values()) <= min(sizes.values()) * 10 and sorted(load) == [0, 1, 2, 3]
    assert all(sorted(some) == list(range(len(some))) for some in slots.values())
    path = str(tmp_path / "shards")
    shards.write_shards(placed, path)
    assert spark.read.parquet(f"{path}/shard=2").count() == len(slots[2]) and spark.read.parquet(path).count() == len(rows)


def test_a_group_larger_than_a_shard(spark):
    docs = spark.range(900).selectExpr("id", "if(id < 600, 'same', cast(id as string)) as text")
    got = shards.assign_shards(docs, 3, docs["text"], docs["id"] * 0 + 1, ["id"]).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in got) == [150, 150, 600]
    none = shards.assign_shards(docs.limit(0), 3, docs["text"], docs["id"], ["id"])
    assert none.collect() == [] and none.columns == ["id", "text", "shard", "slot"]


def plain_runs(words: list, shortest: int) -> list:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                continue
            run = words[start:i]
            smaller = (all(a == b for a, b in zip(run, run[p:])) for p in range(1, period))
            if len(run) >= max(shortest, 3 * period) and not any(smaller):
                found.append((start, len(run), period))
            start = i - period + 1
    return sorted(found)


def repeating_words(seed: int) -> list[str]:
    pick = random.Random(seed)
    words = [str(pick.randrange(pick.choice([1, 2, 3, 40]))) for _ in range(pick.randrange(130))]
    for _ in range(pick.randrange(3)):
        start, period = pick.randrange(len(words) + 1), pick.randrange(1, 30)
        for i in range(start + period, min(len(words), start + period * 5)):
            words[i] = words[i - period]
    return words


def test_runs_equal_comparing_every_lag():
    some = 0
    for seed in range(800):
        words, shortest = repeating_words(seed), random.Random(seed).choice([3, 9, 24])
        got = loops.find_runs(np.unique(words, return_inverse=True)[1] if words else np.zeros(0, np.int64), shortest)
        expected = plain_runs(words, shortest)
        assert [tuple(run) for run in got.tolist()] == expected
        some += len(expected)
    assert some > 500


def test_loops_in_documents(spark):
    texts = [" \n".join(repeating_words(seed)) for seed in range(150)]
    texts += [None, "", "\t", "a " * 300_000, "é ü ß " * 9, "one two"]
    df = spark.createDataFrame([(i % 150, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    assert loops.collapse_loops(df).columns == ["doc_id", "text", "runs", "loops"] and loops.report_loops(df.limit(0)).collect() == []
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 24) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        left = " ".join(word for i, word in enumerate(words) if i not in gone)
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in (listed, left)]
        expected.append((i % 150, len(runs), *(most or [None] * 3), 1000 * most[1] // most[2] if most else None, *digests))
    assert sorted(map(tuple, loops.report_loops(df).collect()), key=str) == sorted(expected, key=str)
