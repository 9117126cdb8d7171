"""Stages of the corpus pipeline. All texts are made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

import corpus_pipeline
from tidyledger.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, counts string, row string, doc string"


def made_up(seed: int, words: int) -> str:
    pick = random.Random(seed)
    some = "the of and river stone light house walks over under green quiet morning letter paper window".split()
    return " ".join(pick.choice(some) + str(pick.randrange(40)) + (".\n" if i % 12 == 11 else "") for i in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Good, bad, missing, empty and repeated texts, with columns named like ones that stages add."""
    texts = [*[made_up(i, 120) for i in range(30)], None, "", " \n ", "one word", "buy now " * 200, made_up(99, 5000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), "c", "r", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, made_up(3, 120), None, None, None, None, None, None)], SCHEMA)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_no_rows(spark, docs, name, stage):
    got, none = stage(spark, docs, ""), stage(spark, docs.limit(0), "")
    assert none.count() == 0 and none.columns == got.columns
    rows = got.collect()
    if name == "pack":
        assert sum(r["start"] == 0 for r in rows) == docs.count()
        return
    assert got.columns == docs.columns and all(r["counts"] in ("c", None) and r["doc"] in ("d", None) for r in rows)
    kept = {r["doc_id"] for r in rows}
    assert kept >= ({*range(30), 35} if name == "quality" else {0, 1, 4})
    if name == "quality":
        assert not kept & {30, 31, 32, 33, 34}
    if name == "lines":
        assert len(rows) == docs.count() and {r["doc_id"] for r in rows if r["text"] is None} == {30}


def test_all_stages_in_turn(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} <= {*range(30), 35, None} and len({r["doc_id"] for r in pieces}) > 20
    assert all(r["length"] + r["offset"] <= 1024 for r in pieces)


def test_near_duplicates_without_or_with_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("river", "stone", "light", "house")]
    rows = [(None, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[2]), (7, texts[2]), (3, texts[2]), (None, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, texts[0]), (5, texts[1]), (3, texts[2]), (None, texts[3])], key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good_documents, corpus_pipeline.keep_one_of_near_duplicates])
def test_stages_leave_less_than_another_copy_of_the_texts(spark, tmp_path, stage):
    def size(folder) -> int:
        return sum(p.stat().st_size for p in Path(folder).rglob("*.parquet"))

    pick = random.Random(5)
    texts = [" ".join(f"{pick.randrange(10**6)}" for _ in range(300)) for _ in range(1500)]
    rows = [(i, text, "en", "s", len(text), None, None, None) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents")
    before = size(checkpoint_root(spark))
    stage(spark, spark.read.parquet(f"{tmp_path}/documents"), "")
    assert size(checkpoint_root(spark)) - before < 0.75 * size(f"{tmp_path}/documents")
