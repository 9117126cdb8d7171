"""Operators on documents, against brute force, round trips or held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tidyledger.llm import jobs, language, lines, mixing, packing, quality, simhash, surrogates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, counts string, row string, node int"
WORDS = "the of and a river stone light house walks over under green quiet morning letter paper window".split()


def made_up(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (".\n" if i % 12 == 11 else "") for i in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, odd and repeated rows, with columns named like ones that operators add."""
    near = made_up(1, 400)
    texts = [
        *[made_up(i) for i in range(20)], near, near.replace("river", "rivers", 1), near, None, "", " \n\t ", "word", "é" * 3000,
        "same line that is long enough\n" * 40, "### ***\n" * 30, made_up(7, 30_000),
    ]
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 3}", None, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count() and simhash.near_duplicates(empty).count() == 0
    bits = [r["fingerprint"] for r in rows]
    assert Counter(bits) == Counter(simhash.fingerprint(r["text"] and r["text"].encode()) for r in docs.collect())
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if ((bits[i] ^ bits[j]) & (2**64 - 1)).bit_count() <= 2) for i in range(len(rows))]
    for g in set(group):
        same = [r for r, other in zip(rows, group) if other == g]
        ids = [r["doc_id"] for r in same if r["doc_id"] is not None]
        assert {r["component_id"] for r in same} == {min(ids, default=None)}


def test_tree_finds_what_all_pairs_find():
    random = np.random.default_rng(0)
    values = np.unique(random.integers(0, 1 << 12, 300).astype(np.uint64))
    found = set(zip(*(x.tolist() for x in simhash.Tree(values).within(values, 2))))
    bits = np.bitwise_count(values[:, None] ^ values[None, :])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(bits <= 2))))


def count_plainly(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(repeated)


def test_quality_counts_and_verdict(docs, empty):
    rows = docs.select("text", quality.text_counts(F.col("text")).alias("c")).collect()
    assert all(tuple(r["c"])[:5] == count_plainly(r["text"]) for r in rows)
    model = quality.fit_votes(empty.select(quality.text_counts(F.col("text")).alias("counts")))
    assert 0 < model.posterior((1,) * len(model.chance)) < 1


def test_votes_recover_rule_accuracies():
    # Made-up votes: three rules that are right with known probabilities.
    pick, patterns = random.Random(0), Counter()
    for _ in range(20_000):
        good = pick.random() < 0.7
        patterns[tuple((1 if good else -1) * (1 if pick.random() < right else -1) for right in (0.95, 0.9, 0.8))] += 1
    model = quality.VoteModel(patterns)
    assert abs(model.prior - 0.7) < 0.03
    assert [round(c[1, 1], 1) for c in model.chance] == [0.9, 0.9, 0.8] or abs(model.chance[0][1, 1] - 0.95) < 0.03
    assert model.posterior((1, 1, -1)) > 0.5 > model.posterior((-1, -1, 1))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines_equal_all_pairs(spark):
    pick = random.Random(2)
    base = ["".join(pick.choice("abcdeént ") for _ in range(pick.randint(22, 70))) for _ in range(25)]
    texts = set(base)
    for _ in range(300):
        line = list(pick.choice(base))
        for _ in range(pick.randint(1, 3)):
            place = pick.randrange(len(line))
            line[place : place + pick.randint(0, 1)] = pick.choice(["", "x", "y"])
        texts.add("".join(line))
    texts = sorted(t for t in texts if len(t) >= lines.SHORTEST)
    expected = {frozenset((a, b)) for i, a in enumerate(texts) for b in texts[:i] if abs(len(a) - len(b)) < 3 and edits(a, b) < 3}
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    named = {r["node"]: r["line"] for r in df.select(F.xxhash64("line").alias("node"), "line").collect()}
    assert {frozenset((named[r["node"]], named[r["root"]])) for r in lines.similar_lines(df, df.select(*lines.line_keys())).collect()} == expected


def test_repeated_lines_go(docs, empty, spark):
    assert lines.drop_repeated_lines(empty).count() == 0
    out = lines.drop_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    rows = [(1, "a first line of some length\nshort\nthe second line stays"), (2, "short\na first line of some lengths\nnew words in this line"), (3, None)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "new words in this line", 3: None}


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Read more\n\n---\n7"), (2, "Read mare\n\n---\nRead more\nRead more\n8"), (3, "Read more")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "Read mare\n\n---\n8", 3: ""}


def test_languages_of_held_out_documents(spark, small_dir):
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.train(docs.where("doc_id % 4 != 2"), pieces)
    got = language.identify(docs.where("doc_id % 4 = 2"), model).join(docs, "doc_id").where("lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) > 0.95 * len(got)


def test_words_are_summed_over_all_segmentations():
    model = language.PieceModel(["▁", "a", "b", "ab", "▁a"], ["x"])
    chance = {piece: float(model.chances[row, 0]) for piece, row in model.rows.items()}

    def total(word: str) -> float:
        return 1.0 if not word else sum(chance.get(word[:i], 0) * total(word[i:]) for i in range(1, len(word) + 1))

    assert np.allclose(np.exp(model.score(["ab", "aab", "b"])[:, 0]), [total("▁ab"), total("▁aab"), total("▁b")])


def test_languages_of_odd_texts(docs, empty):
    pieces = ["▁", *"abcdefghijklmnopqrstuvwxyz"]
    for model in (language.train(docs, pieces), language.train(empty, pieces)):
        rows = language.identify(docs, model).collect()
        assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
        assert {r["lang_pred"] for r in rows if r["doc_id"] in (23, 24, 25, 29)} == {"und"}


def test_targets_and_draws():
    assert mixing.targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.targets([10, 1000], [1, 1]) == [30, 980]
    assert mixing.targets([], []) == [] and mixing.targets([0, 5], [1, 1]) == [0, 5]
    counts = mixing.draw_counts([5, 0, 1000], 7)
    assert counts.sum(axis=0).tolist() == [5, 0, 1000] and np.ptp(counts.sum(axis=1)) <= 1
    for size in (1, 2, 3, 100, 1025):
        assert sorted(mixing.permute(np.arange(size), np.full(size, size), np.full(size, -9))) == list(range(size))


def test_mix_keeps_columns_and_limits(docs, empty):
    assert mixing.mix_documents(empty, [1]).count() == 0
    mixed = mixing.mix_documents(docs, [1, 2, 3])
    assert mixed.columns == docs.columns
    taken, sizes = (
        {r["doc_id"]: r["n"] for r in df.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
        for df in (mixed, docs)
    )
    assert all(n <= 3 * sizes[doc_id] for doc_id, n in taken.items())
    assert abs(sum(taken.values()) - sum(sizes.values())) < 0.05 * sum(sizes.values())
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, mixing.mix_documents(docs, [1, 2, 3]).collect()))


def test_mix_comes_in_drawn_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 2000)  # so that the mix covers several partitions
    rows = [(i, "a" if i < 12 else "b", " ".join([f"w{i}"] * (128 if i % 3 else 256))) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = docs.select(F.col("doc_id").alias("row"), F.col("doc_id").alias("order"), "source", mixing.word_count(F.col("text")).alias("size"))
    drawn = mixing.draw_mix(sized, mixing.weigh_sources(sized, [1, 1])).orderBy("shard", "slot", "offset").collect()
    mixed = mixing.mix_documents(docs, [1, 1])
    got = [(r["doc_id"], len(r["text"].split())) for r in mixed.collect()]
    assert mixed.rdd.getNumPartitions() > 1 and got == [(r["row"], r["length"]) for r in drawn]
    assert sum(a == b for a, b in zip(got, got[1:])) < 3 < len(got) - len(set(got))


def test_cuts_are_the_best_possible():
    pick = random.Random(5)
    for _ in range(30):
        places = [0, *sorted(pick.sample(range(1, 60), 12)), 60]
        costs = [pick.randint(0, 5) for _ in places]

        def cost(cuts):
            return sum(packing.padding(b - a, 16) if b - a in (4, 8) else 16 - (b - a) for a, b in zip(cuts, cuts[1:]))

        best = {0: 0}
        for j, end in enumerate(places[1:], 1):
            options = [best[i] + cost([start, end]) for i, start in enumerate(places[:j]) if i in best and end - start <= 16]
            if options:
                best[j] = min(options) + costs[j]
        if any(b - a > 16 for a, b in zip(places, places[1:])):
            continue
        cuts = packing.choose_cuts(places, costs, 16)
        assert cost([places[i] for i in cuts]) + sum(costs[i] for i in cuts[1:]) == best[len(places) - 1]


def test_packing_round_trip(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    assert packing.pack(empty, ranks).count() == 0
    rows = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks, room=256).collect()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for piece in pieces:
            part = ids[piece["start"] : piece["start"] + piece["length"]]
            assert piece["ids_crc32"] == packing.zlib.crc32(part.tobytes()) and piece["doc_tokens"] == len(ids)
        assert doc_id is None or sum(p["length"] for p in pieces) == len(ids)
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for piece in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= 256


def test_surrogates_keep_type_and_identity(spark, docs):
    # Made-up personal data.
    text = "Dr. Mary Jones <m.jones@mail.example.com>, +1 (386) 555-0133, 10.1.2.3, 4111 1111 1111 1111, password=hunter22"
    new, found = surrogates.replace_all(text, b"key")
    assert not any(old in new for _, old, _ in found) and len(found) == 6
    assert [kind for kind, _, _ in surrogates.replace_all(new, b"key")[1]] == [kind for kind, _, _ in found]
    assert new.split()[1] in surrogates.WOMEN and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new)
    assert surrogates.replace_all(text, b"key") == (new, found) != surrogates.replace_all(text, b"other")
    assert len({surrogates.surrogate("phone", f"555-0{i:03}", b"key") for i in range(1000)}) == 1000
    assert surrogates.collisions(spark.createDataFrame([(text,), (new,)], "text string"), b"key").count() == 0
    rows = surrogates.replace_personal_data(docs, b"key").collect()
    assert Counter(r["text"] for r in rows) == Counter(r["text"] for r in docs.collect())


def test_names_are_replaced_wherever_they_stand():
    # Made-up people.
    text = "Weber came. Prof. Dr. Anna Maria Weber met Frau Annegret von Holt. Weber's car, Webers Haus, WEBER; Annegret left, a weber did not."
    new, found = surrogates.replace_all(text, b"key")
    assert not re.search("Weber|WEBER|Maria|Anna|Annegret|Holt", new) and new.endswith("a weber did not.")
    weber = new.split()[0]
    assert new.count(weber) == 4 and weber.upper() in new and f"{weber}'s car, {weber}s Haus" in new
    first = re.search(r"Frau (\S+) von", new)[1]
    assert first.split("-")[0] in surrogates.WOMEN and f"; {first} left" in new
    assert re.search(r"Herr (\w+)-", surrogates.replace_all("Herr Ottokar Holt", b"key")[0])[1] in surrogates.MEN
    assert surrogates.replace_all("Dr. Holt Says The End. The end.", b"key")[0].endswith(" Says The End. The end.")


def test_phone_formats():
    # Made-up numbers.
    numbers = ["+33 1 23 45 67 89", "+33123456789", "01 23 45 67 89", "01.23.45.67.89", "030 1234567", "(030) 123456", "0171/2345678",
               "+49 (0)30 123456", "+34 612 34 56 78", "912 34 56 78", "612345678", "5551234567", "(555)123-4567", "555-123-4567"]
    for number in numbers:
        new, found = surrogates.replace_all(f"Call {number}, please.", b"key")
        assert [(kind, old) for kind, old, _ in found] == [("phone", number)] and number not in new
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {number}, please.")
        assert [kind for kind, _, _ in surrogates.replace_all(new, b"key")[1]] == ["phone"]
    for text, kinds in (("+1 (386) 555-0133 190.1.2.3", ["phone", "address"]), ("+33 1 23 45 67 89 10.1.2.3", ["phone", "address"])):
        assert [kind for kind, _, _ in surrogates.replace_all(text, b"key")[1]] == kinds
    for other in ("01.02.2024", "2024-01-09", "1700000000", "0.12345678", "12 345"):
        assert surrogates.replace_all(f"On {other}.", b"key")[1] == []


@pytest.mark.parametrize("length", [20, 300, 1200, 100_000])
def test_long_secrets_leave_nothing_in_clear(length):
    pick = random.Random(length)
    secret = "".join(pick.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(length))
    new = surrogates.replace_all(f"password={secret}", b"key")[0].removeprefix("password=")
    assert len(new) == length and all(new[i : i + 6] != secret[i : i + 6] for i in range(length - 5))
    assert sum(a == b for a, b in zip(new, secret)) < 0.08 * length + 5
    other = secret[:-1] + ("a" if secret[-1] != "a" else "b")
    assert surrogates.surrogate("secret", other, b"key") != new


def test_numbers_of_persons_and_accounts():
    # Made-up numbers; the account number has valid check digits.
    text = "SSN 219-09-9999, DE89 3704 0044 0532 0130 00, DE89370400440532013000, 2001:db8::ff00:42:8329, at 12:30:45 std::vector a::b"
    new, found = surrogates.replace_all(text, b"key")
    assert [kind for kind, _, _ in found] == ["number", "account", "account", "address6"]
    assert not any(old in new for _, old, _ in found) and new.endswith("at 12:30:45 std::vector a::b")
    spaced, plain = found[1][2], found[2][2]
    assert spaced.replace(" ", "") == plain and surrogates.account_check(plain[:2], plain[4:]) == plain[2:4]
    invalid = {surrogates.surrogate("account", f"DE00370400440532{i:06}", b"key") for i in range(500)}
    assert len(invalid) == 500


def test_names_without_a_title():
    # Made-up people.
    new, found = surrogates.replace_all("Yesterday Laura Brenner met Paul. Brenner left. Maria The end.", b"key")
    assert "Brenner" not in new and new.split()[1] in surrogates.WOMEN and new.endswith("met Paul. " + new.split()[2] + " left. Maria The end.")


def test_millions_of_blanks_are_packed():
    folder = os.environ["TOKENIZER_DIR"]
    encoder = packing.Encoder(packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for blanks in ("\n" * 2_000_000, " " * 1_200_000, " \n\t" * 400_000, " " * 99_999, "  " * 100_000):
        for text in (f"one{blanks}two", blanks, f"{blanks}.", f"a{blanks}\n"):
            assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_rare_letters_in_a_very_large_corpus():
    model = language.PieceModel(["▁", "a", "b"], ["x", "y"], np.full((4, 2), [[1e13], [1e13], [1e13], [0.0]]))
    word = "ж" * 32
    assert np.isfinite(model.score([word, "ab"])).all()
    assert np.isfinite(model.expect([word], np.array([0]), np.array([3.0]))).all()


def test_mix_does_not_depend_on_how_files_are_read(spark, tmp_path):
    rows = [(i * 7 % 1000, made_up(i, 20 + i % 50), f"s{i % 3}") for i in range(1000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    taken, size = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    for some in ("10000", "128MB"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", some)
        taken.append(sorted((r["doc_id"], r["taken"]) for r in jobs.mixed_documents(spark, str(tmp_path)).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert taken[0] == taken[1] and len(taken[0]) == 1000
