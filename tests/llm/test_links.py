"""URLs, vectors and quoted messages. All values are made up for the tests."""

from __future__ import annotations

import numpy as np

from tidyledger.llm import quotes, urls, vectors

RULES = {"com/": urls.ALLOW, "shop.com/ads/": urls.BLOCK, "net/": urls.BLOCK}


def test_rules_by_host_and_path(spark):
    rows = [
        (1, "http://A.Shop.com/ads/1?x"), (2, "http://shop.com/ad"), (3, "http://myshop.com/ads/"), (4, "no address"), (5, None),
        (6, "https://x.net"), (7, "https://x.net/#a"), (8, "x://y.org/ads/"), (8, "x://y.org/ads/"),
    ]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()
    assert len(got) == len(rows) and {r["verdict"] for r in got} <= {"allow", "block"}
    known = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in got}
    assert known[1] == ("a.shop.com", "/ads/1", "shop.com/ads/") and known[2][2] == "com/" and known[3][2] == "com/"
    assert known[4] == known[5] == ("", "", None) and known[6] == ("x.net", "", None) and known[7][2] == "net/"
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_learned_verdicts_on_hosts_without_rules(spark):
    rows = [(i, f"http://h{i}.{'com/news' if i % 2 else 'net/casino'}/{i}") for i in range(200)]
    rows += [(900, "http://a.org/news/1"), (901, "http://b.org/casino/1")]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).where("page_id >= 900").collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {900: "allow", 901: "block"}


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 100)  # so that labels are split and blocks compared in pairs
    random = np.random.default_rng(1)
    centres = random.standard_normal((60, 16))
    near = centres[random.integers(0, 60, 700)] + 0.04 * random.standard_normal((700, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    rows += [(1000 + i, near[0].tolist(), 0) for i in range(30)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, near[0].tolist()[:15]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, near[0].tolist(), None)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows)
    usable = [r for r in rows if r[0] < 2000]
    unit = np.array([r[1] for r in usable]) / np.linalg.norm([r[1] for r in usable], axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    expected = {r[0]: int(n) - 1 for r, n in zip(usable, linked.sum(axis=1))}
    found = {r["vec_id"]: r["n_links"] for r in got}
    assert all(found[i] <= n for i, n in expected.items())
    assert sum(found.values()) >= 0.99 * sum(expected.values()) > 0
    assert all(r["n_links"] == 0 and r["kept"] for r in got if r["vec_id"] >= 2000)


def test_conversations_come_back_in_order(spark):
    first, second, third = "Who has the key?\nAsk around.", "I do.", "Thanks!"
    rows = [
        ("m", 1, first),
        ("m", 2, f"{second}\n\n> Who has the key?\n> Ask around."),
        ("m", 3, f"{third}\n> I  do.\n>> who has the key?\n>> Ask around."),
        ("m", 4, "> Who has the key?\n> Ask around.\nNot me."),
        ("m", 5, None), ("m", 5, ""), (None, 6, second), ("n", 7, "> I do."),
    ]
    df = spark.createDataFrame(rows, "box string, sent long, text string")
    got = quotes.rebuild_conversations(df, "box", "sent").collect()
    assert len(got) == len(rows)
    places = {r["sent"]: (r["reply_to"], r["conversation"], r["depth"], r["text"]) for r in got}
    assert places[2] == (1, 1, 1, second) and places[3] == (2, 1, 2, third) and places[4] == (1, 1, 1, "Not me.")
    assert places[7] == (None, 7, 0, "") and places[1] == (None, 1, 0, first)


def test_a_long_thread(spark):
    rows = [("m", i, f"note {i}" + (f"\n> note {i - 1}" if i else "")) for i in range(70)]
    got = quotes.rebuild_conversations(spark.createDataFrame(rows, "box string, sent long, text string"), "box", "sent")
    assert all(r["depth"] == r["sent"] and r["conversation"] == 0 for r in got.collect())


def test_own_lines_stay_as_written():
    # Made-up messages.
    code = "    if a > b:\n        return  b\n\n\n\tend"
    assert quotes.own_text(f"On Monday Ann wrote:\n> hello\n>> hi\n{code}") == code
    assert quotes.own_text(f"\n{code}\n") == f"\n{code}\n"
    assert quotes.own_text("He wrote:\nnothing") == "He wrote:\nnothing"


def test_large_labels_are_cut_into_cells():
    random, counts = np.random.default_rng(3), []
    for n in (4000, 16000):
        one = random.standard_normal((n, 32))
        unit = one / np.linalg.norm(one, axis=1, keepdims=True)
        two = unit + 0.034 * random.standard_normal(unit.shape)
        two /= np.linalg.norm(two, axis=1, keepdims=True)
        depth = 2 if n == 4000 else 3
        left, right = vectors.cells(unit, depth, 0.98), vectors.cells(two, depth, 0.98)
        close = (unit * two).sum(axis=1) >= 0.98
        assert close.sum() > 1000 and (left == right).any(axis=1)[close].mean() > 0.995
        counts.append(sum(int((np.unique(column, return_counts=True)[1].astype(np.int64) ** 2).sum()) for column in left.T))
    assert counts[1] < 8 * counts[0]
