"""Every corpus operator against a plain version on small rows made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kandela.llm import (
    benchmark_overlap, main_text, mixing, near_duplicates, perplexity, repeated_passages, sharding, toxicity, weak_quality, web_archive,
)
from kandela.llm.labelled_pages import LABELLED_PAGES

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "ö") for b in ("ra", "ven", "dit", "os", "é", "pal", "gu")]
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, uses int, shared string, component string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    base, passage = prose(rng, 300), prose(rng, 70)
    found = [base, base, base.replace("kara", "kara x", 2), base.upper(), passage, f"{prose(rng, 40)} {passage} {prose(rng, 30)}",
             f"{prose(rng, 20)}\n{passage}\n{passage}", None, "", " \n\t ", "one", "One", "a b c d", "a b c d e", prose(rng, 20_000), "ka ra \x00 x"]
    found += [prose(rng, rng.randint(1, 400)) for _ in range(40)]
    edited = base.split()
    for k in range(8):
        copy = list(edited)
        for at in range(k, len(copy), 60):
            copy[at] = "changed"
        found.append(" ".join(copy))
    return list(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "big" if i % 4 else ("small" if i % 8 else None), 0, 1, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(frame, *columns):
    return {r[0]: tuple(r[1:]) for r in frame.select("doc_id", *columns).collect()}


def test_repeated_passages(docs, texts):
    first: dict[tuple, int] = {}
    words = {i: SPACED.findall(t or "") for i, t in texts}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert sum(e[1] > 0 for e in expected.values()) >= 3
    assert by_id(repeated_passages.without_repeats(docs), "n_words", "n_removed", "kept") == expected


def test_repeated_passages_of_rows_with_one_id(spark):
    shared, own, other = (" ".join(f"{name}{i}" for i in range(60)) for name in "sot")
    rows = [(1, shared), (2, f"{own} {shared}"), (2, "three words only"), (2, other), (2, other), (None, shared), (3, None), (3, shared)]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, 60, 0, shared), (2, 120, 60, own), (2, 3, 0, "three words only"), (2, 60, 0, other), (2, 60, 0, other),
                (None, 60, 0, shared), (3, 0, 0, ""), (3, 60, 60, "")]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_near_duplicates(docs, texts):
    sets, parent = {}, {}
    for i, t in texts:
        w = SPACED.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    expected = {i: (len(s), root(i)) for i, s in sets.items()}
    assert by_id(near_duplicates.near_duplicates(docs), "n_shingles", "component_id") == expected
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {root(i) for i in sets}


def test_near_duplicates_of_rows_with_one_id_or_none(spark):
    rng = random.Random(12)
    a, b, c, alone = (prose(rng, 200) for _ in range(4))
    close = lambda text: text.replace(".", " more.")
    rows = [(5, a, "1"), (5, b, "2"), (7, close(b), "3"), (2, close(a), "4"), (2, close(a), "5"), (None, c, "6"), (None, c, "7"), (None, close(c), "8"),
            (9, None, "9"), (9, alone, "10"), (None, close(alone), "11"), (5, "", "12"), (None, None, "13")]
    table = spark.createDataFrame(rows, "doc_id long, text string, of_id string")
    found = Counter((r["doc_id"], r["n_shingles"] > 0, r["component_id"]) for r in near_duplicates.near_duplicates(table).collect())
    assert found == Counter([(5, True, 2), (5, True, 2), (7, True, 2), (2, True, 2), (2, True, 2), (None, True, None), (None, True, None), (None, True, None),
                             (9, False, 9), (9, True, 9), (None, True, 9), (5, False, 5), (None, False, None)])
    kept = near_duplicates.without_near_duplicates(table)
    assert kept.columns == table.columns
    left = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    of_c = [t for i, t in left if i is None and t]
    assert len(of_c) == 1 and of_c[0] in (c, close(c))
    assert left == Counter([(2, close(a)), (5, b), (None, of_c[0]), (9, None), (9, alone), (5, ""), (None, None)])


@pytest.mark.parametrize("group_words", [2_000_000, 5])
def test_benchmark_search(spark, docs, texts, group_words):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: pattern.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    items = [("b", " ".join(words(texts[4][1])[5:40])), ("a", "A, b; C!"), ("a", "one"), (None, "changed"), ("n", None), ("e", "...")]
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + 10])] |= {item} - {None}
    expected = {}
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for size in {len(p) for p in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        expected[i] = (len(w), sorted(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id string, text string")
    assert by_id(benchmark_overlap.find_items(docs, table, group_words=group_words), "n_words", "hits", "items") == expected
    clean = {r[0] for r in benchmark_overlap.without_items(docs, table).select("doc_id").collect()}
    assert clean == {i for i, e in expected.items() if not e[1]}


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(1, 30)) if i % 3 else "the same text in a third of all rows") for i in range(3_000)] + [(None, None), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.shard_listing(table, 8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(sizes) == 8
    assert sizes.max() - sizes.min() < 0.1 * sizes.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    direct = sharding.shard_documents(table, 8).groupBy("shard").count().toPandas().set_index("shard")["count"]
    assert direct.to_dict() == placed.groupby("shard").size().to_dict()


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(3)
    rows = [prose(rng, rng.randint(5, 30)) for _ in range(2_000)]
    share = sum(len(t.encode()) + 1 for t in rows) / 4
    for part in (0.5, 0.3, 0.3, 0.1, 0.02):
        text = prose(rng, 20)
        rows += [text] * int(part * share / len(text.encode()))
    rng.shuffle(rows)
    placed = sharding.shard_listing(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), 5).toPandas()
    assert sorted(placed["doc_id"]) == list(range(len(rows)))
    assert placed.groupby("text_crc32")["shard"].nunique().max() == 1
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_large_groups_go_to_the_emptiest_shard():
    assert sharding.deal_groups({1: 50, 2: 60, 3: 40, 4: 101, 5: 55}, 2, 100) == ({2: 0, 5: 1, 3: 1}, [40, 5])


def test_mixture_meets_weights(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "large" if i < 900 else ("middle" if i < 1_000 else None)) for i in range(1_040)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixture(table, target_entropy=0.8, most_repeats=8, block_tokens=500).toPandas()
    assert set(mixed["doc_id"]) == set(range(1_040))
    shares = mixed.groupby("source", dropna=False)["tokens"].sum() / mixed["tokens"].sum()
    assert (shares - mixed.groupby("source", dropna=False)["weight"].first()).abs().max() < 0.01
    assert mixed.groupby("doc_id").size().max() <= 8
    assert not mixed.duplicated(["doc_id", "epoch"]).any()
    for _, block in mixed.groupby("block"):
        assert sorted(block["position"]) == list(range(len(block)))
    again = mixing.mixed_documents(table, target_entropy=0.8, most_repeats=8)
    assert again.columns == table.columns and again.count() == len(mixed)


def test_exponent_is_the_largest_that_meets_the_entropy():
    classes = [mixing.SizeClass(1, 1_000.0), mixing.SizeClass(3, 10.0)]
    exponent = mixing.fit_exponent(classes, 0.7, 1e9)
    goal = 0.7 * mixing.entropy(classes, 0.0)
    assert mixing.entropy(classes, exponent) == pytest.approx(goal, abs=1e-6)
    assert mixing.fit_exponent(classes, 1.0, 10.0) == pytest.approx(0.5, abs=1e-6)


def test_archives_round_trip(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x\r\n\r\nWARC/1.0\r\n", "x" * 200_000, "<p>é</p>"]
    rows = [(i, None if i == 2 else f"https://www.B.example/{i % 3}?q=1\n", h, "clash") for i, h in enumerate(html)]
    found = web_archive.capture_index(spark.createDataFrame(rows, "page_id long, url string, html string, digest string")).toPandas()
    assert list(zip(found["url_key"], found["page_id"])) == sorted(zip(found["url_key"], found["page_id"]))
    largest = {h or "": i for i, h in enumerate(html)}
    for row in found.itertuples():
        payload = html[row.page_id] or ""
        original = largest[payload]
        assert row.payload_bytes == len(payload.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert (row.record_type == "response") == (original == row.page_id)
        assert row.record_type == "response" or row.refers_to == original


def test_archives_keep_rows_with_null_and_repeated_page_ids(spark):
    rows = [(1, "a", "old"), (1, "a", "new"), (2, "b", "new"), (3, "c", "same"), (3, "c", "same"), (3, "c", "same"),
            (None, "d", "alone"), (None, None, "new"), (None, None, None), (None, None, None)]
    found = web_archive.capture_index(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    lines = Counter((r["page_id"], r["url"], r["payload_digest"], r["payload_bytes"]) for r in found)
    assert lines == Counter((i, u or "urn:page:unknown", digest(h), len(h or "")) for i, u, h in rows)
    responses = {r["payload_digest"]: r["page_id"] for r in found if r["record_type"] == "response"}
    assert responses == {digest("old"): 1, digest("new"): 2, digest("same"): 3, digest("alone"): None, digest(""): None}
    assert sum(r["record_type"] == "response" for r in found) == 5
    assert all(r["refers_to"] == responses[r["payload_digest"]] for r in found if r["record_type"] == "revisit")


def test_loser_tree_merges():
    rng = random.Random(2)
    for runs in range(9):
        parts = [sorted((rng.randint(0, 30),) for _ in range(rng.randint(0, 12))) for _ in range(runs)]
        assert list(web_archive.LoserTree([iter(p) for p in parts])) == sorted(x for p in parts for x in p)


def test_main_text(spark):
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>
    <!-- <p>gone</p> --><article><h1>A &amp; B</h1><p>First&nbsp;line <b>bold<br>text</b></p><script>var x = "</p>";</script><p>Second
    line</p><div class="ad">Buy</div></article><div class="comments"><p>A reader says that this was a very good text to read, and long too.</p></div>
    <footer>&copy; 1</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "", ""), (4, "u", "plain words"), (5, "u", "<b>" * 3_000 + "deep"), (6, "u", "<p <<>< &#0; &bogus; <div")]
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\n\nFirst line bold text\n\nSecond line"
    assert found[2] == found[3] == "" and len(found) == 6


@pytest.mark.parametrize("raw", [
    "<script>for(i=0;i<n;i++){f(i);}</script>", "<SCRIPT async>a = '<!--'; b = i<n</Script >", "<style>p::before{content:'<b'}</style>",
    "<template><script>i<n</script></template>",
])
def test_text_after_scripts_is_kept(raw):
    page = f"<body>{raw}<article><h1>Title</h1><p>First line</p>{raw}<p>Second line</p></article></body>"
    assert main_text.extract([page], main_text.train(LABELLED_PAGES), {}) == ["Title\n\nFirst line\n\nSecond line"]


@pytest.mark.parametrize("tag", ['<div class="a"">', '<div title=5">', '<p style=color:red">', "<p title='>' lang=x>", "<br/ =>", '<a href=/x/">'])
def test_stray_quotes_end_with_their_tag(tag):
    page = f"<html><body><article><h1>Title</h1>{tag}First line<p>Second line</article></body></html>"
    text = main_text.extract([page], main_text.train(LABELLED_PAGES), {})[0]
    assert "".join(text.split()) == "TitleFirstlineSecondline"


@pytest.mark.parametrize("piece", ["<a ", "<b>", "<b><p>", "<div><i>", '<a b="', "<li>x"])
def test_unclosed_tags_take_linear_time(piece):
    model = main_text.train(LABELLED_PAGES)
    begin = time.perf_counter()
    main_text.extract([f"<p>Text</p>{piece * (1_000_000 // len(piece))}"], model, {})
    assert time.perf_counter() - begin < 60


def test_messages_give_exact_marginals():
    import itertools

    import numpy as np

    fields, parents, depths = np.array([0.3, -1.0, 0.8, 0.1, -0.4]), np.array([-1, 0, 0, 1, 1]), np.array([0, 1, 1, 2, 2])
    together = np.array([[0.6, -0.3], [-0.2, 0.4]])
    mass = np.zeros((5, 2))
    for states in itertools.product((0, 1), repeat=5):
        energy = sum(f * s for f, s in zip(fields, states)) + sum(together[states[parents[i]], states[i]] for i in range(1, 5))
        for i, s in enumerate(states):
            mass[i, s] += np.exp(energy)
    total, _, _ = main_text.propagate(fields, parents, depths, together)
    assert total == pytest.approx(np.log(mass[:, 1] / mass[:, 0]))


def test_training_pages_are_learnt():
    model = main_text.train(LABELLED_PAGES)
    assert main_text.extract([LABELLED_PAGES[0]], model, {})[0].startswith("Flood\n\nThe river")


def test_rule_counts(docs, texts):
    measured = by_id(perplexity.judge(perplexity.measure(docs, perplexity.fit(docs))),
                     "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in texts:
        w = SPACED.findall(text or "")
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(k, k + 3)}
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert measured[i][:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and measured[i][6])


def test_smoothed_probabilities_sum_to_one():
    import numpy as np

    rng = np.random.default_rng(3)
    codes, n = np.unique(rng.zipf(1.3, 5_000) % 256**4, return_counts=True)
    model = perplexity.smooth(codes.astype(np.uint32), n)
    for history in (int(codes[0]) >> 8, int(codes[-1]) >> 8, 77):
        assert np.exp(model.log_probabilities((history * 256 + np.arange(256)).astype(np.uint32))).sum() == pytest.approx(1, abs=1e-3)


def test_models_learn_from_every_sound_document(spark):
    rng = random.Random(9)
    # Each text has a year of its own, which only it can teach.
    table = spark.createDataFrame([("en", f"{prose(rng, 120)} {1000 + 7 * i} {prose(rng, 120)}") for i in range(60)], "lang string, text string")
    known = perplexity.fit(table)["en"].seen[3]
    runs = [int.from_bytes(str(1000 + 7 * i).encode(), "big") for i in range(60)]
    assert np.isfinite(known.find(np.array(runs, np.uint32))).sum() >= 57


def test_letters_beyond_ascii_are_told_apart(spark):
    rng = random.Random(10)
    usual = [prose(rng, 100).replace("a", "\u0105").replace("e", "\u0119") for _ in range(60)]
    table = spark.createDataFrame([(i, "pl", t) for i, t in enumerate([*usual, usual[0].replace("\u0105", "\u0117").replace("\u0119", "\u0101")])], "doc_id long, lang string, text string")
    found = by_id(perplexity.measure(table, perplexity.fit(table)), "log_perplexity")
    assert found[60][0] > 1.2 * max(found[i][0] for i in range(60))


def test_partly_senseless_texts_are_rejected(spark):
    # The senseless parts are made up for the test.
    rng = random.Random(6)
    noise = lambda n: " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(n))
    good = [prose(rng, rng.randint(100, 400)) for _ in range(200)]
    partly = [f"{prose(rng, 240)} {noise(100)}" for _ in range(20)]
    signs = [" ".join(f"{w}%%%" for w in prose(rng, 200).split()) for _ in range(40)]
    table = spark.createDataFrame([(i, "en", t) for i, t in enumerate([*good, *partly, *signs])], "doc_id long, lang string, text string")
    kept = {r["doc_id"] for r in perplexity.judge(perplexity.measure(table, perplexity.fit(table))).where("kept").collect()}
    assert len(kept & set(range(200))) >= 195
    assert not kept - set(range(200))


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(8)
    good = [prose(rng, rng.randint(30, 200)) for _ in range(300)]
    bad = [" ".join(f"{w}%%%" for w in t.split()) for t in good[:20]] + ["Kara " * 80] * 15 + [t.upper() + "!!" for t in good[20:40]]
    table = spark.createDataFrame(list(enumerate([*good, *bad, None, "", " "])), "doc_id long, text string")
    kept = {r[0] for r in weak_quality.good_documents(table).select("doc_id").collect()}
    assert len(kept & set(range(300))) >= 295
    assert len(kept - set(range(300))) <= 3


def test_toxicity_tolerates_changed_insults(spark):
    # Insults and their disguises are made up for the test.
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = prose(rng, rng.randint(5, 60)).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "grobniks", "fleznak", "fleznaks"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    unseen = ["you grob.nik", "a gr0bnik he is", "flezxnak", "FLEZNAKING", "a g r o b n i k", "".join(prose(rng, 60).split()) + "grobnik" + "".join(prose(rng, 60).split()),
              prose(rng, 50), "kara loven", "".join(prose(rng, 60).split()), "", None]
    table = spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string")
    found = [s for _, s in sorted(toxicity.score(table, model).collect())]
    assert min(found[:6]) >= 0.5 > max(found[6:]), found


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    found = rows["score"] >= 0.5
    assert found[rows["toxic"] == 1].mean() >= 0.85
    assert found[rows["toxic"] == 0].mean() <= 0.05


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    model = toxicity.fit(empty.withColumn("toxic", F.lit(1)))
    for result in (
        repeated_passages.without_repeats(empty), near_duplicates.near_duplicates(empty), benchmark_overlap.find_items(empty, items),
        sharding.shard_listing(empty, 8), mixing.mixture(empty), web_archive.capture_index(pages), main_text.main_texts(pages),
        perplexity.judge(perplexity.measure(empty, perplexity.fit(empty))), weak_quality.good_documents(empty), toxicity.score(empty, model),
    ):
        assert result.count() == 0
