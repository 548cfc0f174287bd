"""Phrase counts and scores against plain Python over small corpora."""

import re
from collections import Counter, defaultdict

import pytest

from kandela.llm import phrases
from kandela.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, score double"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, depth, least, top, covered=50):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, depth + 1):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {longer[i:i + size] for longer, b in candidates.items() for size in range(2, len(longer)) for i in range(len(longer) - size + 1)
                  if 100 * b >= covered * candidates[longer[i:i + size]]}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


ROWS = [
    (1, "New York is big. new york IS new, York\nNew York!", "en", None), (1, "New York is big. new york IS new, York\nNew York!", "en", None),
    (2, None, "en", 1.0), (3, "", None, None), (4, " \t ", "en", None), (None, "a a a a a b a a", None, 0.0),
    (5, "straße über straße über  straße über", "de", None), (6, "one;two;three", "de", None), (7, "x " * 3000 + "y", "fr", None),
]


@pytest.mark.parametrize("depth,least,top", [(2, 1, 5), (3, 2, 100), (5, 1, 1000)])
@pytest.mark.parametrize("shard_bytes", [30, 1 << 20])
def test_phrases_equal_plain_counts(spark, monkeypatch, depth, least, top, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", shard_bytes)
    got = collocations(spark.createDataFrame(ROWS, SCHEMA).repartition(3), depth, least, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(ROWS, depth, least, top)


def test_no_documents_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(phrases._ratio(row.a, row.l, row.r)).first()[0] == 10**6 * a * a // (left * right)
