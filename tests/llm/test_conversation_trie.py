"""The prefix trie against plain Python, with components split in Spark and inside tasks."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kandela.llm.conversation_trie import centroid_totals, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, parent string, node int"


def expected(talks):
    nodes = defaultdict(list)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(c)
    children = Counter(n[:-1] for n in nodes if n)
    leaves, saved = Counter(), Counter()
    for n, members in nodes.items():
        for depth in range(len(n) + 1):
            leaves[n[:depth]] += not children[n]
            saved[n[:depth]] += (len(members) - 1) * len(n[-1][1].encode()) if n else 0
    ends = {n: ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(n)) for n, m in nodes.items()}
    return sorted(((min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in nodes.items()), key=str)


def talks():
    """Made-up conversations: a long chain, many copies of one, common beginnings and one without turns."""
    rng = random.Random(5)
    found = {c: [("user", "hi")] + [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", ""])) for _ in range(rng.randrange(6))] for c in range(-20, 60)}
    found |= {c: [("user", "copy"), ("assistant", "same")] for c in range(5000, 5040)}
    return found | {100: [("user", str(i % 3)) for i in range(200)], 101: [("user", str(i % 3)) for i in range(150)] + [("user", "end")], 102: []}


@pytest.mark.parametrize("local_rows", [60, 1 << 17])
def test_trie_equals_plain_python(spark, local_rows):
    made = talks()
    rows = [(c, n, role or None, text or None, "x", 1) for c, turns in made.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made] * 2 + [(None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame([*rows, (None, 0, "user", "lost", None, None)], SCHEMA), ids, local_rows)
    assert sorted(map(tuple, got.collect()), key=str) == expected(made)


def test_null_and_equal_turn_numbers(spark):
    rows = [(1, 5, "user", "b", None, None), (1, None, "user", "a", None, None), (2, 0, "user", "a", None, None), (2, 7, "user", "b", None, None),
            (3, 1, "user", "x", None, None), (3, 1, "user", "x", None, None)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == expected({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b")], 3: [("user", "x")] * 2})


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_centroid_totals(shape):
    rng = np.random.default_rng(3)
    n = 300
    parents = {"chain": np.arange(n) - 1, "star": np.where(np.arange(n) > 0, 0, -1), "random": np.array([-1] + [int(rng.integers(-1, i)) for i in range(1, n)])}[shape]
    values = rng.integers(0, 100, (n, 2))
    want = values.copy()
    for node in range(n - 1, 0, -1):
        if parents[node] >= 0:
            want[parents[node]] += want[node]
    assert (centroid_totals(parents, values) == want).all()
