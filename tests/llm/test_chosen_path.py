"""Near duplicates by chosen paths against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import chosen_path
from tests.llm.test_jaccard_join import altered_copies


def brute_force(rows) -> Counter:
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or ""))
        sets.append(frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset())
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and y and group[i] != group[j] and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    found = [(r.doc_id, len(s), least[g] if s else r.doc_id) for r, s, g in zip(rows, sets, group)]
    return Counter((*f, f[0] == f[2]) for f in found)


@pytest.mark.parametrize("node,region", [(1_000, 4_000), (10, 4_000), (10, 12)])
def test_groups_equal_all_pairs(spark, monkeypatch, node, region):
    monkeypatch.setattr(chosen_path, "NODE_POINTS", node)
    monkeypatch.setattr(chosen_path, "REGION_POINTS", region)
    monkeypatch.setattr("tablewright.llm.jaccard_join.REGION_POINTS", region)
    pick = random.Random(node + region)
    texts = altered_copies(pick)
    texts += texts[3:5] * 30
    pick.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = Counter(map(tuple, chosen_path.near_duplicate_sets(docs).collect()))
    assert got == brute_force(docs.collect())


def test_odd_documents(odd_docs, no_docs):
    assert Counter(map(tuple, chosen_path.near_duplicate_sets(odd_docs).collect())) == brute_force(odd_docs.collect())
    assert chosen_path.near_duplicate_sets(no_docs).count() == 0


def test_tokens_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    orders = rng.integers(1, 1 << 63, 4_000, np.uint64) * np.uint64(2) + np.uint64(1)
    x = rng.integers(0, 1 << 63, 1_000, np.uint64) * np.uint64(2)
    one, other = chosen_path.minwise_tokens(x[:920], orders), chosen_path.minwise_tokens(x[80:], orders)
    assert abs((one == other).mean() - 840 / 1000) < 0.03


def test_trees_reach_the_chance_asked_for():
    trees, branches = chosen_path.trees_for(0.85, 1e-9)
    pick, missed, runs = random.Random(2), 0, 4_000

    def meets(levels: int) -> bool:
        return levels == 0 or any(pick.random() < 0.85 and meets(levels - 1) for _ in range(branches))

    for _ in range(runs):
        missed += not (pick.random() < 0.85 and meets(6))
    assert (missed / runs) ** trees < 1e-8
