"""The similarity join against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import jaccard_join
from tablewright.llm.shingles import shingle_sets
from tests.llm.conftest import odd_texts


def brute_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_components(rows) -> Counter:
    sets = [brute_set(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and y and group[i] != group[j] and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    return Counter((r.doc_id, len(s), least[g] if s else r.doc_id) for r, s, g in zip(rows, sets, group))


def altered_copies(pick: random.Random) -> list[str]:
    """Made-up texts in groups of copies with changed words, some around the limit, and a passage shared by many."""
    word = lambda: "".join(pick.choice("abcdefg") for _ in range(4))
    passage, texts = " ".join(word() for _ in range(60)), []
    for size in (1, 1, 2, 3, 40, 90):
        base = [word() for _ in range(pick.randrange(80, 200))]
        for _ in range(size):
            copy = list(base)
            for _ in range(pick.randrange(0, 7)):
                copy[pick.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(70)) + " " + passage for _ in range(40)]
    return texts


def test_sets_equal_brute_force():
    texts = [t or "" for t in odd_texts()]
    sets = list(shingle_sets([t.encode() for t in texts]))
    assert [len(s) for s in sets] == [len(brute_set(t)) for t in texts]
    for i in range(0, len(texts), 3):
        for j in range(i):
            assert len(np.intersect1d(sets[i], sets[j])) == len(brute_set(texts[i]) & brute_set(texts[j]))


@pytest.mark.parametrize("points", [4_000, 12])
def test_components_equal_all_pairs(spark, monkeypatch, points):
    monkeypatch.setattr(jaccard_join, "REGION_POINTS", points)
    pick = random.Random(points)
    texts = altered_copies(pick)
    pick.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = Counter(map(tuple, jaccard_join.similar_documents(docs).collect()))
    assert got == brute_components(docs.collect())


def test_odd_documents(odd_docs, no_docs):
    assert Counter(map(tuple, jaccard_join.similar_documents(odd_docs).collect())) == brute_components(odd_docs.collect())
    assert jaccard_join.similar_documents(no_docs).count() == 0
