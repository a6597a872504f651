"""Ranked word search against a score of every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import Row

from tablewright.llm import best_position
from tests.llm.conftest import odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k: int) -> list[tuple]:
    found = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    n, total = len(found), sum(size for _, _, size in found)
    holders = Counter(t for _, c, _ in found for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holders.items()}
    result = []
    for item in items:
        scores = []
        for doc_id, c, size in found:
            m = 10 + 90 * size * n // total
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(item.text)) & c.keys())
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        result += [(item.item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return result


@pytest.mark.parametrize("shard,first", [(2_000_000, 32), (900, 1), (1, 4)])
def test_ranks_equal_brute_force(spark, monkeypatch, shard, first):
    monkeypatch.setattr(best_position, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(best_position, "FIRST_READ", first)
    pick = random.Random(shard)
    words = [f"w{int(pick.paretovariate(0.6))}" for _ in range(3_000)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    docs = [(i, text(pick.randrange(0, 60))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 430)]  # ties
    items = [Row(item_id=i, text=text(pick.randrange(1, 40)) + docs[i * 9][1][:80]) for i in range(25)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = best_position.search_documents(table, spark.createDataFrame(items), k=10).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(table.collect(), items, 10))


def test_odd_documents(spark, odd_docs, no_docs):
    items = [Row(item_id=i, text=t) for i, t in enumerate([None, "", "|||", "the river", "12 straße", "The the THE", "no id here", "x" * 200_000, *odd_texts()[10:14]])] + [Row(item_id=None, text="river")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(odd_docs.collect(), items, 10)
    assert Counter(map(tuple, best_position.search_documents(odd_docs, queries).collect())) == Counter(want)
    assert best_position.search_documents(no_docs, queries).count() == 0
    assert best_position.search_documents(odd_docs, queries.limit(0)).count() == 0
