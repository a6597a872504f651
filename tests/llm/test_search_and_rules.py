"""Inner-product search and quality rules against brute force in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import inner_product, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(odd_docs, no_docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result = quality_rules.apply_rules(odd_docs)
    got = Counter((r.doc_id, *(r[c] for c in columns)) for r in result.collect())
    assert got == Counter((r.doc_id, *brute_measures(r.text)) for r in odd_docs.collect())
    for r in result.collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality_rules.apply_rules(no_docs).count() == 0


def test_rules_run_without_python(odd_docs):
    plan = quality_rules.apply_rules(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange hash", plan)


def test_verdicts_follow_the_table(spark):
    clean = " ".join(f"the word{i} of" for i in range(40))
    docs = spark.createDataFrame([(1, clean), (2, clean.replace(" of", " of%%%")), (3, "zq " * 10), (4, " ".join(f"q{i}" for i in range(80)))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.apply_rules(docs).collect()} == {1: True, 2: False, 3: False, 4: False}
    rules = (quality_rules.Threshold("short", "n_words", most=5),)
    assert all(r.kept == (r.n_words <= 5) for r in quality_rules.apply_rules(docs, rules, base=()).collect())


@pytest.mark.parametrize("chunk,block", [(50_000, 4_000), (40, 7)])
def test_search_equals_brute_force(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(inner_product, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(inner_product, "BLOCK_QUERIES", block)
    monkeypatch.setattr(inner_product, "CANDIDATE_BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6) * rng.choice([0.1, 1, 3])], "clash") for i in range(200)]
    rows += [(i, rows[3][1], None) for i in range(200, 260)]  # many equal vectors
    rows += [(300, None, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0], None), (302, [math.nan] * 6, None), (305, [math.inf] * 6, None), (None, rows[0][1], None), (310, [1.0, 2.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = [tuple(r) for r in inner_product.top_products(table, F.col("vec_id") % 5 == 0, k=8).collect()]
    whole = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in table.where("vec_id < 300").collect()]
    want = []
    for q, v in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:8]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(got) == sorted(want)


def test_search_with_nothing_to_find(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert inner_product.top_products(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0]), (2, [])], "vec_id long, embedding array<float>")
    assert inner_product.top_products(one, F.lit(True)).count() == 0
