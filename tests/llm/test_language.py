"""The recurrent network: gradients against finite differences, and accuracy on texts it hasn't seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import language


def invented_text(pick: random.Random, lang: str) -> str:
    parts = {"xa": ["ka", "tor", "um", "lin"], "xb": ["été", "ou", "que", "ñi"], "xc": ["語", "言", "学", "文"]}[lang]
    return " ".join("".join(pick.choice(parts) for _ in range(pick.randrange(1, 4))) for _ in range(60))


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    layer = language.GatedLayer(3, rng)
    layer.weights = [w.astype(np.float64) for w in layer.weights]
    steps, goal = rng.integers(0, 256, (5, 4)), rng.normal(size=(5, 4, 3))
    _, kept = layer.forward(steps, keep=True)
    for weights, grad in zip(layer.weights, layer.backward(steps, kept, goal)):
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in weights.shape) if len(weights) != 256 else (steps[rng.integers(5), 0], rng.integers(9))
            old, values = weights[at], []
            for shift in (1e-4, -1e-4):
                weights[at] = old + shift
                values.append((layer.forward(steps)[0] * goal).sum())
            weights[at] = old
            assert abs((values[0] - values[1]) / 2e-4 - grad[at]) < 1e-2


def test_held_out_texts_and_odd_ones(spark, odd_docs, no_docs):
    pick = random.Random(1)
    texts = [(i, lang, invented_text(pick, lang)) for i in range(100) for lang in ("xa", "xb", "xc")]
    rows = spark.createDataFrame([*texts, (500, None, "no label"), (501, "xa", None)], "doc_id long, lang string, text string")
    model = language.fit_language_model(rows.where("doc_id % 3 != 1"), F.col("text"), F.col("lang"))
    assert model.languages == ["xa", "xb", "xc"]
    found = rows.where("doc_id % 3 = 1").select("lang", language.predict_language(F.col("text"), model).alias("p")).collect()
    assert len(found) == 99 and all(r.lang == r.p.lang and 0.5 < r.p.score <= 1 for r in found)
    odd = odd_docs.select("text", language.predict_language(F.col("text"), model).alias("p")).collect()
    for r in odd:
        unknown = not any(c.isalpha() for c in r.text or "")
        assert (r.p.lang == "und") == unknown and (r.p.score == 0) == unknown
    nothing = language.fit_language_model(no_docs, F.col("text"), F.col("lang"))
    assert {r.p.lang for r in odd_docs.select(language.predict_language(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_scores_are_counted_in_one_reading(spark):
    rng = np.random.default_rng(0)
    model = language.LanguageModel(["xa", "xb"], language.GatedLayer(3, rng), language.GatedLayer(3, rng), np.zeros((7, 2), np.float32))
    texts = spark.createDataFrame([("one two",), ("three four",), ("12",), (None,)], "text string")
    levels = language.score_levels(texts, F.col("text"), model)
    assert levels._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.words, r.level, r["count"]) for r in levels.collect() if r.known] == [(2, language.LEVELS // 2, 2)]


def test_every_labelled_text_is_learnt_from(spark):
    """Each of eight alphabets occurs in a single one of many texts (all of them made up for this test)."""
    pick = random.Random(2)
    alphabets = [0x3B1, 0x430, 0x561, 0x5D0, 0x628, 0x915, 0xE01, 0x10D0]
    text = lambda first: " ".join("".join(chr(first + pick.randrange(16)) for _ in range(pick.randrange(2, 6))) for _ in range(60))
    common = [(lang, invented_text(pick, lang)) for _ in range(500) for lang in ("xa", "xb")]
    rare = [("xa" if i % 2 else "xb", text(first)) for i, first in enumerate(alphabets)]
    model = language.fit_language_model(spark.createDataFrame(common + rare, "lang string, text string"), F.col("text"), F.col("lang"))
    new = spark.createDataFrame([("xa" if i % 2 else "xb", text(first)) for i, first in enumerate(alphabets)], "lang string, text string")
    assert all(r.lang == r.found for r in new.select("lang", language.predict_language(F.col("text"), model)["lang"].alias("found")).collect())
