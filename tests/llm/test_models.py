"""Quality by site, mixing and pseudo-likelihood on small invented documents."""

from __future__ import annotations

import math
import pickle
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, mixing, pseudo_likelihood, site_quality


def sentence(pick: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(pick.choice(letters) for _ in range(pick.randrange(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rated(spark):
    """Good texts are plain, poor ones (made up) full of symbols; the host 'bad' has mostly poor ones."""
    pick, rows = random.Random(2), []
    for i in range(600):
        host, path = ("bad" if i % 3 == 0 else "fine"), ("a" if i % 2 else "b")
        good = pick.random() < (0.1 if host == "bad" else 0.95)
        text = sentence(pick, "abcdef", pick.randrange(30, 80))
        rows.append((i, text if good else text.replace(" ", "%% "), host, path, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")


def test_held_out_quality(spark, rated, odd_docs, no_docs):
    model = site_quality.learn_quality(rated, rated.where("doc_id % 3 != 1 or doc_id % 7 = 0").select("doc_id", "quality"), per_class=200)
    found = site_quality.score_quality(rated, model, F.col("source"), F.col("lang"))
    rows = found.where("doc_id % 3 = 1 and doc_id % 7 != 0").collect()
    assert found.columns == [*rated.columns, "site_quality"]
    assert np.mean([r.site_quality.kept == bool(r.quality) for r in rows]) > 0.97
    sites = found.groupBy("source").agg(F.avg("site_quality.site").alias("site")).collect()
    site = {r.source: r.site for r in sites}
    assert site["bad"] < 0.4 < 0.8 < site["fine"]
    odd = site_quality.score_quality(odd_docs, model, F.col("source"), F.col("lang")).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.site_quality.quality <= 1 for r in odd)
    assert site_quality.score_quality(no_docs, model, F.col("source"), F.col("lang")).count() == 0
    with pytest.raises(ValueError):
        site_quality.learn_quality(rated, rated.where("quality = 1"))


def test_sparse_sites_lean_on_the_prior(spark):
    model = site_quality.fit_quality_model([b"aa bb cc " * 9, b"%% $$ ## " * 9] * 20, [True, False] * 20)
    rows = [(i, "aa bb cc " * 9, "large") for i in range(60)] + [(i, "%% $$ ## " * 9, "poor") for i in range(60)] + [(1, "aa bb cc " * 9, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = site_quality.score_quality(docs, model, F.col("source"), F.lit("x"))
    site = {r.source: r.s for r in found.groupBy("source").agg(F.avg("site_quality.site").alias("s")).collect()}
    assert site["poor"] < site["alone"] < site["large"]


def test_rates_reach_the_targets(spark, odd_docs, no_docs):
    pick = random.Random(3)
    letters = {"xa": "abc", "xb": "mno", "xc": "uvw"}
    rows = [(i, lang, sentence(pick, letters[lang], pick.randrange(5, 90))) for i in range(500) for lang in [pick.choice(["xa"] * 6 + ["xb"] * 3 + ["xc"])]]
    rows += [(1000 + i, None, sentence(pick, "abcmno", 40)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = mixing.learn_domains(docs, F.col("text"), F.col("lang"), 60)
    members = docs.select("doc_id", "lang", mixing.membership(F.col("text"), model).alias("m")).select("doc_id", "lang", "m.*").cache()
    assert all(model.domains[int(np.argmax(r.p))] == r.lang for r in members.where("lang is not null").collect())
    rates = mixing.fit_rates(members, [0.4, 0.4, 0.2])
    got = members.withColumn("rate", rates.of("p")).collect()
    total = sum(np.array(r.p) * r.tokens * r.rate for r in got)
    assert np.allclose(total / total.sum(), [0.4, 0.4, 0.2], atol=1e-3)
    assert all(0 <= r.rate <= 1 for r in got)
    taken = members.select(mixing.copies(F.lit(2.25), "doc_id").alias("n")).groupBy().agg(F.avg("n"), F.min("n"), F.max("n")).first()
    assert abs(taken[0] - 2.25) < 0.08 and taken[1:] == (2, 3)
    odd = odd_docs.select(mixing.membership(F.col("text"), model).alias("m")).select("m.*")
    assert all(math.isclose(sum(r.p), 1) for r in odd.collect())
    assert mixing.fit_rates(odd.limit(0), [1, 1, 1]).steps == []


def test_scarce_domains_are_repeated_and_shrink_nothing(spark):
    rows = [(100, [1.0, 0.0, 0.0])] * 700 + [(100, [0.0, 1.0, 0.0])] * 290 + [(100, [0.0, 0.0, 1.0])] * 10
    members = spark.createDataFrame(rows, "tokens long, p array<double>")
    taken = lambda rates: [r.n for r in members.groupBy("p").agg(F.sum(F.col("tokens") * rates.of("p")).alias("n")).orderBy(F.desc("p")).collect()]
    every = taken(mixing.fit_rates(members, [0.5, 0.5, None], 16.0, least=1.0))
    assert every[0] >= 70_000 and every[1] >= 29_000 and every[2] >= 1_000
    assert np.allclose(np.array(every) / sum(every), [0.495, 0.495, 0.01], atol=1e-3)
    budget = taken(mixing.fit_rates(members, [0.5, 0.5, None], 16.0, budget=80_000))
    assert np.allclose(budget, [39_600, 39_600, 800], rtol=1e-3)
    scarce = taken(mixing.fit_rates(members, [0.4, 0.3, 0.3], 4.0, least=1.0))
    assert scarce[0] >= 70_000 and scarce[1] >= 29_000 and math.isclose(scarce[2], 4_000, rel_tol=1e-2)


def test_pseudo_likelihood_prefers_natural_order(spark, odd_docs, no_docs):
    pick = random.Random(4)
    cycle = "one two three four five six seven eight nine ten".split()

    def text() -> list[str]:
        start = pick.randrange(10)
        return [cycle[(start + i) % 10] for i in range(pick.randrange(20, 80))]

    docs = spark.createDataFrame([(i, " ".join(text())) for i in range(400)], "doc_id long, text string").coalesce(2)
    model = pseudo_likelihood.train_window_model(docs, one_in=1)
    held_out = [text() for _ in range(40)]
    natural = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(held_out)], docs.schema)
    mixed = spark.createDataFrame([(i, " ".join(pick.sample(t, len(t)))) for i, t in enumerate(held_out)], docs.schema)
    mean = lambda d: pseudo_likelihood.score_documents(d, model).agg(F.avg("mean_log_prob")).first()[0]
    assert mean(natural) > mean(mixed) + 0.5
    odd = pseudo_likelihood.score_documents(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert all(r.log_prob < 0 if r.n_tokens else r.log_prob == 0 and r.mean_log_prob is None for r in odd)
    assert pseudo_likelihood.score_documents(no_docs, pseudo_likelihood.train_window_model(no_docs)).count() == 0


def test_every_document_shapes_the_weights(spark):
    for text in ("one two three", "four five six", "seven eight nine"):
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        before, after = (pseudo_likelihood.train_window_model(docs, rounds=n).weights for n in (0, 1))
        assert not np.array_equal(before, after)


def test_every_word_has_its_own_count(spark):
    common = "river"
    same = next(w for w in map("w{}".format, range(10_000_000)) if (zlib.crc32(w.encode()) - zlib.crc32(common.encode())) % 65_536 == 0)
    docs = spark.createDataFrame([(i, common) for i in range(90)] + [(100, same)] + [(200 + i, "brook") for i in range(9)], "doc_id long, text string")
    for known in (65_536, 1, 0):
        model = pseudo_likelihood.train_window_model(docs, rounds=0, known=known)
        found = {r.doc_id: r.log_prob for r in pseudo_likelihood.score_documents(docs, model).collect()}
        assert len(found) == 100
        assert math.isclose(found[0], math.log(0.9), abs_tol=0.05) and math.isclose(found[200], math.log(0.09), abs_tol=0.15)
        assert found[100] < math.log(0.02)


def test_word_is_masked_and_probabilities_add_up():
    model = pseudo_likelihood.first_model({b"one": 5, b"two": 3, b"three": 1} | {b"w%d" % i: 1 for i in range(400)}, 7, 7)
    texts, sizes = pseudo_likelihood.words_of([b"one two three", b"one one three"])
    _, around = model.windows(model.places.of(texts), sizes)
    assert (around[:, 1] != around[:, 4]).sum() == 0  # only the middle words differ
    logits = model.logits(around)[1]
    classes = np.exp(logits) / np.exp(logits).sum(1, keepdims=True)
    within = np.bincount(model.class_of, np.exp(model.within.astype(float)), pseudo_likelihood.CLASSES)
    assert np.allclose(within[np.unique(model.class_of)], 1, atol=1e-3)
    assert np.allclose((classes[:, model.class_of] * np.exp(model.within)).sum(1), 1, atol=1e-3)


def test_training_follows_the_gradient_in_reused_memory():
    pick = np.random.default_rng(1)
    words, sizes = pick.integers(0, 300, 200), np.array([120, 0, 80])
    model = pseudo_likelihood.first_model({b"w%d" % i: 300 - i for i in range(300)})
    own, around = model.windows(words, sizes)
    room = np.empty((256, pseudo_likelihood.CLASSES), np.float32)
    hidden, logits = model.logits(around, room)
    assert np.shares_memory(logits, room)
    inputs, output = (part.astype(float) for part in model.parts())
    error = np.exp(logits.astype(float))
    error = error / error.sum(1, keepdims=True) - np.eye(pseudo_likelihood.CLASSES)[own]
    back = (error @ output[:-1].T) * (1 - hidden[:, :-1].astype(float) ** 2)
    output[:-1] -= 0.5 / 256 * hidden[:, :-1].T @ error
    output[-1] -= 0.5 * error.mean(0)
    for rows in around:
        np.subtract.at(inputs, rows, 0.5 / 16 * back)
    model.train(words, sizes, 0.5)
    assert all(np.allclose(got, want, atol=1e-5) for got, want in zip(model.parts(), (inputs, output)))


def test_weights_sent_to_a_worker_train_as_fast():
    sent = pickle.loads(pickle.dumps(pseudo_likelihood.first_model({b"one": 5, b"two": 3})))
    own = sent.to_train()
    assert own.weights.dtype is np.dtype(np.float32)  # an equal type isn't enough for the fast way
    assert np.array_equal(own.weights, sent.weights) and not np.shares_memory(own.weights, sent.weights)


def test_each_text_is_classified_once_for_mixing(spark):
    rows = [(i, "aa bb cc" if i % 2 else "xx yy zz", "en" if i % 2 else "de") for i in range(40)]
    mixed = jobs.mixing_rates(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert "ArrowEvalPython" not in mixed._jdf.queryExecution().optimizedPlan().toString()
    assert mixed.count() == 40


def test_each_text_is_judged_once(spark):
    texts = [("good words in a row %d" % i, i % 2) for i in range(20)]
    model = site_quality.fit_quality_model([t.encode() for t, _ in texts], [g == 0 for _, g in texts])
    docs = spark.createDataFrame([(i, t, "a", "b") for i, (t, _) in enumerate(texts)], "doc_id long, text string, source string, lang string")
    kept = site_quality.score_quality(docs, model, F.col("source"), F.col("lang")).where("site_quality.kept").select(docs.columns)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
