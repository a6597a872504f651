"""Mixing documents so that domains reach target shares of the tokens.

A document may belong to several domains: a classifier fitted to labelled texts gives
its domain probabilities. The fit looks for a rate per document, from ``least`` to ``most``, such that the
expected tokens of every domain (rate times tokens times probability, added up) equal the
targets, by projected gradient descent on the squared differences. The steps are
scaled by the domains' own second moments, so few are needed, and each is one small
aggregation. A rate depends only on the document's probabilities and the steps taken,
so rates are expressions and no state per document is kept.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.labelled import sample_per_label
from tablewright.llm.tokens import as_bytes, kept_in_worker
from tablewright.llm.words import LETTERS, WordSums

BUCKETS = 8192
#: How close a total comes to the limit that the least or largest rate sets.
ROOM = 0.95


def buckets(words: list[bytes]) -> np.ndarray:
    """The place of each word in the table of weights."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS


@dataclass
class DomainModel:
    """Softmax regression on the mean weight vector of a text's words."""

    domains: list[str]
    weights: np.ndarray
    constant: np.ndarray

    def probabilities(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        logits = sums / np.maximum(counts, 1)[:, None] + self.constant
        p = np.exp(logits - logits.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def fit_domain_model(texts: list[str], labels: list[str], steps: int = 150) -> DomainModel:
    """Fits the classifier to labelled texts by Adam on the whole sample."""
    domains = sorted(set(labels))
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(x, texts):
        words = text.encode("utf-8", "replace").translate(LETTERS).split()
        np.add.at(row, buckets(words), 1 / max(len(words), 1))
    y = np.eye(len(domains), dtype=np.float32)[[domains.index(k) for k in labels]]
    model = DomainModel(domains, np.zeros((BUCKETS, len(domains)), np.float32), np.zeros(len(domains), np.float32))
    m, v = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        error = (model.probabilities(np.ones(len(x)), x @ model.weights) - y) / len(x)
        slope = x.T @ error + 1e-6 * model.weights
        m += 0.1 * (slope - m)
        v += 0.01 * (slope * slope - v)
        model.weights -= (0.5 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)).astype(np.float32)
        model.constant -= error.sum(0).astype(np.float32)
    return model


def learn_domains(rows: DataFrame, text: Column, domain: Column, per_domain: int = 300) -> DomainModel:
    """Fits the classifier to a bounded sample of about ``per_domain`` labelled texts of every domain."""
    sample = sample_per_label(rows, text, domain, per_domain)
    if not sample:
        raise ValueError("no text has a domain label")
    return fit_domain_model([t for t, _ in sample], [k for _, k in sample])


def membership(text: Column, model: DomainModel) -> Column:
    """A struct (tokens, p): the words of a text, and its domain probabilities; a NULL text is empty."""
    name = hashlib.sha256(model.weights.tobytes() + model.constant.tobytes()).hexdigest()

    @F.arrow_udf("struct<tokens: bigint, p: array<double>>")
    def classify(texts: pa.Array) -> pa.Array:
        known = kept_in_worker(f"domains {name}", lambda: WordSums(lambda words: model.weights[buckets(words)], len(model.domains)))
        counts, sums = known.of(as_bytes(texts))
        p = model.probabilities(counts, sums)
        places = pa.array(np.arange(len(p) + 1) * len(model.domains), pa.int32())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.ListArray.from_arrays(places, pa.array(p.ravel(), pa.float64()))], ["tokens", "p"])

    return classify(text)


@dataclass
class Rates:
    """The steps that lead from equal rates to the fitted ones."""

    most: float
    steps: list[list[float]]
    reached: list[float]
    targets: list[float]
    least: float = 0.0

    def of(self, p: str) -> Column:
        """The rate of a document with the probabilities in column ``p``."""
        rate = "1D"
        for step in self.steps:
            change = " + ".join(f"{p}[{k}] * {x!r}D" for k, x in enumerate(step))
            rate = f"least({self.most}D, greatest({self.least}D, {rate} - ({change})))"
        return F.expr(rate)


def shares(have: np.ndarray, weights: list[float | None]) -> np.ndarray:
    """Target shares: a domain without a weight keeps its share of the tokens, the others divide the rest by weight."""
    own = np.array([w is None for w in weights])
    given = np.array([w or 0.0 for w in weights], float)
    kept = np.where(own, have, 0.0) / max(have.sum(), 1e-9)
    return kept + (1 - kept.sum()) * given / given.sum() if given.any() else kept / max(kept.sum(), 1e-9)


def fit_rates(members: DataFrame, weights: list[float | None], most: float = 1.0, tolerance: float = 1e-4, max_steps: int = 12,
              least: float = 0.0, budget: float | None = None) -> Rates:
    """Rates for ``members`` (tokens, p) whose expected domain totals are in proportion to ``weights``.

    A weight of None stands for the domain's own share. The total is ``budget`` tokens. Without a budget it is
    the smallest for which every domain is taken ``least`` times, or if that is 0, the largest for which none
    needs more than ``most`` times what it has; ``ROOM`` is left for documents that belong to several
    domains. A domain too small for its share is taken ``most`` times and doesn't lower the others.
    """
    k = len(weights)
    total = lambda rate: [F.sum(F.expr(f"tokens * p[{i}]") * rate) for i in range(k)]
    moments = [F.sum(F.expr(f"tokens * p[{i}] * p[{j}]")) for i in range(k) for j in range(k)]
    first = np.array([x or 0.0 for x in members.agg(*total(F.lit(1.0)), *moments).first()], float)
    have, moments = first[:k], first[k:].reshape(k, k)
    share = shares(have, weights)
    needed = share > 0
    if not have.any():
        targets = have
    elif budget is not None:
        targets = share * budget
    elif least:
        targets = share * (least * have[needed] / share[needed]).max() / ROOM
    else:
        targets = share * ROOM * (most * have[needed] / share[needed]).min()
    targets = np.clip(targets, least * have, most * have)
    rates, reached = Rates(most, [], have.tolist(), targets.tolist(), least), have
    scale = np.linalg.pinv(moments + 1e-9 * np.eye(k) * max(np.trace(moments), 1e-9))
    while len(rates.steps) < max_steps and np.abs(reached - targets).max() > tolerance * max(targets.sum(), 1e-9):
        rates.steps.append((scale @ (reached - targets)).tolist())
        reached = np.array(members.agg(*total(rates.of("p"))).first(), float)
        rates.reached = reached.tolist()
    return rates


def copies(rate: Column, *key: str) -> Column:
    """Whole copies whose expected number is the rate, decided by a digest of the key columns."""
    return F.floor(rate + F.pmod(F.xxhash64(*key, F.lit("copies")), F.lit(1_000_003)) / 1_000_003).cast("int")
