"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word, with a space on either side, forwards and backwards and
labels every byte with language probabilities. A document's probabilities are the mean
over all its bytes. Because the state starts anew at white space, a word that was read
before needs no second reading. Stretches longer than ``SEGMENT`` bytes without
white space are read in segments.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tokens import as_bytes, kept_in_worker, release_memory
from tablewright.llm.words import LETTERS, WordSums
from tablewright.session import work_path

SEGMENT = 32
#: Words read side by side; keeps the network's arrays in the processor's cache.
SIDE_BY_SIDE = 4096
UNKNOWN = "und"
#: From so many words on a text's score is taken at its full worth.
ENOUGH_WORDS = 40
#: Words in one training step, and the most frequent ones that training begins with.
BATCH, FREQUENT = 256, 20_000
#: The step size of the round over all words.
RATE = 0.002
#: Distinct words counted, and words learnt from, in a worker at once; both bound its memory.
COUNTED_AT_ONCE, LEARNT_AT_ONCE = 200_000, 50_000
#: Steps in which scores are counted to find the least one.
LEVELS = 10_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


class GatedLayer:
    """One direction: input weights per byte value for update gate, reset gate and candidate, and recurrent weights."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        scale = 1 / np.sqrt(hidden)
        self.weights = [rng.normal(0, s, shape).astype(np.float32) for s, shape in
                        ((0.3, (256, 3 * hidden)), (scale, (hidden, 2 * hidden)), (scale, (hidden, hidden)))]

    def forward(self, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each of ``steps`` (time by word); with ``keep`` also what the way back needs."""
        inputs, gates, candidate = self.weights
        size = len(candidate)
        h, states, kept = np.zeros((steps.shape[1], size), np.float32), [], []
        for step in steps:
            x = inputs[step]
            g = sigmoid(x[:, :2 * size] + h @ gates)
            z, r = g[:, :size], g[:, size:]
            c = np.tanh(x[:, 2 * size:] + (r * h) @ candidate)
            if keep:
                kept.append((h, z, r, c))
            h = h + z * (c - h)
            states.append(h)
        return np.stack(states), kept

    def backward(self, steps: np.ndarray, kept: list, grads: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, from those of the states, by going back through time."""
        inputs, gates, candidate = self.weights
        d_inputs, d_gates, d_candidate = (np.zeros_like(w) for w in self.weights)
        dh = np.zeros_like(grads[0])
        for step, (h, z, r, c), grad in zip(steps[::-1], kept[::-1], grads[::-1]):
            dh = dh + grad
            da_c = dh * z * (1 - c * c)
            d_reset = da_c @ candidate.T
            da_g = np.concatenate([dh * (c - h) * z * (1 - z), d_reset * h * r * (1 - r)], 1)
            d_candidate += (r * h).T @ da_c
            d_gates += h.T @ da_g
            np.add.at(d_inputs, step, np.concatenate([da_g, da_c], 1))
            dh = dh * (1 - z) + d_reset * r + da_g @ gates.T
        return [d_inputs, d_gates, d_candidate]


@dataclass
class LanguageModel:
    """The languages and the weights of both directions and of the output."""

    languages: list[str]
    ahead: GatedLayer
    back: GatedLayer
    output: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.ahead.weights, *self.back.weights, self.output]

    def label(self, steps: np.ndarray) -> np.ndarray:
        """Probabilities for every position of words of one length (time by word)."""
        states = np.concatenate([self.ahead.forward(steps)[0], self.back.forward(steps[::-1])[0][::-1]], 2)
        return softmax(states @ self.output[:-1] + self.output[-1])

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """Per word, the probabilities of its positions added up."""
        pieces = [(i, w[k:k + SEGMENT]) for i, w in enumerate(words) for k in range(0, len(w), SEGMENT)]
        lengths = np.array([len(p) for _, p in pieces])
        owner = np.array([i for i, _ in pieces])
        total = np.zeros((len(words), len(self.languages)), np.float32)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for first in range(0, len(same), SIDE_BY_SIDE):
                part = same[first:first + SIDE_BY_SIDE]
                steps = as_steps([pieces[i][1] for i in part])
                np.add.at(total, owner[part], self.label(steps)[1:-1].sum(0))
        return total


def as_steps(words: list[bytes]) -> np.ndarray:
    """Words of one length with a space on either side, as an array of time by word."""
    return np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).reshape(len(words), -1).T


def count_labelled_words(rows: DataFrame, text: Column, label: Column) -> str:
    """Writes a table (word, label, n) of how often each word occurs in texts of each label, and returns its path.

    Words longer than ``SEGMENT`` bytes are counted in segments. The order is fixed by a digest, so that
    any run of rows holds words of all kinds.
    """
    def count(batches: Iterator) -> Iterator:
        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for t, k in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                found[k].update(t.translate(LETTERS).split())
                if sum(map(len, found.values())) >= COUNTED_AT_ONCE:
                    yield counted(found)
                    found.clear()
        yield counted(found)
        found.clear()
        release_memory()

    def counted(found: dict[str, Counter]) -> pa.RecordBatch:
        pairs = [(w[i:i + SEGMENT], k, n) for k, words in found.items() for w, n in words.items() for i in range(0, len(w), SEGMENT)]
        words, labels, counts = zip(*pairs) if pairs else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(labels, pa.string()), pa.array(counts, pa.int64())], ["word", "label", "n"])

    path = work_path(rows.sparkSession, "labelled_words")
    labelled = rows.select(text.cast("string").alias("text"), label.cast("string").alias("label")).where("text is not null and label is not null")
    counts = labelled.mapInArrow(count, "word binary, label string, n long").groupBy("word", "label").agg(F.sum("n").alias("n"))
    counts.sortWithinPartitions(F.xxhash64("word"), "word", "label").write.parquet(path)
    return path


def in_batches(words: list[bytes], labels: np.ndarray, worth: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every word once, in batches of one length and in random order."""
    lengths, order = np.fromiter(map(len, words), np.int64, len(words)), rng.permutation(len(words))
    order = order[np.argsort(lengths[order], kind="stable")]
    parts = [group[i:i + BATCH] for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) for i in range(0, len(group), BATCH)]
    for i in rng.permutation(len(parts)):
        yield as_steps([words[k] for k in parts[i]]), labels[parts[i]], worth[parts[i]]


class Training:
    """Improves a copy of a model by Adam, batch by batch."""

    def __init__(self, model: LanguageModel):
        self.model, self.steps = deepcopy(model), 0
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.model.weights()]

    def step(self, x: np.ndarray, y: np.ndarray, worth: np.ndarray, rate: float) -> None:
        """One step towards the labels ``y`` at every byte of the words ``x``, each word as important as ``worth`` says."""
        model, hidden = self.model, len(self.model.ahead.weights[2])
        (ahead, kept_ahead), (back, kept_back) = model.ahead.forward(x, True), model.back.forward(x[::-1], True)
        states = np.concatenate([ahead, back[::-1]], 2)
        error = softmax(states @ model.output[:-1] + model.output[-1])
        error[:, np.arange(len(y)), y] -= 1
        error *= (worth / (BATCH * len(x)))[None, :, None].astype(np.float32)
        d_states = error @ model.output[:-1].T
        d_output = np.concatenate([np.einsum("tbh,tbk->hk", states, error), error.sum((0, 1))[None]])
        grads = [*model.ahead.backward(x, kept_ahead, d_states[:, :, :hidden]),
                 *model.back.backward(x[::-1], kept_back, d_states[::-1, :, hidden:]), d_output]
        self.steps += 1
        for w, g, (m, v) in zip(model.weights(), grads, self.moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-8)


def train_network(counts: DataFrame, hidden: int = 12, steps: int = 500, seed: int = 7) -> LanguageModel:
    """Fits the network to label each byte of all words in ``counts`` (word, label, n).

    It begins with the most frequent words. Then every task improves a copy of the weights on its own share of
    all words, and Spark averages the copies. A word's importance grows with the logarithm of its count, and
    languages weigh the same in all.
    """
    worth = F.log("n") + 1
    totals = {r.label: r.total for r in counts.groupBy("label").agg(F.sum(worth).alias("total")).collect()}
    languages, rng = sorted(totals), np.random.default_rng(seed)
    model = LanguageModel(languages, GatedLayer(hidden, rng), GatedLayer(hidden, rng), np.zeros((2 * hidden + 1, len(languages)), np.float32))
    if not languages:
        return model
    n_words = counts.count()
    balance = np.array([n_words / (len(languages) * totals[k]) for k in languages])
    place = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])[F.col("label")]
    words = counts.select("word", place.alias("label"), worth.alias("worth"))

    def columns(word, label, value) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        label = np.array(label, np.int64)
        return list(map(bytes, word)), label, np.array(value) * balance[label]

    frequent = counts.orderBy(F.desc("n"), "word", "label").limit(FREQUENT).select("word", place.alias("label"), worth.alias("worth")).collect()
    training, frequent = Training(model), columns(*zip(*frequent))
    while training.steps < steps:
        for batch in in_batches(*frequent, rng):
            training.step(*batch, 0.02 * max(1 - training.steps / steps, 0) + 0.001)
    start = training.model

    def improve(batches: Iterator) -> Iterator:
        own, seen, waiting = Training(start), 0, []

        def learn() -> None:
            table = pa.Table.from_batches(waiting)
            for batch in in_batches(*columns(*(c.to_pylist() for c in table.columns)), np.random.default_rng(seen)):
                own.step(*batch, RATE)

        for batch in batches:
            waiting.append(batch)
            seen += len(batch)
            if sum(map(len, waiting)) >= LEARNT_AT_ONCE:
                learn()
                waiting.clear()
        if waiting:
            learn()
        if seen:
            flat = np.concatenate([w.ravel() for w in own.model.weights()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], ["i", "w", "n"])
        waiting.clear()
        release_memory()

    copies = words.mapInArrow(improve, "i long, w double, n long").groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w"))
    mean = np.array([r.w for r in sorted(copies.collect(), key=lambda r: r.i)], np.float32)  # one row per weight
    model = deepcopy(start)
    for w, values in zip(model.weights(), np.split(mean, np.cumsum([w.size for w in model.weights()])[:-1])):
        w[:] = values.reshape(w.shape)
    return model


def fit_language_model(rows: DataFrame, text: Column, lang: Column) -> LanguageModel:
    """Trains on every word of all texts that have a language."""
    return train_network(rows.sparkSession.read.parquet(count_labelled_words(rows, text, lang)))


def score_levels(rows: DataFrame, text: Column, model: LanguageModel) -> DataFrame:
    """How many texts reach which score, by their number of words and whether they have a language at all.

    Texts without one are counted too: to leave them out, Spark would read every text twice, in two workers per task.
    """
    words = F.least(F.size(F.split(text, r"\s+")), F.lit(ENOUGH_WORDS))
    found = rows.select(words.alias("words"), predict_language(text, model).alias("found"))
    return found.groupBy("words", (F.col("found.lang") != UNKNOWN).alias("known"), F.floor(F.col("found.score") * LEVELS).alias("level")).count()


def fit_with_least_score(rows: DataFrame, text: Column, lang: Column) -> tuple[LanguageModel, float]:
    """A model, and the score below which a text is in none of its languages.

    That is a tenth less than 99 of 100 labelled texts reach which the model hasn't seen: a third of
    all, chosen by a digest; the model learns from all others. With a single language every score is 1, so nothing can be told apart.
    """
    unseen = F.pmod(F.xxhash64(text), F.lit(3)) == 0
    model = fit_language_model(rows.where(~unseen), text, lang)
    if not model.languages:
        return model, 0.0
    scores = [r for r in score_levels(rows.where(unseen & lang.isNotNull()), text, model).collect() if r.known]
    enough = max((r.words for r in scores), default=0)
    known = sorted((r.level, r["count"]) for r in scores if r.words == enough)
    if not known:
        return model, 0.0
    levels, texts = map(np.array, zip(*known))
    return model, 0.9 * float(levels[np.searchsorted(np.cumsum(texts), 0.01 * texts.sum())]) / LEVELS


def is_known(text: Column, found: Column, model: LanguageModel, least: float) -> Column:
    """Whether a text with the prediction ``found`` reads like one of the model's languages.

    The fewer words, the more a score varies, so short texts are measured against less, down to chance.
    """
    chance = 1 / max(len(model.languages), 1)
    worth = F.least(F.lit(1.0), F.sqrt(F.size(F.split(text, r"\s+")) / ENOUGH_WORDS))
    return (found["lang"] != UNKNOWN) & (found["score"] >= chance + max(least - chance, 0.0) * worth - 1e-6)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score) for each text: the likeliest language and its mean probability over all bytes.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if
    the model has learnt no language.
    """
    name = hashlib.sha256(b"".join(w.tobytes() for w in model.weights())).hexdigest()

    @F.arrow_udf("struct<lang: string, score: double>")
    def label(texts: pa.Array) -> pa.Array:
        known = kept_in_worker(f"language {name}", lambda: WordSums(model.word_sums, len(model.languages)))
        _, sums = known.of(as_bytes(texts))
        share = sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)
        return pa.StructArray.from_arrays([pa.array([model.languages[k] for k in share.argmax(1)], pa.string()), pa.array(np.minimum(share.max(1), 1.0))], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    return F.when(text.rlike(r"\p{L}"), label(text)).otherwise(nothing)
