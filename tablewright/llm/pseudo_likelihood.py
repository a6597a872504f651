"""Scores documents by how well each word is predicted from the words on both sides.

All distinct words are counted exactly, in a table that grows with the corpus. The most frequent are
classes of their own, the others share classes with words of similar frequency, down to
one class for the rarest. A network with one hidden layer sees the classes of the neighbours in a
window, the word itself masked, and gives the probabilities of its class; within the
class, the word's own count decides. Only frequent words are known to every worker; rare ones
are joined to the table of counts.
A document's pseudo-likelihood is the sum of the log-probabilities of all its words.

The network is trained in rounds on all documents: every task improves a copy of the weights on its own
documents, and Spark averages the copies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, repeat

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tokens import as_bytes, slices
from tablewright.session import work_path

#: Most words that every worker knows; classes of one word, and shared ones (the last for all words beyond those known).
KNOWN, OWN_CLASS, SHARED = 65_536, 128, 128
CLASSES = OWN_CLASS + SHARED
SIDE, HIDDEN = 2, 16
OFFSETS = [*range(-SIDE, 0), *range(1, SIDE + 1)]
#: Words scored at once; keeps the probabilities of a batch in the processor's cache.
BATCH = 512
#: Logits up to this size need no shift before they are exponentiated in single precision.
LARGEST_LOGIT = 80
#: Distinct words counted in a worker before the counts are handed to Spark.
COUNTED_AT_ONCE = 200_000


def words_of(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts, and the number of words of each."""
    split = [t.lower().split() for t in texts]
    return list(chain.from_iterable(split)), np.array([len(words) for words in split], np.int64)


class Places(dict):
    """The place of each known word; all others have the place after the last."""

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.get, words, repeat(len(self))), np.int64, len(words))


@dataclass
class WindowModel:
    """Class and log-probability within it for each place, and the network's weights as one vector.

    ``rare`` is the smoothed total of the words that aren't known, whose counts are in the table ``counts``.
    """

    places: Places
    class_of: np.ndarray
    within: np.ndarray
    weights: np.ndarray
    rare: float
    counts: str = ""

    def to_train(self) -> WindowModel:
        """The model with weights of its own.

        ``astype`` gives them NumPy's own data type. Arrays that Spark sends to a worker have an equal one, with which
        ``subtract.at`` is several times slower.
        """
        return replace(self, weights=self.weights.astype(np.float32))

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Input weights, a row per offset and class (the last class stands for the edge of a text), and output weights, the constants last."""
        inputs = len(OFFSETS) * (CLASSES + 1) * HIDDEN
        return self.weights[:inputs].reshape(-1, HIDDEN), self.weights[inputs:].reshape(HIDDEN + 1, CLASSES)

    def windows(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of every word, and the rows of input weights for its neighbours (offset by word)."""
        places = np.arange(len(words)) + SIDE * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        padded = np.full(len(words) + SIDE * (len(sizes) + 1), CLASSES)
        padded[places] = own = self.class_of[words]
        return own, np.stack([padded[places + o] + i * (CLASSES + 1) for i, o in enumerate(OFFSETS)])

    def logits(self, around: np.ndarray, room: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer, with a last column of ones for the constants, and the classes' logits, from the neighbours alone.

        The logits are written into ``room`` if it is given; new memory for every block costs more than the product.
        """
        inputs, output = self.parts()
        hidden = np.ones((around.shape[1], HIDDEN + 1), np.float32)
        np.tanh(inputs.take(around, 0).sum(0), out=hidden[:, :-1])
        logits = np.matmul(hidden, output, out=None if room is None else room[:len(hidden)])
        if np.abs(output).sum(0).max() > LARGEST_LOGIT:
            logits -= logits.max(1, keepdims=True)
        return hidden, logits

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """The number of words of each text and the sum of their log-probabilities, then the text
        and the word wherever a word isn't known: its probability within its class is still to be added.
        """
        counts, sums, owners, rare, before = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)], [], 0
        room, ones = np.empty((BATCH, CLASSES), np.float32), np.ones(CLASSES, np.float32)
        for part in slices(texts):
            found, sizes = words_of(part)
            words = self.places.of(found)
            own, around = self.windows(words, sizes)
            logs = self.within[words].astype(np.float64)
            for first in range(0, len(words), BATCH):
                block = slice(first, first + BATCH)
                logits = self.logits(around[:, block], room)[1]
                logs[block] += logits[np.arange(len(logits)), own[block]]
                logs[block] -= np.log(np.exp(logits, out=logits) @ ones)
            total = np.concatenate([[0.0], np.cumsum(logs)])
            ends = np.cumsum(sizes)
            counts.append(sizes)
            sums.append(total[ends] - total[ends - sizes])
            unknown = np.flatnonzero(words == len(self.places))
            owners.append(before + np.repeat(np.arange(len(part)), sizes)[unknown])
            rare += [found[i] for i in unknown]
            before += len(part)
        return np.concatenate(counts), np.concatenate(sums), np.concatenate(owners), rare

    def train(self, words: np.ndarray, sizes: np.ndarray, rate: float) -> None:
        """One pass of gradient steps over the words, in an order fixed by their number."""
        own, around = self.windows(words, sizes)
        inputs, output = self.parts()
        cells, places = inputs.reshape(-1), np.arange(inputs.size).reshape(inputs.shape)
        room, ones = np.empty((256, CLASSES), np.float32), np.ones(CLASSES, np.float32)
        around = np.ascontiguousarray(around.T)  # a word's neighbours side by side, as words are taken in random order
        order = np.random.default_rng(len(words)).permutation(len(words))
        for first in range(0, len(order), 256):
            block = order[first:first + 256]
            near = np.ascontiguousarray(around.take(block, 0).T)
            hidden, error = self.logits(near, room)
            np.exp(error, out=error)
            total = error @ ones
            error[np.arange(len(block)), own[block]] -= total
            total = total[:, None]
            # The errors are still to be divided by the totals, which is done on the narrow side of each product.
            back = (error @ output[:-1].T) * ((1 - hidden[:, :-1] ** 2) * (rate / 16 / total))
            change = (hidden / total).T @ error
            output[:-1] -= rate / 256 * change[:-1]
            output[-1] -= rate / len(block) * change[-1]
            np.subtract.at(cells, places.take(near, 0).ravel(), np.concatenate([back.ravel()] * len(near)))


def count_words(docs: DataFrame, text_col: str) -> str:
    """Writes a table (word, n) of how often each word occurs in all texts, and returns its path."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        found = Counter()
        for batch in batches:
            for part in slices(as_bytes(batch.column(0))):
                found.update(words_of(part)[0])
                if len(found) >= COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    path = work_path(docs.sparkSession, "word_counts")
    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word binary, n long")
    counts.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    return path


def frequent_words(counts: DataFrame, known: int) -> tuple[dict[bytes, int], int, int]:
    """Counts of the most frequent words (at most ``known``), then the number of other words and their total.

    Words whose counts are within a few per cent of each other are taken or left together.
    """
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    room, lowest, others = known, None, []
    for r in sorted(levels, key=lambda r: -r.level):
        if others or r.words > room:
            others.append(r)
        else:
            room, lowest = room - r.words, r.level
    found = {} if lowest is None else {bytes(r.word): r.n for r in counts.where(level >= lowest).collect()}
    return found, sum(r.words for r in others), sum(r.n for r in others)


def first_model(frequent: dict[bytes, int], others: int = 0, others_total: int = 0, seed: int = 3) -> WindowModel:
    """Classes and probabilities within them from the counts; a network that predicts class frequencies.

    Shared classes hold neighbours in the order of frequency and have about equal totals.
    """
    order = sorted(frequent, key=lambda w: (-frequent[w], w))
    n = np.array([frequent[w] for w in order], float)
    class_of = np.append(np.minimum(np.arange(len(n)), OWN_CLASS), CLASSES - 1)
    shared = n[OWN_CLASS:]
    class_of[OWN_CLASS:-1] += ((np.cumsum(shared) - shared) / max(shared.sum(), 1) * (SHARED - 1)).astype(int)
    rare = others_total + 0.5 * (others + 1)  # half an occurrence more for each, and for a word never seen
    totals = np.bincount(class_of, np.append(n, rare), CLASSES)
    weights = np.random.default_rng(seed).normal(0, 0.1, len(OFFSETS) * (CLASSES + 1) * HIDDEN + HIDDEN * CLASSES + CLASSES)
    weights[-CLASSES:] = np.log(np.maximum(totals, 1e-9) / totals.sum())
    within = np.log(np.append(n, rare) / totals[class_of]).astype(np.float32)
    return WindowModel(Places(zip(order, range(len(order)))), class_of, within, weights.astype(np.float32), rare)


def train_window_model(docs: DataFrame, text_col: str = "text", one_in: int = 1, rounds: int = 3, known: int = KNOWN) -> WindowModel:
    """Counts all texts, then trains on them, each once a round.

    With ``one_in`` above 1 only one in so many documents is trained on, chosen by a digest of the text.
    """
    counts = count_words(docs, text_col)
    model = replace(first_model(*frequent_words(docs.sparkSession.read.parquet(counts), known)), counts=counts)
    text = F.col(text_col).cast("string")
    chosen = docs.select(text.alias("text"))
    if one_in > 1:
        chosen = chosen.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)
    for step in range(rounds):
        rate = 0.5 / (1 + step)

        def improve(batches: Iterator, start=model, rate=rate) -> Iterator:
            import pyarrow as pa

            own, seen = start.to_train(), 0
            for batch in batches:
                for part in slices(as_bytes(batch.column(0)), 400_000):
                    words, sizes = words_of(part)
                    own.train(own.places.of(words), sizes, rate)
                    seen += len(words)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own.weights))), pa.array(own.weights.astype(float) * seen), pa.array(np.full(len(own.weights), seen))], ["i", "w", "n"])

        copies = chosen.mapInArrow(improve, "i long, w double, n long").groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w"))
        weights = model.weights.copy()
        for r in copies.collect():  # one row per weight
            weights[r.i] = r.w
        model = replace(model, weights=weights)
    return model


def score_documents(docs: DataFrame, model: WindowModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, log_prob, mean_log_prob) per row of ``docs``; without words the sum is 0 and the mean NULL."""
    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            n, sums, owners, rare = model.score(as_bytes(batch.column("text")))
            rows, none = np.arange(row, row + len(n)), len(rare)
            row += len(n)
            # No word begins with a space, so a document's own row meets no count, and these rows are spread evenly.
            words = [b" %d" % r for r in rows] + rare
            ids = pa.concat_arrays([batch.column("id"), pa.nulls(none, batch.column("id").type)])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([rows, rows[owners]])), ids, pa.concat_arrays([pa.array(n, pa.int64()), pa.nulls(none, pa.int64())]),
                pa.concat_arrays([pa.array(sums, pa.float64()), pa.nulls(none, pa.float64())]), pa.array(words, pa.binary()),
            ], ["row", "id", "n_tokens", "log_prob", "word"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = rows.mapInArrow(score, f"row long, id {kind}, n_tokens long, log_prob double, word binary")
    rare = F.log((F.coalesce("n", F.lit(0)) + 0.5) / model.rare)
    scored = scored.join(docs.sparkSession.read.parquet(model.counts), "word", "left").groupBy("row").agg(
        F.first("id", True).alias("id"), F.sum("n_tokens").alias("n_tokens"), F.sum(F.coalesce("log_prob", rare)).alias("log_prob")).drop("row")
    return scored.withColumn("mean_log_prob", F.expr("try_divide(log_prob, n_tokens)")).withColumnRenamed("id", id_col)
