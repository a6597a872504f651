"""Ranked search for words, exact, by best positions in lists that are ordered by impact.

A word's impact on a document grows with the word's rarity and with its share of the
document. Documents are divided among tasks, and a task searches its own in shards:

1. For every word there is a list of the documents that have it, the largest impact first.
   The lists of a query's words are read from the top side by side.
2. A document met for the first time is scored at once, by direct access to its places in all lists.
3. Every list has a best position: all places up to it have been seen, by reading or by direct access.
   A document not seen yet lies beyond all best positions, so the impacts there add up to a bound on
   its score. It is lower than the bound at the places read last. The search ends when it is
   strictly below the k-th best score, so that ties are never lost.

The best scores of one shard are the start for the next, and the tasks' best are merged by Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import as_bytes, release_memory
from tablewright.session import work_path

#: A-Z in lower case, digits and everything beyond ASCII as they are, all other bytes a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries answered in one pass over the documents; their words are sent to every task.
QUERIES_AT_ONCE = 20_000
#: Words of documents, each counted once, that one shard holds (about 50 bytes each).
SHARD_POSTINGS = 2_000_000
#: Places of each list that are read first; then twice as many, and so on.
FIRST_READ = 32
#: Stands for a missing id, before all others.
NO_ID = np.iinfo(np.int64).min


def terms_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each begin to its end, one range after the other."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


class Shard:
    """Impact lists of some documents: postings by document, and their order by term and impact."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids, self.ends, self.terms, self.impacts = ids, ends, terms, impacts
        self.begins = np.concatenate([[0], ends[:-1]])
        self.owners = np.repeat(np.arange(len(ids)), ends - self.begins)
        self.order = np.lexsort((-impacts, terms))
        self.place = np.empty(len(terms), np.int64)
        self.place[self.order] = np.arange(len(terms))
        self.lists = np.searchsorted(terms[self.order], np.arange(n_terms + 1))
        self.seen, self.wanted = np.zeros(len(terms), bool), np.zeros(n_terms, bool)

    def best(self, query: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids for the terms of a query, among those given and this shard's documents."""
        begins, ends = self.lists[query], self.lists[query + 1]
        query, begins, ends = (a[begins < ends] for a in (query, begins, ends))
        self.wanted[query] = True
        scored = np.zeros(len(self.ids), bool)
        positions, read, size = begins.copy(), 0, FIRST_READ  # positions: the first place of each list not seen yet
        while (positions < ends).any():
            places = ranges(np.minimum(begins + read, ends), np.minimum(begins + read + size, ends))
            docs = np.unique(self.owners[self.order[places]])
            docs = docs[~scored[docs]]
            if len(docs):
                scored[docs] = True
                postings = ranges(self.begins[docs], self.ends[docs])
                wanted = self.wanted[self.terms[postings]]
                sizes = self.ends[docs] - self.begins[docs]
                found = np.add.reduceat(np.where(wanted, self.impacts[postings], 0), np.cumsum(sizes) - sizes)
                self.seen[self.place[postings[wanted]]] = True
                if len(scores) == k:
                    docs, found = docs[found >= scores[-1]], found[found >= scores[-1]]
                scores, ids = np.concatenate([scores, found[found > 0]]), np.concatenate([ids, self.ids[docs[found > 0]]])
                top = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[top], ids[top]
            read, size = read + size, 2 * size
            bound = 0
            for i in np.flatnonzero(positions < ends).tolist():
                unseen = self.seen[positions[i]:ends[i]].argmin()
                positions[i] = positions[i] + unseen if not self.seen[positions[i] + unseen] else ends[i]
                if positions[i] < ends[i]:
                    bound += int(self.impacts[self.order[max(positions[i] - 1, begins[i])]])
            if len(scores) == k and bound < scores[-1]:
                break
        self.wanted[query] = False
        self.seen[ranges(begins, ends)] = False
        return scores, ids


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Consecutive batches whose lists of terms have about ``SHARD_POSTINGS`` entries together."""
    part, size = [], 0
    for batch in batches:
        part.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= SHARD_POSTINGS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _search(docs: DataFrame, queries: list[tuple[int, bytes]], k: int) -> DataFrame:
    """(query, doc_id, score): each task's best documents (id, text) for the numbered queries."""
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "best_position")
    words = [sorted(set(terms_of(text))) for _, text in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    known = spark.sparkContext.broadcast(numbers)

    def count(batches: Iterator) -> Iterator:
        for batch in batches:
            totals, ends, terms, times = [], [0], [], []
            for text in as_bytes(batch.column("text")):
                found = Counter(map(known.value.get, terms_of(text)))
                totals.append(found.total())
                found.pop(None, None)
                terms.extend(found.keys())
                times.extend(found.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), *lists], ["id", "n", "terms", "times"])

    docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>").write.parquet(folder)
    counted = spark.read.parquet(folder).where("n > 0")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    asked = [(number, np.array([numbers[w] for w in own if weights[numbers[w]] > 0], np.int64)) for (number, _), own in zip(queries, words)]
    asked = spark.sparkContext.broadcast((weights, asked))

    def shard_of(batches: list[pa.RecordBatch]) -> Shard:
        table = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: table.column(name).chunk(0)
        terms, times = (column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
        sizes = column("terms").value_lengths().to_numpy()
        length = np.repeat(10 + 90 * column("n").to_numpy() * n_docs // n_terms, sizes)
        impacts = asked.value[0][terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
        return Shard(column("id").fill_null(NO_ID).to_numpy(), np.cumsum(sizes), terms, impacts, len(asked.value[0]))

    def search(batches: Iterator) -> Iterator:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked.value[1]]
        for part in shards(batches):
            shard = shard_of(part)
            best = [shard.best(query, k, *found) for (_, query), found in zip(asked.value[1], best)]
        for (number, _), (scores, ids) in zip(asked.value[1], best):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])
        release_memory()

    return counted.where("size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(query id, rank, doc_id, score): the ``k`` documents with the highest scores for each row of ``queries``.

    Fewer are returned if fewer have one of the query's words with a weight above 0. Equal scores are
    ranked by ascending id, a missing id first. NULL and texts without words match
    nothing. Repeated documents and repeated queries count as rows of their own. Other columns are ignored.
    """
    spark, found = docs.sparkSession, []
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = enumerate(queries.select(query_id_col, F.col(query_text_col).cast("string")).toLocalIterator())
    schema = f"query long, query_id {queries.schema[query_id_col].dataType.simpleString()}"
    while part := list(islice(asked, QUERIES_AT_ONCE)):
        names = spark.createDataFrame([(number, q[0]) for number, q in part], schema)
        found.append(_search(rows, [(number, (q[1] or "").encode()) for number, q in part], k).join(F.broadcast(names), "query"))
    if not found:
        found = [spark.createDataFrame([], f"{schema}, doc_id long, score long")]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query_id").alias(query_id_col), "rank", F.col("doc_id").alias(id_col), "score")
