"""Exact top-k search by inner product, pruned by vector length.

Vectors are turned into integers first, so scores are exact. Candidates are processed by
descending length. They are rotated into the directions in which the vectors vary
most (from the eigenvectors of the summed outer products), and the score is built up from
the leading part of the rotated coordinates. By the Cauchy-Schwarz inequality the
rest adds at most the product of the two remaining lengths. A candidate whose bound stays
below a query's k-th best score is dropped, and once the product of whole lengths
does, so are all shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that one task searches for at a time, and candidates scored at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 1024
#: Vectors that meet in one task: rows of a chunk, and queries of a block.
CHUNK_ROWS, BLOCK_QUERIES = 50_000, 4_000


def as_integers(vector: Column, scale: int = 64) -> Column:
    """Components as floor(scale * x); NULL for a vector that is NULL or has a NULL or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def largest_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query row the ``k`` largest exact products, ties to the smaller id, as (query row, id, score)."""
    dims = queries.shape[1]
    largest = max((np.abs(x).max(initial=0) for x in (queries, vectors)))
    kind = np.float64 if dims * float(largest) ** 2 < 2 ** 53 else np.int64  # exact either way
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    order = np.lexsort((ids, -lengths))
    ids, lengths, vectors = ids[order], lengths[order], vectors[order].astype(np.float64)
    _, axes = np.linalg.eigh(vectors.T @ vectors) if dims else (None, np.zeros((0, 0)))
    axes = axes[:, ::-1]
    lead = -(-dims // 4)
    turned, turned_queries = vectors @ axes, queries.astype(np.float64) @ axes
    rest = np.sqrt((turned[:, lead:] ** 2).sum(1))
    found = []
    for first in range(0, len(queries), QUERY_BLOCK):
        block = slice(first, first + QUERY_BLOCK)
        own, turned_block = queries[block].astype(kind), turned_queries[block]
        own_lengths = np.sqrt((turned_block ** 2).sum(1))
        own_rest = np.sqrt((turned_block[:, lead:] ** 2).sum(1))
        least = np.full(len(own), -np.inf)  # each query's k-th best score so far
        best = [np.empty(0, np.int64)] * 3
        for start in range(0, len(ids), CANDIDATE_BLOCK):
            part = slice(start, start + CANDIDATE_BLOCK)
            margin = 1e-6 * (1 + own_lengths * lengths[start])  # for rounding in the rotation
            active = np.flatnonzero(own_lengths * lengths[start] + margin >= least)
            if not len(active):
                break
            bound = turned_block[active, :lead] @ turned[part, :lead].T + np.outer(own_rest[active], rest[part])
            possible = bound + margin[active, None] >= least[active, None]
            rows, columns = np.flatnonzero(possible.any(1)), np.flatnonzero(possible.any(0))
            if not len(rows):
                continue
            rows = active[rows]
            names = ids[part][columns]
            scores = own[rows] @ vectors[part][columns].astype(kind).T
            other = names[None, :] != query_ids[block][rows][:, None]
            seen = np.where(other, scores, -np.inf) if kind is np.float64 else np.where(other, scores, np.iinfo(np.int64).min)
            if seen.shape[1] > k:
                bar = np.maximum(least[rows], np.partition(seen, -k, axis=1)[:, -k])
            else:
                bar = least[rows]
            i, j = np.nonzero(other & (scores >= bar[:, None]))
            merged = [np.concatenate(pair) for pair in zip(best, (rows[i], names[j], scores[i, j].astype(np.int64)))]
            order = np.lexsort((merged[1], -merged[2], merged[0]))
            merged = [x[order] for x in merged]
            begins = np.searchsorted(merged[0], np.arange(len(own)))
            rank = np.arange(len(order)) - begins[merged[0]]
            best = [x[rank < k] for x in merged]
            last = rank[rank < k] == k - 1
            least[best[0][last]] = best[2][last]
        found.append((best[0] + first, best[1], best[2]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of every query row with rows of another id: (query_id, rank, id, score).

    Queries and candidates meet in blocks of bounded size, whatever their number; each
    pair of blocks gives ``k`` rows per query at most, which are merged. Vectors of
    different dimension aren't compared. Rows that share an id are each a candidate for
    others; equal query rows are searched for once. Vectors that are NULL or hold NULL or
    non-finite components take no part, nor do rows without an id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), as_integers(F.col(vector_col)).alias("v"), is_query.alias("asks"))
    rows = rows.where("id is not null and v is not null").withColumn("dims", F.size("v"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    chunks, blocks = -(-n_rows // CHUNK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = F.xxhash64("id", "v")
    asked = (rows.where("asks").select("id", "v", "dims").distinct()
             .select("id", "v", "dims", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(chunks).alias("chunk")))
    spread = F.pmod(F.xxhash64("id", "v", F.monotonically_increasing_id()), F.lit(chunks)).cast("int")
    offered = rows.select("id", "v", "dims", spread.alias("chunk")).select("*", every(blocks).alias("block"))

    def search(left, right):
        import pyarrow as pa

        matrix = lambda t: np.array(t.column("v").combine_chunks().flatten(), np.int64).reshape(t.num_rows, -1) if t.num_rows else np.zeros((0, 0), np.int64)
        names = ["query_key", "query_id", "id", "score"]
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        if not left.num_rows or not right.num_rows:
            return pa.Table.from_arrays([pa.array([], t) for t in kinds], names)
        queries, ids = matrix(left), left.column("id").to_numpy()
        row, found, score = largest_products(ids, queries, right.column("id").to_numpy(), matrix(right), k)
        keys = [q.tobytes() for q in queries]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(([keys[r] for r in row], ids[row], found, score), kinds)], names)

    keys = ["dims", "block", "chunk"]
    near = asked.groupBy(keys).cogroup(offered.groupBy(keys)).applyInArrow(search, "query_key binary, query_id long, id long, score long")
    ranked = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "id")
    best = near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
