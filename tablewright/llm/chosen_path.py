"""Near duplicates by chosen paths: a randomised join of similar sets of word shingles.

Every set has minwise tokens, each the smallest of its shingles under one of many orders; two sets
have the same token as often as they are similar.

1. A tree divides the documents by one of their tokens. A node with many documents branches again,
   by several tokens that its path chooses, so a similar pair survives in one of the children
   though it may part in others. A node stops branching when it is small, or when its documents
   are so alike that branching hardly divides them.
2. Within a node, documents are compared with each other: first by all their tokens, which rules
   out most chance meetings, then by their full sets.
3. Independent trees are grown until a pair at the limit is missed with no more than a given chance.

Equal sets count as one point, so exact copies meet without any comparison. Nodes of different trees
with the same smallest point are compared at once. A link is reported only if the full sets confirm it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.jaccard_join import BROADCAST_ROWS, REGION_POINTS, connected, links_within, point_of
from tablewright.llm.shingles import shingle_sets
from tablewright.llm.tokens import as_bytes, release_memory
from tablewright.session import work_path

#: Points up to which a node is compared without branching, and the share of its parent that a node must have lost to branch on.
NODE_POINTS, SHRINKS = 1_000, 0.2
#: Tokens that a set has for branching below the roots of the trees.
INNER_TOKENS = 32
#: Most bits of the filter for documents whose sets are compared. With more such documents, some sets are read needlessly.
MOST_BITS = 1 << 27
#: Shingles whose orders are computed at once.
AT_ONCE = 1 << 16


def trees_for(least: float, missed: float) -> tuple[int, int]:
    """The number of trees and of branches per node, so that a pair at the limit is missed with at most this chance."""
    branches, survives = int(1 / least) + 1, 1.0
    for _ in range(200):  # the chance that a pair still shares a node below any number of branchings
        survives = 1 - (1 - least * survives) ** branches
    return max(1, math.ceil(math.log(missed) / math.log(max(1 - least * survives, 1e-300)))), branches


def equal_tokens(tokens: int, least: float, missed: float) -> int:
    """How many of its tokens a pair at the limit shares, but for a chance of ``missed``."""
    below = 0.0
    for m in range(tokens):
        below += math.comb(tokens, m) * least ** m * (1 - least) ** (tokens - m)
        if below > missed:
            return m
    return tokens


def minwise_tokens(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest shingle under each order; an order is a multiplication by an odd number."""
    smallest = np.full(len(orders), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), AT_ONCE):
        np.minimum(smallest, np.multiply.outer(orders, shingles[i:i + AT_ONCE]).min(1), out=smallest)
    return smallest


def with_partner(sketches: np.ndarray, enough: int) -> np.ndarray:
    """Which rows equal another row in at least ``enough`` places."""
    found = np.zeros(len(sketches), bool)
    for i in range(len(sketches)):
        if not found[i]:
            close = (sketches == sketches[i]).sum(1) >= enough
            if close.sum() > 1:
                found |= close
    return found


def id_filter(ids: DataFrame) -> tuple[np.ndarray, Column]:
    """Marks for the column ``id`` of ``ids``, and the bit that a row's id has among them. Other ids may be marked too."""
    bits = min(MOST_BITS, 1 << max(10, (16 * ids.count()).bit_length()))
    bit = F.pmod(F.xxhash64("id"), F.lit(bits))
    words = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).toArrow()
    marks = np.zeros(bits // 32, np.int64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return marks.astype(np.uint32), bit


def _nodes(points: DataFrame, trees: int, branches: int, folder: str) -> DataFrame:
    """(pivot, point) for the documents of each node that is to be compared; the pivot is its smallest point."""
    spark, finished, level = points.sparkSession, [], 0
    roots = points.select("point", F.posexplode(F.slice("tokens", 1, trees)).alias("tree", "token"))
    rows = roots.select(F.xxhash64("tree", "token").alias("path"), "point", F.lit(None).cast("long").alias("parent"))
    while True:
        # Both sides of the join are tables, so that Spark can split a path with very many points.
        rows.write.parquet(f"{folder}/paths{level}")
        rows = spark.read.parquet(f"{folder}/paths{level}")
        sizes = rows.groupBy("path").agg(F.count("*").alias("n"), F.min("point").alias("pivot"), F.max("point").alias("last"), F.max("parent").alias("parent"))
        stops = (F.col("n") <= NODE_POINTS) | F.coalesce(F.col("n") > (1 - SHRINKS) * F.col("parent"), F.lit(False))
        sizes.where("pivot != last").select("path", "n", "pivot", stops.alias("stops")).write.parquet(f"{folder}/sizes{level}")
        sizes = spark.read.parquet(f"{folder}/sizes{level}")
        finished.append(rows.join(sizes.where("stops").select("path", "pivot"), "path").select("pivot", "point"))
        large = sizes.where("not stops").select("path", "n")
        branching = large.agg(F.sum("n")).first()[0]
        if not branching:
            return reduce(DataFrame.union, finished).distinct()
        # The path chooses neighbouring tokens from those that no root uses.
        chosen = F.explode(F.sequence(F.lit(0), F.lit(branches - 1))).alias("branch")
        rows = rows.drop("parent").join(F.broadcast(large), "path").select("path", "point", "n")  # NODE_POINTS rows share one of these
        rows = F.broadcast(rows) if branching <= BROADCAST_ROWS else rows  # then the tokens stay where they are
        place = F.pmod(F.xxhash64("path") + F.col("branch"), F.lit(INNER_TOKENS)).cast("int") + trees
        rows = rows.join(points.select("point", "tokens"), "point").select("*", chosen)
        rows = rows.select(F.xxhash64("path", place, F.get("tokens", place)).alias("path"), "point", F.col("n").alias("parent"))
        level += 1


def _worth_comparing(nodes: DataFrame, points: DataFrame, enough: int) -> DataFrame:
    """Nodes (pivot, point) without the points that share too few tokens with all others; large nodes stay as they are."""
    def sift(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(table), -1)
        return table.select(["pivot", "point"]).filter(pa.array(with_partner(sketches, enough)))

    large = nodes.groupBy("pivot").agg(F.count("*").alias("n")).where(F.col("n") > REGION_POINTS).select("pivot")
    small = nodes.join(large, "pivot", "left_anti").join(points.select("point", "sketch"), "point")
    return small.groupBy("pivot").applyInArrow(sift, "pivot long, point long").union(nodes.join(large, "pivot", "left_semi"))


def near_duplicate_sets(docs: DataFrame, least: float = 0.85, words: int = 3, missed: float = 1e-9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) per row of ``docs``: documents linked by a similarity of ``least`` or more.

    A document's set holds its runs of ``words`` words. ``component_id`` is the smallest id that
    links lead to, and ``kept`` tells whether it is the document's own. ``missed`` is the chance
    that two sets just at the limit aren't compared; more similar ones are missed more rarely.

    Texts that are NULL or without words are linked with nothing and keep their own id. A row
    without an id isn't compared; it gets the component of an equal text, if one has an id, and is
    kept if none has. Repeated rows are returned as often as they occur. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "chosen_path")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    trees, branches = trees_for(least, missed)
    orders = np.random.default_rng(7).integers(1, 1 << 63, trees + INNER_TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)

    def describe(batches: Iterator) -> Iterator:
        for batch in batches:
            sets = list(shingle_sets(as_bytes(batch.column("text")), words))
            tokens = np.stack([minwise_tokens(s, orders) for s in sets]) if sets else np.zeros((0, len(orders)), np.uint64)
            sketches = [row.tobytes() for row in (tokens >> np.uint64(13)).astype(np.uint8)]
            tokens = pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, len(orders), dtype=np.int32), tokens.view(np.int64).ravel())
            columns = [batch.column("id"), pa.array([point_of(s, least) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), tokens, pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "point", "n", "tokens", "sketch"])
        release_memory()

    rows.mapInArrow(describe, "id long, point long, n long, tokens array<long>, sketch binary").write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    first = described.where("n > 0 and id is not null").groupBy("point").agg(F.min("id").alias("id"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch"))
    first.write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    _nodes(points, trees, branches, folder).write.parquet(f"{folder}/nodes")
    nodes = _worth_comparing(spark.read.parquet(f"{folder}/nodes"), points, equal_tokens(len(orders), least, missed))
    nodes.write.parquet(f"{folder}/compared")
    nodes = spark.read.parquet(f"{folder}/compared")

    marks, bit = id_filter(points.join(nodes.select("point").distinct(), "point", "left_semi").select("id"))
    marks = spark.sparkContext.broadcast(marks)

    def read_sets(batches: Iterator) -> Iterator:
        for batch in batches:
            at = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((marks.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1))
            sets = list(shingle_sets(as_bytes(batch.column("text")), words))
            yield pa.RecordBatch.from_arrays([pa.array([point_of(s, least) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["point", "shingles"])
        release_memory()

    sets = rows.where("id is not null").select(bit.alias("bit"), "text").mapInArrow(read_sets, "point long, shingles binary")
    links_within(nodes, sets, least, folder).write.parquet(f"{folder}/links")

    components = connected(spark.read.parquet(f"{folder}/links"), f"{folder}/components")
    components = points.select("point", "id").join(components, "point", "left").withColumn("component", F.coalesce("component", "point"))
    components.write.parquet(f"{folder}/linked")
    components = spark.read.parquet(f"{folder}/linked")
    components.groupBy("component").agg(F.min("id").alias("component_id")).write.parquet(f"{folder}/smallest")
    components.join(spark.read.parquet(f"{folder}/smallest"), "component").select("point", "component_id").write.parquet(f"{folder}/placed")
    result = described.select("id", "point", "n").join(spark.read.parquet(f"{folder}/placed"), "point", "left")
    result = result.select("id", "n", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
