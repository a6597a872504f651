"""Exact Jaccard join of documents by their word shingles, as a join in a metric space.

One minus the Jaccard similarity is a metric. Documents that are to be linked lie within
``1 - least`` of each other, and pivots keep the rest apart:

1. Documents with equal sets are one point. Shingles have a common order, rare ones first. The
   first shingles of a set, so many that two linked sets must share one of them, are the window in
   which a document may have partners. Of all points with a certain shingle in their
   window, the smallest is the pivot, and the others join its region. A document close to
   several pivots is copied to the region of each, so linked documents meet in one.
   Every set also has its distances to fixed pivots, each a part of all possible shingles: the
   number of its own shingles in that part. Two sets differ at least by the sum of the differences
   of these numbers, which rules out most chance meetings before any set is sent.
2. Within a region, exact distances from a pivot link the points around it, and by the triangle
   inequality points whose distances to a pivot differ by more than the limit can't be
   linked. New pivots are taken from points not yet connected, until none is left. So a
   group of copies takes a few pivots, not all its pairs.
3. A region too large for one task is divided by its pivot: points linked to it need no
   comparison with each other, only with the points that aren't.

Links join documents into components. The order of shingles rests on counts in parts of
the corpus; it decides how much work there is, never what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shingles import mixed, shingle_sets
from tablewright.llm.tokens import as_bytes, release_memory
from tablewright.session import work_path

#: Frequent shingles sent to every task (16 bytes each), and bits of the filter for documents with partners.
FREQUENT, FILTER_BITS = 1 << 20, 1 << 25
#: Rows (two numbers each) up to which the table of regions is broadcast, so that sets are sent once.
BROADCAST_ROWS = 1_000_000
#: Parts of all possible shingles that serve as fixed pivots.
PARTS = 256
#: The bits of a point's number that hold its size class.
SIZE_CLASS = 63
#: Shingles counted at once to learn which are frequent.
COUNTED = 1 << 23
#: Points compared in one task.
REGION_POINTS = 4_000
#: Pivots whose distances are kept for the triangle inequality.
KEPT_PIVOTS = 8


def point_of(shingles: np.ndarray, least: float) -> int:
    """A number for a set of shingles; equal sets have the same.

    Its lowest six bits are the set's size class. The classes of two sets that are ``least``
    similar differ by one at most, so the numbers alone tell many sets apart.
    """
    n = len(shingles)
    places = np.arange(1, n + 1, dtype=np.uint64)
    number = int(mixed(np.array([mixed(shingles + places).sum() + np.uint64(n)]))[0].astype(np.int64))
    width = 1.0001 * max(-math.log(least), 0.01)  # a little wide, so that rounding never parts similar sets
    return number & ~SIZE_CLASS | min(int(math.log(max(n, 1)) / width), SIZE_CLASS)


def part_sizes(shingles: np.ndarray) -> bytes:
    """How many of the shingles fall into each part, 255 standing for all above."""
    parts = (shingles >> np.uint64(7)).astype(np.int64) % PARTS
    return np.minimum(np.bincount(parts, minlength=PARTS), 255).astype(np.uint8).tobytes()


def may_have_partner(sizes: np.ndarray, parts: np.ndarray, least: float) -> np.ndarray:
    """Which points of a region could be ``least`` similar to another one, judged by part sizes alone."""
    found = np.zeros(len(sizes), bool)
    for i in np.arange(len(sizes)):
        if not found[i]:
            total = sizes + sizes[i]
            apart = np.maximum(np.abs(parts - parts[i]).sum(1), np.abs(sizes - sizes[i]))
            close = apart * (1 + least) <= total * (1 - least) + 1e-6
            close[i] = False
            if close.any():
                close[i] = True
                found |= close
    return found


def window_of(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """The first shingles in the common order, of which every set at least ``least`` similar has one in its own window."""
    n = len(shingles)
    size = n - int(np.ceil(least * n - 1e-9)) + 1
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        often = np.where(frequent[at] == shingles, counts[at], 0)
        if often.any():
            return shingles[np.lexsort((shingles, often))[:size]]
    return shingles[:size]


def region_links(sets: list[np.ndarray], least: float, joined: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all points of a region which chains of similar sets connect.

    ``joined`` marks points known to be connected with each other.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(ids, kind="stable")
    holders = np.repeat(np.arange(m), sizes)[order]  # the points that have each shingle, shingle by shingle
    begins = np.concatenate([[0], np.cumsum(np.bincount(ids))])
    starts = np.cumsum(sizes) - sizes
    group = np.arange(m)
    if joined is not None and joined.any():
        group[joined] = np.flatnonzero(joined)[0]
    open_, links, known = np.ones(m, bool), [], []
    while True:
        members = np.bincount(group[open_], minlength=m)
        largest = members.argmax()
        outside = np.flatnonzero(open_ & (group != largest))
        if not len(outside):
            return links
        pivot = outside[0]
        open_[pivot] = False
        possible = open_ & (group != group[pivot])
        for distances in known:
            possible &= np.abs(distances - distances[pivot]) <= 1 - least + 1e-9
        if not possible.any():
            continue
        own = ids[starts[pivot]:starts[pivot] + sizes[pivot]]
        common = np.bincount(np.concatenate([holders[begins[i]:begins[i + 1]] for i in own]), minlength=m)
        union = sizes + sizes[pivot] - common
        for other in np.flatnonzero(possible & (common >= least * union - 1e-9)):
            if group[other] != group[pivot]:
                links.append((int(pivot), int(other)))
                group[group == group[other]] = group[pivot]
        if len(known) < KEPT_PIVOTS:
            known.append(1 - common / union)


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(point, component) for all points with links (a, b); the component is its smallest point.

    In turn, the larger and the smaller neighbours of every point are linked to the smallest
    one it sees, until nothing changes. Each turn is written to ``folder``, which cuts the lineage.
    """
    spark, before, turn = links.sparkSession, None, 0
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("w")).withColumn("w", F.least("u", "w"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("w").alias("v")).where("u != v")
        large = large.union(least.where("u != w").select("u", F.col("w").alias("v"))).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("w"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("w").alias("v")).where("u != v")
        small.union(least.select("u", F.col("w").alias("v"))).distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("point"), F.col("v").alias("component"))
        before, turn = now, turn + 1


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles with their counts, at most ``FREQUENT``, in ascending order."""
    total = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 4")
    levels = total.groupBy(F.least(F.floor(4 * F.log2("n")), F.lit(200)).alias("level")).count().orderBy(F.desc("level")).collect()
    room, lowest = FREQUENT, None
    for r in levels:
        room -= r["count"]
        if room < 0:
            break
        lowest = r.level
    if lowest is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found = total.where(F.least(F.floor(4 * F.log2("n")), F.lit(200)) >= lowest).toArrow()
    shingles, n = found.column("shingle").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def similar_documents(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``: components of documents at least ``least`` similar.

    ``component_id`` is the smallest id in the component. Texts without words are linked with nothing, so
    they keep their own id. A row without an id isn't compared but gets the component of
    an equal text, if one has an id. Other columns are ignored; repeated rows are returned as often as they occur.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "jaccard_join")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    limit = least

    def counts(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        often = n > 1
        size = int(often.sum())
        return pa.RecordBatch.from_arrays([pa.nulls(size, pa.int64()), pa.array(shingles[often].view(np.int64)), pa.array(n[often]), pa.nulls(size, pa.binary()), pa.array(np.ones(size, bool))], names)

    def describe(batches: Iterator) -> Iterator:
        once, waiting = {}, 0
        for batch in batches:
            points, sizes, parts = [], [], []
            for shingles in shingle_sets(as_bytes(batch.column("text"))):
                points.append(point_of(shingles, limit))
                sizes.append(len(shingles))
                parts.append(part_sizes(shingles))
                if points[-1] not in once:
                    once[points[-1]] = shingles
                    waiting += len(shingles)
                if waiting >= COUNTED:
                    yield counts(list(once.values()))
                    once, waiting = {}, 0
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(points, pa.int64()), pa.array(sizes, pa.int64()), pa.array(parts, pa.binary()), pa.array([False] * len(points))], names)
        yield counts(list(once.values()))
        release_memory()

    names, schema = ["id", "key", "n", "parts", "is_count"], "id long, key long, n long, parts binary, is_count boolean"
    rows.mapInArrow(describe, schema).write.partitionBy("is_count").parquet(f"{folder}/described")
    described = spark.read.schema(schema).parquet(f"{folder}/described")
    points = described.where("not is_count").select("id", F.col("key").alias("point"), "n")
    frequent = spark.sparkContext.broadcast(_frequent(described.where("is_count").select(F.col("key").alias("shingle"), "n")))

    def windows(batches: Iterator) -> Iterator:
        seen = set()
        for batch in batches:
            found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(as_bytes(batch.column("text"))):
                if len(shingles) and (point := point_of(shingles, limit)) not in seen:
                    seen.add(point)
                    found.append(window_of(shingles, *frequent.value, limit))
                    owners.append(np.full(len(found[-1]), point))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], ["shingle", "point"])
        release_memory()

    rows.where("id is not null").select("text").mapInArrow(windows, "shingle long, point long").write.parquet(f"{folder}/windows")
    near = spark.read.parquet(f"{folder}/windows")
    pivots = near.groupBy("shingle").agg(F.min("point").alias("pivot"), F.max("point").alias("last"), F.count("*").alias("n")).where("pivot != last")
    # Most regions are two documents that met by chance; their sizes alone often rule out a link.
    sizes_apart = F.abs(F.col("pivot").bitwiseAND(SIZE_CLASS) - F.col("last").bitwiseAND(SIZE_CLASS)) > 1
    pivots = pivots.where((F.col("n") > 2) | ~sizes_apart).select("shingle", "pivot")
    near.join(pivots, "shingle").select("pivot", "point").distinct().write.parquet(f"{folder}/met")
    described = described.where("not is_count").select(F.col("key").alias("point"), "n", "parts")
    _promising(spark.read.parquet(f"{folder}/met"), described, least).write.parquet(f"{folder}/regions")
    regions = spark.read.parquet(f"{folder}/regions")

    # One document per point is read again for its set; a filter of fixed size finds most of the others needless.
    wanted = points.join(regions.select("point").distinct(), "point").groupBy("point").agg(F.min("id").alias("id"))
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marks = np.zeros(FILTER_BITS // 32, np.int64)
    words = wanted.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).toArrow()
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    marks = spark.sparkContext.broadcast(marks.astype(np.uint32))

    def read_sets(batches: Iterator) -> Iterator:
        for batch in batches:
            at = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((marks.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1))
            sets = list(shingle_sets(as_bytes(batch.column("text"))))
            for first in range(0, len(sets), 1000):
                part = sets[first:first + 1000]
                yield pa.RecordBatch.from_arrays([pa.array([point_of(s, limit) for s in part], pa.int64()), pa.array([s.tobytes() for s in part], pa.binary())], ["point", "shingles"])
        release_memory()

    sets = rows.where("id is not null").select(bit.alias("bit"), "text").mapInArrow(read_sets, "point long, shingles binary")
    links_within(regions, sets, least, folder).write.parquet(f"{folder}/links")
    components = connected(spark.read.parquet(f"{folder}/links"), f"{folder}/components")
    placed = points.join(components, "point", "left").withColumn("component", F.coalesce("component", "point"))
    smallest = placed.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    result = placed.join(smallest, "component", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"))


def _promising(regions: DataFrame, described: DataFrame, least: float) -> DataFrame:
    """Regions (pivot, point) without the points that can't have a partner there; large regions stay as they are."""
    def sift(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        parts = np.frombuffer(b"".join(table.column("parts").to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int16)
        return table.select(["pivot", "point"]).filter(pa.array(may_have_partner(table.column("n").to_numpy(), parts, least)))

    large = regions.groupBy("pivot").agg(F.count("*").alias("size")).where(F.col("size") > REGION_POINTS).select("pivot")
    small = regions.join(large, "pivot", "left_anti").join(described.dropDuplicates(["point"]), "point")
    return small.groupBy("pivot").applyInArrow(sift, "pivot long, point long").union(regions.join(large, "pivot", "left_semi"))


def links_within(regions: DataFrame, sets: DataFrame, least: float, folder: str) -> DataFrame:
    """Links (a, b) within regions (pivot, point), given the sets (point, shingles)."""
    spark = regions.sparkSession
    small_table = regions.count() <= BROADCAST_ROWS
    sets.join(F.broadcast(regions) if small_table else regions, "point").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    sizes = regions.groupBy("pivot").agg(F.count("*").alias("size"))
    # One row per REGION_POINTS rows at most, so the table can be sent to all tasks and the sets stay where they are.
    large = F.broadcast(sizes.where(F.col("size") > REGION_POINTS))

    def compare(table: pa.Table) -> pa.Table:
        points, first = np.unique(table.column("point").to_numpy(), return_index=True)
        shingles, near = table.column("shingles"), table.column("near").to_numpy()[first]
        found = region_links([np.frombuffer(shingles[i].as_py(), np.uint64) for i in first.tolist()], least, near)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.Table.from_arrays([pa.array(points[a]), pa.array(points[b])], ["a", "b"])

    key = ["pivot", "kind", "i", "j"]
    zero = [F.lit(0).alias(c) for c in key[1:]]
    small = members.join(large, "pivot", "left_anti").select("pivot", *zero, "point", "shingles", F.lit(False).alias("near"))
    if large.isEmpty():
        return small.groupBy(key).applyInArrow(compare, "a long, b long")

    @F.arrow_udf("boolean")
    def is_near(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(one, other):
            x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(common >= least * (len(x) + len(y) - common) - 1e-9)
        return pa.array(found, pa.bool_())

    centre = members.where("pivot = point").select("pivot", F.col("shingles").alias("centre")).dropDuplicates(["pivot"])
    split = members.join(large, "pivot").join(centre, "pivot").withColumn("near", is_near("shingles", "centre")).drop("centre", "size")
    split.write.parquet(f"{folder}/large")
    split = spark.read.parquet(f"{folder}/large")
    blocks = lambda n: F.ceil(n / (REGION_POINTS // 2)).cast("int")
    parts = split.groupBy("pivot").agg(blocks(F.count_if("near")).alias("near_blocks"), blocks(F.count_if(~F.col("near"))).alias("far_blocks"))
    split = split.join(parts, "pivot").withColumn("own", F.pmod(F.xxhash64("point"), F.when(F.col("near"), F.col("near_blocks")).otherwise(F.col("far_blocks"))).cast("int"))
    every = lambda n: F.explode(F.expr(f"if({n} > 0, sequence(0, {n} - 1), array())"))
    tasks = lambda rows, kind, i, j: rows.select("pivot", F.lit(kind).alias("kind"), i, j, "point", "shingles", "near")
    inner = tasks(split.where("near").withColumn("j", every("far_blocks")), 1, F.col("own").alias("i"), F.col("j"))
    outer = tasks(split.where("not near").withColumn("i", every("near_blocks")), 1, F.col("i"), F.col("own").alias("j"))
    pairs = tasks(split.where("not near").withColumn("o", every("far_blocks")), 2, F.least("own", "o").alias("i"), F.greatest("own", "o").alias("j"))
    # Dealt out by the whole key: Spark would otherwise leave all blocks of a region in the task that has its pivot.
    compared = small.union(inner).union(outer).union(pairs).repartition(*key).groupBy(key).applyInArrow(compare, "a long, b long")
    return compared.union(split.where("near and point != pivot").select("pivot", "point"))
