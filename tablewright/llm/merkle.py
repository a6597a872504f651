"""Merkle tree over the records of a table, with a proof per record.

Records of the same branch (say, a language) form one tree in the order of their keys: every
``FANOUT`` consecutive nodes become one node, until one is left. The roots of the branches form a
tree in the same way. With its proof, a record can be checked against the root alone.

1. Leaves are ranked by a range partitioning: each partition counts its rows, and the counts give
   every partition its first place. Runs of ``BLOCK`` places are subtrees that one task builds.
2. The roots of these blocks meet in a butterfly exchange. In each round every block meets the
   blocks at its own offset in the neighbouring subtrees, ``FANOUT`` in all. Each of them
   hashes the common ancestor, so all know the siblings on their own way up, and
   nothing has to be sent down again. No group is larger than ``FANOUT``.
3. Each block adds what it has learnt to the proofs of its own leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import work_path

FANOUT = 8
#: Levels of the tree that one task builds at once, and the leaves of such a block. Their proofs take about 3 KB each.
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
#: One step up: the digests left and right of a node among those that are hashed together.
STEPS = "array<struct<before: string, after: string>>"


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of a record's values, each with its length in bytes before it; NULL is a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def levels_above(n: int) -> int:
    """Levels above ``n`` nodes until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def subtree(leaves: list[str], levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The node ``levels`` above the leaves, and for each of these levels the step of every node below it."""
    steps = []
    for _ in range(levels):
        runs = [leaves[i:i + FANOUT] for i in range(0, len(leaves), FANOUT)]
        steps.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        leaves = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return leaves[0], steps


def ranked(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with their place within the branch, in order of ``key`` and leaf, and the branch's size."""
    order = ["branch", "key", "leaf"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = leaves.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("row", 33))  # the partition's number
    parts = rows.groupBy("branch", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    branch = Window.partitionBy("branch")
    before = F.coalesce(F.sum("n").over(branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("branch", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(branch).alias("size"))
    return rows.join(parts, ["branch", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def exchanged(blocks: DataFrame) -> DataFrame:
    """``blocks`` (branch, block, n_blocks, top) with the branch's root as ``top`` and the ``steps`` up to it."""
    most = blocks.agg(F.max("n_blocks")).first()[0] or 1
    state = blocks.withColumn("steps", F.array().cast(STEPS))
    for level in range(levels_above(most)):
        width = FANOUT ** level
        subtree_, offset = F.floor(F.col("block") / width), F.col("block") % width
        # The last subtree may lack some offsets; the blocks that it has stand in for them.
        own_width = F.least(F.lit(width), F.col("n_blocks") - subtree_ * width)
        stands_for = F.when(subtree_ % FANOUT == 0, F.array(offset)).otherwise(F.sequence(offset, F.lit(width - 1).cast("long"), own_width))
        sent = state.select("*", subtree_.alias("subtree"), F.posexplode(stands_for).alias("copy", "offset"))
        member = F.when(F.col("copy") == 0, F.struct("block", "n_blocks", "subtree", "top", "steps"))
        met = sent.groupBy("branch", F.floor(F.col("subtree") / FANOUT).alias("parent"), "offset").agg(
            F.array_sort(F.collect_list(F.struct("subtree", "top"))).alias("run"), F.collect_list(member).alias("members"))
        met = met.select("branch", "run", F.explode("members").alias("m")).select("branch", "run", "m.*")
        side = lambda of: F.array_join(F.transform(F.filter("run", of), lambda x: x.top), "")
        before, after = side(lambda x: x.subtree < F.col("subtree")), side(lambda x: x.subtree > F.col("subtree"))
        met = met.withColumn("step", F.struct(before.alias("before"), after.alias("after")))
        open_ = F.col("n_blocks") > width
        top = F.sha2(F.concat("step.before", "top", "step.after"), 256)
        state = met.select("branch", "block", "n_blocks", F.when(open_, top).otherwise(F.col("top")).alias("top"),
                           F.when(open_, F.concat("steps", F.array("step"))).otherwise(F.col("steps")).alias("steps"))
    return state


def _block_tops(leaves: DataFrame, folder: str) -> DataFrame:
    """(branch, block, top, steps) per block of the ranked leaves: the branch's root and the way up to it."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table.column("size")[0].as_py()
        node, _ = subtree(table.column("leaf").to_pylist(), min(levels_above(size), BLOCK_LEVELS))
        return pa.table({"branch": table.column("branch")[:1], "block": table.column("block")[:1], "n_blocks": [-(-size // BLOCK)], "top": [node]})

    rows = leaves.select("branch", "block", "size", "place", "leaf")
    rows.groupBy("branch", "block").applyInArrow(top, "branch string, block long, n_blocks long, top string").write.parquet(folder)
    return exchanged(leaves.sparkSession.read.parquet(folder)).drop("n_blocks")


def _with_proofs(leaves: DataFrame, tops: DataFrame) -> DataFrame:
    """(branch, kept, leaf, top, root, proof) per ranked leaf, given what its block has learnt."""
    def prove(table: pa.Table, known: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        n, above = len(table), known.column("steps")[0].as_py()
        _, steps = subtree(table.column("leaf").to_pylist(), min(levels_above(table.column("size")[0].as_py()), BLOCK_LEVELS))
        proofs = [[steps[level][i // FANOUT ** level] for level in range(len(steps))] for i in range(n)]
        flat = [step for proof in proofs for step in proof + [(s["before"], s["after"]) for s in above]]
        before, after = zip(*flat) if flat else ((), ())
        pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        length = len(steps) + len(above)
        proof = pa.ListArray.from_arrays(pa.array(range(0, n * length + 1, length) if length else [0] * (n + 1), pa.int32()), pairs)
        same = lambda name: pa.array([known.column(name)[0].as_py()] * n, pa.string())
        columns = [table.column("branch"), table.column("kept"), table.column("leaf"), same("top"), same("root"), proof]
        return pa.Table.from_arrays(columns, ["branch", "kept", "leaf", "top", "root", "proof"])

    kept = leaves.schema["kept"].dataType.simpleString()
    schema = f"branch string, kept {kept}, leaf string, top string, root string, proof {STEPS}"
    keys = ["branch", "block"]
    return leaves.groupBy(keys).cogroup(tops.groupBy(keys)).applyInArrow(prove, schema)


def merkle_proofs(rows: DataFrame, leaf: Column, branch: Column, key: Column, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` of every row and ``merkle``: leaf, subroot of the branch, root of all, and proof.

    Branches are compared as text, byte by byte, NULL first; keys in their own order, NULL first.
    Rows of a branch with the same key follow in order of their leaves, so repeated rows have
    places of their own. An empty table has no result. ``keep`` may have columns of any name.
    """
    spark, folder = rows.sparkSession, work_path(rows.sparkSession, "merkle")
    name = F.coalesce(F.concat(F.lit("+"), branch.cast("string")), F.lit(""))  # never NULL, and in the same order
    rows.select(name.alias("branch"), key.alias("key"), leaf.alias("leaf"), F.struct(*keep).alias("kept")).write.parquet(f"{folder}/leaves")

    block = F.floor(F.col("place") / BLOCK).alias("block")
    leaves = ranked(spark.read.parquet(f"{folder}/leaves"), f"{folder}/ranked").select("*", block)
    tops = _block_tops(leaves, f"{folder}/blocks")
    tops.write.parquet(f"{folder}/tops")
    tops = spark.read.parquet(f"{folder}/tops")

    subroots = tops.where("block = 0").select(F.lit("").alias("branch"), F.col("branch").alias("key"), F.col("top").alias("leaf"), F.struct("branch").alias("kept"))
    subroots = ranked(subroots, f"{folder}/subroots").select("*", block)
    over = _with_proofs(subroots, _block_tops(subroots, f"{folder}/subroot_blocks").withColumn("root", F.col("top")))
    over.select("kept.branch", "root", F.col("proof").alias("over")).write.parquet(f"{folder}/root")
    tops = tops.join(spark.read.parquet(f"{folder}/root"), "branch").withColumn("steps", F.concat("steps", "over")).drop("over")
    proofs = _with_proofs(leaves, tops)
    return proofs.select("kept.*", F.struct("leaf", F.col("top").alias("subroot"), "root", "proof").alias("merkle"))
