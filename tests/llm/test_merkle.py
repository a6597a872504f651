"""The Merkle tree against one that plain Python builds node by node."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, names) -> str:
    return digest(*("-" if row[n] is None else f"{len(str(row[n]).encode())}:{row[n]}" for n in names))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and, for every node given, the siblings on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            proofs[i] += [n for j, n in enumerate(nodes[first:first + 8], first) if j != place]
            at[i] = place // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows, names) -> dict:
    """(leaf, subroot, root, digest of the proof) by doc_id, built without Spark."""
    branches = {}
    for r in rows:
        branches.setdefault(r.lang, []).append(r)
    order = sorted(branches, key=lambda b: (b is not None, (b or "").encode()))
    built = {}
    for b in order:
        members = sorted(branches[b], key=lambda r: r.doc_id)
        leaves = [leaf_of(r, names) for r in members]
        built[b] = (members, leaves, *tree(leaves))
    root, over = tree([built[b][2] for b in order])
    return {r.doc_id: (leaf, built[b][2], root, digest(*proof, *up))
            for b, up in zip(order, over) for r, leaf, proof in zip(built[b][0], built[b][1], built[b][3])}


NAMES = ["doc_id", "source", "lang", "n_chars", "text"]


@pytest.mark.parametrize("block_levels", [3, 1])
@pytest.mark.parametrize("counts", [{"a": 700, None: 9, "b": 1, "é": 73, "": 8}, {"a": 1}, {"a": 65, "b": 64}])
def test_tree_equals_plain_python(spark, monkeypatch, block_levels, counts):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** block_levels)
    pick = random.Random(1)
    ids = pick.sample(range(-1000, 10_000), sum(counts.values()))
    langs = [lang for lang, n in counts.items() for _ in range(n)]
    rows = [(i, pick.choice(["s", None]), lang, pick.choice([None, 3]), pick.choice(["Süß A", "", None, "b"]), "clash") for i, lang in zip(ids, langs)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, branch string").repartition(5)
    received = docs.withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    result, want = jobs.verified_documents(received).collect(), expected(docs.collect(), NAMES)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in result} == want
    texts = {r.doc_id: (r.text, r.received) for r in received.collect()}
    for r in result:
        same = texts[r.doc_id][0] == texts[r.doc_id][1]
        assert r.verified == same == (r.folded_root == r.root)


def test_odd_documents(odd_docs, no_docs):
    result = jobs.verified_documents(odd_docs.withColumn("received", F.col("text"))).collect()
    assert len(result) == odd_docs.count() and all(r.verified for r in result)
    assert len({r.root for r in result}) == 1
    assert jobs.verified_documents(no_docs.withColumn("received", F.col("text"))).count() == 0
