"""The manifest against a plain tree, over sources of very different sizes."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings of every leaf level by level."""
    nodes, beside = [(x, [i]) for i, x in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for run in runs:
            for j, (_, below) in enumerate(run):
                for leaf in below:
                    beside[leaf].append(("".join(x for x, _ in run[:j]), "".join(x for x, _ in run[j + 1 :])))
        nodes = [(digest(*(x for x, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], beside


def plain_witnesses(leaves: list[tuple]) -> set:
    by_source = defaultdict(list)
    for source, doc_id, leaf in leaves:
        by_source[source].append((doc_id is not None, doc_id or 0, leaf, doc_id))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(by_source[s]), plain_tree([x[2] for x in sorted(by_source[s])])) for s in order]
    root, upper = plain_tree([subroot for _, (subroot, _) in trees])
    return {
        (doc_id, leaf, subroot, root, tuple(own + above))
        for (rows, (subroot, beside)), above in zip(trees, upper, strict=True)
        for (_, _, leaf, doc_id), own in zip(rows, beside, strict=True)
    }


@pytest.mark.parametrize("n,levels", [(5000, 1), (5000, 3), (1, 3)])
def test_witnesses_are_those_of_a_plain_tree(spark, monkeypatch, n, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 16**levels)
    source = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "large").otherwise(F.concat(F.lit("é"), F.col("id") % 300))
    leaves = spark.range(n).select(source.alias("source"), F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    found = manifest.witnesses(leaves).withColumn("folded", manifest.folded(F.col("digest"), F.col("witness"))).collect()
    got = {(x.doc_id, x.digest, x.subroot, x.root, tuple(map(tuple, x.witness))) for x in found}
    assert got == plain_witnesses([tuple(x) for x in leaves.collect()]) and len(found) == n
    assert all(x.folded == x.root for x in found)


def test_trees_of_every_size_have_the_plain_root_and_witnesses():
    """A short last run may be the one that fills the run above it, as with 241 to 255 leaves."""
    for n in [*range(1, 300), 3839, 3841, 4081, 4095]:
        leaves = [digest(str(i)) for i in range(n)]
        tree = manifest.OpenTree(next(h for h in range(4) if 16**h >= n))
        for leaf in leaves:
            tree.append(leaf)
        assert (tree.finish(), tree.witnesses) == plain_tree(leaves), n


def test_changed_copies_do_not_verify(spark):
    rows = [(i, f"s{i % 3}", "en", 5, f"Text {i}", "clash", "clash") for i in range(100)]
    rows += [(200, None, None, None, None, "x", "x"), (201, None, "en", 0, "", "x", "x"), (None, "s0", "en", 1, "z", "x", "x"), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, root string, place string")
    received = F.when(F.col("doc_id") % 10 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.verify(docs, received).collect()
    assert len(found) == len(rows)
    assert {x.doc_id for x in found if not x.verified} == set(range(0, 100, 10))
    assert {x.leaf for x in found if x.doc_id == 200} == {digest("3:200", "-", "-", "-", "-")}
    assert {x.leaf for x in found if x.doc_id == 201} == {digest("3:201", "-", "2:en", "1:0", "0:")}
    assert manifest.verify(docs.limit(0), F.col("text")).count() == 0
