"""A Merkle tree over a data set, with a witness for every row that proves its place under the root.

Every source has a tree of its own, and their roots are the leaves of a last
tree. A tree grows from the left: a node is appended to an open run, and when
the run is complete each of its nodes, with all leaves below, learns its
siblings, and the run's digest is appended one level up. So a leaf's witness is
partial at first and grows whenever a tree above it is completed.

Spark deals the leaves out in aligned spans of 4096, each of which one task can
complete by itself. The digests of the spans are appended in the same way one
storey up, until one digest is left. On the way back every span passes the
witness of its digest on to its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Nodes in a complete run, and leaves that a task completes by itself: three levels of runs.
RUN = 16
LEVELS = 3
SPAN = RUN**LEVELS
#: Rows handed back to Spark at a time, each with its whole witness.
STEP = 512
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left: string, right: string>>"
_WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest_of(*fields: Column) -> Column:
    """SHA-256 of several fields, each written with its length, so that no two rows read the same."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


class OpenTree:
    """A tree of ``height`` levels that takes its leaves one by one from the left.

    ``witnesses`` has for every leaf the digests beside its path so far: what
    stands to the left and to the right, level by level.
    """

    def __init__(self, height: int):
        self.runs: list[list[tuple[str, int]]] = [[] for _ in range(height + 1)]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._append(0, digest, len(self.witnesses) - 1)

    def _append(self, level: int, digest: str, first: int) -> None:
        """Add a node whose leaves begin at ``first``; nodes of the top level stay as they are."""
        self.runs[level].append((digest, first))
        if level < len(self.runs) - 1 and len(self.runs[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [x for x, _ in run]
        ends = [*(first for _, first in run[1:]), len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends, strict=True)):
            beside = "".join(digests[:i]), "".join(digests[i + 1 :])
            for leaf in range(first, end):
                self.witnesses[leaf].append(beside)
        self._append(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def finish(self) -> str:
        """Complete the runs that are still open, however short, and return the root."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:  # a short run below may just have filled and completed this one
                self._complete(level)
        return self.runs[-1][0][0]


def _tree(row: dict) -> tuple[OpenTree, str]:
    tree = OpenTree(row["height"])
    for node in row["nodes"]:
        tree.append(node["digest"])
    return tree, tree.finish()


def _span_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = [_tree(row)[1] for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(roots, pa.string())], ["tree", "place", "size", "digest"])


def _span_witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From spans and the witnesses of their digests: every node with its own whole witness."""
    for batch in batches:
        nodes = batch.column(batch.schema.get_field_index("nodes"))
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            tree, _ = _tree(row)
            above = [(x["left"], x["right"]) for x in row["above"]]
            fields = nodes.slice(i, 1).flatten()
            for at in range(0, len(fields), STEP):
                part = fields.slice(at, STEP)
                witnesses = [[{"left": a, "right": b} for a, b in w + above] for w in tree.witnesses[at : at + STEP]]
                trees = pa.array([row["tree"]] * len(part), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [trees, *part.flatten(), pa.array(witnesses, _WITNESS)],
                    ["tree", *(x.name for x in part.type), "witness"],
                )


def _placed(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, from 0 within each ``tree``, and its ``size``; ``part`` numbers ranges of rows that follow each other.

    Ranges are counted first, so that a large tree is ordered by many tasks.
    """
    counts = rows.groupBy("part", *tree).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*tree or [F.lit(0)]).orderBy("part")
    whole = Window.partitionBy(*tree or [F.lit(0)])
    counts = counts.select(
        F.col("part").alias("in_part"), *[F.col(c).alias(f"in_{c}") for c in tree],
        (F.sum("n").over(earlier) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("size"),
    )
    same = F.col("part") == F.col("in_part")
    for c in tree:
        same = same & F.col(c).eqNullSafe(F.col(f"in_{c}"))
    inside = Window.partitionBy("part", *tree).orderBy(*order)
    placed = rows.withColumn("place", F.row_number().over(inside)).join(counts, same)
    return placed.withColumn("place", F.col("before") + F.col("place") - 1).drop("before", "in_part", *[f"in_{c}" for c in tree])


def height_of(size: Column) -> Column:
    """Levels of a span's tree: those that its whole tree needs, ``LEVELS`` at most."""
    fewer = F.lit(LEVELS)
    for level in reversed(range(LEVELS)):
        fewer = F.when(size <= RUN**level, level).otherwise(fewer)
    return fewer


def _spans(nodes: DataFrame, fields: list[str]) -> DataFrame:
    """Gather nodes (``tree, place, size, digest`` and ``fields``) into aligned spans, one row for each."""
    size = F.col("size")
    return (
        nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("span"), "size")
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest", *fields))).alias("nodes"))
        .select("tree", F.col("span").alias("place"), F.ceil(size / SPAN).alias("size"), height_of(size).alias("height"), "nodes")
        .checkpoint()
    )


def _grow(nodes: DataFrame, fields: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The spans of every storey, the leaves' first, and the root of each tree."""
    storeys = []
    while True:
        storeys.append(_spans(nodes, fields))
        nodes, fields = storeys[-1].mapInArrow(_span_digests, "tree long, place long, size long, digest string").checkpoint(), []
        if nodes.filter("size > 1").isEmpty():
            return storeys, nodes


def _descend(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """Pass the witnesses of the roots (``tree, place, witness``) down to the leaves."""
    for spans in reversed(storeys):
        upper = above.select(F.col("tree").alias("up_tree"), F.col("place").alias("up_place"), F.col("witness").alias("above"))
        joined = spans.join(upper, (F.col("tree") == F.col("up_tree")) & (F.col("place") == F.col("up_place")))
        fields = spans.schema["nodes"].dataType.elementType.fields
        columns = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in fields)
        above = joined.select("tree", "height", "nodes", "above").mapInArrow(
            _span_witnesses, f"tree long, {columns}, witness {_STEPS}"
        )
    return above


def witnesses(leaves: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, digest, <carried>, subroot, root, witness`` for every leaf.

    ``leaves`` has a ``source``, a long ``doc_id`` and a ``digest``. Leaves of
    one source are ordered by id, then by digest; sources by their UTF-8 bytes,
    null first. ``witness`` lists the digests to the left and right of the path
    from the leaf up to the root (see ``folded``). ``carried`` columns are
    passed through. Without leaves the result is empty.
    """
    spark = leaves.sparkSession
    rows = (
        leaves.select("source", "doc_id", "digest", *carried)
        .repartitionByRange("source", "doc_id", "digest").withColumn("part", F.spark_partition_id()).checkpoint()
    )
    sources = _placed(rows.groupBy("source").agg(F.min("part").alias("part")), [], ["source"]).checkpoint()
    numbers = sources.select(F.col("source").alias("of"), F.col("place").alias("tree"))
    placed = _placed(rows, ["source"], ["doc_id", "digest"]).join(numbers, F.col("source").eqNullSafe(F.col("of")))
    storeys, subroots = _grow(placed, ["doc_id", *carried])

    n_sources = subroots.count()
    tops = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_sources).cast("long").alias("size"), "digest"
    )
    upper, root = _grow(tops, [])
    top = spark.createDataFrame([(0, 0, [])], f"tree long, place long, witness {_STEPS}")
    found = _descend(upper, top).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "witness").checkpoint()
    # The last steps of a witness lead from the source's root to that of all.
    last_steps = next(h for h in range(64) if RUN**h >= n_sources)
    within = F.slice("witness", 1, F.size("witness") - last_steps)
    whole = root.first()
    return _descend(storeys, found).select(
        "doc_id", "digest", *carried, folded(F.col("digest"), within).alias("subroot"),
        F.lit(whole and whole["digest"]).alias("root"), "witness",
    )


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest leads to beside the digests of its witness."""
    return F.aggregate(witness, leaf, lambda own, x: F.sha2(F.concat(x["left"], own, x["right"]), 256))


def verify(docs: DataFrame, received: Column) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every document.

    ``docs`` has the columns ``FIELDS``, and ``received`` is the text as it
    stands in a copy of the data set. The manifest is that of ``docs``; the
    copy's leaf is folded along the witness and passes if it leads to the same
    root. ``proof_sha256`` is the digest of the whole witness. Any field may be
    null, which differs from an empty text. Repeated rows are leaves of their
    own. An empty table gives an empty result.
    """
    *named, text = (F.col(c) for c in FIELDS)
    leaf = digest_of(*named, text)
    same = received.eqNullSafe(text)
    leaves = docs.select(
        "source", F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("digest"),
        F.when(same, leaf).otherwise(digest_of(*named, received)).alias("received"),
    )
    proof = F.sha2(F.array_join(F.transform("witness", lambda x: F.concat(x["left"], x["right"])), ""), 256)
    return witnesses(leaves.checkpoint(), ("received",)).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof_sha256"),
        folded(F.col("received"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
