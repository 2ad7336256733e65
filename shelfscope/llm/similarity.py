"""Join documents whose word shingles overlap, with MinHash values compared a few at a time.

A document is the set of its runs of five words. Its MinHash values serve
twice. Bands of them bring similar documents together: with 40 bands of 7
values, two documents of similarity 0.8 share a band with probability 0.9999.
Then pairs are compared 28 values at a time: from a uniform prior, the matches
seen so far give the probability that the pair still reaches the threshold,
and a pair is dropped once that is below a small tolerance. All pairs that
remain are verified on the exact sets.

Equal sets are one node, however many documents have them. Nodes that share
bands, directly or through others, form blocks; a block is compared in tiles
of bounded size, each pair of tiles in one task. Only sums and a few links per
node leave a task, never the list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import grouped
from .components import connected_components
from .words import mix, shingle_sets, slices

THRESHOLD = 0.8
#: Least probability of reaching the threshold at which a pair is still compared.
TOLERANCE = 1e-6
TILE = 512
#: Share of the band keys in which frequent ones are looked for, and the most that are treated as such.
KEY_SAMPLE = 0.01
FREQUENT_KEYS = 10_000


@dataclass(frozen=True)
class Bands:
    """How many bands of MinHash values, and values in each. A tolerance of 0 verifies every pair of a block."""

    count: int = 40
    rows: int = 7
    tolerance: float = TOLERANCE

    @property
    def values(self) -> int:
        return self.count * self.rows

    @property
    def step(self) -> int:
        """Values compared at a time."""
        return 4 * self.rows

    def keys(self, values: np.ndarray) -> np.ndarray:
        """A key for each band of every row of MinHash values."""
        bands = values.reshape(-1, self.count, self.rows)
        keys = np.arange(1, self.count + 1, dtype=np.uint64)
        for place in range(self.rows):
            keys = mix(keys ^ bands[:, :, place])
        return keys


_random = np.random.default_rng(20_240_501)
_FACTORS = _random.integers(0, 2**31, (512, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (512, 1), np.uint32)


def min_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions (512 at most) over a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 2**32 - 1, np.uint32)
    for at in range(0, short.size, 1024):
        np.minimum(least, (short[at : at + 1024] * _FACTORS[:count] + _SHIFTS[:count]).min(axis=1), out=least)
    return least


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """64 bits for each set, none of them empty, that equal sets share."""
    if not sets:
        return np.empty(0, np.int64)
    sizes = np.array([x.size for x in sets])
    sums = np.add.reduceat(mix(np.concatenate(sets)), np.cumsum(sizes) - sizes)
    return mix(sums + sizes.astype(np.uint64)).astype(np.int64)


def least_matches(bands: Bands, threshold: float = THRESHOLD) -> list[int]:
    """After each step, the fewest equal values with which a pair goes on.

    With n values compared and m equal, the similarity has the distribution
    Beta(m + 1, n - m + 1); its upper tail is a binomial sum. Values are
    compared by 8 bits, so unequal ones agree in 1 of 256 cases.
    """
    p = threshold + (1 - threshold) / 256
    found = []
    for n in range(bands.step, bands.values + 1, bands.step):
        tail, m = (1 - p) ** (n + 1), 0
        while tail < bands.tolerance:
            m += 1
            tail += math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        found.append(m)
    return found


def _flat(arrays: list[np.ndarray]) -> pa.Array:
    """Byte strings of numpy arrays."""
    return pa.array([x.tobytes() for x in arrays], pa.binary())


def _sketches(batches: Iterator[pa.RecordBatch], bands: Bands) -> Iterator[pa.RecordBatch]:
    """From ids, texts and their hashes: ids, hashes, nodes and band keys."""
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column(1))
            some = np.array([x.size > 0 for x in sets])
            sets = [x for x in sets if x.size]
            nodes = np.zeros(len(some), np.int64)
            nodes[some] = set_ids(sets)
            values = np.array([min_hashes(x, bands.values) for x in sets], np.uint32)
            ends = np.concatenate([[0], np.cumsum(some) * bands.count]).astype(np.int32)
            keys = pa.ListArray.from_arrays(ends, bands.keys(values).astype(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(nodes, mask=~some), keys], ["id", "own", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], bands: Bands) -> Iterator[pa.RecordBatch]:
    """Replace the last column, texts, by short MinHash values and shingle sets."""
    for batch in batches:
        for part in slices(batch, "text"):
            shingles = shingle_sets(part.column(part.num_columns - 1))
            # An id that stands on several texts brings in those of other nodes.
            own = np.array([x.size > 0 for x in shingles])
            own[own] = set_ids([x for x in shingles if x.size]) == np.asarray(part.column("node"))[own]
            part, shingles = part.filter(pa.array(own)), [x for x, right in zip(shingles, own, strict=True) if right]
            short = [min_hashes(x, bands.values).astype(np.uint8) for x in shingles]
            names = [*part.schema.names[:-1], "hashes", "shingles"]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], _flat(short), _flat(shingles)], names)


def similar_pairs(
    hashes: np.ndarray, sets: list[np.ndarray], rows: range, others: range, bands: Bands, threshold: float = THRESHOLD
) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``rows`` the later ones of ``others`` whose similarity reaches the threshold."""
    enough = least_matches(bands, threshold)
    starts = np.cumsum([0, *map(len, sets)])
    words, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(words.size, bool)
    for i in rows:
        left = np.arange(max(i + 1, others.start), others.stop)
        equal = np.zeros(left.size, np.int64)
        for step, least in enumerate(enough):
            part = slice(step * bands.step, (step + 1) * bands.step)
            equal += (hashes[left, part] == hashes[i, part]).sum(axis=1)
            kept = equal >= least
            left, equal = left[kept], equal[kept]
            if not left.size:
                break
        if left.size:
            own = numbers[starts[i] : starts[i + 1]]
            marked[own] = True
            sizes = starts[left + 1] - starts[left]
            theirs = np.concatenate([numbers[starts[k] : starts[k + 1]] for k in left])
            shared = np.add.reduceat(marked[theirs], np.cumsum(sizes) - sizes, dtype=np.int64)
            marked[own] = False
            yield i, left[shared / (own.size + sizes - shared) >= threshold]


def _compare(batches: Iterator[pa.RecordBatch], bands: Bands) -> Iterator[pa.RecordBatch]:
    """From two tiles each: per node the documents it is linked to, and a node to which its links lead."""
    for (_, tile, other), group in grouped(batches, 3):
        group = group.sort_by("tile")
        own, nodes, copies = (np.asarray(group.column(k)) for k in ("tile", "node", "copies"))
        hashes = np.stack([np.frombuffer(x, np.uint8) for x in group.column("hashes").to_pylist()])
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        cut = int((own == tile).sum())
        linked = np.zeros(len(nodes), np.int64)
        root = np.arange(len(nodes))
        for i, found in similar_pairs(hashes, sets, range(cut), range(cut if tile != other else 0, len(nodes)), bands):
            if found.size:
                linked[i] += copies[found].sum()
                linked[found] += copies[i]
                joined = np.unique(root[[i, *found]])
                root[np.isin(root, joined)] = joined[0]
        some = linked > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[some]), pa.array(nodes[root[some]]), pa.array(linked[some])], ["node", "root", "linked"]
        )


def _ties(sketches: DataFrame) -> DataFrame:
    """Links ``a, b`` from every node to the smallest one in each of its bands.

    Each band key is shuffled once. Keys of very many documents, found in a
    sample, would fill a task: their smallest nodes, ``FREQUENT_KEYS`` at most,
    are sent to the documents instead. The links are the same whichever keys
    the sample finds.
    """
    keyed = sketches.select("node", F.explode("keys").alias("key"))
    frequent = (
        keyed.sample(KEY_SAMPLE, seed=1).groupBy("key").count().filter("count > 1")
        .orderBy(F.desc("count"), "key").limit(FREQUENT_KEYS).select("key").checkpoint()
    )
    firsts = F.broadcast(
        keyed.join(F.broadcast(frequent), "key", "left_semi").groupBy("key").agg(F.min("node").alias("first")).checkpoint()
    )
    alike = Window.partitionBy("key").orderBy("node")
    rare = keyed.join(firsts, "key", "left_anti").withColumn("first", F.first("node").over(alike))
    ties = rare.unionByName(keyed.join(firsts, "key"))
    return ties.filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))


def near_duplicates(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word runs is at least 0.8. ``class_id`` is the smallest ``doc_id`` that
    links lead to, directly or through others, and ``n_links`` the number of
    documents linked directly, exact copies included. ``docs`` has a long
    ``doc_id`` and a ``text``; other columns are ignored.

    A text of one to four words has one run, of all its words. Null texts and
    texts without words are linked to nothing and form classes of their own.
    Repeated rows are copies of each other and come back once each; a null id
    names no class unless all ids of a class are null. An empty table gives an
    empty result.
    """
    # An id may be missing or stand on several texts; with a hash of the text it names one.
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("own"))
    sketches = texts.mapInArrow(partial(_sketches, bands=bands), "id long, own long, node long, keys array<long>").checkpoint()
    nodes = (
        sketches.filter("node is not null").groupBy("node")
        .agg(F.min("id").alias("first_id"), F.min_by("own", F.struct(F.col("id").isNull(), "id", "own")).alias("first_own"), F.count("*").alias("copies"))
        .checkpoint()
    )

    blocks = connected_components(_ties(sketches)).withColumnRenamed("component", "block").checkpoint()

    # Tiles: large blocks are dealt out by a hash of the node.
    tiles = blocks.groupBy("block").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).checkpoint()
    placed = (
        blocks.join(tiles, "block").join(nodes, "node")
        .select("block", F.pmod(F.xxhash64("node"), "tiles").cast("int").alias("tile"), "tiles", "node", "copies", "first_id", "first_own")
    )
    sets = (
        placed.join(texts, (F.col("own") == F.col("first_own")) & F.col("id").eqNullSafe(F.col("first_id")))
        .select("block", "tile", "tiles", "node", "copies", "text")
        .mapInArrow(partial(_sets, bands=bands), "block long, tile int, tiles int, node long, copies long, hashes binary, shingles binary")
        .dropDuplicates(["node"])
    )
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    pairs = (
        sets.withColumn("with", F.explode(every))
        .select("block", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"),
                "tile", "node", "copies", "hashes", "shingles")
        .repartition("block", "low", "high").sortWithinPartitions("block", "low", "high")
    )
    links = pairs.mapInArrow(partial(_compare, bands=bands), "node long, root long, linked long").checkpoint()

    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).checkpoint()
    named = classes.join(nodes, "node").groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    found = (
        nodes.join(classes, "node", "left").join(named.checkpoint(), "component", "left").join(linked, "node", "left")
        .select("node", F.coalesce("class_id", "first_id").alias("class_id"),
                (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        .checkpoint()
    )
    return sketches.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
