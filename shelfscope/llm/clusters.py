"""Cluster vectors around centroids, with the dimensions of every vector dealt to several shards.

The vectors are cut into chunks, and each chunk into blocks of neighbouring
columns. A task holds blocks of columns and needs only the same columns of the
centroids: it computes exact partial distances, which are added up by chunk
before the nearest centroid is taken. Then every block averages its own columns
by cluster, so that each shard brings its slice of the centroids up to date.

Components are whole numbers, so distances and means are exact and do not
depend on how the vectors were dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SCALE = 64
#: Columns in a block, and distances held for a chunk.
WIDTH, HELD = 16, 2**20
#: Distances of up to 1024 dimensions fit into 64 bits if components stop here.
LIMIT = 2**25


def whole(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers, floor(64 x); those beyond ``LIMIT`` stop there."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], size: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Cut vectors into chunks of ``rows`` and those into blocks of columns; the first block has the ids."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            values = whole(np.asarray(part.column(1).flatten()).reshape(-1, size)).astype(np.int32)
            firsts = range(0, size, WIDTH)
            ids = [part.column(0).to_pylist(), *[None] * (len(firsts) - 1)]
            blocks = [np.ascontiguousarray(values[:, k : k + WIDTH]).tobytes() for k in firsts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(firsts), pa.int64()), pa.array(firsts, pa.int32()),
                 pa.array(ids, pa.list_(pa.int64())), pa.array(blocks, pa.binary())],
                ["chunk", "column", "ids", "block"],
            )
            chunk += 1


def _columns(row: Row, size: int) -> np.ndarray:
    """The values of a block, one row for each vector."""
    return np.frombuffer(row.block, np.int32).reshape(-1, min(WIDTH, size - row.column)).astype(np.int64)


def _partial_distances(row: Row, centroids: np.ndarray) -> tuple[int, np.ndarray]:
    values = _columns(row, centroids.shape[1])
    own = centroids[:, row.column : row.column + WIDTH]
    return row.chunk, np.stack([((values - c) ** 2).sum(axis=1) for c in own], axis=1)


def _nearest(distances: np.ndarray) -> tuple[list[int], list[int]]:
    """For each vector the nearest centroid, the smaller number among equals, and the distance."""
    return distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()


def assign(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``chunk, clusters, distances``: the partial distances of all blocks, added up."""
    nearest: RDD = blocks.drop("ids").rdd.map(partial(_partial_distances, centroids=centroids)).reduceByKey(add).mapValues(_nearest)
    return blocks.sparkSession.createDataFrame(
        nearest.map(lambda x: (x[0], *x[1])), "chunk long, clusters array<int>, distances array<long>", verifySchema=False
    )


def _sums(row: Row, k: int, size: int) -> tuple[int, np.ndarray]:
    """Sums of a block's columns by cluster, with the number of vectors as a last column."""
    values, clusters = _columns(row, size), np.asarray(row.clusters)
    members = [values[clusters == c] for c in range(k)]
    return row.column, np.stack([np.append(x.sum(axis=0), len(x)) for x in members])


def updated(blocks: DataFrame, clusters: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Means of the assigned vectors, rounded down, put together from the slices of all blocks."""
    k, size = centroids.shape
    joined = blocks.drop("ids").join(clusters.select("chunk", "clusters"), "chunk")
    found = centroids.copy()
    # One small slice for each block of columns comes back, however many vectors there are.
    for column, sums in joined.rdd.map(partial(_sums, k=k, size=size)).reduceByKey(add).collect():
        some = sums[:, -1] > 0
        found[some, column : column + WIDTH] = sums[some, :-1] // sums[some, -1:]
    return found


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every vector of ``size`` components.

    ``vectors`` has a long ``vec_id`` and an ``embedding``; other columns are
    ignored. Components are taken as floor(64 x). The first centroids are the
    ``k`` vectors with the smallest hashes of ``seed`` and id. Each round
    assigns every vector to the nearest centroid and moves each centroid to the
    mean of its vectors, rounded down; a centroid without vectors stays. At the
    end all vectors are assigned once more.

    Vectors that are null, of another length, or hold a null, infinite or
    undefined component are left out. Repeated rows count as often as they
    stand. With fewer than ``k`` vectors there are as many clusters as vectors;
    without any the result is empty.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.filter((F.size("embedding") == size) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [x.vector for x in kept.orderBy(drawn, "vector").limit(k).collect()]
    centroids = whole(np.array(first).reshape(-1, size))
    rows = max(1, HELD // k)
    blocks = (
        kept.repartition("vec_id").sortWithinPartitions("vec_id", "vector")
        .mapInArrow(partial(_blocks, size=size, rows=rows), "chunk long, column int, ids array<long>, block binary")
        .checkpoint()
    )
    for _ in range(rounds if first else 0):
        centroids = updated(blocks, assign(blocks, centroids), centroids)

    found = (
        blocks.filter("column = 0").select("chunk", "ids").join(assign(blocks, centroids), "chunk")
        .select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("x"))
        .select(F.col("x.ids").alias("vec_id"), F.col("x.clusters").alias("cluster"), F.col("x.distances").alias("distance"))
        .checkpoint()
    ) if first else spark.createDataFrame([], "vec_id long, cluster int, distance long")
    sums = {x[0]: int(x[1]) for x in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    most = 2**63 - 1
    rows = [(c, min(n, most), min(sum(sums.values()), most), centroids[c].tolist()) for c, n in sums.items()]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
