"""Exact nearest vectors by inner product, for a set of queries against all vectors.

Queries and vectors are cut into tiles. Each pair of a query tile and a vector
tile is one matrix product in one task, which keeps only the best ``k`` of each
query. The short lists are then merged in a tree, so that no step holds more
than a fixed number of them for a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import grouped

SCALE = 1024
#: Vectors and queries in a tile, and queries multiplied at a time.
TILE_VECTORS, TILE_QUERIES, STEP = 4096, 16_384, 256
FAN_IN = 16
_LONG = (-(2**63), 2**63 - 1)


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """Components as whole numbers, floor(1024 x), in doubles."""
    flat = pa.concat_arrays([x.flatten() for x in vectors.chunks])
    return np.floor(np.asarray(flat).astype(np.float64).reshape(-1, size) * SCALE)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; beyond 64 bits they stop at the largest or smallest long."""
    size = queries.shape[1]
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * size
    if most < 2**53:  # every partial sum is exact in a double
        return (queries @ vectors.T).astype(np.int64)
    exact = [[int(x) for x in row] for row in vectors]
    rows = [[min(max(sum(a * b for a, b in zip(map(int, q), v, strict=True)), _LONG[0]), _LONG[1]) for v in exact] for q in queries]
    return np.array(rows, np.int64)


def best_of(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed scores, the first position first among equals."""
    where = np.flatnonzero(allowed)
    if where.size > k:
        least = np.partition(scores[where], where.size - k)[where.size - k]
        over, equal = where[scores[where] > least], where[scores[where] == least]
        where = np.concatenate([over, equal[: k - over.size]])
    return where[np.lexsort((where, ~scores[where]))]


def _tile_search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (size, _, tile), rows in grouped(batches, 3):
            rows = rows.sort_by("id")
            asks = np.asarray(rows.column("is_query"))
            ids, vectors = np.asarray(rows.column("id")), _matrix(rows.column("vector"), size)
            asking, queries = ids[asks], vectors[asks]
            ids, vectors = ids[~asks], vectors[~asks]
            for at in range(0, len(asking), STEP):
                scores = inner_products(queries[at : at + STEP], vectors)
                found = [best_of(s, ids != own, k) for s, own in zip(scores, asking[at : at + STEP], strict=True)]
                lists = [
                    [{"order": int(~s[p]), "vec_id": int(ids[p])} for p in best] for s, best in zip(scores, found, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asking[at : at + STEP]), pa.array([tile] * len(lists), pa.int64()),
                     pa.array(lists, pa.list_(pa.struct([("order", pa.int64()), ("vec_id", pa.int64())])))],
                    ["query_id", "tile", "best"],
                )

    return search


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors of each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the rows
    that ask, which are also searched, though never by themselves. Scores are
    inner products of the components floor(1024 x). Vectors that are null, empty or hold a
    null, infinite or undefined component take no part, nor do rows without an
    id. Vectors are compared with those of their own length. Of rows that
    repeat an id, the one with the smallest vector counts. A query gets all
    others if they are fewer than ``k``.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    clean = (
        vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
        .select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
        .withColumn("size", F.size("vector").cast("long")).checkpoint()
    )
    n, asking = clean.agg(F.count("*"), F.count_if("asks")).first()
    tiles, blocks = max(1, math.ceil(n / TILE_VECTORS)), max(1, math.ceil(asking / TILE_QUERIES))
    own = F.xxhash64("id")
    rows = clean.select(
        "size", F.explode(_numbers(blocks)).alias("block"),
        F.pmod(own, F.lit(tiles)).cast("long").alias("tile"), "id", F.lit(False).alias("is_query"), "vector",
    ).union(clean.filter("asks").select(
        "size", F.pmod(own, F.lit(blocks)).cast("long"),
        F.explode(_numbers(tiles)), "id", F.lit(True), "vector",
    ))
    lists = rows.repartition("size", "block", "tile").sortWithinPartitions("size", "block", "tile").mapInArrow(
        _tile_search(k), "query_id long, tile long, best array<struct<order: long, vec_id: long>>"
    )
    while True:
        lists = lists.groupBy("query_id", F.floor(F.col("tile") / FAN_IN).alias("tile")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
        tiles = math.ceil(tiles / FAN_IN)
        if tiles == 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"),
        F.bitwise_not("found.order").alias("score"),
    )
