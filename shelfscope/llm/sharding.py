"""Reshard a corpus to equal shares of bytes while moving as few bytes as possible.

The rows of every old shard fall into blocks: rows of similar size, split
further by a hash of their id. Old shard sizes and new capacities make a
transport network; its minimum-cost flow says how many bytes go from each old
shard to each new one. Blocks are then dealt to the flows. The blocks are
bounded in number by the parameters, whatever the size of the corpus, so the
flow is solved on their summary alone; rows are only moved by Spark.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of one old shard and size class; classes are half powers of two, some 60 at most in practice.
SPLITS = 64
#: Places of an ordered run that are numbered together.
STRETCH = 2**16


def min_cost_flow(
    supply: list[int], demand: list[int], cost: Callable[[int, int], float]
) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one so that the total cost is least.

    ``supply`` and ``demand`` have equal sums. Each step sends as much as
    possible along the cheapest path that still has room, which may take back
    earlier transfers.
    """
    sent: dict[tuple[int, int], int] = defaultdict(int)
    supply, demand = list(supply), list(demand)
    price = {(i, j): cost(i, j) for i in range(len(supply)) for j in range(len(demand))}
    while any(supply):
        # Cheapest way to each new shard; ways alternate between old and new shards.
        olds = {i: 0.0 for i, left in enumerate(supply) if left}
        news: dict[int, float] = {}
        came: dict[tuple[str, int], int] = {}
        changed = set(olds)
        while changed:
            reached = set()
            for i in changed:
                for j in range(len(demand)):
                    if olds[i] + price[i, j] < news.get(j, float("inf")) - 1e-9:
                        news[j], came["new", j] = olds[i] + price[i, j], i
                        reached.add(j)
            changed = set()
            for (i, j), amount in sent.items():
                if amount and j in reached and news[j] - price[i, j] < olds.get(i, float("inf")) - 1e-9:
                    olds[i], came["old", i] = news[j] - price[i, j], j
                    changed.add(i)
        j = min((j for j in news if demand[j]), key=lambda j: (news[j], j))
        path = [(came["new", j], j, 1)]
        while ("old", path[-1][0]) in came:
            i = path[-1][0]
            back = came["old", i]
            path += [(i, back, -1), (came["new", back], back, 1)]
        start = path[-1][0]
        amount = min([supply[start], demand[j], *(sent[i, k] for i, k, way in path if way < 0)])
        for i, k, way in path:
            sent[i, k] += way * amount
        supply[start] -= amount
        demand[j] -= amount
    return {k: v for k, v in sent.items() if v}


def deal_blocks(
    blocks: dict[tuple, int], n_shards: int, cost: Callable[[int, int], float] = lambda i, j: float(i != j)
) -> dict[tuple, int]:
    """The new shard of every block. ``blocks`` maps (old shard, ...) to bytes.

    Blocks go, largest first, to the flow out of their old shard that has the
    most bytes open; then single blocks move from the fullest to the emptiest
    shard while that brings the two closer.
    """
    total, n_old = sum(blocks.values()), 1 + max((key[0] for key in blocks), default=0)
    supply = [0] * n_old
    for key, size in blocks.items():
        supply[key[0]] += size
    demand = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    flows: list[list[tuple[int, int]]] = [[] for _ in range(n_old)]
    for (i, j), amount in min_cost_flow(supply, demand, cost).items():
        heapq.heappush(flows[i], (-amount, j))
    held: list[dict[tuple, int]] = [{} for _ in range(n_shards)]
    for key, size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        open_bytes, j = heapq.heappop(flows[key[0]])
        held[j][key] = size
        heapq.heappush(flows[key[0]], (open_bytes + size, j))
    sums = [sum(x.values()) for x in held]
    while True:
        high, low = sums.index(max(sums)), sums.index(min(sums))
        gap = sums[high] - sums[low]
        fitting = [(abs(gap - 2 * size), key) for key, size in held[high].items() if 0 < size < gap]
        if not fitting:
            return {key: j for j, keys in enumerate(held) for key in keys}
        _, key = min(fitting)
        size = held[high].pop(key)
        held[low][key] = size
        sums[high] -= size
        sums[low] += size


def reshard(
    rows: DataFrame, size: Column, old_shard: Column, n_shards: int = 16, row_id: str = "doc_id",
    order: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Each row with its ``old_shard``, new ``shard`` and ``slot`` (0, 1, ... without gaps in every shard).

    ``size`` is the bytes of a row, at least 1; ``old_shard`` is an integer
    from 0, bounded like the number of shards. Columns of ``rows`` that have
    the names of the new ones are replaced. Repeated rows are rows of their
    own; null ids are allowed. An empty table gives an empty result.

    With ``order``, slots follow the order of ``rows``: it names the run that a
    row is in and its place there, a whole number from 0. Runs are in the order
    of their names, like the files of a sorted table.
    """
    run, at = order or (F.lit(None).cast("string"), F.lit(None).cast("long"))
    size = size.cast("long")
    marked = rows.select(
        F.struct(*[rows[c] for c in rows.columns]).alias("row"), size.alias("size"),
        old_shard.cast("int").alias("old"), F.floor(F.log2(size) * 2).cast("int").alias("kind"),
        F.pmod(F.xxhash64(row_id, size), F.lit(SPLITS)).cast("int").alias("split"),
        run.alias("run"), at.alias("at"), F.floor(at / STRETCH).alias("stretch"),
    )
    found = marked.groupBy("old", "kind", "split").agg(F.sum("size"), F.count("*")).collect()
    home = deal_blocks({tuple(x[:3]): x[3] for x in found}, n_shards)
    start: dict[int, int] = defaultdict(int)
    plan = []
    for old, kind, split, _, count in sorted(found):
        shard = home[old, kind, split]
        plan.append((old, kind, split, shard, start[shard]))
        start[shard] += count
    schema = "old int, kind int, split int, shard int, start long"
    blocks = F.broadcast(rows.sparkSession.createDataFrame(plan, schema))  # one small row per block
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("old_shard", "shard", "slot")]
    if order:
        # The stretches of each shard are summed up first, so that no task sees a whole shard.
        key = ["shard", "run", "stretch"]
        before = Window.partitionBy("shard").orderBy("run", "stretch").rowsBetween(Window.unboundedPreceding, -1)
        homed = marked.join(blocks.drop("start"), ["old", "kind", "split"])
        starts = homed.groupBy(*key).count().select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
        placed = homed.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy("at")) - 1).join(starts, key)
    else:
        within = Window.partitionBy("old", "kind", "split").orderBy(f"row.{row_id}", "size")
        placed = marked.withColumn("place", F.row_number().over(within) - 1).join(blocks, ["old", "kind", "split"])
    return placed.select(
        *kept, F.col("old").alias("old_shard"), "shard", (F.col("start") + F.col("place")).alias("slot")
    )


def rewrite_affected(resharded: DataFrame, folder: str) -> DataFrame:
    """Write the shards that gained or lost rows to a new ``folder``; returns ``shard, rows_moved_in, rows_moved_out``.

    Old files are left as they are: a shard without a row in the result is
    unchanged and is still read from its old file.
    """
    moved = resharded.filter(F.col("old_shard") != F.col("shard"))
    one, none = F.lit(1), F.lit(0)
    changes = (
        moved.select(F.col("shard"), one.alias("into"), none.alias("out"))
        .union(moved.select(F.col("old_shard"), none, one))
        .groupBy("shard").agg(F.sum("into").alias("rows_moved_in"), F.sum("out").alias("rows_moved_out"))
        .checkpoint()
    )
    affected = [x.shard for x in changes.select("shard").collect()]  # shard numbers only
    resharded.filter(F.col("shard").isin(affected)).repartition("shard", F.pmod("slot", F.lit(64))).write.partitionBy(
        "shard"
    ).parquet(folder)
    return changes
