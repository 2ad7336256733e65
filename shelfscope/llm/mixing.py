"""Mix sources to target weights along a curriculum that changes over the training run.

Every source gets a token budget: the corpus total shared by weight, where no
source may be read more than ``max_repeats`` times; what such a source cannot
use is shared among the others by weight. A source's weight changes linearly
over the run (its *tilt*), so its cumulative token demand is

    D(t) = budget * ((1 - tilt) * t + tilt * t^2),    0 <= t <= 1.

Documents of a source stand in a fixed random order, repeated as often as the
budget asks. A document that begins after ``c`` tokens of its source is trained
on at the time t with D(t) = c. Sorting by t gives the training order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
TOKEN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Curriculum:
    """``weights`` and ``tilts`` are dealt to the sources in name order, again and again.

    A tilt of 0 keeps a source's share constant; -1 fades it from double to
    nothing over the run; 1 does the reverse.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    tilts: tuple[float, ...] = (-0.5, 0.0, 0.5)
    max_repeats: int = 3


def token_count(text: Column) -> Column:
    """Tokens separated by white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def _dealt(values: tuple[float, ...], rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))


def source_budgets(sized: DataFrame, plan: Curriculum) -> DataFrame:
    """Per source (``absent``, ``name``): its size, token budget and tilt.

    The windows here have no key: they run over one row per source.
    """
    by_name = Window.orderBy("absent", "name")
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "absent", "name")
    everything = Window.partitionBy()
    so_far = by_need.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_need.rowsBetween(0, Window.unboundedFollowing)
    sources = (
        sized.groupBy("absent", "name").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", _dealt(plan.weights, F.col("rank")))
        .withColumn("tilt", _dealt(plan.tilts, F.col("rank")))
        .withColumn("cap", F.col("source_size") * F.lit(float(plan.max_repeats)))
        .withColumn("total", F.sum("source_size").over(everything))
    )
    # Sources fill up in the order of cap / weight: one is full if its share of
    # what the earlier ones leave reaches its cap.
    share = (F.col("total") - F.coalesce(F.sum("cap").over(so_far), F.lit(0.0))) / F.sum("weight").over(from_here)
    sources = sources.withColumn("full", F.col("cap") <= F.col("weight") * share)
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return sources.select(
        "absent", "name", "source_size", "tilt",
        F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * left / weights).alias("target"),
    )


def mix_sources(docs: DataFrame, plan: Curriculum = Curriculum()) -> DataFrame:
    """Tokens taken from each document and the times at which it is trained on, in training order.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns ``doc_id, source, size, source_size, target, taken, positions``:
    ``taken`` counts repeats, and ``positions`` has one time in [0, 1) per
    reading. The last reading of a source may end inside a document, so that
    budgets are met to the token. Null sources form one source, last in name
    order. Documents without tokens are never read: ``taken`` is 0 and
    ``positions`` empty. Repeated rows count each for itself. An empty table
    gives an empty result. The order within a source follows a hash of the id,
    so reruns agree.
    """
    return _placed(docs, plan).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")


def _placed(docs: DataFrame, plan: Curriculum, *more: Column) -> DataFrame:
    """The rows of ``mix_sources`` in any order, with ``more`` columns of ``docs`` carried along."""
    carried = [f"carried_{i}" for i in range(len(more))]
    sized = docs.select(
        "doc_id", "source", *[column.alias(name) for column, name in zip(more, carried, strict=True)],
        F.col("source").isNull().alias("absent"), F.coalesce("source", F.lit("")).alias("name"),
        token_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("draw"),
    ).withColumn("bucket", F.shiftright("draw", 54)).checkpoint()  # texts are read once

    # A source of any size is summed up in 1024 buckets of the random order:
    # first the buckets, then the documents within each.
    key = ["absent", "name", "bucket"]
    before = Window.partitionBy("absent", "name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        sized.groupBy(*key).agg(F.sum("size").alias("bucket_size"))
        .select(*key, F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start"))
        .join(source_budgets(sized, plan), ["absent", "name"])
    )
    within = Window.partitionBy(*key).orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("start", F.sum("size").over(within) - F.col("size"))
        .join(buckets, key)
        .withColumn("start", F.col("start") + F.col("bucket_start"))
    )

    size, whole = F.col("size"), F.col("source_size")
    passes = F.when(whole > 0, F.floor(F.col("target") / whole)).otherwise(0)
    rest = F.round(F.col("target") - F.col("passes") * whole).cast("long")
    placed = (
        placed.withColumn("passes", passes)
        .withColumn("last", F.greatest(F.lit(0), F.least(size, rest - F.col("start"))))
        .withColumn("taken", F.col("passes") * size + F.col("last"))
        .withColumn("readings", F.when(size > 0, F.col("passes") + (F.col("last") > 0).cast("int")).otherwise(0))
    )
    first = 1 - F.col("tilt")

    def time_of(reading: Column) -> Column:
        u = (reading * whole + F.col("start")) / F.col("target")
        return 2 * u / (first + F.sqrt(first * first + 4 * F.col("tilt") * u))

    every = F.transform(F.sequence(F.lit(1), F.col("readings").cast("int")), lambda k: time_of(k - 1))
    positions = F.when(F.col("readings") > 0, every).otherwise(F.array().cast("array<double>"))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"),
        positions.alias("positions"), *carried,
    )


def training_order(docs: DataFrame, plan: Curriculum = Curriculum()) -> DataFrame:
    """The documents as they are trained on: whole rows, repeated and sorted by position.

    A reading that the budget's end would cut counts if at least half of it is
    taken. Null and repeated ids are allowed, and each row has readings of its
    own; columns are those of ``docs`` and can be of any type but maps.
    """
    # Rows find their readings by 128 bits of all their values. Equal rows pool theirs.
    columns = [docs[c] for c in docs.columns]
    values = [*columns, *[c.isNull() for c in columns]]  # the hash alone skips nulls, wherever they stand
    key = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("order"), *values).alias("b"))
    share = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    readings = _placed(docs, plan, key).select(
        F.col("carried_0").alias("key"), F.explode(F.slice("positions", F.lit(1), share)).alias("read_at")
    )
    rows = docs.select(F.struct(*columns).alias("row"), key.alias("key")).dropDuplicates(["key"])
    return rows.join(readings, "key").orderBy("read_at", "key").select("row.*")
