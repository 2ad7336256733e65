"""Choose documents that resemble good ones, by importance resampling.

Two models give the probability of a hashed token or pair of tokens: one
counts the target texts, one all texts. The log ratio of the two, summed over a
document's n-grams, is its log weight; n-grams whose two counts differ by no
more than chance say nothing and count as 0, or the many rare ones would drown
the few that matter. Adding Gumbel noise to the log weights and taking the
highest k draws k documents without replacement, each in proportion to its
weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import TOKEN_CODE, mix, slices, word_hashes

#: An n-gram that makes up more than one part in so many of a corpus of any size stands out in its bucket.
BUCKETS = 2**22
#: Buckets whose counts are sent together.
BLOCK = 2**16
#: Log likelihood ratio, doubled, from which two counts differ by more than chance (three standard deviations).
EVIDENCE = 9.0
#: Log weight of texts without n-grams, below that of any other.
LOWEST = -1e12
#: Log weights and noise are ranked within bins of this width.
BIN = 1 / 64


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all tokens and neighbouring pairs, and the number of the text that each comes from."""
    hashes, offsets = word_hashes(texts, TOKEN_CODE)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[text[:-1] == text[1:]]
    buckets = np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([text, text[:-1][text[:-1] == text[1:]]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            total += np.bincount(ngram_buckets(part.column(0))[0], minlength=BUCKETS)
    if total.any():
        yield _packed({at: total[at : at + BLOCK] for at in range(0, BUCKETS, BLOCK)})


def _packed(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = [zlib.compress(x.tobytes(), 1) for x in blocks.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array(counts, pa.binary())], ["at", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            blocks[at] = blocks.get(at, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    yield _packed(blocks)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all ``text`` fall into each bucket."""
    kind = "at long, counts binary"
    total = np.zeros(BUCKETS, np.int64)
    for at, counts in texts.select("text").mapInArrow(_count, kind).repartition("at").mapInArrow(_add_up, kind).collect():
        total[at : at + BLOCK] = np.frombuffer(zlib.decompress(counts), np.int64)  # as many blocks for any corpus
    return total


def log_ratios(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Per bucket the log ratio of its share in the target to that in all texts, with one added to each count."""
    expected = everything * (target.sum() / max(everything.sum(), 1))
    known = (target > 0) & (expected > 0)
    logs = np.log(np.where(known, target, 1) / np.where(known, expected, 1))
    evidence = 2 * (target * logs - target + expected)
    return np.where(evidence >= EVIDENCE, np.log((target + 1) / (expected + 1)), 0.0)


def resample(docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
    """``doc_id, log_weight, draw, selected`` for every document.

    ``target`` holds the ``text`` of good documents; ``share`` of all
    documents, rounded, are selected. Null and blank texts have no n-grams and
    the lowest weight: they are only selected when nothing else is left. Equal
    draws go to the smaller id. The noise follows a hash of ``doc_id``, so
    reruns agree; repeated rows are drawn together.
    """
    ratio = log_ratios(ngram_counts(target), ngram_counts(docs))
    telling = np.flatnonzero(ratio)
    ratio = ratio[telling]  # a few thousand as a rule

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, text = ngram_buckets(part.column(1))
                n = np.bincount(text, minlength=part.num_rows)
                place = np.minimum(np.searchsorted(telling, buckets), max(telling.size - 1, 0))
                told = telling[place] == buckets if telling.size else np.zeros(buckets.size, bool)
                weight = np.bincount(text[told], ratio[place[told]], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.where(n > 0, weight, LOWEST))], ["doc_id", "log_weight"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(2**40)) + 0.5) / 2**40
    drawn = weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))).withColumn(
        "bin", F.floor(F.col("draw") / BIN)
    ).checkpoint()
    # The place of a row among all: rows in higher bins, then its place in its own bin.
    higher = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    bins = drawn.groupBy("bin").count().select("bin", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("above"))
    within = Window.partitionBy("bin").orderBy(F.desc("draw"), "doc_id")
    wanted = round(share * drawn.count())
    return drawn.withColumn("place", F.row_number().over(within)).join(bins, "bin").select(
        "doc_id", "log_weight", "draw", (F.col("above") + F.col("place") <= wanted).alias("selected")
    )
