"""Prepare a corpus for training: one table of documents in, one table of sharded training rows out.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns those that go on, with the same columns; the last
adds the shard and slot of each row. ``run`` writes every step's result to the
shared checkpoint folder, so that a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import contamination, jobs, language, mixing, sharding, similarity
from shelfscope.plans.store import checkpoint_root, run_id


def _numbered(docs: DataFrame) -> DataFrame:
    """The stored documents as ``doc_id``, ``text`` and ``row``, all other columns with the id they came with.

    Rows are told apart by file and place, since ids may be missing or repeated.
    """
    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return docs.select(place.alias("doc_id"), "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))


def _as_stored(numbered: DataFrame, columns: list[str]) -> DataFrame:
    return numbered.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters or between languages go."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text")
    return language.identify(rows, language.learn_dictionaries(docs), F.col("row")).filter("accepted").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of every near-duplicate class."""
    rows = _numbered(docs)
    first = similarity.near_duplicates(rows).filter("doc_id = class_id").select(F.col("doc_id").alias("kept_id"))
    return _as_stored(rows.join(first, F.col("doc_id") == F.col("kept_id"), "left_semi"), docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in which no benchmark passage stands, edited or not."""
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    found = contamination.contaminated_documents(_numbered(docs), benchmark, ("text", "row"))
    return _as_stored(found.filter("n_hit = 0 and size(near_item_ids) = 0"), docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks."""
    return mixing.training_order(docs)


def sharded(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Training rows moved from shards by source to shards of equal bytes, whose slots keep the training order."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    stored = (F.col("_metadata.file_path"), F.col("_metadata.row_index"))  # the files of a sorted table are in its order
    return sharding.reshard(docs, size, jobs.source_shard(F.col("source")), order=stored)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", uncontaminated),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over ``documents``; the result is read from the last one's files."""
    folder = f"{checkpoint_root(spark)}/corpus/{run_id()}"
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
