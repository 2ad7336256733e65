"""The corpus operators over stored tables, one function per query.

Each takes a session and the folder that holds ``<table>.parquet`` and returns
the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.store import checkpoint_root
from . import (
    clusters, contamination, language, licenses, mixing, paragraphs, quality, search, sharding, similarity, suffixes, tokens,
)


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # the operators cut their lineage there
    return spark.read.parquet(f"{location}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning, to measure accuracy on: a quarter of all."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of each document, learnt from the labelled documents that are not held out."""
    docs = _table(spark, location, "documents")
    learnt = language.learn_dictionaries(docs.filter(~held_out(F.col("doc_id"))))
    return language.identify(docs, learnt, F.col("doc_id"), held_out(F.col("doc_id")).alias("held_out"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How often and when each document is trained on in a mix of all sources."""
    return mixing.mix_sources(_table(spark, location, "documents"))


def source_shard(source: Column, n_shards: int = 16) -> Column:
    """The shard of a layout by source, in which a large source makes a large shard."""
    return F.crc32(F.coalesce(source, F.lit("")).cast("binary")) % n_shards


def even_shards(spark: SparkSession, location: str) -> DataFrame:
    """Documents moved from shards by source to 16 shards of equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, location, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        source_shard(F.col("source")).alias("by_source"),
    )
    return sharding.reshard(docs, F.col("size"), F.col("by_source")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate class of each document and the number of documents it is linked to."""
    return similarity.near_duplicates(_table(spark, location, "documents"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document is text of benchmark items, of which, and of which it has a copy that may be edited."""
    found = contamination.contaminated_documents(
        _table(spark, location, "documents"), _table(spark, location, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
        F.sha2(F.array_join("near_item_ids", ",").cast("binary"), 256).alias("near_items_sha256"),
    )


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """License names and notices of each document."""
    found = licenses.scan_licenses(_table(spark, location, "documents"))
    places, named = F.transform("names", lambda x: x["at"]), F.transform("names", lambda x: x["label"])
    noticed = F.transform("notices", lambda x: x["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    best = F.coalesce(F.array_max(F.transform("notices", lambda x: x["score"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, noticed)).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(best).alias("score"),
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return search.top_k(_table(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Paragraphs that stand in the corpus more than once, and which of them go."""
    return paragraphs.repeated_paragraphs(_table(spark, location, "documents"))


#: Ids of good documents are sent to all executors up to this number; more meet the texts in a shuffle.
BROADCAST_IDS = 2_000_000


def quality_selection(spark: SparkSession, location: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good and not toxic.

    As large a share of the corpus is drawn as of the labelled documents is good and not toxic.
    """
    docs, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    wanted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.filter("quality is not null").agg(F.avg(wanted.cast("double"))).first()[0] or 0.0
    good = labels.filter(wanted).select("doc_id").distinct()
    good = F.broadcast(good) if good.count() <= BROADCAST_IDS else good
    return quality.resample(docs, docs.join(good, "doc_id", "left_semi"), share)


def repeated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier in the corpus."""
    return suffixes.remove_repeats(_table(spark, location, "documents")).drop("kept")


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """The cluster of each vector of 64 components, and how close the clusters are."""
    found = clusters.cluster(_table(spark, location, "embeddings"))
    listed = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(listed, 256).alias("centroid_sha256"))


#: The most tokens that a model reads at once.
CONTEXT_TOKENS = 1024


def token_counts(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of each document, and whether they are more than a model reads at once.

    ``vocabulary`` is a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.count_tokens(_table(spark, location, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
