"""Finding and assigning competitor pages for our products.

Descriptions are compared as sets of words. The join that finds similar ones
never compares all pairs: words are ordered by how rare they are, and two sets
that are similar enough must share one of their first few words, so only sets
that meet there are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_text

#: Words of two descriptions that must agree, as a share of all their words.
LEAST_SCORE = 0.5


def word_set(text: Column | str) -> Column:
    """The distinct normalised words of a text, in order, so that equal sets are equal arrays."""
    return F.array_sort(F.array_distinct(F.array_remove(F.split(normalize_text(text), " "), "")))


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``words, ordered``: each set with its words from the rarest to the most frequent."""
    words = sets.select("words", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("sets"))
    ordered = F.array_sort(F.collect_list(F.struct("sets", "word")))
    return words.join(counts, "word").groupBy("words").agg(F.transform(ordered, lambda x: x["word"]).alias("ordered"))


def similar_sets(left: DataFrame, right: DataFrame, threshold: float = LEAST_SCORE) -> DataFrame:
    """``left_words, right_words, score`` for all pairs of word sets whose Jaccard similarity is at least ``threshold``.

    Both sides have ``words`` as ``word_set`` gives them; empty sets match
    nothing. A pair is found at the rarest word that both have. It stands among
    the first ``n - ceil(threshold * n) + 1`` of the ``n`` words of either, and
    what follows it must be long enough for the rest of the overlap.
    """
    ordered = _rarest_first(left.select("words").union(right.select("words")).where(F.size("words") > 0).distinct())
    n = F.size("ordered")
    first = F.slice("ordered", F.lit(1), (n - F.ceil(n * threshold - 1e-9) + 1).cast("int"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        known = ordered.join(rows.select("words").distinct(), "words", "left_semi")
        placed = known.select("words", "ordered", n.alias("n"), F.posexplode(first).alias("place", "word"))
        return placed.select(*[F.col(c).alias(f"{name}_{c}") for c in ("words", "ordered", "n", "place", "word")])

    n_left, n_right = F.col("left_n"), F.col("right_n")
    rest = F.least(n_left - F.col("left_place"), n_right - F.col("right_place"))
    pairs = side(left, "left").join(
        side(right, "right"),
        (F.col("left_word") == F.col("right_word"))
        & (F.least(n_left, n_right) >= F.greatest(n_left, n_right) * threshold - 1e-9)
        & (rest >= (n_left + n_right) * (threshold / (1 + threshold)) - 1e-9),
    ).withColumn("shared", F.array_intersect("left_ordered", "right_ordered"))
    both = F.size("shared")
    return (
        pairs.where(F.element_at("shared", 1) == F.col("left_word"))
        .select("left_words", "right_words", (both / (n_left + n_right - both)).alias("score"))
        .where(F.col("score") >= threshold)
    )


def score_match_candidates(products: DataFrame, matches: DataFrame, threshold: float = LEAST_SCORE) -> DataFrame:
    """Match candidates between all our products and all competitor products in ``matches``, scored by their descriptions.

    The result has the columns of ``matches``, so it can take their place where
    the price comparison starts. Earlier scores and pairs play no part.
    """
    ours = products.select("sku", "description").distinct().withColumn("words", word_set("description"))
    theirs = matches.select("their_sku", "their_description", "url").distinct().withColumn("words", word_set("their_description"))
    pairs = similar_sets(ours, theirs, threshold)
    return (
        pairs.join(ours.withColumnRenamed("words", "left_words"), "left_words")
        .join(theirs.withColumnRenamed("words", "right_words"), "right_words")
        .select("sku", "description", "their_sku", "their_description", "url", "score")
    )


def assign_competitor_pages(eligible: DataFrame) -> DataFrame:
    """One page per product and competitor, and one product per page: ``sku, competitor, url, score``.

    Better scores choose first (then smaller SKUs, then smaller addresses), so
    no product and page would both rather have each other than what they got.
    In each round every candidate that is the best left for its product and for
    its page is taken, and those that share its product or page go. Products
    that don't compete are settled in the same round, so there are few.
    """
    rank = F.struct((-F.col("score")).alias("s"), F.col("sku").alias("k"), F.col("url").alias("u"))
    rows = (
        eligible.where(F.col("sku").isNotNull() & F.col("url").isNotNull() & F.col("score").isNotNull())
        .groupBy("sku", "competitor", "url").agg(F.max("score").alias("score")).withColumn("rank", rank)
    )
    product, page = Window.partitionBy("sku", "competitor"), Window.partitionBy("url")
    while True:
        best = (F.col("rank") == F.min("rank").over(product)) & (F.col("rank") == F.min("rank").over(page))
        rows = rows.withColumn("taken", best)
        gone = F.max("taken").over(product) | F.max("taken").over(page)
        rows = rows.withColumn("gone", gone).where("taken or not gone").checkpoint()
        if rows.where("not taken").isEmpty():
            return rows.select("sku", "competitor", "url", "score")
        rows = rows.drop("taken", "gone")
