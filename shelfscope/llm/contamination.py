"""Find benchmark items in a corpus with a positional inverted index.

An item occurs in a document where one of its windows (ten consecutive words,
or the whole of a shorter item) stands word for word. Every window is searched
by its two rarest words: their postings (document and position) are shifted
back by the word's place in the item, so that an occurrence of the item gives
the same start from both lists. Starts that two lists agree on are then
compared with the document word for word.

Edited copies have no window left unchanged. They are found by the same
postings: most search terms of the item suggest nearly the same start, and most
of its words stand around there.

Only word counts and the postings of the rarest words are shuffled, so that
the frequent words of a language, which make up most of a corpus, never are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 10
#: Lists that have to agree on a start.
LISTS = 2
#: How far apart the starts of an edited copy may be, and the share of its search terms and words that must be there.
SLOP, SHARE = 3, 0.8
#: Search terms are sent to all executors up to this size, with so many bytes a row beside the term itself.
BROADCAST_BYTES, ROW_BYTES = 32_000_000, 64
#: ASCII characters that are neither digits nor letters stand between words; all beyond ASCII belong to words.
BETWEEN = "".join(x for x in map(chr, range(128)) if not x.isalnum())


def words_of(text: Column) -> Column:
    """Words in order, with A to Z in lower case; none in a null text."""
    spaced = F.translate(text, string.ascii_uppercase + BETWEEN, string.ascii_lowercase + " " * len(BETWEEN))
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def word_counts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``term, count``: how often the corpus has each word of ``items``."""
    counts = docs.select(F.explode(words_of(F.col("text"))).alias("term")).groupBy("term").count()
    wanted = items.select(F.explode("words").alias("term")).distinct()
    return wanted.join(counts, "term", "left").select("term", F.coalesce("count", F.lit(0)).alias("count")).checkpoint()


def search_terms(common: DataFrame, items: DataFrame, least: int = 0) -> DataFrame:
    """``term, item, offset``: for every window of ``items`` (``item, words``) its rarest words in the corpus.

    ``common`` has their ``word_counts``. Words that the corpus has fewer than ``least`` times are passed over. An
    exact search wants them, since a window with an absent word is nowhere.
    """
    placed = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("offset", "term"))
    first = F.greatest(F.lit(0), F.col("offset") - WINDOW + 1)
    last = F.least(F.col("offset"), F.greatest(F.lit(0), F.col("n") - WINDOW))
    rarest = Window.partitionBy("item", "window").orderBy("count", "term", "offset")
    return (
        placed.join(common, "term").filter(F.col("count") >= least)
        .withColumn("window", F.explode(F.sequence(first, last)))
        .withColumn("rank", F.row_number().over(rarest)).filter(F.col("rank") <= LISTS)
        .select("term", "item", "offset").distinct().checkpoint()
    )


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored index: ``term, doc, position`` of every place of the search terms."""
    places = docs.select(F.col("doc_id").alias("doc"), F.posexplode(words_of(F.col("text"))).alias("position", "term"))
    wanted = terms.select("term").distinct().checkpoint()
    size = wanted.agg(F.sum(F.octet_length("term") + ROW_BYTES)).first()[0] or 0
    # A list of terms too long to send to every executor meets the words in a shuffle.
    return places.join(F.broadcast(wanted) if size <= BROADCAST_BYTES else wanted, "term").checkpoint()


def numbered_items(benchmark: DataFrame) -> DataFrame:
    """``item, item_id, words`` of all items with words; equal rows are one item."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    return words.filter(F.size("words") > 0).distinct().select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words")


def aligned(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc, item, start, agreeing``: where items would begin, and how many of their lists say so."""
    return (
        index.join(terms, "term")
        .groupBy("doc", "item", (F.col("position") - F.col("offset")).alias("start"))
        .agg(F.count("*").alias("agreeing"))
    )


def near_starts(index: DataFrame, terms: DataFrame, items: DataFrame, slop: int, share: float) -> DataFrame:
    """``doc, item, item_id, words, near, terms_found``: where at least ``share`` of an item's terms suggest close starts.

    Items shorter than a window are left out: they only count word for word.
    """
    wanted = terms.groupBy("item").agg(F.count_distinct("offset").alias("terms"))
    start = F.col("position") - F.col("offset")
    # Starts within the slop of each other share one of two overlapping ranges.
    ranges = F.explode(F.array(F.floor(start / (2 * slop + 1)) * 2, F.floor((start + slop) / (2 * slop + 1)) * 2 + 1))
    return (
        index.join(terms, "term").select("doc", "item", "offset", start.alias("start"), ranges.alias("range"))
        .groupBy("doc", "item", "range").agg(F.count_distinct("offset").alias("terms_found"), F.min("start").alias("near"))
        .join(wanted, "item").filter(F.col("terms_found") >= F.ceil(F.col("terms") * share))
        .join(items.filter(F.size("words") >= WINDOW), "item")
        .select("doc", "item", "item_id", "words", "near", "terms_found")
    )


def stands_near(text_words: Column, words: Column, near: Column, slop: int, share: float) -> Column:
    """Whether ``share`` of an item's different words stand in the text around the start ``near``."""
    around = F.slice(text_words, F.greatest(near - slop, F.lit(0)).cast("int") + 1, F.size(words) + 4 * slop)
    return F.size(F.array_intersect(words, around)) >= F.size(F.array_distinct(words)) * share


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, <carried>, n_words, n_hit, item_ids, near_item_ids`` for every document.

    ``n_hit`` counts the document's words inside any occurrence of a window;
    ``item_ids`` are the items found, as sorted texts. ``near_item_ids`` are
    those of which the document has a copy, edited or not. ``docs`` has ``doc_id``
    and ``text``, ``benchmark`` has ``item_id`` and ``text``; ``carried`` columns
    of ``docs`` are passed through and others ignored. Null and empty texts have no words and match nothing; an item
    with a null id is searched but not listed. Repeated rows of either table
    change nothing for the others. Without documents the result is empty;
    without items nothing is hit.
    """
    items = numbered_items(benchmark).checkpoint()
    common = word_counts(docs, items)
    terms, near_terms = search_terms(common, items), search_terms(common, items, least=1)
    index = postings(docs, terms.union(near_terms))
    needed = F.least(F.lit(LISTS), F.size("words"))
    starts = (
        aligned(index, terms).join(items, "item").filter(F.col("agreeing") >= needed)
        .groupBy("doc", "item").agg(F.first("item_id").alias("item_id"), F.first("words").alias("words"), F.collect_set("start").alias("starts"))
        .groupBy("doc").agg(F.collect_list(F.struct("item_id", "words", "starts")).alias("items"))
    )
    near = near_starts(index, near_terms, items, SLOP, SHARE).groupBy("doc").agg(
        F.collect_list(F.struct("item_id", "words", "near")).alias("near_items")
    )
    starts = starts.withColumn("near_items", F.lit(None).cast(near.schema["near_items"].dataType)).unionByName(
        near.withColumn("items", F.lit(None).cast(starts.schema["items"].dataType))
    ).groupBy("doc").agg(F.first("items", True).alias("items"), F.first("near_items", True).alias("near_items"))
    text = docs.select("doc_id", F.col("text").alias("whole_text"), *[F.col(c).alias(f"carried_{c}") for c in carried if c != "text"])
    passed = [F.col("whole_text" if c == "text" else f"carried_{c}").alias(f"carried_{c}") for c in carried]
    back = [F.col(f"carried_{c}").alias(c) for c in carried]

    def occurrences(item: Column) -> Column:
        """Positions in the document at which a window of the item begins."""
        length = F.least(F.lit(WINDOW), F.size(item["words"]))
        windows = F.sequence(F.lit(0), F.size(item["words"]) - length)

        def at(start: Column) -> Column:
            found = F.filter(
                windows,
                lambda k: (start + k >= 0) & (start + k + length <= F.size("text_words"))
                & (F.slice("text_words", F.greatest(start + k, F.lit(0)) + 1, length) == F.slice(item["words"], k + 1, length)),
            )
            return F.transform(found, lambda k: start + k)

        return F.flatten(F.transform(item["starts"], at))

    found = F.filter(
        F.transform("items", lambda x: F.struct(
            x["item_id"].alias("item_id"), F.least(F.lit(WINDOW), F.size(x["words"])).alias("length"), occurrences(x).alias("at")
        )),
        lambda x: F.size(x["at"]) > 0,
    )
    hit = F.flatten(F.transform("found", lambda x: F.flatten(F.transform(x["at"], lambda p: F.sequence(p, p + x["length"] - 1)))))
    ids = F.array_compact(F.transform("found", lambda x: x["item_id"]))
    edited = F.filter("near_items", lambda x: stands_near(F.col("text_words"), x["words"], x["near"], SLOP, SHARE))
    near_ids = F.array_sort(F.array_distinct(F.array_compact(F.transform(edited, lambda x: x["item_id"]))))
    none = F.array().cast("array<string>")
    return (
        text.join(starts, text["doc_id"].eqNullSafe(starts["doc"]), "left")
        .select("doc_id", *passed, "items", "near_items", words_of(F.col("whole_text")).alias("text_words"))
        .select(
            "doc_id", *[f"carried_{c}" for c in carried], F.size("text_words").cast("long").alias("n_words"), F.when(F.col("items").isNotNull(), found).alias("found"),
            F.coalesce(near_ids, none).alias("near_item_ids"),
        )
        .select(
            "doc_id", *back, "n_words",
            F.when(F.col("found").isNotNull(), F.size(F.array_distinct(hit))).otherwise(0).cast("long").alias("n_hit"),
            F.when(F.col("found").isNotNull(), F.array_sort(F.array_distinct(ids))).otherwise(none).alias("item_ids"),
            "near_item_ids",
        )
    )


def proximity_matches(docs: DataFrame, benchmark: DataFrame, slop: int = SLOP, share: float = SHARE) -> DataFrame:
    """``doc_id, item_id, near, terms_found``: items of which a document has a copy, edited or not.

    At least ``share`` of an item's search terms must suggest starts within
    ``slop`` words of each other, and as many of its words stand around there;
    ``near`` is the smallest such start.
    """
    items = numbered_items(benchmark).checkpoint()
    terms = search_terms(word_counts(docs, items), items, least=1)
    near = near_starts(postings(docs, terms), terms, items, slop, share)
    return (
        docs.select("doc_id", "text").join(near, F.col("doc_id").eqNullSafe(F.col("doc")))
        .filter(stands_near(words_of(F.col("text")), F.col("words"), F.col("near"), slop, share))
        .groupBy("doc_id", "item", "item_id").agg(F.min("near").alias("near"), F.max("terms_found").alias("terms_found"))
        .drop("item")
    )
