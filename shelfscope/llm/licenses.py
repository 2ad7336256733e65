"""Find license names and license notices in documents.

Names are short phrases that must stand word for word. Notices are longer and
often reworded or wrapped, so they are found as sets: a block of text matches a
notice if it holds at least 80% of its distinct words. The join that finds
these blocks is exact and looks at few of them:

* *prefix*: a match can't miss all of a notice's rarest words, as counted over
  the whole corpus, so only blocks with one of those are candidates;
* *length*: a block needs at least as many of the notices' words as the
  threshold asks for;
* *position*: with the words of both in order of rarity, the first common word
  must leave enough words after it on either side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .contamination import words_of

#: Names of licenses, as words, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Central sentences of common license notices; none may be longer than a step.
NOTICES = {
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at "
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on "
    "an as is basis without warranties or conditions of any kind",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer",
    "cc-by": "this work is licensed under a creative commons attribution international license to view a copy of this "
    "license visit creativecommons org or send a letter to creative commons",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation either version of the license or at your option any "
    "later version",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights "
    "to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "mpl": "this source code form is subject to the terms of the mozilla public license if a copy of the mpl was not "
    "distributed with this file you can obtain one at",
}

CONTAINMENT = 0.8
#: A block begins every so many words and is twice as long, so that any notice lies inside one.
STEP = 64


def word_counts(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of a few words stands in the whole corpus."""
    found = docs.select(F.explode(words_of(F.col("text"))).alias("word")).filter(F.col("word").isin(words))
    return dict.fromkeys(words, 0) | {x["word"]: x["count"] for x in found.groupBy("word").count().collect()}


def notice_blocks(docs: DataFrame, notices: dict[str, str] = NOTICES, threshold: float = CONTAINMENT) -> DataFrame:
    """``doc_id, text_key, block, label, score``: every block that holds enough of a notice.

    ``block`` counts steps from the start of the text; ``score`` is the share
    of the notice's distinct words that the block has.
    """
    vocabulary = sorted({w for text in notices.values() for w in text.split()})
    counts = word_counts(docs, vocabulary)
    rarity = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts[w], w)))}
    index = []  # the rarest words of each notice
    for label, text in notices.items():
        ranks = sorted({rarity[w] for w in text.split()})
        needed = math.ceil(threshold * len(ranks) - 1e-9)
        index += [(rank, i, label, ranks, needed) for i, rank in enumerate(ranks[: len(ranks) - needed + 1])]
    spark = docs.sparkSession
    prefixes = F.broadcast(  # as many rows as the notices have rare words
        spark.createDataFrame(index, "rank int, at int, label string, ranks array<int>, needed int")
    )
    rare = [w for w, rank in rarity.items() if rank in {x[0] for x in index}]
    least = min((x[4] for x in index), default=0)
    ranks_of = F.create_map(*[F.lit(x) for pair in rarity.items() for x in pair])

    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.size("words") / STEP).cast("int") - 1))
    known = F.array_intersect("block_words", F.array(*map(F.lit, vocabulary)))
    blocks = (
        words.filter(F.arrays_overlap("words", F.array(*map(F.lit, rare))))
        .select("doc_id", "text_key", "words", F.explode(starts).alias("block"))
        .select("doc_id", "text_key", "block", F.slice("words", F.col("block") * STEP + 1, 2 * STEP).alias("block_words"))
        .select("doc_id", "text_key", "block", F.array_sort(F.transform(known, lambda w: ranks_of[w])).alias("found"))
        .filter(F.size("found") >= least)
    )
    left = F.least(F.size("found") - F.col("place"), F.size("ranks") - F.col("at"))
    common = F.size(F.array_intersect("found", "ranks"))
    return (
        blocks.select("*", F.posexplode("found").alias("place", "rank")).join(prefixes, "rank")
        .filter((F.col("rank") == F.array_min(F.array_intersect("found", "ranks"))) & (left >= F.col("needed")))
        .filter(common >= F.col("needed"))
        .select("doc_id", "text_key", "block", "label", (common / F.size("ranks")).alias("score"))
    )


def _places(words: Column, name: str, label: str) -> Column:
    """``at`` and ``label`` of every place where the name stands."""
    parts = name.split()
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - len(parts), F.lit(0)))
    found = F.filter(starts, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))
    return F.transform(found, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id, n_words, names, notices`` for every document.

    ``names`` lists ``at`` (words from 0) and ``label`` of each license name;
    ``notices`` lists ``label``, ``block`` and ``score`` of each block that
    holds a notice. ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored. Null and empty texts have no words and empty lists; repeated rows
    come back as often as they stand in the table.
    """
    matched = notice_blocks(docs, notices).distinct().groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("label", "block", "score"))).alias("notices")
    ).toDF("found_id", "found_key", "notices")
    words = F.col("words")
    last_words = [name.split()[-1] for name in names]  # most texts lack all of these
    no_names = F.array().cast("array<struct<at: long, label: string>>")
    no_notices = F.array().cast("array<struct<label: string, block: int, score: double>>")
    named = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words")).select(
        "doc_id", "text_key", F.size(words).cast("long").alias("n_words"),
        F.when(F.arrays_overlap(words, F.array(*map(F.lit, sorted(set(last_words))))), F.concat(*[_places(words, *x) for x in names.items()]))
        .otherwise(no_names).alias("names"),
    )
    same = named["doc_id"].eqNullSafe(matched["found_id"]) & (named["text_key"] == matched["found_key"])
    return named.join(matched, same, "left").select(
        "doc_id", "n_words", "names", F.coalesce("notices", no_notices).alias("notices")
    )
