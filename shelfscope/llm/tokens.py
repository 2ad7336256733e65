"""Count the tokens of texts under a byte-level pair-merge vocabulary, without making the tokens.

A text is cut into words, and each word starts as one symbol for every byte.
Its neighbouring symbols wait in a heap by the rank of their merge; the lowest
is taken again and again, and its two symbols become one in a linked list. The
number of tokens is the number of bytes less the number of merges, so no token
is ever looked up.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

#: How byte-level vocabularies cut a text into words: English endings, then letters, digits, signs and spaces.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Counts kept in a task, for words of so many characters at most.
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 64


def byte_symbols() -> dict[int, str]:
    """The character that a vocabulary file writes for each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Rank of each merge, and the special strings that are one token wherever they stand in a text."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, cut = stored["model"], stored.get("pre_tokenizer") or {}
    plain = not stored.get("normalizer") and not any(
        model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    )
    if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not plain:
        raise ValueError(f"{path} is not a plain byte-level pair-merge vocabulary")
    merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    return {tuple(pair): rank for rank, pair in enumerate(merges)}, [x["content"] for x in stored["added_tokens"]]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no neighbours can be merged any more; ``symbols`` is used up."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    waiting = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(waiting)
    merges = 0
    while waiting:
        rank, i = heapq.heappop(waiting)
        j = after[i]
        # A pair whose symbols have changed since it was queued no longer has its rank.
        if j == end or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i], symbols[j] = symbols[i] + symbols[j], ""
        after[i] = after[j]
        if after[i] != end:
            before[after[i]] = i
        merges += 1
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right != end and (symbols[left], symbols[right]) in ranks:
                heapq.heappush(waiting, (ranks[symbols[left], symbols[right]], left))
    return end - merges


class WordCounts(dict):
    """Number of tokens of each word, counted when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int], special: list[str]):
        super().__init__()
        self.ranks, self.symbols = ranks, byte_symbols()
        # The longest special string wins; without any, nothing matches.
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, word: str) -> int:
        count = merged_length([self.symbols[b] for b in word.encode()], self.ranks)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        plain = self.special.split(text)
        return len(plain) - 1 + sum(sum(map(self.__getitem__, map(regex.Match.group, WORD.finditer(x)))) for x in plain)


def _count(batches: Iterator[pa.RecordBatch], counts: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = [counts.value.of_text(text or "") for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every document.

    ``vocabulary`` is a tokenizer file in JSON format with byte-level merges;
    the driver reads it and sends its merges, some megabytes, to the tasks. No
    tokens are added at the beginning or end, and special strings in a text
    count as one token. ``docs`` has a long ``doc_id`` and a ``text``; other
    columns are ignored. Null and empty texts have no tokens. Repeated rows
    come back once each, and an empty table gives an empty result. Texts are
    never cut; memory follows the longest word, not the text.
    """
    # A Python worker keeps what it was sent, and with it the words it has counted, for its next tasks.
    counts = docs.sparkSession.sparkContext.broadcast(WordCounts(*read_vocabulary(vocabulary)))
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    ).mapInArrow(partial(_count, counts=counts), "doc_id long, n_bytes long, n_tokens long")
