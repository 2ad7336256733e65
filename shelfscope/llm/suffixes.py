"""Remove byte strings of a given length that stand earlier in the corpus, with sorted suffixes.

Every text is cut into *pieces*: runs of neighbouring windows (strings of
``length`` bytes) whose smallest 32-byte string, by hash, is the same. Equal
windows have the same smallest string wherever they stand, so they can only meet among the
pieces of one hash, and the whole corpus need never be sorted in one place.

A piece that stands earlier with all its bytes is removed without a further
look. Where different pieces share a hash, the suffixes that begin at their
windows are sorted: a multikey quicksort orders them by a shallow prefix, one
8-byte symbol at a time, and a blind trie orders those that still tie. Suffixes
that agree over the whole length then stand side by side, and all but the
earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import whole_groups
from .words import mix, slices, text_bytes

LENGTH = 100
#: Bytes in a hash; a power of two below the length.
GRAM = 32
#: Windows of a text that are cut at a time; places up to there fit beside a hash.
REACH = 2**23
_PLACE = np.uint64(2**24 - 1)
#: Symbols of 8 bytes that the quicksort looks at before the trie takes over.
SHALLOW = 4
#: Repeated ids are sent to all executors up to this number; more meet the texts in a shuffle.
BROADCAST_IDS = 2_000_000


def cut_pieces(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first window and number of windows of each piece of a text of ``length`` to ``REACH`` bytes.

    The first smallest string of a window decides, so no window of a piece
    equals another of the same piece.
    """
    grams, width = raw.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + grams[width:]
        grams ^= grams >> np.uint64(29)
        width *= 2
    grams = mix(grams)
    least, reach = (grams & ~_PLACE) | np.arange(grams.size, dtype=np.uint64), 1
    span = length - GRAM + 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return grams[least[first] & _PLACE].astype(np.int64), first, np.diff(first, append=least.size)


def content_ids(raw: np.ndarray, first: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """64 bits of every piece's bytes: differences of prefix sums, brought to the same power."""
    powers = _powers(raw.size + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[: raw.size])])
    end = first + windows + length - 1
    return mix((sums[end] - sums[first]) * powers[-1 - first] * _inverse(raw.size) + windows.astype(np.uint64)).astype(np.int64)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, 0x9E3779B97F4A7C15, np.uint64)]))


def _inverse(n: int) -> np.uint64:
    """What takes the common power of a text of ``n`` bytes back to 1, so that ids do not depend on the text."""
    return np.uint64(pow(0x9E3779B97F4A7C15, -n, 2**64))


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            raw, offsets = text_bytes(part.column(1))
            rows, found = [], []
            for i in range(part.num_rows):
                for at in range(offsets[i], offsets[i + 1] - length + 1, REACH):
                    text = raw[at : min(at + REACH + length - 1, offsets[i + 1])]
                    hashes, first, windows = cut_pieces(text, length)
                    rows.append(np.full(first.size, i))
                    found.append((hashes, content_ids(text, first, windows, length), first + at - offsets[i], windows))
            if rows:
                columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                ids, own = (part.column(k).take(pa.array(np.concatenate(rows))) for k in (0, 2))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns[:2]), ids, own, pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32())],
                    ["hash", "content", "doc", "own", "at", "windows"],
                )


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Order of distinct strings of one length, by a trie that keeps only the places where they branch.

    A node is ``[place, {byte: child}]`` and a leaf the number of a string. A
    new string first goes down blindly to any leaf; comparing with that one
    string shows where it really branches off.
    """
    root: list | int = 0
    for new in range(1, len(strings)):
        text, node = strings[new], root
        while isinstance(node, list):
            node = node[1].get(text[node[0]]) if text[node[0]] in node[1] else next(iter(node[1].values()))
        other = strings[node]
        place = next(i for i, (a, b) in enumerate(zip(text, other, strict=True)) if a != b)
        above, node = None, root
        while isinstance(node, list) and node[0] < place:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == place:
            node[1][text[place]] = new
            continue
        branch = [place, {other[place]: node, text[place]: new}]
        if above is None:
            root = branch
        else:
            above[1][text[above[0]]] = branch
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [child for _, child in sorted(node[1].items(), reverse=True)]
        else:
            order.append(node)
    return order


def sort_suffixes(
    raw: np.ndarray, starts: np.ndarray, length: int, group: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Deep-shallow order of the strings of ``length`` bytes at ``starts``, and which of them equal the one before.

    Equal strings keep the order of ``starts``. With ``group`` numbers, which
    may not fall, each group is sorted by itself.
    """
    order = np.arange(starts.size)
    group = np.zeros(starts.size, np.int64) if group is None else group
    for symbol in range(SHALLOW):
        open_groups = np.bincount(group, minlength=1)[group] > 1
        if not open_groups.any():
            break
        places = np.flatnonzero(open_groups)
        bytes_at = starts[order[places]][:, None] + np.arange(8 * symbol, 8 * symbol + 8)
        value = np.ascontiguousarray(raw[bytes_at]).view(">u8").ravel().astype(np.uint64)
        inner = np.lexsort((value, group[places]))  # stable, so ties keep their order
        order[places], value = order[places][inner], value[inner]
        new = np.ones(starts.size, bool)
        new[1:] = group[1:] != group[:-1]
        new[places[1:]] |= value[1:] != value[:-1]
        group = np.cumsum(new) - 1
    same = np.zeros(starts.size, bool)
    ends = np.flatnonzero(np.diff(group, append=-1)) + 1
    begins = np.concatenate([[0], ends[:-1]])
    data = raw.tobytes()
    for begin, end in zip(begins[ends - begins > 1], ends[ends - begins > 1], strict=True):
        equal: dict[bytes, list[int]] = {}
        for k in order[begin:end].tolist():
            equal.setdefault(data[starts[k] : starts[k] + length], []).append(k)
        strings = list(equal)
        at = begin
        for s in blind_trie_order(strings) if len(strings) > 1 else [0]:
            members = equal[strings[s]]
            order[at : at + len(members)] = members
            same[at + 1 : at + len(members)] = True
            at += len(members)
    return order, same


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From the distinct pieces of each hash, first places first: windows that stand earlier in any of them."""
    for rows in whole_groups(batches, "hash"):
        hashes = np.asarray(rows.column("hash"))
        number = np.cumsum(np.concatenate([[0], hashes[1:] != hashes[:-1]]))
        texts = rows.column("bytes").to_pylist()
        sizes = np.array([len(x) - length + 1 for x in texts])
        begins = np.cumsum([0, *map(len, texts)])[:-1]
        piece = np.repeat(np.arange(len(texts)), sizes)
        inside = np.arange(piece.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order, same = sort_suffixes(np.frombuffer(b"".join(texts), np.uint8), begins[piece] + inside, length, number[piece])
        repeated = np.sort(order[same])
        if repeated.size:
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c).combine_chunks().take(pa.array(piece[repeated])) for c in ("doc", "own")),
                 pa.array(np.asarray(rows.column("at"))[piece[repeated]] + inside[repeated], pa.int32()),
                 pa.array(np.ones(repeated.size, np.int32))],
                ["doc", "own", "at", "windows"],
            )


def _piece_bytes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From texts and their ``places`` (hash, at, windows): the bytes of each piece."""
    for batch in batches:
        for part in slices(batch, "text"):
            raw, offsets = text_bytes(part.column(1))
            places = part.column(3)
            hashes, at, windows = (np.asarray(x) for x in places.flatten().flatten())
            row = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(places.offsets)))
            begins = offsets[row] + at
            found = [raw[a:b].tobytes() for a, b in zip(begins, begins + windows + length - 1, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), part.column(0).take(pa.array(row)), part.column(2).take(pa.array(row)), pa.array(at), pa.array(found, pa.binary())],
                ["hash", "doc", "own", "at", "bytes"],
            )


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From texts and the ``places`` (at, windows) of repeated windows: what is removed and what stays.

    Of a row marked as ``repeat`` every window stands earlier.
    """
    for batch in batches:
        for part in slices(batch, "text"):
            raw, offsets = text_bytes(part.column(1))
            rows = []
            for i, (places, repeat) in enumerate(zip(part.column(2), part.column(3).to_pylist(), strict=True)):
                text = raw[offsets[i] : offsets[i + 1]]
                change = np.zeros(text.size + 1, np.int64)
                if repeat and text.size >= length:
                    change[0] = 1
                elif places.is_valid:
                    at, windows = (np.asarray(x) for x in places.values.flatten())
                    np.add.at(change, at, 1)
                    np.add.at(change, at + windows + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = text[~gone].tobytes()
                rows.append((text.size, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )


def _told_apart(docs: DataFrame) -> DataFrame:
    """``doc_id, text, doc, own``: the last two name a text, and neither is null.

    ``doc`` is the id, or the smallest long where it is missing. ``own`` is a
    hash of the text where several rows have one ``doc``, else 0: ids are unique
    as a rule, and then every piece can do without a hash.
    """
    first = F.lit(-(2**63)).cast("long")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("doc", F.coalesce("doc_id", first))
    repeated = texts.groupBy("doc").count().filter("count > 1").select(F.col("doc").alias("twice")).checkpoint()
    n = repeated.count()
    if not n:
        return texts.withColumn("own", F.lit(0).cast("long"))
    marked = texts.join(F.broadcast(repeated) if n <= BROADCAST_IDS else repeated, F.col("doc") == F.col("twice"), "left")
    own = F.when(F.col("twice").isNotNull(), F.xxhash64("text")).otherwise(0)
    return marked.withColumn("own", own.cast("long")).drop("twice")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    A byte is removed if a string of ``length`` bytes (64 at least) covers it
    that also begins earlier: in a document of smaller ``doc_id`` or earlier in
    the same one. Strings are those of the input, never of what is left, and
    don't cross documents. ``kept`` has the remaining bytes, which may end
    inside a character, and ``n_spans`` counts the removed runs. Null texts are
    empty; texts shorter than ``length`` stay whole. ``doc_id`` is a
    long. Texts without one come first; different texts of one id are documents
    of their own in a fixed order, and of rows that repeat both id and text the
    first counts as earlier. An empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = _told_apart(docs)
    pieces = texts.select("doc", "text", "own").mapInArrow(
        partial(_pieces, length=length), "hash long, content long, doc long, own long, at int, windows int"
    )
    place = F.struct("doc", "own", "at")
    same_hash = Window.partitionBy("hash").orderBy("content", "doc", "own", "at")
    everything = same_hash.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Where a content begins, its first place is noted; the rows after it look back to that. One shuffle serves it all.
    begins = ~F.lag("content").over(same_hash).eqNullSafe(F.col("content"))
    first_place = F.last("begin", ignorenulls=True).over(same_hash.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shared = (
        pieces.withColumn("others", F.first("content").over(everything) != F.last("content").over(everything))
        .withColumn("begin", F.when(begins, place)).withColumn("again", ~first_place.eqNullSafe(place))
        .filter("again or others").select("hash", "doc", "own", "at", "windows", "again").checkpoint()
    )

    def at_texts(places: DataFrame, *columns: str) -> DataFrame:
        """The places of each text, once each, though a repeated row has brought them in several times."""
        return places.groupBy(F.col("doc").alias("in_doc"), F.col("own").alias("in_own")).agg(
            F.collect_set(F.struct(*columns)).alias("places")
        )

    def same_text(places: DataFrame) -> Column:
        return (texts["doc"] == places["in_doc"]) & (texts["own"] == places["in_own"])

    unsure = at_texts(shared.filter("not again"), "hash", "at", "windows")
    # Dealt out like the joins before it, so the texts are not shuffled again.
    row = Window.partitionBy("doc", "own").orderBy("own")
    windows = (
        texts.join(unsure, same_text(unsure)).withColumn("row", F.row_number().over(row)).filter("row = 1")
        .select("doc", "text", "own", "places")
        .mapInArrow(partial(_piece_bytes, length=length), "hash long, doc long, own long, at int, bytes binary")
        .repartition("hash").sortWithinPartitions("hash", "doc", "own", "at")
        .mapInArrow(partial(_repeats, length=length), "doc long, own long, at int, windows int")
    )
    removed = at_texts(shared.filter("again").select("doc", "own", "at", "windows").union(windows), "at", "windows")
    return (
        texts.join(removed, same_text(removed), "left").withColumn("repeat", F.row_number().over(row) > 1)
        .select("doc_id", "text", "places", "repeat").mapInArrow(
            partial(_cut_out, length=length),
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        )
    )
