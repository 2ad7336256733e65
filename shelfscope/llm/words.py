"""Words and word shingles as 64-bit hashes, computed for whole Arrow batches at once.

A word is a run of ASCII digits, ASCII letters (upper case reads as lower
case) and any characters beyond ASCII. Texts are cut at the byte level, which
gives the same words because every byte of a longer UTF-8 character is 128 or
more. Work goes through bounded slices of a batch, so memory follows the
slice, not the batch; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_IS_WORD = ((_BYTE >= 48) & (_BYTE <= 57)) | _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
#: Word bytes as their lower-case code, all others as 0.
WORD_CODE = np.where(_IS_WORD, np.where(_UPPER, _BYTE + 32, _BYTE), 0).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_PLACES = np.array([0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x589965CC75374CC3], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX[0]
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX[1]
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the ``n + 1`` offsets of each; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, starts, data = texts.buffers()[:3]
    offsets = np.frombuffer(starts, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if texts.null_count:  # a null slot may still span bytes
        texts = texts.fill_null("")
        return text_bytes(texts)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes together; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


#: For tokens between white space, as they are written.
TOKEN_CODE = np.where((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)), 0, np.maximum(_BYTE, 1)).astype(np.uint8)


def words_at(texts: pa.Array, codes: np.ndarray = WORD_CODE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, the ``n + 1`` offsets of each text's words, and the bytes where words begin and end.

    ``codes`` gives each byte its code within a word, 0 for those between words.
    Bytes are counted as in ``text_bytes``.
    """
    raw, offsets = text_bytes(texts)
    code = codes[raw]
    at = np.flatnonzero(code)
    if not at.size:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), at, at
    new = np.ones(at.size, bool)
    new[1:] = np.diff(at) > 1
    new[np.searchsorted(at, offsets[:-1][(offsets[:-1] <= at[-1])])] = True
    first = np.flatnonzero(new)
    lengths = np.diff(first, append=at.size)
    place = np.arange(at.size) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    hashes = mix(np.add.reduceat((code[at].astype(np.uint64) + np.uint64(1)) * powers[place], first))
    return hashes, np.searchsorted(at[first], offsets), at[first], at[first] + lengths


def word_hashes(texts: pa.Array, codes: np.ndarray = WORD_CODE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the ``n + 1`` offsets of each text's words."""
    return words_at(texts, codes)[:2]


def _weights(width: int) -> np.ndarray:
    """A factor for each place of a run of words."""
    return np.resize(_PLACES, width) * (np.arange(width, dtype=np.uint64) * np.uint64(2) + np.uint64(1))


def shingle_runs(hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of the ``width`` words from each word on, 0 where fewer are left."""
    places = _weights(width)
    runs = np.zeros(hashes.size, np.uint64)
    if hashes.size >= width:
        for k in range(width):
            runs[: hashes.size - width + 1] += hashes[k : hashes.size - width + 1 + k] * places[k]
        runs = mix(runs)
    return runs


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    hashes, offsets = word_hashes(texts)
    n = np.diff(offsets)
    runs = shingle_runs(hashes, width)
    out = []
    for i, count in enumerate(n):
        if count >= width:
            out.append(np.unique(runs[offsets[i] : offsets[i + 1] - width + 1]))
        elif count:
            out.append(mix((hashes[offsets[i] : offsets[i + 1]] * _weights(width)[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
