"""Tell a text's language by compression.

For every known language a zstandard dictionary holds plain text of that
language. A text is compressed with each dictionary in turn; the one that
makes it smallest names the language, since its words and endings are already
there to refer to. Where the runner-up does nearly as well, the text is marked
as rejected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Learning: texts drawn for each language, characters of a text that enter its dictionary, and the dictionary's bytes.
SAMPLE_TEXTS = 400
EXCERPT = 400
DICTIONARY_BYTES = 110_000

#: Texts are compressed in pieces of so many bytes, so that a long text can't teach the compressor its own language.
PIECE_BYTES = 2_000
LEVEL = 5

#: A text is rejected if the best size is not smaller than the next by this share.
MIN_MARGIN = 0.01

UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def plain_letters(text: str) -> str:
    """Lower-case words of the text with single spaces; case, digits and punctuation tell nothing of the language."""
    return _NO_LETTERS.sub(" ", text.lower())


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang`` from a bounded sample of its ``text``.

    About ``SAMPLE_TEXTS`` texts a language are drawn by a hash of ``doc_id``;
    rows without text or language take no part. The languages themselves are
    assumed to be few.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {x["lang"]: x["count"] for x in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.element_at(
        F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))]), F.col("lang")
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    sample = known.filter(draw < share).select("lang", F.substring("text", 1, 2 * EXCERPT).alias("text"), draw.alias("draw"))
    texts: dict[str, list[str]] = {}
    for lang, text, _ in sorted(sample.collect(), key=lambda x: (x[0], x[2], x[1])):
        texts.setdefault(lang, []).append(plain_letters(text)[:EXCERPT])
    return {lang: " ".join(dict.fromkeys(found)).encode()[:DICTIONARY_BYTES] for lang, found in texts.items()}


class Classifier:
    """The compressors of all known languages, ready for use in one task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = sorted(dictionaries)
        self.compressors = []
        for lang in self.langs:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False
                )
            )

    def __call__(self, text: str) -> tuple[str, float, float]:
        """Language, score and margin of a text that has letters."""
        data = plain_letters(text).encode()
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(c.compress(x)) for x in pieces) for c in self.compressors]
        ranked = sorted(zip(sizes, self.langs, strict=True))
        best = ranked[0][0]
        margin = (ranked[1][0] - best) / ranked[1][0] if len(ranked) > 1 else 1.0
        # Each byte saved doubles the odds; 50 shares of a size are worth as much as certainty.
        odds = sum(math.exp(-100.0 * (size - best) / max(size, 1)) for size in sizes)
        return ranked[0][1], 1.0 / odds, margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], *keep: Column) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1), ``margin`` and ``accepted`` of every text, beside the columns ``keep``.

    ``lang_pred`` is a known language, or ``und`` if the text is null or has no
    letter; such texts score 0 and are not accepted. Nor are texts between two
    languages, which keep their best guess. Equal sizes go to the language
    first in code-point order. Only ``text`` is read for a prediction, always
    as a whole.
    """
    source = docs.select(
        *keep, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    )
    kept = source.schema[:-1]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tell = Classifier(dictionaries)
        for batch in batches:
            found = [
                (UNKNOWN, 0.0, 0.0) if text is None or not tell.langs else tell(text)
                for text in batch.column(batch.num_columns - 1).to_pylist()
            ]
            lang, score, margin = (list(x) for x in zip(*found, strict=True)) if found else ([], [], [])
            columns = [
                *batch.columns[:-1], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                pa.array(margin, pa.float64()), pa.array([m >= MIN_MARGIN for m in margin], pa.bool_()),
            ]
            names = [*batch.schema.names[:-1], "lang_pred", "score", "margin", "accepted"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = kept.add("lang_pred", "string").add("score", "double").add("margin", "double").add("accepted", "boolean")
    return source.mapInArrow(predict, schema)
