"""Text normalisation used to match in-app searches with product names.

``normalize_text`` trims, strips accents, upper-cases and deletes everything
but ASCII letters, digits, spaces and double quotes. Accent stripping is a
single ``translate`` whose two alphabets are derived here from the Unicode
decomposition of the Latin letter blocks (a letter whose canonical
decomposition starts with an ASCII letter maps to that letter). The whole
expression runs in the JVM; no Python UDF is involved.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 Supplement to Latin Extended-B, and Latin Extended Additional: the blocks with accented letters.
_LATIN_BLOCKS = ((0x00C0, 0x0250), (0x1E00, 0x1F00))


def _accent_alphabets() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = unicodedata.normalize("NFD", ch)[:1]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_alphabets()

# Characters kept after normalisation: ASCII letters, digits, space, double quote.
KEEP_PATTERN = r'[^A-Za-z0-9 "]'


def strip_accents(c: Column) -> Column:
    return F.translate(c, ACCENTED, UNACCENTED)


def normalize_text(c: Column | str) -> Column:
    """Trim, strip accents, upper-case, keep only ``[A-Za-z0-9 "]``. NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.upper(strip_accents(F.trim(c))), KEEP_PATTERN, "")
