"""Text normalization using built-in Spark expressions."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every precomposed Latin, Greek and Cyrillic letter lies below this code point.
_END_OF_ACCENTED_LETTERS = 0x2200


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the precomposed characters and their unaccented equivalents as two aligned strings."""
    base_by_char = {}
    for char in map(chr, range(0x80, _END_OF_ACCENTED_LETTERS)):
        decomposed = unicodedata.normalize("NFD", char)
        base_chars = [
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        ]
        if decomposed != char and len(base_chars) == 1:
            base_by_char[char] = base_chars[0]
    return "".join(base_by_char), "".join(base_by_char.values())


def fold(text: Column | str) -> Column:
    """Lowercase ``text`` and strip its accents, whether they are composed or decomposed."""
    return F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}+", ""), *_build_accent_table()
    )


def words(text: Column | str, fold_accents: bool = True) -> Column:
    """Extract ``[a-z0-9]+`` tokens in order, after lowercasing and optional accent folding. Null yields no tokens."""
    normalize = fold if fold_accents else F.lower
    return F.regexp_extract_all(
        normalize(F.coalesce(text, F.lit(""))), F.lit("[a-z0-9]+"), 0
    )


def matches_normalized_name(text: Column | str, name: str) -> Column:
    """Check whether ``text`` equals ``name``, ignoring case, accents and surrounding spaces. False for null."""
    return F.trim(fold(text)).eqNullSafe(F.trim(fold(F.lit(name))))
