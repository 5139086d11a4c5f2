"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Suffix rules for steps 1a, 2, 3 and 4, in the order given in the paper.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_STEM_CACHE_SIZE = 200_000


def stems(tokens: Column | str) -> Column:
    """Stem each token in a non-null array column. Stems are cached per task, and no shuffle is needed."""
    return F.arrow_udf(_stem_batches, ArrayType(StringType()))(tokens)


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem)
    for token_lists in batches:
        tokens = token_lists.flatten().dictionary_encode()
        distinct_stems = pa.array(
            map(cached_stem, tokens.dictionary.to_pylist()), pa.string()
        )
        offsets = pc.subtract(token_lists.offsets, token_lists.offsets[0])
        yield pa.ListArray.from_arrays(offsets, distinct_stems.take(tokens.indices))


def stem(word: str) -> str:
    """Stem a lowercase word. Digits count as consonants; words of one or two letters are returned unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_participle_suffix(_replace_suffix(word, _PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(
        _replace_suffix(word, _DOUBLE_SUFFIXES, 1), _DERIVATIONAL_SUFFIXES, 1
    )
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _RESIDUAL_SUFFIXES, 2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix in ``rules`` if the root's Porter measure is at least ``min_measure``."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    root = word.removesuffix(suffix)
    return root + rules[suffix] if suffix and _measure(root) >= min_measure else word


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    root = re.sub("(ed|ing)$", "", word)
    if root == word or "v" not in _consonant_vowel_pattern(root):
        return word
    if root[-2:] == root[-1] * 2 and _consonant_vowel_pattern(root).endswith("c"):
        return root if root[-1] in "lsz" else root[:-1]
    return root + "e" if root.endswith(("at", "bl", "iz")) or _is_short(root) else root


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to 'v' and each consonant to 'c'. A y after a consonant counts as a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )
