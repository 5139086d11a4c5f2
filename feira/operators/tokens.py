"""Text tokenization, stop word removal and stemming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.formulas import literal, aliased_exprs
from feira.functions.stemming import stems
from feira.functions.text import fold, words

# Stop lists typically have a few hundred words. A far larger one indicates a mistake, such as the wrong table.
MAX_STOP_WORDS = 100_000


@dataclass(frozen=True)
class Tokenizer:
    """Splits text into words, drops ``stop_words`` and stems the rest, all map-side.

    Without ``fold_accents``, accented letters act as word separators, matching the legacy text cleaning.
    """

    stop_words: Sequence[str]
    fold_accents: bool = True

    @classmethod
    def from_table(cls, stop_words: DataFrame, fold_accents: bool = True) -> Tokenizer:
        """Create a tokenizer with stop words from the ``word`` column, normalized the same way as the text."""
        normalized = stop_words.select(
            fold("word") if fold_accents else F.lower("word")
        )
        entries = normalized.limit(MAX_STOP_WORDS + 1).collect()
        if len(entries) > MAX_STOP_WORDS:
            raise ValueError(f"The stop list has more than {MAX_STOP_WORDS} words.")
        return cls(sorted({word for (word,) in entries}), fold_accents)

    def tokenize(self, rows: DataFrame, text: Column | str) -> DataFrame:
        """Add ``tokens`` and their ``stems``, preserving order and duplicates. Null text yields no tokens."""
        token_filter = (
            f"word NOT IN ({', '.join(map(literal, self.stop_words))})"
            if self.stop_words
            else "true"
        )
        return (
            rows.withColumn("all_words", words(text, self.fold_accents))
            .select(
                "*", *aliased_exprs(tokens=f"filter(all_words, word -> {token_filter})")
            )
            .withColumn("stems", stems("tokens"))
            .drop("all_words")
        )
