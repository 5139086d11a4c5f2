"""Legacy text processing, which uses all stored reviews and splits tokens at accented characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators.tokens import Tokenizer
from feira.plans.reviews.documents import (
    DOCUMENT_KEY,
    PROCESSED_COMMENT,
    Corpus,
    build_labelled_reviews,
)
from feira.plans.reviews.exploration import get_top_words
from feira.plans.reviews.sentiment import compare_methods
from feira.sources.scratch import resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source


def legacy_review_words(spark: SparkSession, source: Source, k: int = 200) -> DataFrame:
    """Return the ``k`` most frequent words across all stored review messages, regardless of score."""
    return get_top_words(Shop(spark, source).reviews, k)


def legacy_review_training_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents split at accents ('não' becomes 'n o'); reviews with no message yield empty documents."""
    return _load_legacy_corpus(spark, source).documents.selectExpr(
        *DOCUMENT_KEY, PROCESSED_COMMENT, "label", "split"
    )


def legacy_sentiment_model_comparison(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compare the three classifiers on the legacy corpus to reconcile previously reported accuracies.

    The holdout set includes reviews without a message, so the metrics are not comparable with the current job's.
    """
    with scratch_scope(spark):
        return compare_methods(
            _load_legacy_corpus(spark, source),
            f"{resolve_output_folder(spark, target)}/legacy",
        )


def _load_legacy_corpus(spark: SparkSession, source: Source) -> Corpus:
    shop = Shop(spark, source)
    return Corpus(
        build_labelled_reviews(shop),
        Tokenizer.from_table(shop.table("stop_words"), fold_accents=False),
    )
