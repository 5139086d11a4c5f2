"""Exploratory analysis of reviews. All reports run on deduplicated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import aliased_exprs
from feira.functions.text import words
from feira.operators.distributions import histogram, value_shares
from feira.operators.ranking import top_k
from feira.plans.relations import deduplicate_reviews
from feira.plans.reviews.documents import DOCUMENT_KEY, LABEL, MESSAGE
from feira.sources.tables import Shop, Source


def review_score_histogram(
    spark: SparkSession, source: Source, bins: int = 5
) -> DataFrame:
    """Compute a histogram of review scores with equal-width bins."""
    reviews = deduplicate_reviews(Shop(spark, source), "review_score")
    return histogram(reviews, "review_score", bins).withColumnRenamed(
        "rows", "review_count"
    )


def review_sentiment_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of reviews per score-based sentiment label, most frequent first."""
    shares = value_shares(
        deduplicate_reviews(Shop(spark, source), f"{LABEL} AS sentiment"), "sentiment"
    )
    counts = shares.selectExpr(
        "sentiment", "rows AS review_count", "100 * share AS percentage"
    )
    return counts.orderBy(F.desc("review_count"), "sentiment")


def negative_review_words(
    spark: SparkSession, source: Source, k: int = 200
) -> DataFrame:
    """Return the ``k`` most frequent words in negative review messages, for use in a word cloud."""
    return get_top_words(
        deduplicate_reviews(Shop(spark, source), MESSAGE, "review_score").filter(
            "review_score < 3"
        ),
        k,
    )


def review_sample(
    spark: SparkSession, source: Source, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a fixed-size random sample of reviews with a message, taking the ``size`` lowest seeded key hashes."""
    reviews = deduplicate_reviews(Shop(spark, source), "review_score", MESSAGE).filter(
        f"{MESSAGE} IS NOT NULL"
    )
    return reviews.orderBy(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), *DOCUMENT_KEY).limit(
        size
    )


def get_top_words(reviews: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent words in the messages of ``reviews``, ignoring case and accents."""
    counts = (
        reviews.select(F.explode(words(MESSAGE)).alias("word"))
        .groupBy("word")
        .agg(*aliased_exprs(word_count="count(*)"))
    )
    return top_k(counts, k, F.desc("word_count"), "word").select(
        "word", "position", "word_count"
    )
