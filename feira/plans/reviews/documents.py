"""Review preprocessing, labelling, train/test splitting and vectorization."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import (
    label_by_threshold,
    constant_array,
    aliased_exprs,
    train_test_split,
)
from feira.functions.text import words
from feira.operators.tokens import Tokenizer
from feira.operators.vocabulary import (
    MAX_TERMS,
    Vocabulary,
    compute_term_statistics,
    with_sparse_vector_arrays,
)
from feira.plans.relations import deduplicate_reviews
from feira.sources.scratch import materialize, resolve_output_folder
from feira.sources.tables import Shop, Source
from feira.sources.versions import replace_table

LABELS = ("negative", "neutral", "positive")

# A review without a score counts as neutral.
LABEL = label_by_threshold(
    "coalesce(review_score, 3)", {"positive": 4, "neutral": 3}, "negative"
)

DOCUMENT_KEY = ("review_id", "order_id")
MESSAGE = "review_comment_message"
PROCESSED_COMMENT = "array_join(stems, ' ') AS processed_comment"


def preprocess_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize each review message and remove stop words, returning the ``tokens`` and their space-joined stems."""
    shop = Shop(spark, source)
    reviews = Tokenizer.from_table(shop.table("stop_words")).tokenize(
        deduplicate_reviews(shop, MESSAGE), MESSAGE
    )
    return reviews.selectExpr(*DOCUMENT_KEY, "tokens", PROCESSED_COMMENT)


def review_text_before_after(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message with its preprocessing stages: ``words``, ``tokens`` without stop words, and joined stems."""
    shop = Shop(spark, source)
    reviews = deduplicate_reviews(shop, "review_score", MESSAGE).filter(
        f"{MESSAGE} IS NOT NULL"
    )
    tokenized = Tokenizer.from_table(shop.table("stop_words")).tokenize(
        reviews, MESSAGE
    )
    stage_columns = ("words", "tokens", PROCESSED_COMMENT)
    return tokenized.withColumn("words", words(MESSAGE)).selectExpr(
        *reviews.columns, *stage_columns
    )


def review_training_set(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return reviews with a message as labelled documents, split 80/20 into train and test by ``review_id`` hash.

    Also writes the size and label counts of each split to ``review_split_summary`` under ``target``.
    """
    documents = Corpus.of(spark, source).stored_documents
    replace_table(
        _summarize_splits(documents),
        f"{resolve_output_folder(spark, target)}/review_split_summary",
    )
    return documents.selectExpr(*DOCUMENT_KEY, PROCESSED_COMMENT, "label", "split")


def review_split_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count documents by split and label to compare the train and test label distributions."""
    return _summarize_splits(
        build_labelled_reviews(Shop(spark, source)).filter(f"{MESSAGE} IS NOT NULL")
    )


def review_vocabulary(
    spark: SparkSession, source: Source, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return the most frequent terms in the training set, with their counts and inverse document frequency."""
    return compute_term_statistics(
        Corpus.of(spark, source).documents.filter("split = 'train'"), max_terms
    )


def review_tfidf(
    spark: SparkSession, source: Source, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Compute the count and L2-normalized TF-IDF weight of each vocabulary term per document, without a shuffle."""
    corpus = Corpus.of(spark, source, max_terms)
    vectors = with_sparse_vector_arrays(
        corpus.vocabulary.with_tfidf(corpus.stored_documents), "counts"
    )
    return (
        vectors.withColumn("weights", F.unwrap_udt("tfidf")["values"])
        .selectExpr(
            *DOCUMENT_KEY,
            "split",
            "inline(arrays_zip(indices, values, weights)) AS (index, count, tfidf)",
        )
        .selectExpr(
            *DOCUMENT_KEY,
            f"{constant_array(corpus.vocabulary.terms, 'string')}[index] AS term",
            "split",
            "bigint(count) AS term_count",
            "tfidf",
        )
    )


def top_term_matrix(
    spark: SparkSession, source: Source, terms: int = 10, documents: int = 5
) -> DataFrame:
    """Return a slice of the document-term matrix: the most frequent terms against the first training documents."""
    train_documents = Corpus.of(spark, source).stored_documents.filter(
        "split = 'train'"
    )
    ranked_terms_expr = "sort_array(collect_list(struct(-term_count AS rarity, term)))"
    top_terms = compute_term_statistics(train_documents, terms).agg(
        F.expr(ranked_terms_expr)
    )
    return (
        train_documents.orderBy(*DOCUMENT_KEY)
        .limit(documents)
        .withColumn("commonest", top_terms.scalar())
        .selectExpr("*", "posexplode(commonest) AS (place, entry)")
        .selectExpr(
            *DOCUMENT_KEY,
            "entry.term",
            "place + 1 AS term_rank",
            "-entry.rarity AS corpus_count",
            "bigint(size(filter(stems, stem -> stem = entry.term))) AS term_count",
        )
    )


def build_labelled_reviews(shop: Shop) -> DataFrame:
    """Return deduplicated reviews with message, ``label`` and ``split``. Rows sharing a ``review_id`` share a split."""
    reviews = deduplicate_reviews(shop, MESSAGE, f"{LABEL} AS label")
    return reviews.select("*", *aliased_exprs(split=train_test_split("review_id")))


class Corpus:
    """Feature extraction pipeline for labelled reviews. Each step is computed on first access and cached."""

    def __init__(
        self, reviews: DataFrame, tokenizer: Tokenizer, max_terms: int = MAX_TERMS
    ):
        self.tokenizer = tokenizer
        self.documents = tokenizer.tokenize(reviews, MESSAGE).select(
            *DOCUMENT_KEY, "label", "split", "stems"
        )
        self._max_terms = max_terms

    @classmethod
    def of(
        cls, spark: SparkSession, source: Source, max_terms: int = MAX_TERMS
    ) -> Corpus:
        """Build a corpus from the reviews in ``source`` with a non-null message, even if it contains no words."""
        shop = Shop(spark, source)
        reviews_with_message = build_labelled_reviews(shop).filter(
            f"{MESSAGE} IS NOT NULL"
        )
        return cls(
            reviews_with_message,
            Tokenizer.from_table(shop.table("stop_words")),
            max_terms,
        )

    @cached_property
    def stored_documents(self) -> DataFrame:
        """The cleaned and stemmed documents, materialized for reuse by later steps."""
        return materialize(self.documents)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary, fitted on the training set only."""
        return Vocabulary.fit(
            self.stored_documents.filter("split = 'train'"), self._max_terms
        )

    @cached_property
    def vectors(self) -> DataFrame:
        """All documents with their ``counts`` and ``tfidf`` feature vectors."""
        return materialize(
            self.vocabulary.with_tfidf(self.stored_documents).drop("stems")
        )

    @property
    def training(self) -> DataFrame:
        """The feature vectors of the training set."""
        return self.vectors.filter("split = 'train'")

    @property
    def held_out(self) -> DataFrame:
        """The feature vectors of the held-out test set."""
        return self.vectors.filter("split = 'test'")


def _summarize_splits(documents: DataFrame) -> DataFrame:
    label_counts = documents.groupBy("split", "label").agg(
        *aliased_exprs(documents="count(*)")
    )
    split_total_expr = "sum(documents) OVER (PARTITION BY split)"
    return label_counts.select(
        "*",
        *aliased_exprs(
            split_documents=split_total_expr,
            label_share=f"documents / {split_total_expr}",
        ),
    )
