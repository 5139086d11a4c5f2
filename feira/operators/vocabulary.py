"""Bag-of-words and TF-IDF vectors over a fixed-size vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.formulas import aliased_exprs

MAX_TERMS = 5000


def compute_term_statistics(
    documents: DataFrame, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return the ``max_terms`` most frequent ``stems`` of two or more characters, with counts and smoothed IDF.

    Ties are broken by ascending term, and ``term_index`` follows code point order, so the result is deterministic.
    """
    occurrences = (
        documents.selectExpr("stems", "array_distinct(stems) AS once")
        # Prepend the distinct stems so that document and term frequencies can be counted in one pass.
        .selectExpr(
            "array_size(once) AS distinct_stems",
            "posexplode_outer(concat(once, stems)) AS (place, term)",
        ).filter("length(term) > 1")
    )
    return (
        occurrences.groupBy("term")
        .agg(
            *aliased_exprs(
                term_count="count_if(place >= distinct_stems)",
                doc_count="count_if(place < distinct_stems)",
            )
        )
        .orderBy(F.desc("term_count"), "term")
        .limit(max_terms)
        .select("*", *aliased_exprs(term_index="row_number() OVER (ORDER BY term) - 1"))
        .withColumn("documents", documents.agg(F.count("*")).scalar())
        .selectExpr(
            "term",
            "term_index",
            "term_count",
            "doc_count",
            "ln((1 + documents) / (1 + doc_count)) + 1 AS idf",
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their inverse document frequencies, ordered by term index."""

    terms: Sequence[str]
    idf: Sequence[float]

    @classmethod
    def fit(cls, documents: DataFrame, max_terms: int = MAX_TERMS) -> Vocabulary:
        """Fit a vocabulary on ``documents``. At most ``max_terms`` entries are collected to the driver."""
        entries = sorted(
            compute_term_statistics(documents, max_terms)
            .select("term_index", "term", "idf")
            .collect()
        )
        return cls([entry.term for entry in entries], [entry.idf for entry in entries])

    def with_counts(self, documents: DataFrame) -> DataFrame:
        """Add ``counts``, the sparse term frequency vector of ``stems``."""
        # MLlib requires at least one term. The empty string is a safe placeholder because no stem is empty.
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.terms) or [""], inputCol="stems", outputCol="counts"
        )
        return vectorizer.transform(documents).withMetadata("counts", {})

    def with_tfidf(self, documents: DataFrame) -> DataFrame:
        """Add ``counts`` and ``tfidf``, the L2-normalized TF-IDF vector."""
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [1.0]),
            inputCol="counts",
            outputCol="weighted",
        )
        normalizer = Normalizer(inputCol="weighted", outputCol="tfidf")
        return normalizer.transform(
            idf_scaler.transform(self.with_counts(documents))
        ).drop("weighted")


def with_sparse_vector_arrays(df: DataFrame, vector_col: str) -> DataFrame:
    """Add the ``indices`` and ``values`` of a sparse vector column as plain arrays."""
    vector_struct = F.unwrap_udt(vector_col)
    return df.withColumns(
        {"indices": vector_struct["indices"], "values": vector_struct["values"]}
    )
