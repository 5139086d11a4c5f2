"""Queries that run each corpus operator on a directory of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.bpe import decode_documents, encode_documents, read_ranks
from feira.llm.corpus import read_corpus_table
from feira.llm.embedding_dedup import find_embedding_duplicates
from feira.llm.exact_dedup import find_exact_duplicates
from feira.llm.jaccard_join import SimilaritySettings, cluster_near_duplicates
from feira.llm.language_model import fit_language_model, score_documents
from feira.llm.mixing import fit_domain_classifier, compute_mixing_rates
from feira.llm.pii import find_personal_data, fit_tagger, generate_weak_labels
from feira.llm.pii_patterns import PII_KINDS
from feira.llm.substring_dedup import remove_repeated_passages
from feira.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from feira.llm.url_filter import Rule, classify_urls

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return read_ranks(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
        )
    )


def compute_language_rates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Compute the sampling rates that rebalance ``documents`` to ``LANGUAGE_WEIGHTS``.

    The language classifier is trained on the documents in ``data_dir`` that have a row in ``labels``, since those
    were manually reviewed.
    """
    corpus = read_corpus_table(spark, data_dir, "documents")
    reviewed = corpus.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id", "left_semi"
    )
    classifier = fit_domain_classifier(
        corpus, reviewed.selectExpr("doc_id", "lang AS domain"), list(LANGUAGE_WEIGHTS)
    )
    return compute_mixing_rates(documents, classifier, LANGUAGE_WEIGHTS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all but the 20% ``held_out`` split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = fit_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    ranks = load_multilingual_ranks()
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), ranks
    ).selectExpr(
        "*",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
    )
    return (
        decode_documents(encoded, ranks)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, returning word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    single_spaced = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical copy among its exact duplicates, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to meet the target language weights."""
    return compute_language_rates(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest of the pattern-only matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    detections = find_personal_data(
        documents, fit_tagger(generate_weak_labels(documents))
    )
    counts = (
        f"CAST(size(filter(pattern_spans, span -> span.kind = '{kind}')) AS long) AS n_{kind}"
        for kind in PII_KINDS
    )
    serialize_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    digest = f"sha2({serialize_spans_sql('pattern_spans')}, 256) AS base_sha256"
    return detections.selectExpr(
        "doc_id", *counts, digest, f"{serialize_spans_sql('spans')} AS spans"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=4, percent=85),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using ``URL_RULES``, falling back to its host's reputation in the link graph."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label whose cosine similarity is at least 0.93."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on all labels but the 25% ``held_out`` split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    scores = score_toxicity(
        documents,
        fit_toxicity(
            documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by a checksum of ``doc_id``, which is stable as rows are added. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
