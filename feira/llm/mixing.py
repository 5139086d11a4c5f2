"""Resample a corpus to target domain weights using soft domain assignments, entirely in Spark SQL.

A naive Bayes classifier fitted on labelled documents gives each document a posterior over the domains, and its
tokens (words) are attributed to them in those proportions. Projected gradient descent then finds per-document
sampling rates (expected numbers of copies) at which each domain's token total meets its target.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.corpus import WHITE_SPACE, hash_sample, stepwise
from feira.sources.scratch import materialize

# Words are hashed into this many buckets to bound the size of the classifier's broadcast table.
_HASH_BUCKETS = 2**16
# Naive Bayes treats words as independent. Capping the effective word count avoids overconfident posteriors.
_EVIDENCE_WORDS = 12
# Materialize the rates at this step interval to keep the expression tree small.
_STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model. ``log_likelihoods`` has a row per word bucket seen in training, with a value per domain."""

    domains: tuple
    log_priors: tuple[float, ...]
    log_likelihoods: DataFrame


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    domains: Sequence,
    max_examples: int = 20_000,
) -> DomainClassifier:
    """Fit a classifier on a hash sample of at most ``max_examples`` ``(doc_id, domain)`` rows from ``labels``.

    Labels that are null or not in ``domains`` are ignored. Domains with no examples are omitted from the classifier.
    """
    valid_labels = (
        labels.select("doc_id", "domain")
        .filter(F.col("domain").isin(*domains))
        .distinct()
    )
    with stepwise(documents.sparkSession) as persist_result:
        sampled_labels = hash_sample(valid_labels, max_examples, "doc_id", "domain")
        train_df = documents.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        words = _explode_word_buckets(train_df).filter("bucket IS NOT NULL")
        counts = materialize(words.groupBy("bucket", "domain").count())
        totals = dict(counts.groupBy("domain").sum("count").collect())
        example_counts = dict(sampled_labels.groupBy("domain").count().collect())
        observed_domains = tuple(domain for domain in domains if domain in totals)
        bucket_counts = [
            F.sum(F.when(F.col("domain") == domain, F.col("count")).otherwise(0))
            for domain in observed_domains
        ]
        log_likelihoods = [
            F.log((count + 1) / (totals[domain] + _HASH_BUCKETS))
            for count, domain in zip(bucket_counts, observed_domains)
        ]
        table = persist_result(
            counts.groupBy("bucket").agg(
                F.array(*log_likelihoods).cast("array<double>").alias("by_domain")
            )
        )
    return DomainClassifier(
        observed_domains,
        tuple(math.log(example_counts[domain]) for domain in observed_domains),
        table,
    )


def predict_domain_posteriors(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_tokens`` and ``posteriors``, in ``classifier.domains`` order.

    Texts with no words get the priors. Tokens from rows sharing an id are combined; rows with a null id are dropped.
    """
    domain_indices = range(len(classifier.domains))
    words = _explode_word_buckets(
        documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    )
    sums = [F.sum(F.col("by_domain")[i]).alias(f"sum_{i}") for i in domain_indices]
    scored = words.join(
        F.broadcast(classifier.log_likelihoods), "bucket", "left"
    ).groupBy("doc_id")
    scored = scored.agg(F.count("bucket").alias("n_tokens"), *sums)
    likelihood_scale = _EVIDENCE_WORDS / F.greatest("n_tokens", F.lit(_EVIDENCE_WORDS))
    logits = [
        F.coalesce(f"sum_{i}", F.lit(0)) * likelihood_scale + classifier.log_priors[i]
        for i in domain_indices
    ]
    scored = scored.select(
        "doc_id", "n_tokens", F.array(*logits).cast("array<double>").alias("logits")
    )
    scored = scored.withColumn(
        "odds", F.expr("transform(logits, logit -> exp(logit - array_max(logits)))")
    )
    posteriors_expr = "transform(odds, one -> one / aggregate(odds, 0d, (total, other) -> total + other)) AS posteriors"
    return scored.selectExpr("doc_id", "n_tokens", posteriors_expr)


def compute_mixing_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping,
    size: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-5,
    max_steps: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Return ``n_tokens``, ``posteriors`` by domain, sampling ``rate`` and sampled ``copies`` for each ``doc_id``.

    The target is ``size`` times the corpus token count, split among the classifier's domains by ``weights``.
    Rates are clipped to between 0 and ``max_rate``; infeasible targets get a least-squares approximation.
    Optimization converges when no domain total changes by more than ``tolerance`` times the corpus token count.
    If none of the classifier's domains has a positive weight, rates are uniform.
    """
    domain_weights = [float(weights.get(domain, 0)) for domain in classifier.domains]
    if min([*domain_weights, size, max_rate]) < 0:
        raise ValueError("Weights, size and max_rate cannot be negative.")
    with stepwise(documents.sparkSession) as persist_result:
        uniform_rate = float(min(size, max_rate))
        rates = materialize(
            predict_domain_posteriors(documents, classifier)
        ).withColumn("rate", F.lit(uniform_rate))
        if sum(domain_weights):
            rates = _optimize_rates(
                rates,
                [size * weight / sum(domain_weights) for weight in domain_weights],
                max_rate,
                tolerance,
                max_steps,
            )
        rounding_offset = F.pmod(F.xxhash64("doc_id", F.lit(seed)), 2**40) / 2**40
        domain_names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
        copies = F.floor(F.col("rate") + rounding_offset).cast("int")
        output_columns = {
            "posteriors": F.map_from_arrays(domain_names, "posteriors"),
            "copies": copies,
        }
        return persist_result(rates.withColumns(output_columns))


def resample(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` ``copies`` times, keeping all columns. Rows with a null id appear once."""
    sampled_ids = rates.selectExpr("explode(array_repeat(doc_id, copies)) AS drawn_id")
    resampled = documents.join(
        sampled_ids, documents["doc_id"] == sampled_ids["drawn_id"]
    ).select(documents["*"])
    return resampled.union(documents.filter("doc_id IS NULL"))


def _optimize_rates(
    rates: DataFrame,
    fractions: list[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Fit each ``rate`` so domain token totals match ``fractions`` of the corpus. Each step runs one aggregation."""
    base_totals = _sum_tokens_by_domain(rates, F.lit(1), len(fractions))
    targets, totals = [
        fraction * sum(base_totals) for fraction in fractions
    ], _sum_tokens_by_domain(rates, F.col("rate"), len(fractions))
    for step in range(1, max_steps + 1):
        # The loss is the sum of squared residuals, each divided by its domain's original token total. Dividing
        # the gradient by the document's token count ensures that a step size of one never overshoots.
        residuals = [
            (target - total) / base if base else 0.0
            for target, total, base in zip(targets, totals, base_totals)
        ]
        updated_rate = sum(
            (F.col("posteriors")[i] * residual for i, residual in enumerate(residuals)),
            F.col("rate"),
        )
        rates = rates.withColumn(
            "rate",
            F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))),
        )
        if step % _STEPS_PER_TABLE == 0:
            rates = materialize(rates)
        previous_totals, totals = totals, _sum_tokens_by_domain(
            rates, F.col("rate"), len(fractions)
        )
        if max(
            abs(current - previous)
            for current, previous in zip(totals, previous_totals)
        ) <= tolerance * sum(base_totals):
            break
    return rates


def _explode_word_buckets(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one hash ``bucket`` per word. Texts with no words are kept with a null bucket."""
    normalized_text = F.col("text")
    for whitespace_char in WHITE_SPACE.strip(" "):
        normalized_text = F.replace(normalized_text, F.lit(whitespace_char), F.lit(" "))
    words = df.withColumn("word", F.explode_outer(F.split(normalized_text, " ")))
    bucket = F.when(F.col("word") != "", F.pmod(F.hash("word"), _HASH_BUCKETS))
    return words.withColumn("bucket", bucket).drop("text", "word")


def _sum_tokens_by_domain(df: DataFrame, rate: Column, num_domains: int) -> list[float]:
    """Return the expected token count for each domain when sampling at ``rate``."""
    sums = (
        F.sum(rate * F.col("n_tokens") * F.col("posteriors")[i])
        for i in range(num_domains)
    )
    return [total or 0.0 for total in df.agg(*sums).first()]
