"""Toxicity classifier: logistic regression on hashed word n-grams, trained with FTRL-proximal (McMahan et al. 2013).

Features are counts of unigrams, stems, bigrams and one-skip bigrams, lowercased and stripped of surrounding
punctuation. Long texts are split into overlapping windows that cover the whole text, and get the maximum window
score. Toxicity depends on the presence of n-grams, so weights are non-negative: padding an insult with harmless words
does not cancel it. The L1 penalty keeps the model sparse, and only non-zero weights are broadcast.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.corpus import hash_sample, stepwise, select_clean_texts
from feira.llm.words import TokenizedTexts, hash_ngrams, split_words, iter_text_chunks
from feira.operators.parallelism import spread
from feira.sources.scratch import materialize

# Documents scoring at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.3

# Word offsets relative to the first word for each n-gram type: unigram, bigram and one-skip bigram.
_GRAM_OFFSETS = ((), (1,), (2,))
# Prefix length used as a language-agnostic stem, so that inflected forms share a feature.
_STEM_CHARACTERS = 4
# Per-window n-gram counts are clipped to this value.
_MAX_COUNT = 4
# Longer texts match many n-grams by chance, so they are scored in windows of this many words with 50% overlap.
_WINDOW_WORDS = 1000
# Additive smoothing for both classes' n-gram counts, so that rare n-grams do not look highly predictive.
_PRIOR_COUNT = 20
# Constant feature present in every text. Its weight is the intercept.
_INTERCEPT_FEATURE = 0
# Size of the lookup table used to quickly skip n-grams that have no weight.
_PREFILTER_SIZE = 2**20

# A sparse vector: distinct feature ids and their values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlSettings:
    """Training settings. The model is fitted on at most ``max_examples`` labelled rows, sampled by id hash.

    Each task trains on about ``task_examples`` rows, using the n-grams found in at least ``min_examples`` of them.
    Weights are averaged across tasks and the largest ``max_weights`` are kept. The per-coordinate learning rate is
    ``alpha / (beta + sqrt(sum of squared gradients))``, and the L1 and L2 penalties are per epoch.
    """

    max_examples: int = 20_000
    task_examples: int = 2_000
    min_examples: int = 3
    max_weights: int = 2**17
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted n-gram hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train the classifier on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    A text with multiple labels is toxic if any label is 1. With no labels, the model scores every text as zero.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with stepwise(documents.sparkSession):
        sampled_labels = hash_sample(valid_labels, settings.max_examples, "doc_id")
        n_shards = max(1, round(sampled_labels.count() / settings.task_examples))
        examples = select_clean_texts(documents).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = examples.withColumn("shard", F.pmod(F.hash("text"), n_shards))
        shards = examples.repartitionById(n_shards, "shard").groupBy("shard")
        weights = shards.applyInArrow(
            lambda shard: _fit_shard(shard, settings), "feature long, weight double"
        )
        weights = materialize(weights)
        n_models, intercept = (
            weights.filter(F.col("feature") == _INTERCEPT_FEATURE)
            .agg(F.count("*"), F.avg("weight"))
            .first()
        )
        weight_sums = (
            weights.filter(F.col("feature") != _INTERCEPT_FEATURE)
            .groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
        )
        top_weights = (
            weight_sums.orderBy(F.desc("weight"), "feature")
            .limit(settings.max_weights)
            .toArrow()
            .sort_by("feature")
        )
    if not n_models:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)
    return ToxicityModel(
        top_weights["feature"].to_numpy(),
        top_weights["weight"].to_numpy() / n_models,
        intercept,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability ``score`` for every row. Empty texts get the minimum score."""
    texts = spread(select_clean_texts(documents))
    return texts.select(
        "doc_id", _build_scoring_udf(texts, model)("text").alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter ``documents`` to the rows scoring below ``threshold``, keeping all columns. Requires no shuffle."""
    return documents.filter(
        _build_scoring_udf(documents, model)(
            F.make_valid_utf8(F.coalesce("text", F.lit("")))
        )
        < threshold
    )


def fit_ftrl_weights(
    examples: list[Example], labels: np.ndarray, n_features: int, settings: FtrlSettings
) -> np.ndarray:
    """Fit non-negative weights with FTRL-proximal. Feature 0, the intercept, is unconstrained and unpenalised."""
    linear_terms = np.zeros(n_features)
    sq_grad_sums = np.zeros(n_features)
    penalties = np.full(n_features, float(settings.epochs))
    lower_bounds = np.zeros(n_features)
    penalties[0], lower_bounds[0] = 0, -np.inf

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        denominator = (
            settings.beta + np.sqrt(sq_grad_sums[indices])
        ) / settings.alpha + settings.l2 * penalties[indices]
        return np.maximum(
            (linear_terms[indices] - settings.l1 * penalties[indices]) / denominator,
            lower_bounds[indices],
        )

    for epoch in range(settings.epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            feature_idx, values = examples[i]
            weights = compute_weights(feature_idx)
            old_sums = sq_grad_sums[feature_idx]
            gradient = (_sigmoid(weights @ values) - labels[i]) * values
            sq_grad_sums[feature_idx] = new_sums = old_sums + gradient**2
            linear_terms[feature_idx] += (
                np.sqrt(new_sums) - np.sqrt(old_sums)
            ) / settings.alpha * weights - gradient
    return compute_weights(np.arange(n_features))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * margin) + 0.5


def _split_into_windows(words: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each window as a separate text, plus ``offsets``: text ``i`` has windows ``offsets[i]:offsets[i + 1]``."""
    lengths = np.diff(words.bounds)
    stride = _WINDOW_WORDS // 2
    last_starts = np.maximum(lengths - _WINDOW_WORDS, 0)
    counts = 1 + (last_starts + stride - 1) // stride
    offsets = np.append(0, counts.cumsum())
    doc_idx = np.repeat(np.arange(len(counts)), counts)
    starts = words.bounds[doc_idx] + np.minimum(
        stride * (np.arange(len(doc_idx)) - offsets[doc_idx]), last_starts[doc_idx]
    )
    sizes = np.minimum(lengths, _WINDOW_WORDS)[doc_idx]
    bounds = np.append(0, sizes.cumsum())
    positions = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
    return TokenizedTexts(words.vocabulary, words.codes[positions], bounds), offsets


def _iter_ngrams(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and text indices of all occurrences of each n-gram type."""
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation + "«»‘’“”„…¡¿"
    )
    hashes = replace(words, vocabulary=normalized).hashes()
    text_idx = words.owners()
    remaining = words.remaining()
    yield ~replace(
        words, vocabulary=pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARACTERS)
    ).hashes().view(np.int64), text_idx
    for offsets in _GRAM_OFFSETS:
        ngrams = hash_ngrams(hashes, offsets).view(np.int64)
        in_bounds = remaining[: len(ngrams)] > max(offsets, default=0)
        yield ngrams[in_bounds], text_idx[: len(ngrams)][in_bounds]


def _max_ngram_counts(windows: list[Example]) -> Example:
    """Return a text's distinct n-grams and the maximum count of each across its windows."""
    if len(windows) == 1:
        return windows[0]
    ngrams, counts = map(np.concatenate, zip(*windows))
    distinct, inverse_idx = np.unique_inverse(ngrams)
    max_counts = np.zeros(len(distinct), counts.dtype)
    np.maximum.at(max_counts, inverse_idx, counts)
    return distinct, max_counts


def _fit_shard(shard: pa.Table, settings: FtrlSettings) -> pa.Table:
    """Train on the distinct texts in ``shard``, scaling n-grams based on their toxic to non-toxic log-count ratio.

    With so many n-grams, some fit a few examples by chance. The scaling (after Wang and Manning 2012) reduces the
    effective penalty on those that are truly predictive. Labels do not say which part of a text is toxic, so in
    both classes a text is represented by the window with the largest sum of scaled counts.
    """
    shard = (
        shard.group_by("text", use_threads=False)
        .aggregate([("toxic", "max")])
        .sort_by("text")
    )
    labels, examples = shard["toxic_max"].to_numpy(), []
    for chunk in iter_text_chunks(shard.to_batches()):
        words, offsets = _split_into_windows(split_words(chunk["text"]))
        by_type = [
            np.split(ngrams, window_idx.searchsorted(range(1, offsets[-1])))
            for ngrams, window_idx in _iter_ngrams(words)
        ]
        ngram_counts = (
            np.unique_counts(np.concatenate(window_ngrams))
            for window_ngrams in zip(*by_type)
        )
        windows = [
            (ngrams, np.minimum(counts, _MAX_COUNT).astype(np.uint8))
            for ngrams, counts in ngram_counts
        ]
        examples += (windows[start:stop] for start, stop in pairwise(offsets))
    all_ngrams = np.concatenate([_max_ngram_counts(windows)[0] for windows in examples])
    all_ngrams.sort()
    shifted = all_ngrams[settings.min_examples - 1 :]
    features = np.unique_counts(shifted[shifted == all_ngrams[: len(shifted)]]).values

    def vectorize(ngrams: np.ndarray, counts: np.ndarray) -> Example:
        indices = features.searchsorted(ngrams, "right")
        in_vocabulary = indices > features.searchsorted(ngrams)
        return np.append(0, indices[in_vocabulary]), np.append(1, counts[in_vocabulary])

    class_counts = np.zeros((2, len(features) + 1))
    for label, windows in zip(labels, examples):
        feature_idx, values = vectorize(*_max_ngram_counts(windows))
        class_counts[label, feature_idx] += values / np.mean(labels == label)
    scales = (
        np.maximum(
            np.log((class_counts[1] + _PRIOR_COUNT) / (class_counts[0] + _PRIOR_COUNT)),
            0,
        )
        ** 2
    )
    scales[0] = 1
    for i, windows in enumerate(examples):
        feature_idx, values = max(
            (vectorize(*window) for window in windows),
            key=lambda vector: scales[vector[0]] @ vector[1],
        )
        is_informative = scales[feature_idx] > 0
        examples[i] = (
            feature_idx[is_informative],
            (values * scales[feature_idx])[is_informative],
        )
    weights = fit_ftrl_weights(examples, labels, len(scales), settings) * scales
    weight_table = pa.table(
        {"feature": np.append(_INTERCEPT_FEATURE, features), "weight": weights}
    )
    return weight_table.filter(np.append(True, weights[1:] > 0))


def _build_scoring_udf(
    documents: DataFrame, model: ToxicityModel
) -> Callable[[Column | str], Column]:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    intercept = model.intercept

    def score(texts: pa.Array) -> pa.Array:
        features, weights = broadcast_model.value
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        margins = [np.empty(0)]
        prefilter[features & (_PREFILTER_SIZE - 1)] = True
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
            words, offsets = _split_into_windows(split_words(chunk["text"]))
            window_scores = np.zeros(offsets[-1])
            for ngrams, window_idx in _iter_ngrams(words):
                candidates = np.flatnonzero(prefilter[ngrams & (_PREFILTER_SIZE - 1)])
                feature_idx = features.searchsorted(ngrams[candidates], "right") - 1
                is_match = features[feature_idx] == ngrams[candidates]
                packed_keys, counts = np.unique_counts(
                    window_idx[candidates[is_match]] << 32 | feature_idx[is_match]
                )
                terms = weights[packed_keys & 0xFFFFFFFF] * np.minimum(
                    counts, _MAX_COUNT
                )
                window_scores += np.bincount(
                    packed_keys >> 32, terms, len(window_scores)
                )
            margins.append(intercept + np.maximum.reduceat(window_scores, offsets[:-1]))
        return pa.array(_sigmoid(np.concatenate(margins)))

    return F.arrow_udf(score, "double")
