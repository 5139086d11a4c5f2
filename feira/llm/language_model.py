"""Score documents with a neural language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent tokens get their
own symbols in a log-bilinear model. All other tokens map to the symbol of their spelling class and share its
probability in proportion to their smoothed training counts, so probabilities sum to one over the vocabulary,
with one slot per class for unseen tokens. Counting and training use every training token, without sampling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.array_sums import Batches, sum_partition_arrays
from feira.llm.corpus import stepwise, select_clean_texts
from feira.llm.log_bilinear import LogBilinear
from feira.llm.words import (
    TokenizedTexts,
    build_list_array,
    split_words,
    iter_text_chunks,
)
from feira.operators.joins import salted_join
from feira.operators.parallelism import spread
from feira.sources.scratch import materialize, scratch_scope

# Additive smoothing constant, applied to every token including unseen ones.
SMOOTHING = 0.5
# Words never contain whitespace, so the end token cannot collide with one.
_END_TOKEN = "\n"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model hyperparameters. Counts of the top ``broadcast_tokens`` tokens are broadcast; the rest are joined.

    Training documents are split into ``folds``. Each task trains on its partition of a fold, and the averaged
    model initializes the next fold.
    """

    word_symbols: int = 2560
    spelling_classes: int = 512
    dimensions: int = 16
    folds: int = 3
    broadcast_tokens: int = 2**18
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has one row per distinct token; ``common`` holds its top rows by descending count."""

    settings: LanguageModelSettings
    counts: DataFrame
    common: pa.Table
    train_tokens: int
    distinct_tokens: int
    symbol_masses: np.ndarray
    state: np.ndarray


def fit_language_model(
    documents: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Fit a model on all rows of ``documents``. With empty input, all tokens are unseen and equally likely."""
    texts = select_clean_texts(documents)
    with stepwise(documents.sparkSession) as persist_result:
        counts = persist_result(_count_tokens(spread(texts), settings.spelling_classes))
    frequent_counts = _get_most_frequent_tokens(counts, settings.broadcast_tokens)
    shortlist = frequent_counts[: settings.word_symbols]
    class_stats = (
        counts.groupBy("spelling")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct"))
        .collect()
    )
    class_masses = np.full(settings.spelling_classes, SMOOTHING)
    for row in class_stats:
        class_masses[row.spelling] += row.tokens + SMOOTHING * row.distinct
    shortlist_masses = shortlist["count"].to_numpy() + SMOOTHING
    np.subtract.at(class_masses, shortlist["spelling"].to_numpy(), shortlist_masses)
    masses = np.concatenate([shortlist_masses, class_masses])

    model = LogBilinear.untrained(
        masses / masses.sum(), settings.dimensions, settings.seed
    )
    shortlist_tokens = pa.array(shortlist["token"].to_pylist(), pa.string())
    for fold in range(settings.folds):
        fold_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), settings.folds) == fold
        ).select("text")
        model = _train_and_average(model, fold_texts, shortlist_tokens, settings, fold)
    totals = sum(row.tokens for row in class_stats), sum(
        row.distinct for row in class_stats
    )
    return LanguageModel(
        settings, counts, frequent_counts, *totals, masses, model.state
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and scores for each row.

    ``score`` is the model's log10 probability, ``base_score`` is the smoothed unigram equivalent, and
    ``perplexity`` is the model's per-token perplexity. An empty text consists of the end token only.
    Rows are scored independently, even if they share a ``doc_id``.
    """
    with stepwise(documents.sparkSession) as persist_result:
        partial_scores = _score_with_broadcast(
            spread(select_clean_texts(documents)), model
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
        rare_tokens = salted_join(
            rare_tokens, model.counts.drop("spelling"), ["token"], ["row"]
        )
        # The broadcast pass scored all rare tokens as unseen, so correct for those seen in training.
        corrections = rare_tokens.groupBy("row").agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
        )
        log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0))
        log_total = math.log10(
            model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
        )
        scores = partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_symbols")).alias("score"),
        )
        return persist_result(
            scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ASCII-lowercased words and append the end token, which is last in the vocabulary."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
    return TokenizedTexts(
        vocabulary, codes, words.bounds + np.arange(len(words.bounds))
    )


def _assign_spelling_classes(tokens: pa.Array, num_classes: int) -> np.ndarray:
    """Hash each token to a class by its first two bytes (a proxy for language) and trailing punctuation mark."""
    padded = pa.concat_arrays([tokens, pa.array(["  "])])
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(tokens) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    punctuation = np.where(data[last_idx] < ord("0"), data[last_idx], 0)
    key = (
        data[first_idx].astype(np.int64) << 16
        | data[np.minimum(first_idx + 1, last_idx)].astype(np.int64) << 8
        | punctuation
    )
    return ((key * 0x9E3779B1 >> 20) % num_classes).astype(np.int32)


def _build_examples(
    tokens: TokenizedTexts, ranks: np.ndarray, shortlist_size: int, num_classes: int
) -> np.ndarray:
    """Build one symbol trigram per token. ``ranks`` is each vocabulary entry's frequency rank, or -1 if unranked."""
    in_shortlist = (ranks >= 0) & (ranks < shortlist_size)
    code_to_symbol = np.where(
        in_shortlist,
        ranks,
        shortlist_size + _assign_spelling_classes(tokens.vocabulary, num_classes),
    )
    symbols = code_to_symbol[tokens.codes]
    # End tokens pad the missing context at the start of each text.
    examples = np.stack([np.roll(symbols, 2), np.roll(symbols, 1), symbols], axis=1)
    examples[tokens.bounds[:-1], 0] = code_to_symbol[-1]
    return examples


def _lookup_token_indices(
    tokens: TokenizedTexts, frequent_tokens: pa.Array
) -> np.ndarray:
    return pc.index_in(tokens.vocabulary, frequent_tokens).fill_null(-1).to_numpy()


def _count_tokens(texts: DataFrame, num_classes: int) -> DataFrame:
    def count_partition_tokens(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, 2**23):
            tokens = _tokenize(chunk["text"])
            counts = np.bincount(tokens.codes)
            spelling_classes = _assign_spelling_classes(tokens.vocabulary, num_classes)
            batch = pa.record_batch(
                {
                    "token": tokens.vocabulary,
                    "spelling": spelling_classes,
                    "count": counts,
                }
            )
            yield batch.filter(counts > 0)

    partial_counts = texts.select("text").mapInArrow(
        count_partition_tokens, "token string, spelling int, count long"
    )
    return partial_counts.groupBy("token", "spelling").agg(
        F.sum("count").alias("count")
    )


def _get_most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent tokens.

    The cutoff comes from a histogram of counts, which is small: N tokens have under sqrt(2 N) distinct counts.
    """
    min_count, num_selected = 1, 0
    for count, num_tokens in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if num_selected < limit:
            min_count = count
            num_selected = num_selected + num_tokens
    # Materialize first: collecting the sort directly would fetch the top rows of every partition.
    with scratch_scope(counts.sparkSession):
        top_tokens = materialize(
            counts.filter(F.col("count") >= min_count)
            .orderBy(F.desc("count"), "token")
            .limit(limit)
        )
        return top_tokens.toArrow().sort_by(
            [("count", "descending"), ("token", "ascending")]
        )


def _train_and_average(
    model: LogBilinear,
    texts: DataFrame,
    shortlist_tokens: pa.Array,
    settings: LanguageModelSettings,
    fold: int,
) -> LogBilinear:
    prior = model.prior
    broadcast_state = texts.sparkSession.sparkContext.broadcast(model.state)

    def train_partition(batches: Batches) -> np.ndarray:
        local_model = LogBilinear(
            prior, settings.dimensions, broadcast_state.value.copy()
        )
        num_tokens = 0
        rng = np.random.default_rng(
            [settings.seed, fold, TaskContext.get().partitionId()]
        )
        for chunk in iter_text_chunks(batches):
            tokens = _tokenize(chunk["text"])
            examples = _build_examples(
                tokens,
                _lookup_token_indices(tokens, shortlist_tokens),
                len(shortlist_tokens),
                settings.spelling_classes,
            )
            local_model.learn(examples, rng)
            num_tokens += len(tokens.codes)
        return np.append(local_model.state, 1) * num_tokens

    sums = sum_partition_arrays(texts, len(model.state) + 1, train_partition)
    broadcast_state.destroy()
    return (
        LogBilinear(prior, settings.dimensions, sums[:-1] / sums[-1])
        if sums[-1]
        else model
    )


def _score_with_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores from the broadcast tables, listing tokens missing from them in ``rare``."""
    settings = model.settings
    masses = model.symbol_masses
    prior = masses / masses.sum()
    shortlist_size = len(masses) - settings.spelling_classes
    normalisers = LogBilinear(prior, settings.dimensions, model.state).log_normalisers()
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (model.common, model.state, normalisers)
    )

    def score_partition(batches: Batches) -> Batches:
        frequent_counts, state, log_normalisers = broadcast_model.value
        network = LogBilinear(prior, settings.dimensions, state)
        log_counts = np.log10(
            np.append(frequent_counts["count"].to_numpy(), 0) + SMOOTHING
        )
        for chunk in iter_text_chunks(batches, 2**22):
            tokens = _tokenize(chunk["text"])
            ranks = _lookup_token_indices(tokens, frequent_counts["token"])
            examples = _build_examples(
                tokens, ranks, shortlist_size, settings.spelling_classes
            )
            log_prob_per_count = (
                network.log_probabilities(examples, log_normalisers)
                - np.log(masses)[examples[:, 2]]
            )
            is_rare = (ranks < 0)[tokens.codes]
            starts = tokens.bounds[:-1]
            num_rare = np.add.reduceat(is_rare, starts, dtype=np.int64)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_common": np.diff(tokens.bounds) - num_rare,
                "log_counts": np.add.reduceat(log_counts[ranks][tokens.codes], starts),
                "log_symbols": np.add.reduceat(log_prob_per_count, starts)
                / math.log(10),
                "rare": build_list_array(
                    num_rare, tokens.vocabulary.take(tokens.codes[is_rare])
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, n_common long, log_counts double, log_symbols double, rare array<string>"
    return texts.mapInArrow(score_partition, schema)
