"""Pipeline from raw documents to token ids: toxicity filtering, deduplication, language mixing and BPE encoding.

Each stage takes the previous stage's output and the directory containing the corpus tables. All stages except the
last preserve the input columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.llm.bpe import encode_documents
from feira.llm.corpus import read_corpus_table, stepwise
from feira.llm.exact_dedup import drop_exact_duplicates
from feira.llm.jaccard_join import drop_near_duplicates
from feira.llm.mixing import resample
from feira.llm.queries import compute_language_rates, load_multilingual_ranks
from feira.llm.toxicity import drop_toxic, fit_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each language reaches its target share of tokens."""
    return resample(docs, compute_language_rates(spark, docs, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each input row, preserving duplicates."""
    return encode_documents(docs, load_multilingual_ranks()).selectExpr(
        "*", "CAST(size(token_ids) AS long) AS n_tokens"
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_languages),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with stepwise(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            with stepwise(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
