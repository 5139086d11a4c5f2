"""Streaming aggregation of predicted review sentiment by day."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import aliased_exprs
from feira.plans.reviews.documents import DOCUMENT_KEY, MESSAGE, Corpus
from feira.plans.reviews.sentiment_model import NAIVE_BAYES, SentimentModel
from feira.sources.scratch import resolve_output_folder
from feira.sources.tables import Shop, Source
from feira.sources.versions import VersionedFolder
from feira.streaming.upserts import UpsertTable


def daily_sentiment_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the sentiment table under ``target``, which can be read while the stream runs."""
    schema = "review_date date, predicted_label string, review_count bigint, avg_confidence double"
    return UpsertTable(
        spark, f"{target}/daily_sentiment", schema, ["review_date", "predicted_label"]
    )


def stream_review_sentiment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Classify new reviews, update the counts per day and label, and return the stored table.

    The first run fits naive Bayes on the available reviews and saves it alongside the table; later runs
    reuse it, so all counts come from one model. Review keys are kept in the state indefinitely, because a
    duplicate may arrive at any time and must not be counted twice.
    """
    target = resolve_output_folder(spark, target)
    model_path = f"{target}/daily_sentiment/model"
    if not VersionedFolder(spark, model_path).versions():
        SentimentModel.fit(Corpus.of(spark, source), NAIVE_BAYES).save(
            spark, model_path
        )

    reviews_df = (
        Shop(spark, source).stream("order_reviews").filter(f"{MESSAGE} IS NOT NULL")
    )
    reviews_df = reviews_df.selectExpr(
        *DOCUMENT_KEY, "to_date(review_creation_date) AS review_date", MESSAGE
    )
    deduplicated_df = reviews_df.mapInArrow(
        _deduplicate_batches, reviews_df.schema
    ).dropDuplicates(list(DOCUMENT_KEY))
    daily_sentiment_df = (
        SentimentModel.load(spark, model_path)
        .score_text(deduplicated_df, MESSAGE, (*DOCUMENT_KEY, "review_date"))
        .groupBy("review_date", "predicted_label")
        .agg(*aliased_exprs(review_count="count(*)", avg_confidence="avg(confidence)"))
    )
    table = daily_sentiment_table(spark, target)
    table.follow(daily_sentiment_df, interval).awaitTermination()
    return table.read()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit hot-key skew, as streaming deduplication has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
