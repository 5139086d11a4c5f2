"""Export the review table as CSV."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feira.operators.parallelism import spread
from feira.plans.relations import resolve_run_time
from feira.sources.csv_files import (
    LINE_END,
    read_csv,
    replace_csv,
    add_timestamp_suffix,
)
from feira.sources.scratch import resolve_output_folder
from feira.sources.tables import Shop, Source


def export_reviews_csv(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write all reviews to ``order_reviews_<run time>`` under ``target`` and return the rows read back.

    The round trip is lossless except for empty strings, which CSV cannot distinguish from null.
    """
    reviews = Shop(spark, source).reviews
    name = add_timestamp_suffix("order_reviews", resolve_run_time(run_time))
    folder = replace_csv(
        spread(reviews), f"{resolve_output_folder(spark, target)}/{name}"
    )
    return read_csv(spark, folder, reviews.schema, LINE_END)
