import shutil
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from feira.streaming.catalog import stream_catalog_upsert
from feira.streaming.revenue import stream_daily_revenue
from feira.streaming.revenue_sql import DAILY_REVENUE_SQL
from feira.streaming.sentiment import stream_review_sentiment
from feira.streaming.sentiment_sql import DAILY_SENTIMENT_SQL
from feira.streaming.upserts import UpsertTable
from tests.support import assert_same_rows, collect_by_key, run_sql
from tests.test_pages import details, fetches


def run_micro_batches_with_failure(
    spark, job, source, table_name, work_dir, monkeypatch
):
    """Stream ``table_name`` as three files of randomly ordered rows. The second run fails after its upsert but before its commit."""
    input_dir = work_dir / "source" / f"{table_name}.parquet"
    ignore_streamed_table = shutil.ignore_patterns(input_dir.name)
    shutil.copytree(
        source,
        input_dir.parent,
        ignore=ignore_streamed_table,
        copy_function=shutil.copyfile,
    )
    input_dir.mkdir()
    source_table = pq.read_table(Path(source, input_dir.name))
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(self, changes):
        original_upsert(self, changes)
        raise InterruptedError

    for batch_index, row_indices in enumerate(
        np.array_split(np.random.default_rng(4).permutation(len(source_table)), 3)
    ):
        pq.write_table(
            source_table.take(row_indices), input_dir / f"part-{batch_index}.parquet"
        )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(UpsertTable, "upsert", upsert_then_fail)
                job(spark, str(input_dir.parent), str(work_dir))
        else:
            result_df = job(spark, str(input_dir.parent), str(work_dir))
    return result_df


def expected_live_catalog(source):
    valid_pages_by_url = defaultdict(list)
    for page in filter(details, fetches(source)):
        valid_pages_by_url[page["url"]].append(page)
    return [
        {
            **{
                column: pages[-1][column] for column in ("url", "page_id", "fetched_at")
            },
            **dict(zip(("title", "price", "description"), details(pages[-1]))),
            "first_fetched_at": pages[0]["fetched_at"],
            "good_fetches": len(pages),
        }
        for pages in valid_pages_by_url.values()
    ]


def test_daily_revenue(spark, sample):
    assert_same_rows(
        stream_daily_revenue(spark, sample), run_sql(sample, DAILY_REVENUE_SQL)
    )


def test_daily_revenue_resumes_after_failure(spark, awkward, tmp_path, monkeypatch):
    result_df = run_micro_batches_with_failure(
        spark, stream_daily_revenue, awkward, "shop_orders", tmp_path, monkeypatch
    )
    assert_same_rows(result_df, run_sql(awkward, DAILY_REVENUE_SQL))


def test_daily_sentiment(spark, sample):
    assert_same_rows(
        stream_review_sentiment(spark, sample), run_sql(sample, DAILY_SENTIMENT_SQL)
    )


def test_live_catalog(spark, sample):
    assert_same_rows(
        stream_catalog_upsert(spark, sample), expected_live_catalog(sample)
    )


def test_live_catalog_resumes_after_failure(spark, small_site, tmp_path, monkeypatch):
    result_df = run_micro_batches_with_failure(
        spark, stream_catalog_upsert, small_site, "stored_pages", tmp_path, monkeypatch
    )
    assert_same_rows(result_df, expected_live_catalog(small_site))


@pytest.mark.parametrize(
    "job", [stream_daily_revenue, stream_review_sentiment, stream_catalog_upsert]
)
def test_empty_source_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_snapshots_limit_versions_merged_on_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "SNAPSHOT_EVERY", 3)
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])
    assert table.read().collect() == []
    expected = {}
    for value, key in enumerate(["a", None, "b", "a", None]):
        table.upsert(spark.createDataFrame([(key, value)], "key string, value int"))
        expected[key] = value
        assert collect_by_key(table.read(), "key", "value") == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
