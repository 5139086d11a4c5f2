import hashlib
import random
from collections import Counter, defaultdict

import pytest

from feira.llm import queries, queries_sql
from feira.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    run_corpus_sql,
    collect_row_counts,
    split_words,
)
from tests.support import assert_same_rows

HOT_KEY_ROWS = [(n, "a hot" + " " * (n % 4) + "text") for n in range(0, 600, 3)]
ROWS = [
    *HOT_KEY_ROWS,
    *((n, f"text {n % 150}") for n in range(1000, 1400)),
    *EDGE_CASE_ROWS,
    (None, "text 1"),
    (7, "Text 1"),
]


def groups():
    rows_by_text = defaultdict(list)
    for row in ROWS:
        rows_by_text["".join(split_words(row[1]))].append(row)
    sort_key = lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    return {text: sorted(rows, key=sort_key) for text, rows in rows_by_text.items()}


def test_query_matches_sql(spark, sample):
    assert_same_rows(
        queries.exact_duplicates(spark, sample),
        run_corpus_sql(sample, queries_sql.EXACT_DUPLICATES_SQL),
    )


@pytest.mark.parametrize("counters", [3, 1000])
def test_results_do_not_depend_on_which_digests_are_broadcast(spark, counters):
    expected = Counter(
        (
            row[0],
            rows[0][0],
            len(rows),
            row == rows[0],
            hashlib.sha256(text.encode()).digest(),
        )
        for text, rows in groups().items()
        for row in rows
    )
    assert (
        collect_row_counts(find_exact_duplicates(make_corpus(spark, ROWS), counters))
        == expected
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    documents = make_corpus(spark, ROWS)
    deduplicated = drop_exact_duplicates(documents, counters=3)
    assert deduplicated.columns == documents.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        rows[0] for rows in groups().values()
    )


def test_frequent_digests_include_all_heavy_hitters(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    digests = [b"a"] * 700 + [b"b"] * 420 + [str(n).encode() for n in range(880)]
    random.Random(1).shuffle(digests)
    result = {
        row.digest
        for row in find_frequent_digests(
            spark.createDataFrame(zip(digests), "digest binary"), 4
        ).collect()
    }
    assert {b"a", b"b"} <= result and len(result) <= 4


def test_empty_input(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []
