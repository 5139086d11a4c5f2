"""Test helpers and small corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa

# Column names the operators also use internally, included to expose name collisions in joins.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "score",
    "count",
    "copies",
    "start",
    "size",
    "gone_id",
    "drawn_id",
    "_slice",
    "a.b",
)

# Null, empty and blank text, unusual whitespace, a duplicate row, a null ID, and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "  Émile\xa0A\x1cb \0 \U0001f44d\n"),
    (-5, "twice the same row"),
    (-5, "twice the same row"),
    (None, "a row without an id"),
    (2**62, " ".join(f"long{n % 9973}x{n % 7}" for n in range(40_000))),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    table = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))


def generate_words(
    rng: random.Random, length: int, prefix: str = "w", vocabulary: int = 5000
) -> list[str]:
    return [f"{prefix}{int(vocabulary ** rng.random())}" for _ in range(length)]


def make_corpus(spark, rows):
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["x"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(extra_columns | columns)).repartition(3)


def collect_row_counts(df, *columns) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_corpus_sql(data_dir: str, sql: str, **tables: pa.Table) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "embeddings"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
