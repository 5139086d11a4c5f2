"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from feira.sources.schemas import MONEY, SCHEMAS

# Prevent Spark from coalescing small test data into one partition or broadcasting it.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all source tables as Parquet from dicts or tuples of leading columns. Omitted values are null, omitted tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            row if isinstance(row, Mapping) else dict(zip(schema.columns, row))
            for row in tables.get(name, ())
        ]
        columns = {
            column: pa.array(
                [_cast_value(row.get(column), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in schema.columns.items()
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def _cast_value(value, data_type):
    if value is not None and data_type == MONEY:
        return Decimal(str(value))
    if isinstance(value, str) and data_type == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return value


def run_sql(source: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``source`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def list_scratch_tables(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir"), "feira-scratch").glob("*"))


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of the unique ``key`` column to one column's value, or to a tuple if several are given."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {
        row[key]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in rows
    }


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert left.keys() == right.keys(), left.keys() ^ right.keys()
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _is_close(left[name], right[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {left}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    return [repr(v) for v in values if not isinstance(v, float)], [
        v for v in values if isinstance(v, float)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def query_name(value) -> str:
    """Return the pytest ID for a value in a ``(query, sql)`` parameter pair."""
    return getattr(value, "__name__", "sql")
