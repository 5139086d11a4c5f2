"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feira.functions.formulas import aliased_exprs


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` per key. Hot keys are pre-aggregated before the shuffle."""
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    latest = df.groupBy(*keys).agg(
        *aliased_exprs(
            latest=f"max_by(struct({value_cols}), struct({', '.join(version_cols)}))"
        )
    )
    return latest.selectExpr(
        *(column if column in keys else f"latest.{column}" for column in df.columns)
    )
