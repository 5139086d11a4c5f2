"""Single-pass Pearson correlation matrix with pairwise deletion of missing values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from feira.functions.formulas import constant_array, finite_or_null, aliased_exprs

# Moments per pair of column indices, over the rows where both are present. ``spread`` is the sum of
# squared deviations from the mean, and ``shared`` is the co-moment (sum of products of deviations).
_MOMENTS_SCHEMA = """a int, b int, rows double, shared double,
              mean_a double, spread_a double, low_a double, high_a double,
              mean_b double, spread_b double, low_b double, high_b double"""


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``pair_rows`` and ``correlation`` for every ordered pair of ``columns`` (default: all numeric).

    NaN and infinite values count as missing. The correlation is null if either column is constant on the
    pair's rows. The thousand or so sums are too many to compile as SQL aggregates but are cheap as matrix
    products, so each partition computes its pairwise moments and Spark merges them.
    """
    columns = columns or [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_df = df.select(
        *aliased_exprs(
            **{name: finite_or_null(f"double(`{name}`)") for name in columns}
        )
    )
    correlations = _merge_moments(
        numeric_df.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    )
    names = constant_array(columns, "string")
    num_cols = len(columns)
    pair_exprs = aliased_exprs(
        feature_a=f"{names}[a]",
        feature_b=f"{names}[b]",
        pair_rows="coalesce(pair_rows, 0)",
    )
    return (
        df.sparkSession.range(num_cols * num_cols, numPartitions=1)
        .select(*aliased_exprs(a=f"int(id DIV {num_cols})", b=f"int(id % {num_cols})"))
        .join(correlations, ["a", "b"], "left")
        .select(*pair_exprs, "correlation")
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge partition moments into correlations, correcting for each mean's ``shift`` from the global mean."""
    pair_window = "OVER (PARTITION BY a, b)"
    shifts = {
        f"shift_{side}": f"mean_{side} - try_divide(sum(rows * mean_{side}) {pair_window}, sum(rows) {pair_window})"
        for side in "ab"
    }
    pearson = """try_divide(sum(shared + rows * (shift_a * shift_b)),
                            sqrt(sum(spread_a + rows * pow(shift_a, 2)) * sum(spread_b + rows * pow(shift_b, 2))))"""
    has_variance = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    correlation = (
        f"IF({has_variance}, IF(a = b, 1D, greatest(-1D, least(1D, {pearson}))), NULL)"
    )
    return (
        moments.select("*", *aliased_exprs(**shifts))
        .groupBy("a", "b")
        .agg(*aliased_exprs(pair_rows="bigint(sum(rows))", correlation=correlation))
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise moments. Matrix entry ``[a, b]`` describes column ``a`` where ``b`` is also present."""
    origin, mins, maxs = np.nan, np.inf, -np.inf
    count = sums = squares = products = 0.0
    for batch in filter(len, batches):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        present = ~np.isnan(values)
        # Centre each column on its first non-missing value to avoid losing precision to large offsets.
        origin = np.where(
            np.isnan(origin),
            values[np.arange(len(values)), present.argmax(axis=1)],
            origin,
        )
        centred = np.nan_to_num(values - origin[:, None])
        indicators = present.astype(float)
        count += indicators @ indicators.T
        sums += centred @ indicators.T
        squares += centred**2 @ indicators.T
        products += centred @ centred.T
        subsets = [values[:, mask] for mask in present]
        mins = np.fmin(
            mins,
            np.column_stack(
                [np.fmin.reduce(subset, 1, initial=np.inf) for subset in subsets]
            ),
        )
        maxs = np.fmax(
            maxs,
            np.column_stack(
                [np.fmax.reduce(subset, 1, initial=-np.inf) for subset in subsets]
            ),
        )
    if not np.any(count):
        return

    offset = sums / np.maximum(count, 1)
    a, b = np.indices(count.shape, np.int32)
    matrices = {
        "a": a,
        "b": b,
        "rows": count,
        "shared": products - sums * sums.T / np.maximum(count, 1),
    }
    mean = np.nan_to_num(origin)[:, None] + offset
    squared_deviations = squares - sums * offset
    column_stats = {
        "mean": mean,
        "spread": squared_deviations,
        "low": mins,
        "high": maxs,
    }
    matrices |= {f"{name}_a": matrix for name, matrix in column_stats.items()}
    matrices |= {f"{name}_b": matrix.T for name, matrix in column_stats.items()}
    yield pa.record_batch({name: matrix.ravel() for name, matrix in matrices.items()})
