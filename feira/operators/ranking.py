"""Exact ranks, ntiles and medians that avoid sorting a large group or table in a single task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.formulas import aliased_exprs, safe_divide
from feira.operators.joins import join_summary
from feira.sources.scratch import materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_OFFSET_BITS = 33

# Groups with more rows than this are treated as skewed and not ranked in a single window partition.
HOT_GROUP_ROWS = 10_000


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` with a 1-based ``position``. The global window sees only ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def magnitude_bucket(value_expr: str) -> str:
    """Return SQL that assigns numbers to order-preserving, log-scale buckets about 0.1% wide."""
    return f"floor(signum({value_expr}) * log1p(abs({value_expr})) * 1024)"


def compute_rank_stats(
    df: DataFrame,
    group_col: str,
    value_col: str,
    bucket_expr: str | None = None,
    mean_of: str | None = None,
) -> DataFrame:
    """Compute rank statistics for each distinct value within its group, with nulls ordered first.

    Returns the group and value columns, ``rows_below``, ``rows_tied``, ``group_rows`` and, if ``mean_of``
    names a column, its ``group_mean``. Any kind of rank can be derived from these.

    A window over the group would put a hot group in one task. Instead, ties are aggregated into counts,
    running totals are computed within narrow value buckets, and only one row per bucket enters the
    group-level window. ``bucket_expr`` is an order-preserving SQL expression that assigns the buckets;
    the default suits numeric values.
    """
    bucketed = df.select(
        "*", *aliased_exprs(value_range=bucket_expr or magnitude_bucket(value_col))
    )
    return _rank_values_in_buckets(
        bucketed, _rank_buckets(bucketed, group_col, mean_of), group_col, value_col
    )


def with_rank_stats(
    df: DataFrame,
    group_col: str,
    value_col: str,
    bucket_expr: str,
    mean_of: str,
    skew_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add the ``compute_rank_stats`` columns to a materialized DataFrame whose groups are mostly small.

    Window functions rank the small groups in a single shuffle. Only groups with more than
    ``skew_threshold`` rows, if any, use the more expensive bucketed ranking.
    """
    group_window = f"OVER (PARTITION BY {group_col})"
    rank_spec = f"PARTITION BY {group_col} ORDER BY {value_col}"
    window_exprs = aliased_exprs(
        rows_below=f"bigint(rank() OVER ({rank_spec})) - 1",
        rows_tied=f"count(*) OVER ({rank_spec}) - rank() OVER ({rank_spec}) + 1",
        group_rows=f"count(*) {group_window}",
        group_mean=safe_divide(
            f"sum({mean_of}) {group_window}", f"count({mean_of}) {group_window}"
        ),
    )
    hot_groups = materialize(
        df.groupBy(group_col)
        .count()
        .filter(f"count > {skew_threshold:d}")
        .select(group_col)
    )
    if hot_groups.isEmpty():
        return df.select("*", *window_exprs)
    skewed, non_skewed = (
        join_summary(df, hot_groups, [group_col], how)
        for how in ("left_semi", "left_anti")
    )
    ranked = join_summary(
        skewed,
        compute_rank_stats(skewed, group_col, value_col, bucket_expr, mean_of),
        [group_col, value_col],
    )
    return non_skewed.select("*", *window_exprs).unionByName(ranked)


def percent_rank(rows_below: str = "rows_below", group_rows: str = "group_rows") -> str:
    """Return SQL for the fraction of the group's other rows that rank strictly lower; 0 for a single-row group."""
    return f"{rows_below} / greatest({group_rows} - 1, 1)"


def exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, averaging the middle two for even counts."""
    contains_median = (
        "2 * rows_below <= group_rows AND 2 * (rows_below + rows_tied) >= group_rows"
    )
    bucketed = df.filter(f"{value_col} IS NOT NULL").select(
        "*", *aliased_exprs(value_range=magnitude_bucket(value_col))
    )
    # Only values in the median buckets need individual ranks, so the others are never shuffled.
    median_buckets = materialize(
        _rank_buckets(bucketed, group_col).filter(contains_median)
    )
    candidates = join_summary(
        bucketed, median_buckets, [group_col, "value_range"], "left_semi"
    )
    median_values = _rank_values_in_buckets(
        candidates, median_buckets, group_col, value_col
    ).filter(contains_median)
    return median_values.groupBy(group_col).agg(
        *aliased_exprs(median=f"avg({value_col})")
    )


def with_ntiles(
    df: DataFrame, measures: Mapping[str, str], tie_break: Sequence[str], num_tiles: int
) -> DataFrame:
    """Add one global ``ntile`` column per entry of ``measures`` (column name to SQL expression).

    Rows are ordered by the measure and then by ``tie_break``, which must be a unique key; all ascending
    with nulls first. One range-partitioned sort finds the tile boundaries. Every row is then compared
    with those few boundaries, which avoids a join. ``df`` is read three times.
    """
    sort_keys = {
        name: f"struct({index} AS measure, {expr} AS value, {', '.join(tie_break)})"
        for index, (name, expr) in enumerate(measures.items())
    }
    keys_df = df.select(
        *aliased_exprs(sort_key=f"explode(array({', '.join(sort_keys.values())}))")
    ).select("sort_key.*")
    sorted_df = materialize(
        keys_df.orderBy(*keys_df.columns).withColumn(
            "slot", F.monotonically_increasing_id()
        )
    )

    # Only one row count per sorted partition is collected.
    partition_sizes = sorted(
        sorted_df.groupBy(F.shiftright("slot", _OFFSET_BITS)).count().collect()
    )
    partition_starts = [0, *accumulate(size for _, size in partition_sizes)]
    row_count = partition_starts[-1] // len(measures)
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_starts = [
        tile * tile_size + min(tile, remainder)
        for tile in range(1, min(num_tiles, row_count))
    ]

    def get_row_id(position: int) -> int:
        index = bisect_right(partition_starts, position) - 1
        return (
            (partition_sizes[index][0] << _OFFSET_BITS)
            + position
            - partition_starts[index]
        )

    boundary_ids = [
        get_row_id(index * row_count + start)
        for index in range(len(measures))
        for start in tile_starts
    ]
    boundaries = sorted_df.filter(F.col("slot").isin(boundary_ids)).agg(
        F.sort_array(F.collect_list(F.struct(*keys_df.columns)))
    )

    def build_ntile_expr(index: int, sort_key: str) -> str:
        boundary_indices = range(
            index * len(tile_starts), (index + 1) * len(tile_starts)
        )
        return " + ".join(
            ["1", *(f"int(tile_cuts[{i}] <= {sort_key})" for i in boundary_indices)]
        )

    ntile_exprs = {
        name: build_ntile_expr(index, sort_key)
        for index, (name, sort_key) in enumerate(sort_keys.items())
    }
    return (
        df.withColumn("tile_cuts", boundaries.scalar())
        .select("*", *aliased_exprs(**ntile_exprs))
        .drop("tile_cuts")
    )


def _rank_buckets(
    bucketed: DataFrame, group_col: str, mean_of: str | None = None
) -> DataFrame:
    """Compute the ``compute_rank_stats`` columns at the bucket (``value_range``) level."""
    group_window = f"OVER (PARTITION BY {group_col})"
    agg_exprs = {"rows_tied": "count(*)"}
    rank_exprs = {
        "rows_below": _preceding_rows_sql(group_col, "value_range"),
        "group_rows": f"sum(rows_tied) {group_window}",
    }
    if mean_of:
        agg_exprs |= {"summed": f"sum({mean_of})", "counted": f"count({mean_of})"}
        rank_exprs["group_mean"] = safe_divide(
            f"sum(summed) {group_window}", f"sum(counted) {group_window}"
        )
    buckets = bucketed.groupBy(group_col, "value_range").agg(
        *aliased_exprs(**agg_exprs)
    )
    return buckets.select(
        group_col, "value_range", "rows_tied", *aliased_exprs(**rank_exprs)
    )


def _rank_values_in_buckets(
    bucketed: DataFrame, bucket_stats: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Refine ``bucket_stats`` into rank statistics for each distinct value."""
    value_counts = (
        bucketed.groupBy(group_col, "value_range", value_col)
        .agg(*aliased_exprs(rows_tied="count(*)"))
        .select(
            "*",
            *aliased_exprs(
                below_in_range=_preceding_rows_sql(
                    f"{group_col}, value_range", value_col
                )
            ),
        )
    )
    return (
        join_summary(
            value_counts, bucket_stats.drop("rows_tied"), [group_col, "value_range"]
        )
        .withColumn("rows_below", F.col("rows_below") + F.col("below_in_range"))
        .drop("value_range", "below_in_range")
    )


def _preceding_rows_sql(partition_by: str, order_by: str) -> str:
    return f"sum(rows_tied) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - rows_tied"
