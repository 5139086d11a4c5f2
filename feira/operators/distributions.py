"""Frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.formulas import aliased_exprs


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return the count (``rows``) and fraction of the total (``share``) for each value of ``column``."""
    counts = df.groupBy(column).agg(*aliased_exprs(rows="count(*)"))
    return counts.withColumn(
        "share", F.col("rows") / counts.agg(F.sum("rows")).scalar()
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count ``rows`` per equal-width bin between the minimum and maximum value, including empty bins.

    The last bin includes its upper edge. A constant column gets a range of one unit around its value.
    """
    counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*aliased_exprs(value=f"double({column})"))
        .agg(*aliased_exprs(rows="count(*)"))
    )
    margin = "IF(min(value) = max(value), 0.5D, 0)"
    extent = counts.agg(
        F.struct(
            *aliased_exprs(
                low=f"min(value) - {margin}",
                span=f"max(value) - min(value) + 2 * {margin}",
            )
        )
    )
    edges = aliased_exprs(
        lower_edge=f"low + span * (bin_number - 1) / {bins}",
        upper_edge=f"low + span * bin_number / {bins}",
    )
    bin_expr = f"least(floor((value - low) * {bins} / span) + 1, {bins})"
    return (
        counts.withColumn("extent", extent.scalar())
        .selectExpr(
            "value", "rows", "extent.*", f"explode(sequence(1, {bins:d})) AS bin_number"
        )
        .groupBy("bin_number", *edges)
        .agg(*aliased_exprs(rows=f"sum(IF({bin_expr} = bin_number, rows, 0))"))
    )


def histogram_2d(df: DataFrame, x: str, y: str, size: int) -> DataFrame:
    """Count ``rows`` per unit cell ``(x_cell, y_cell)`` over ``[0, size)`` on both axes, including empty cells."""
    in_bounds = df.filter(
        f"{x} >= 0 AND {x} < {size:d} AND {y} >= 0 AND {y} < {size:d}"
    )
    binned = in_bounds.select(
        *aliased_exprs(x_cell=f"int({x})", y_cell=f"int({y})", rows="1L")
    )
    empty_grid = df.sparkSession.range(size * size).select(
        *aliased_exprs(
            x_cell=f"int(id DIV {size})", y_cell=f"int(id % {size})", rows="0L"
        )
    )
    return (
        binned.unionByName(empty_grid)
        .groupBy("x_cell", "y_cell")
        .agg(*aliased_exprs(rows="sum(rows)"))
    )
