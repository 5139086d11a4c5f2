"""Exploratory delivery analysis: delay rates, slowest states and categories, and feature correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import aliased_exprs
from feira.operators.correlation import correlation_matrix
from feira.operators.distributions import value_shares
from feira.plans.delivery.features import TARGET, shipped_units, timed_units
from feira.sources.scratch import materialize, resolve_output_folder
from feira.sources.tables import Shop, Source
from feira.sources.versions import replace_table

# Numeric columns included in the correlation matrix.
CORRELATION_COLUMNS = """
    order_item_id price freight_value product_weight_g
    actual_delivery_time estimated_delivery_time time_to_carrier is_delayed
    purchase_weekend zip_distance price_per_weight product_volume
    product_length_cm product_height_cm product_width_cm product_photos_qty
    customer_zip_code_prefix seller_zip_code_prefix
""".split()


def delivery_delay_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of units delivered late and on time."""
    return value_shares(
        timed_units(Shop(spark, source)), "is_delayed"
    ).withColumnRenamed("rows", "item_count")


def delivery_correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Pearson correlations between numeric delivery features, using pairwise-complete rows."""
    return correlation_matrix(shipped_units(Shop(spark, source)), CORRELATION_COLUMNS)


def delivery_top_correlations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    signed: int = 15,
    absolute: int = 10,
) -> DataFrame:
    """Return the top ``signed`` features by correlation with delivery time and the top ``absolute`` by its magnitude.

    The correlation matrix of the top ``signed`` features is written to ``top_correlation_matrix`` under ``target``.
    """
    matrix = materialize(delivery_correlation_matrix(spark, source))
    ranked = matrix.filter(
        f"feature_b = '{TARGET}' AND correlation IS NOT NULL"
    ).selectExpr(
        "feature_a AS feature",
        "correlation",
        "row_number() OVER (PARTITION BY feature_b ORDER BY correlation DESC, feature_a) AS signed_rank",
        "row_number() OVER (PARTITION BY feature_b ORDER BY abs(correlation) DESC, feature_a) AS absolute_rank",
    )
    top_features = ranked.filter(f"signed_rank <= {signed:d}")
    top_matrix = matrix
    for side in ("feature_b", "feature_a"):
        top_matrix = top_matrix.join(
            top_features.selectExpr(f"feature AS {side}"), side, "left_semi"
        )
    replace_table(
        top_matrix, f"{resolve_output_folder(spark, target)}/top_correlation_matrix"
    )
    return ranked.filter(f"signed_rank <= {signed:d} OR absolute_rank <= {absolute:d}")


def slowest_states_and_categories(
    spark: SparkSession, source: Source, k: int = 15, over_units: int = 100
) -> DataFrame:
    """Return the top ``k`` states and ``k`` categories by mean delivery time, among those with over ``over_units`` units."""
    units = timed_units(Shop(spark, source)).selectExpr(
        "customer_state",
        "product_category_name",
        # Use decimals for exact sums, so that groups with equal means tie.
        "CAST(order_delivered_customer_date - order_purchase_timestamp AS DECIMAL(18,6)) AS seconds",
    )
    rank_spec = "PARTITION BY feature ORDER BY avg_delivery_days DESC, feature_value"
    return (
        units.unpivot("seconds", None, "feature", "feature_value")
        .filter("feature_value IS NOT NULL")
        .groupBy("feature", "feature_value")
        .agg(
            *aliased_exprs(
                avg_delivery_days="double(sum(seconds)) / count(*) / 86400",
                item_count="count(*)",
            )
        )
        .select(
            "*",
            *aliased_exprs(
                percentage="100 * item_count / sum(item_count) OVER (PARTITION BY feature)"
            ),
        )
        .filter(f"item_count > {over_units:d}")
        .select("*", *aliased_exprs(position=f"row_number() OVER ({rank_spec})"))
        .filter(f"position <= {k:d}")
        .select(
            "feature",
            "feature_value",
            "position",
            "avg_delivery_days",
            "item_count",
            "percentage",
        )
    )
