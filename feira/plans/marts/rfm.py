"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import literal, money_sum, aliased_exprs
from feira.operators.ranking import with_ntiles
from feira.plans.marts.facts import CUSTOMER_KEY, CUSTOMER_COLUMNS, MartFacts
from feira.plans.relations import AS_OF, aggregate_paid_amounts
from feira.sources.scratch import materialize
from feira.sources.tables import Shop, Source

TOP_SCORE = 5

MEASURES = ("recency_days", "frequency", "monetary")

# Maps each score column to its ranking expression. Higher values get higher scores.
SCORES = {
    "recency_score": "-recency_days",
    "frequency_score": "frequency",
    "monetary_score": "monetary",
}

# Maps the three-digit RFM score to a segment name. The first matching condition applies.
SEGMENT = """CASE WHEN rfm_score = '555' THEN 'Champions'
                  WHEN rfm_score IN ('554', '545', '455') THEN 'Promising'
                  WHEN rfm_score LIKE '5__' THEN 'Recent Customers'
                  WHEN rfm_score = '111' THEN 'Lost'
                  WHEN rfm_score LIKE '_11' THEN 'At Risk'
                  ELSE 'Other' END"""


def customer_rfm_segments(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's exact recency, frequency and monetary quintiles and the resulting segment."""
    customers = with_rfm_segments(
        materialize(compute_rfm_measures(Shop(spark, source), as_of))
    )
    return customers.selectExpr(
        *CUSTOMER_COLUMNS, *MEASURES, *SCORES, "rfm_score", "customer_segment"
    )


def customer_rfm_approx(
    spark: SparkSession, source: Source, as_of: date = AS_OF, accuracy: int = 2000
) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries with a relative rank error of ``1 / accuracy``.

    This avoids a sort and, unlike exact quintiles, always assigns equal scores to equal values.
    """
    customers = materialize(compute_rfm_measures(Shop(spark, source), as_of))
    rank_exprs = {
        score: f"coalesce(double({expr}), double('-infinity'))"
        for score, expr in SCORES.items()
    }
    percentiles = ", ".join(str(i / TOP_SCORE) for i in range(1, TOP_SCORE))
    boundary_exprs = {
        score: f"percentile_approx({expr}, array({percentiles}), {accuracy:d})"
        for score, expr in rank_exprs.items()
    }
    scores = {
        score: f"1 + size(filter(cuts.{score}, cut -> cut < {expr}))"
        for score, expr in rank_exprs.items()
    }
    cutoffs = customers.agg(F.struct(*aliased_exprs(**boundary_exprs)))
    return customers.withColumn("cuts", cutoffs.scalar()).select(
        *CUSTOMER_COLUMNS, *MEASURES, *aliased_exprs(**scores)
    )


def compute_rfm_measures(shop: Shop, as_of: date) -> DataFrame:
    """Compute days since the last order, order count and total amount paid for each customer."""
    orders = MartFacts(shop).orders.join(
        aggregate_paid_amounts(shop), "order_id", "left"
    )
    return orders.groupBy(*CUSTOMER_KEY).agg(
        *aliased_exprs(
            recency_days=f"datediff({literal(as_of)}, max(order_purchase_timestamp))",
            frequency="count(*)",
            monetary=money_sum("paid"),
        )
    )


def with_rfm_segments(customers: DataFrame) -> DataFrame:
    """Add the three scores, ``rfm_score`` and ``customer_segment`` to a materialized table of RFM measures."""
    common_type = dict(customers.dtypes)["monetary"]
    rank_exprs = {
        score: f"CAST({expr} AS {common_type})" for score, expr in SCORES.items()
    }
    return (
        with_ntiles(customers, rank_exprs, CUSTOMER_KEY, TOP_SCORE)
        .select("*", *aliased_exprs(rfm_score=f"concat_ws('', {', '.join(SCORES)})"))
        .select("*", *aliased_exprs(customer_segment=SEGMENT))
    )
