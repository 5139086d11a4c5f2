"""Product category revenue by RFM segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import money_sum, aliased_exprs, safe_divide
from feira.plans.marts.facts import ADDRESS, CUSTOMER_KEY
from feira.plans.marts.rfm import compute_rfm_measures, with_rfm_segments
from feira.plans.relations import AS_OF, PERSON_KEY
from feira.sources.scratch import materialize
from feira.sources.tables import Shop, Source


def segment_category_revenue(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate units, buyers and revenue by RFM segment and product category, adding the English category name."""
    shop = Shop(spark, source)
    segments = with_rfm_segments(materialize(compute_rfm_measures(shop, as_of))).select(
        *CUSTOMER_KEY, "customer_segment"
    )
    account_segments = shop.customers.selectExpr(
        "customer_id", PERSON_KEY, ADDRESS
    ).join(segments, CUSTOMER_KEY)
    return (
        shop.items.join(shop.orders.join(account_segments, "customer_id"), "order_id")
        .join(shop.products, "product_id")
        .groupBy("customer_segment", "product_category_name")
        .agg(
            *aliased_exprs(
                units="count(*)",
                buyers=f"count(DISTINCT {PERSON_KEY})",
                revenue=money_sum("price"),
            )
        )
        .join(shop.table("category_names"), "product_category_name", "left")
        .selectExpr(
            "customer_segment",
            "product_category_name",
            "product_category_name_english AS category_english",
            "units",
            "buyers",
            "revenue",
            f"{safe_divide('revenue', 'sum(revenue) OVER (PARTITION BY customer_segment)')} AS segment_share",
        )
    )
