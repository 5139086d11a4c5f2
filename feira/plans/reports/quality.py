"""Data quality checks to run on the raw tables before downstream processing."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import (
    literal,
    aliased_exprs,
    safe_divide,
    named_struct_sql,
)
from feira.sources.schemas import COMMERCE_SCHEMAS
from feira.sources.tables import Shop, Source


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count missing and non-missing values per column in a single pass. NaN counts as missing."""
    present_count_exprs = {
        name: (
            f"count(nanvl(`{name}`, NULL))"
            if data_type in ("float", "double")
            else f"count(`{name}`)"
        )
        for name, data_type in df.dtypes
    }
    return (
        df.agg(*aliased_exprs(total_rows="count(*)", **present_count_exprs))
        .unpivot("total_rows", None, "column_name", "present_rows")
        .selectExpr(
            "column_name",
            "total_rows",
            "total_rows - present_rows AS missing_rows",
            "present_rows",
            f"{safe_divide('total_rows - present_rows', 'total_rows')} AS missing_share",
        )
    )


def missing_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile missing values in every column of the seven commerce tables."""
    shop = Shop(spark, source)
    profiles = (
        count_missing_values(shop.table(name)).select(
            *aliased_exprs(table_name=literal(name)), "*"
        )
        for name in COMMERCE_SCHEMAS
    )
    return reduce(DataFrame.unionByName, profiles)


def source_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count unmatched rows, duplicate reviews and orders with missing or out-of-order delivery timestamps.

    Rows are aggregated by key before matching, so a hot key is checked only once.
    """
    shop = Shop(spark, source)
    order_flags = aliased_exprs(
        orders="1",
        undated="int(order_status = 'delivered' AND order_delivered_customer_date IS NULL)",
        early_carrier="int(order_delivered_carrier_date < order_purchase_timestamp)",
        early_delivery="int(order_delivered_customer_date < order_delivered_carrier_date)",
    )
    review_counts = shop.reviews.groupBy("order_id", "review_id").agg(
        *aliased_exprs(reviews="count(*)", repeats="count(*) - 1")
    )
    counts_by_order = _sum_by_key(
        "order_id",
        shop.orders.select("order_id", *order_flags),
        shop.items.selectExpr("order_id", "1 AS items"),
        shop.payments.selectExpr("order_id", "1 AS payments"),
        review_counts.drop("review_id"),
    )
    reports = (
        _summarize_checks(
            counts_by_order,
            order_without_items=("orders", "IF(items IS NULL, orders, 0)"),
            order_without_payments=("orders", "IF(payments IS NULL, orders, 0)"),
            delivered_without_date=("orders", "undated"),
            carrier_before_purchase=("orders", "early_carrier"),
            delivery_before_carrier=("orders", "early_delivery"),
            item_unknown_order=("items", "IF(orders IS NULL, items, 0)"),
            payment_unknown_order=("payments", "IF(orders IS NULL, payments, 0)"),
            review_unknown_order=("reviews", "IF(orders IS NULL, reviews, 0)"),
            review_repeated=("reviews", "repeats"),
        ),
        _check_foreign_key(
            "order_unknown_customer", shop.orders, shop.customers, "customer_id"
        ),
        _check_foreign_key(
            "item_unknown_product", shop.items, shop.products, "product_id"
        ),
        _check_foreign_key(
            "item_unknown_seller", shop.items, shop.sellers, "seller_id"
        ),
    )
    return reduce(DataFrame.unionByName, reports)


def _check_foreign_key(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return a check result counting the rows of ``child_df`` whose ``key`` is missing from ``parent_df``."""
    counts_by_key = _sum_by_key(
        key,
        child_df.selectExpr(key, "1 AS uses"),
        parent_df.selectExpr(key, "1 AS known"),
    )
    return _summarize_checks(
        counts_by_key, **{check_name: ("uses", "IF(known IS NULL, uses, 0)")}
    )


def _sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum the other columns by ``key`` in one shuffle. A sum is null if its input lacks the key."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy(key).agg(
        *aliased_exprs(
            **{name: f"sum({name})" for name in unioned.columns if name != key}
        )
    )


def _summarize_checks(counts_by_key: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check by summing its (checked rows, failed rows) SQL expressions over ``counts_by_key``."""
    check_structs = ", ".join(
        named_struct_sql(
            check_name=literal(name),
            checked_rows=f"sum({checked_expr})",
            failed_rows=f"sum({failed_expr})",
        )
        for name, (checked_expr, failed_expr) in checks.items()
    )
    return (
        counts_by_key.agg(*aliased_exprs(lines=f"array({check_structs})"))
        .selectExpr("inline(lines)")
        .fillna(0)
    )
