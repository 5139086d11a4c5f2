"""The product mart: one row per product, including unsold products.

Most metrics are derived from ``build_order_lines``. To avoid skew from best-selling products, aggregation
runs in stages (per order, buyer, seller or month, then per product), each with a map-side combine.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import (
    label_by_threshold,
    exact_mean,
    finite_or_null,
    literal,
    cast_money,
    money_sum,
    aliased_exprs,
    safe_divide,
)
from feira.operators.joins import join_summary
from feira.operators.parallelism import run_concurrently
from feira.operators.ranking import percent_rank, compute_rank_stats
from feira.plans.marts.columns import PRODUCT_SUMMARY_COLUMNS
from feira.plans.marts.facts import MartFacts
from feira.plans.marts.review_totals import ReviewTotals
from feira.plans.relations import (
    AS_OF,
    DELIVERY_MEASURES,
    ORDER_PROGRESS_COLUMNS,
    PERSON_KEY,
    placed_orders,
    resolve_run_time,
)
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import replace_table

RECENT_DAYS = 90

SENTIMENT = label_by_threshold(
    "avg_review_score", {"positive": 4, "neutral": 3}, "negative"
)

_CATEGORY = "product_category_name"
_MEASUREMENTS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def product_sales(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each sold product's order count, units, revenue, freight and sales velocity."""
    return (
        build_order_lines(Shop(spark, source))
        .groupBy("product_id")
        .agg(*aliased_exprs(**_build_sales_aggregates(as_of)))
    )


def product_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivery times, on-time rate and cancellation rate over the orders that contain each product."""
    return (
        build_order_lines(Shop(spark, source))
        .groupBy("product_id")
        .agg(*aliased_exprs(**DELIVERY_MEASURES))
    )


def product_seller_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's top seller and the Herfindahl index of its sellers' unit shares."""
    return compute_seller_concentration(Shop(spark, source).items)


def product_reach_and_loyalty(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's customer and state counts, top state, repeat purchase rate and new customer share."""
    shop = Shop(spark, source)
    return _compute_reach_and_loyalty(
        placed_orders(shop), shop.items.select("product_id", "order_id").distinct()
    )


def product_review_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return review metrics over the orders that contain each product, counting each review once."""
    shop = Shop(spark, source)
    lines = materialize(
        build_order_lines(shop).select(
            "product_id", "order_id", "order_purchase_timestamp"
        )
    )
    order_counts = lines.groupBy("product_id").agg(
        *aliased_exprs(total_orders="count(*)")
    )
    return _compute_review_metrics(
        ReviewTotals.of(shop.reviews).measures(lines, ["product_id"]), order_counts
    )


def product_pricing(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return each sold product's price range, price per kilogram, price relative to its category and recent trend."""
    return compute_price_metrics(Shop(spark, source), as_of, recent_days)


def product_monthly_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sold product's best and worst month, and the volatility and growth of its monthly units."""
    shop = Shop(spark, source)
    return _compute_monthly_trends(
        shop.items.join(shop.orders, "order_id").selectExpr("*", "1 AS units")
    )


def product_category_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product's rank and percentile within its category, by units and by revenue."""
    shop = Shop(spark, source)
    items = shop.items.join(shop.orders, "order_id", "left_semi")
    sales = items.groupBy("product_id").agg(
        *aliased_exprs(total_units_sold="count(*)", total_revenue=money_sum("price"))
    )
    return _add_category_ranks(
        materialize(
            shop.products.select("product_id", _CATEGORY).join(
                sales, "product_id", "left"
            )
        )
    )


def product_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the product mart, store it as ``product_summary`` under ``target`` and return the stored table."""
    with scratch_scope(spark):
        mart = build_product_summary(
            MartFacts.stored(Shop(spark, source)), as_of, resolve_run_time(run_time)
        )
        return replace_table(
            mart, f"{resolve_output_folder(spark, target)}/product_summary"
        )


def build_product_summary(
    facts: MartFacts, as_of: date, run_time: datetime
) -> DataFrame:
    """Build the 58-column product mart."""
    shop = facts.shop
    lines = facts.stored_by_order(build_order_lines(shop, facts.by_order(shop.items)))
    products, reach, pricing = run_concurrently(
        shop.spark,
        lambda: materialize(build_products_with_sales(shop, lines, as_of)),
        lambda: _compute_reach_and_loyalty(
            facts.placed_orders, lines.select("product_id", "order_id")
        ),
        lambda: compute_price_metrics(shop, as_of, RECENT_DAYS),
    )
    mart = products
    for section in (
        reach,
        pricing,
        _compute_monthly_trends(lines),
        _add_category_ranks(products).drop(_CATEGORY),
        compute_seller_concentration(shop.items),
        _compute_review_metrics(
            facts.reviews.measures(lines, ["product_id"]),
            products.select("product_id", "total_orders"),
        ),
    ):
        mart = mart.join(section, "product_id", "left")
    return mart.selectExpr("*", f"{literal(run_time)} AS etl_timestamp").selectExpr(
        *PRODUCT_SUMMARY_COLUMNS
    )


def build_order_lines(shop: Shop, items: DataFrame | None = None) -> DataFrame:
    """Return one row per product and matching order, with the order progress columns and item totals.

    Pass ``items`` to use an already partitioned copy of ``shop.items``.
    """
    items = shop.items if items is None else items
    return (
        items.join(shop.orders, "order_id")
        .groupBy("order_id", "product_id", *ORDER_PROGRESS_COLUMNS)
        .agg(
            *aliased_exprs(
                units="count(*)",
                priced_units="count(price)",
                revenue=money_sum("price"),
                freight=money_sum("freight_value"),
            )
        )
    )


def build_products_with_sales(shop: Shop, lines: DataFrame, as_of: date) -> DataFrame:
    """Return every product's attributes, with its sales and delivery metrics if it has sold."""
    attributes = shop.products.select(
        "product_id",
        _CATEGORY,
        "product_photos_qty",
        *aliased_exprs(
            product_volume_cm3=finite_or_null(
                "product_length_cm * product_height_cm * product_width_cm"
            )
        ),
        *aliased_exprs(
            **{
                measurement: finite_or_null(measurement)
                for measurement in _MEASUREMENTS
            }
        ),
    )
    sales = lines.groupBy("product_id").agg(
        *aliased_exprs(**_build_sales_aggregates(as_of), **DELIVERY_MEASURES)
    )
    return attributes.join(sales, "product_id", "left")


def compute_seller_concentration(items: DataFrame) -> DataFrame:
    """Compute the seller count, top seller and concentration index for each product in ``items``."""
    seller_units = items.groupBy("product_id", "seller_id").agg(
        *aliased_exprs(units="count(*)")
    )
    return seller_units.groupBy("product_id").agg(
        *aliased_exprs(
            unique_sellers_count="count(*)",
            seller_concentration_index="sum(pow(units, 2)) / pow(sum(units), 2)",
            top_seller_id="min_by(seller_id, struct(-units, seller_id))",
            top_seller_units="max(units)",
            top_seller_share="max(units) / sum(units)",
        )
    )


def _build_sales_aggregates(as_of: date) -> dict[str, str]:
    lifetime_days = (
        "datediff(max(order_purchase_timestamp), min(order_purchase_timestamp))"
    )
    return {
        "total_orders": "count(*)",
        "total_units_sold": "sum(units)",
        "first_order_date": "min(order_purchase_timestamp)",
        "last_order_date": "max(order_purchase_timestamp)",
        "product_lifetime_days": lifetime_days,
        "total_revenue": money_sum("revenue"),
        "avg_price": safe_divide("sum(revenue)", "sum(priced_units)"),
        "total_freight_value": money_sum("freight"),
        "sales_velocity": safe_divide("sum(units)", lifetime_days),
        "daily_revenue": safe_divide("sum(revenue)", lifetime_days),
        "days_since_last_order": f"datediff({literal(as_of)}, max(order_purchase_timestamp))",
    }


def _compute_reach_and_loyalty(
    orders: DataFrame, product_orders: DataFrame
) -> DataFrame:
    orders = orders.select(
        "order_id", PERSON_KEY, "customer_state", "order_purchase_timestamp"
    )
    first_purchases = orders.groupBy(PERSON_KEY).agg(
        *aliased_exprs(first_purchase="min(order_purchase_timestamp)")
    )
    buyers = materialize(
        product_orders.join(
            join_summary(orders, first_purchases, [PERSON_KEY]), "order_id"
        )
        .groupBy("product_id", PERSON_KEY, "customer_state")
        .agg(
            *aliased_exprs(
                orders="count(*)",
                first_orders="count_if(order_purchase_timestamp = first_purchase)",
            )
        )
    )
    loyalty = (
        buyers.groupBy("product_id", PERSON_KEY)
        .agg(*aliased_exprs(orders="sum(orders)", first_orders="sum(first_orders)"))
        .groupBy("product_id")
        .agg(
            *aliased_exprs(
                unique_customers="count(*)",
                repeat_purchase_rate="count_if(orders > 1) / count(*)",
                new_customer_percent="sum(first_orders) / sum(orders)",
            )
        )
    )
    return loyalty.join(get_top_states(buyers), "product_id").select(
        "product_id",
        "unique_customers",
        "customer_states_count",
        "top_customer_state",
        "repeat_purchase_rate",
        "new_customer_percent",
    )


def get_top_states(df: DataFrame) -> DataFrame:
    """Return the number of distinct customer states and the most frequent state for each product in ``df``."""
    top_state = "min_by(customer_state, struct(-weight, customer_state)) FILTER (WHERE customer_state IS NOT NULL)"
    return (
        df.groupBy("product_id", "customer_state")
        .agg(*aliased_exprs(weight="count(*)"))
        .groupBy("product_id")
        .agg(
            *aliased_exprs(
                customer_states_count="count(customer_state)",
                top_customer_state=top_state,
            )
        )
    )


def _compute_review_metrics(reviews: DataFrame, order_counts: DataFrame) -> DataFrame:
    return reviews.join(order_counts, "product_id").selectExpr(
        "product_id",
        "total_reviews",
        "avg_review_score",
        "five_star_percent",
        "one_star_percent",
        f"{SENTIMENT} AS product_sentiment",
        "total_reviews / total_orders AS review_rate",
        "avg_days_to_review",
        "comment_rate",
    )


def compute_price_metrics(shop: Shop, as_of: date, recent_days: int) -> DataFrame:
    """Compute price metrics for each product in the products table that has sold.

    The recent price covers the ``recent_days`` days up to and including ``as_of``.
    """
    end = datetime.combine(as_of, time.min) + timedelta(days=1)
    start = end - timedelta(days=recent_days)
    recent_orders = shop.orders.filter(
        f"order_purchase_timestamp >= {literal(start)} AND order_purchase_timestamp < {literal(end)}"
    ).selectExpr("order_id", "true AS recent")
    agg_exprs = aliased_exprs(
        min_price="min(price)",
        max_price="max(price)",
        revenue="sum(price)",
        priced_units="count(price)",
        mean_price=exact_mean("price"),
        recent_price=exact_mean("IF(recent, price, NULL)"),
    )
    prices = materialize(
        shop.items.join(recent_orders, "order_id", "left")
        .groupBy("product_id")
        .agg(*agg_exprs)
        .join(
            shop.products.select("product_id", _CATEGORY, "product_weight_g"),
            "product_id",
        )
    )
    category_prices = prices.groupBy(_CATEGORY).agg(
        *aliased_exprs(category_price=safe_divide("sum(revenue)", "sum(priced_units)"))
    )
    return join_summary(prices, category_prices, [_CATEGORY]).selectExpr(
        "product_id",
        "min_price",
        "max_price",
        f"{safe_divide('mean_price', finite_or_null('product_weight_g'))} * 1000 AS price_per_kg",
        f"{safe_divide('mean_price', 'category_price')} AS relative_category_price",
        f"{safe_divide('recent_price', 'mean_price')} - 1 AS recent_vs_overall_price_trend",
    )


def _compute_monthly_trends(sales: DataFrame) -> DataFrame:
    """Compute statistics of each product's monthly units, from its first sale to its last.

    Months without sales count as zero, but no rows are generated for them. Instead, the month before
    a gap records the drop to zero (growth of -1) and is used to derive the earliest empty month.
    """
    month_window = "OVER (PARTITION BY product_id ORDER BY month)"
    monthly_sales = (
        sales.groupBy(
            "product_id",
            *aliased_exprs(month="trunc(order_purchase_timestamp, 'MONTH')"),
        )
        .agg(*aliased_exprs(units="sum(units)"))
        .selectExpr(
            "*", f"lead(month) {month_window} > add_months(month, 1) AS gap_follows"
        )
        .selectExpr(
            "*", f"IF(gap_follows, 0, lead(units) {month_window}) / units - 1 AS growth"
        )
    )
    num_months = "(months_between(max(month), min(month)) + 1)"
    first_empty_month = "min(add_months(month, 1)) FILTER (WHERE gap_follows)"
    squared_deviations = f"count(*) * (var_pop(units) + pow(avg(units), 2) * (1 - count(*) / {num_months}))"
    return monthly_sales.groupBy("product_id").agg(
        *aliased_exprs(
            best_selling_month="date_format(min_by(month, struct(-units, month)), 'yyyy-MM')",
            worst_selling_month=f"date_format(coalesce({first_empty_month}, min_by(month, struct(units, month))), 'yyyy-MM')",
            avg_monthly_units=f"sum(units) / {num_months}",
            sales_volatility=f"sqrt({safe_divide(squared_deviations, f'{num_months} - 1')})",
            max_monthly_growth="max(growth)",
            min_monthly_growth="min(growth)",
        )
    )


def _add_category_ranks(products: DataFrame) -> DataFrame:
    products = products.selectExpr(
        "product_id",
        _CATEGORY,
        "coalesce(total_units_sold, 0) AS units",
        f"{cast_money('coalesce(total_revenue, 0)')} AS revenue",
    )
    ranked = products
    for metric_column, label in (("units", "sales"), ("revenue", "revenue")):
        rank_stats = compute_rank_stats(products, _CATEGORY, metric_column).selectExpr(
            _CATEGORY,
            metric_column,
            f"group_rows - rows_below - rows_tied + 1 AS category_{label}_rank",
            f"{percent_rank()} AS category_{label}_percentile",
            "group_rows AS category_size",
        )
        ranked = join_summary(
            ranked.drop("category_size"), rank_stats, [_CATEGORY, metric_column]
        )
    return ranked.selectExpr(
        *products.columns,
        "category_sales_rank",
        "category_revenue_rank",
        "category_sales_percentile",
        "category_revenue_percentile",
        "category_size",
    )
