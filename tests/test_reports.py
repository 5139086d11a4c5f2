from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from feira.plans.reports import (
    customers,
    customers_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    segments,
    segments_sql,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    query_name,
    collect_rows,
    run_sql,
    write_tables,
)

QUERIES = [
    (sales.order_statuses, sales_sql.ORDER_STATUSES_SQL),
    (sales.order_item_categories, sales_sql.ORDER_ITEM_CATEGORIES_SQL),
    (sales.yearly_revenue, sales_sql.YEARLY_REVENUE_SQL),
    (sales.top_sellers, sales_sql.TOP_SELLERS_SQL),
    (sales.payment_methods_by_category, sales_sql.PAYMENT_METHODS_BY_CATEGORY_SQL),
    (
        customers.latest_delivered_customers,
        customers_sql.LATEST_DELIVERED_CUSTOMERS_SQL,
    ),
    (customers.customer_city_flag, customers_sql.CUSTOMER_CITY_FLAG_SQL),
    (customers.top_customers_by_sales, customers_sql.TOP_CUSTOMERS_BY_SALES_SQL),
    (customers.above_average_locations, customers_sql.ABOVE_AVERAGE_LOCATIONS_SQL),
    (customers.customer_spend_segments, customers_sql.CUSTOMER_SPEND_SEGMENTS_SQL),
    (customers.customer_order_span, customers_sql.CUSTOMER_ORDER_SPAN_SQL),
    (customers.first_category_purchased, customers_sql.FIRST_CATEGORY_PURCHASED_SQL),
    (
        customers.acquisition_cohort_revenue,
        customers_sql.ACQUISITION_COHORT_REVENUE_SQL,
    ),
    (
        customers.lateness_vs_review_sentiment,
        customers_sql.LATENESS_VS_REVIEW_SENTIMENT_SQL,
    ),
    (segments.segment_category_revenue, segments_sql.SEGMENT_CATEGORY_REVENUE_SQL),
    (quality.source_integrity_report, quality_sql.SOURCE_INTEGRITY_REPORT_SQL),
    (quality.missing_value_profile, quality_sql.MISSING_VALUE_PROFILE_SQL),
]


@pytest.mark.parametrize(("query", "sql"), QUERIES, ids=query_name)
def test_matches_sql(spark, source, query, sql):
    assert_same_rows(query(spark, source), run_sql(source, sql))


@pytest.mark.parametrize(("query", "sql"), QUERIES, ids=query_name)
def test_matches_sql_on_empty_tables(spark, empty, query, sql):
    assert_same_rows(query(spark, empty), run_sql(empty, sql))


def test_city_flag_normalizes_case_accents_and_whitespace(spark, tmp_path):
    cities = ["São Paulo", "sao paulo", " SÃO PAULO ", "São Paulo do Sul", None]
    source = write_tables(
        tmp_path,
        shop_customers=[(f"c{n}", f"u{n}", 1, city) for n, city in enumerate(cities)],
        shop_orders=[
            (f"o{n}", f"c{n}", "delivered", "2018-01-01") for n in range(len(cities))
        ],
    )
    flags = collect_by_key(
        customers.customer_city_flag(spark, source), "customer_city", "is_sp"
    )
    assert [flags[city] for city in cities] == [1, 1, 1, 0, 0]


def test_yearly_revenue_includes_december_and_counts_distinct_orders(spark, tmp_path):
    source = write_tables(
        tmp_path,
        shop_orders=[
            ("a", "c", None, "2018-06-01"),
            ("b", "c", None, "2018-12-15"),
            ("z", "c", None, "2019-01-01"),
        ],
        order_payments=[
            (order_id, None, 1, amount)
            for order_id, amount in zip("aaabz", [50, 30, 20, 50, 7])
        ],
    )
    assert tuple(sales.yearly_revenue(spark, source).first()) == (2018, Decimal(150), 2)
    assert tuple(sales.yearly_revenue(spark, source, year=2019).first()) == (
        2019,
        Decimal(7),
        1,
    )


def test_sorted_reports_return_rows_in_descending_order(spark, sample):
    for query, column in (
        (customers.above_average_locations, "order_count"),
        (customers.customer_spend_segments, "total_spent"),
        (customers.customer_order_span, "days_between_orders"),
    ):
        values = [
            row[column]
            for row in query(spark, sample).collect()
            if row[column] is not None
        ]
        assert values == sorted(values, reverse=True)


def assert_approx_top_values_within_one_percent(spark, source):
    seller_counts = defaultdict(Counter)
    state_counts = defaultdict(Counter)
    from_clause = "order_items LEFT JOIN shop_orders USING (order_id) LEFT JOIN shop_customers USING (customer_id)"
    for item in run_sql(
        source, f"SELECT product_id, seller_id, customer_state FROM {from_clause}"
    ):
        seller_counts[item["product_id"]][item["seller_id"]] += 1
        if item["customer_state"] is not None:
            state_counts[item["product_id"]][item["customer_state"]] += 1
    rows = collect_rows(sales.product_top_seller_approx(spark, source))
    assert sorted(row["product_id"] for row in rows) == sorted(seller_counts)
    for row in rows:
        units_by_seller = seller_counts[row["product_id"]]
        units_by_state = state_counts[row["product_id"]]
        tolerance = row["units"] / 100
        assert row["units"] == units_by_seller.total()
        assert units_by_seller[row["top_seller_id"]] >= max(
            max(units_by_seller.values()) - tolerance, 1
        )
        assert (
            abs(row["top_seller_units"] - units_by_seller[row["top_seller_id"]])
            <= tolerance
        )
        assert row["top_seller_share"] == row["top_seller_units"] / row["units"]
        if units_by_state:
            assert units_by_state[row["top_customer_state"]] >= max(
                max(units_by_state.values()) - tolerance, 1
            )
        else:
            assert row["top_customer_state"] is None


def test_approx_top_values_are_within_error_bounds(spark, source):
    assert_approx_top_values_within_one_percent(spark, source)


def test_approx_top_values_when_sellers_exceed_sketch_capacity(spark, tmp_path):
    uniform_items = [("o", n, "flat", f"s{n}") for n in range(6000)]
    skewed_items = [
        ("o", 6000 + n, "led", "leader" if n % 20 == 0 else f"s{n}")
        for n in range(6000)
    ]
    assert_approx_top_values_within_one_percent(
        spark, write_tables(tmp_path, order_items=uniform_items + skewed_items)
    )
