from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from feira.plans.legacy import (
    fanout,
    fanout_sql,
    marts,
    marts_sql,
    pages,
    reports,
    reports_sql,
    reviews,
    reviews_sql,
)
from feira.plans.marts import orders, products
from feira.plans.reviews.documents import LABELS
from feira.plans.reviews.documents_sql import REVIEW_TRAINING_SET_SQL
from feira.plans.reviews.sentiment_sql import SENTIMENT_NAIVE_BAYES_SQL
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    query_name,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.test_pages import assert_rows, expected_search_results

QUERIES = [
    (reports.legacy_delivered_customers, reports_sql.LEGACY_DELIVERED_CUSTOMERS_SQL),
    (reports.legacy_yearly_revenue, reports_sql.LEGACY_YEARLY_REVENUE_SQL),
    (
        reports.legacy_top_customers_by_sales,
        reports_sql.LEGACY_TOP_CUSTOMERS_BY_SALES_SQL,
    ),
    (
        reports.legacy_payment_methods_by_category,
        reports_sql.LEGACY_PAYMENT_METHODS_BY_CATEGORY_SQL,
    ),
    (
        reports.legacy_customer_spend_segments,
        reports_sql.LEGACY_CUSTOMER_SPEND_SEGMENTS_SQL,
    ),
    (reports.legacy_customer_order_span, reports_sql.LEGACY_CUSTOMER_ORDER_SPAN_SQL),
    (fanout.customer_spend_fanout_audit, fanout_sql.CUSTOMER_SPEND_FANOUT_AUDIT_SQL),
    (reviews.legacy_review_words, reviews_sql.LEGACY_REVIEW_WORDS_SQL),
    (reviews.legacy_review_training_set, reviews_sql.LEGACY_REVIEW_TRAINING_SET_SQL),
]


@pytest.mark.parametrize(("query", "sql"), QUERIES, ids=query_name)
def test_matches_sql(spark, source, query, sql):
    assert_same_rows(query(spark, source), run_sql(source, sql))


def test_order_mart(spark, source):
    mart = marts.legacy_order_summary(spark, source).drop("etl_timestamp")
    assert_same_rows(mart, run_sql(source, marts_sql.LEGACY_ORDER_SUMMARY_SQL))


def test_product_mart(spark, source):
    mart = marts.legacy_product_summary(spark, source).drop("etl_timestamp")
    sql_rows = run_sql(source, marts_sql.LEGACY_PRODUCT_SUMMARY_SQL)
    assert len(mart.columns) - len(sql_rows[0]) == 19
    assert_same_rows(mart, [dict.fromkeys(mart.columns) | row for row in sql_rows])


def test_customer_mart_matches_fanout_join(spark, tmp_path):
    # The SQL materializes the join fan-out, so skip the two largest orders, which would produce too many rows.
    tables = generate_edge_case_tables()
    tables["shop_orders"] = tables["shop_orders"][2:]
    source = write_tables(tmp_path, **tables)
    mart = fanout.legacy_customer_summary(spark, source).drop("etl_timestamp")
    assert_same_rows(mart, run_sql(source, fanout_sql.LEGACY_CUSTOMER_SUMMARY_SQL))


def test_two_items_in_two_categories_inflate_spend_eightfold(spark, tmp_path):
    source = write_tables(
        tmp_path,
        shop_customers=[("c", "u")],
        shop_orders=[("o", "c", "delivered", "2018-01-01")],
        order_items=[("o", 1, "p1", "s"), ("o", 2, "p2", "s")],
        order_payments=[("o", "voucher", 1, 100)],
        shop_products=[("p1", "casa"), ("p2", None)],
    )
    assert tuple(fanout.customer_spend_fanout_audit(spark, source).first())[4:] == (
        Decimal(100),
        Decimal(800),
        8,
    )


@pytest.fixture(scope="module")
def two_orders(tmp_path_factory):
    """One customer with two 2-item orders: one paid in six instalments and reviewed, the next on a second account."""
    return write_tables(
        tmp_path_factory.mktemp("two_orders"),
        shop_customers=[("c1", "u"), ("c2", "u")],
        shop_orders=[
            ("a", "c1", "delivered", "2018-01-01"),
            ("b", "c2", "delivered", "2018-01-11"),
        ],
        order_items=[
            ("a", 1, "p", "s", 60),
            ("a", 2, "p", "s", 40),
            ("b", 1, "p", "s", 60),
            ("b", 2, "p", "t", 40),
        ],
        order_payments=[("a", "credit_card", 6, 100)],
        order_reviews=[("r", "a", 5)],
        shop_products=[("p",)],
    )


def test_legacy_order_mart_differs_from_current(spark, two_orders):
    columns = "payment_installments_count is_repeat_order is_repeat_seller_purchase order_value_vs_customer_avg".split()
    legacy = collect_by_key(
        marts.legacy_order_summary(spark, two_orders), "order_id", *columns
    )
    current = collect_by_key(
        orders.order_summary(spark, two_orders), "order_id", *columns
    )
    assert legacy == {"a": (1, True, True, 50.0), "b": (None, True, False, 50.0)}
    assert current == {"a": (6, False, False, 0.0), "b": (None, True, True, 0.0)}


def test_legacy_product_mart_differs_from_current(spark, two_orders):
    columns = (
        "unique_customers",
        "seller_concentration_index",
        "total_reviews",
        "review_rate",
        "category_size",
    )
    legacy = collect_by_key(
        marts.legacy_product_summary(spark, two_orders), "product_id", *columns
    )
    current = collect_by_key(
        products.product_summary(spark, two_orders), "product_id", *columns
    )
    assert (legacy, current) == (
        {"p": (2, 2.0, 2, 1.0, None)},
        {"p": (1, 0.625, 1, 0.5, 1)},
    )


def test_models_include_reviews_without_a_message(spark, awkward):
    (counts,) = run_sql(
        awkward,
        "SELECT count(DISTINCT (review_id, order_id)) AS reviews FROM order_reviews",
    )
    comparison = collect_rows(reviews.legacy_sentiment_model_comparison(spark, awkward))
    assert [row["train_rows"] + row["test_rows"] for row in comparison] == [
        counts["reviews"]
    ] * 3
    sql = SENTIMENT_NAIVE_BAYES_SQL.replace(
        REVIEW_TRAINING_SET_SQL, reviews_sql.LEGACY_REVIEW_TRAINING_SET_SQL
    )
    label_pairs = [
        (row["label"], row["predicted_label"]) for row in run_sql(awkward, sql)
    ]
    (nb_metrics,) = (row for row in comparison if row["model"] == "naive_bayes")
    assert nb_metrics["accuracy"] == pytest.approx(
        sum(y_true == y_pred for y_true, y_pred in label_pairs) / len(label_pairs)
    )
    for label in LABELS:
        label_count = sum(pair.count(label) for pair in label_pairs)
        assert nb_metrics[f"f1_{label}"] == pytest.approx(
            2 * label_pairs.count((label, label)) / label_count
        )


def test_fanout_count_raises_on_overflow(spark):
    order = spark.range(1).selectExpr(
        *(f"2000L AS {factor}" for factor in fanout._FANOUT_FACTORS)
    )
    with pytest.raises(ArithmeticException, match="OVERFLOW"):
        order.selectExpr(fanout._fanout_count("true")).collect()


def test_search_results(spark, site):
    assert_rows(
        pages.legacy_search_results(spark, site),
        expected_search_results(site, needs_every_candidate=True),
    )


def test_chart_titles_are_truncated_and_years_misaligned(spark, small_site):
    assert collect_by_key(
        pages.legacy_chart_entries(spark, small_site),
        "position",
        "title",
        "year",
        "rating",
    ) == {
        1: ("Same", "2001", "9.1"),
        2: ("Same", "1994", "9.0"),
        3: ("Dr", "2010", "7.4"),
    }
