import math
from bisect import bisect_left
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext

from feira.plans.marts import (
    customers,
    customers_sql,
    orders,
    orders_sql,
    products,
    products_sql,
    rebuild,
    rebuild_sql,
    rfm,
    rfm_sql,
    sellers,
    sellers_sql,
)
from feira.sources.schemas import COMMERCE_SCHEMAS
from feira.sources.tables import SchemaError, Shop
from feira.sources.versions import read_table
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    collect_by_key,
    query_name,
    collect_rows,
    run_sql,
    list_scratch_tables,
    write_tables,
)

RUN_TIME = datetime(2018, 11, 4, 0, 30)

SECTIONS = [
    (orders.order_basket, orders_sql.ORDER_BASKET_SQL),
    (orders.order_payment_split, orders_sql.ORDER_PAYMENT_SPLIT_SQL),
    (orders.order_review_metrics, orders_sql.ORDER_REVIEW_METRICS_SQL),
    (orders.order_history, orders_sql.ORDER_HISTORY_SQL),
    (orders.order_state_comparison, orders_sql.ORDER_STATE_COMPARISON_SQL),
    (customers.customer_order_activity, customers_sql.CUSTOMER_ORDER_ACTIVITY_SQL),
    (customers.customer_value, customers_sql.CUSTOMER_VALUE_SQL),
    (customers.customer_product_mix, customers_sql.CUSTOMER_PRODUCT_MIX_SQL),
    (customers.customer_review_behavior, customers_sql.CUSTOMER_REVIEW_BEHAVIOR_SQL),
    (rfm.customer_rfm_segments, rfm_sql.CUSTOMER_RFM_SEGMENTS_SQL),
    (products.product_sales, products_sql.PRODUCT_SALES_SQL),
    (products.product_delivery, products_sql.PRODUCT_DELIVERY_SQL),
    (
        products.product_seller_concentration,
        products_sql.PRODUCT_SELLER_CONCENTRATION_SQL,
    ),
    (products.product_reach_and_loyalty, products_sql.PRODUCT_REACH_AND_LOYALTY_SQL),
    (products.product_review_metrics, products_sql.PRODUCT_REVIEW_METRICS_SQL),
    (products.product_pricing, products_sql.PRODUCT_PRICING_SQL),
    (products.product_monthly_trends, products_sql.PRODUCT_MONTHLY_TRENDS_SQL),
    (products.product_category_ranks, products_sql.PRODUCT_CATEGORY_RANKS_SQL),
    (sellers.seller_scorecard, sellers_sql.SELLER_SCORECARD_SQL),
]
MARTS = [
    (orders.order_summary, orders_sql.ORDER_SUMMARY_SQL),
    (customers.customer_summary, customers_sql.CUSTOMER_SUMMARY_SQL),
    (products.product_summary, products_sql.PRODUCT_SUMMARY_SQL),
]


@pytest.mark.parametrize(("query", "sql"), SECTIONS, ids=query_name)
def test_section_matches_sql(spark, source, query, sql):
    assert_same_rows(query(spark, source), run_sql(source, sql))


@pytest.mark.parametrize(("query", "sql"), MARTS, ids=query_name)
def test_stored_mart_matches_sql(spark, source, tmp_path, query, sql):
    earlier = list_scratch_tables(spark)
    query(spark, source, target=str(tmp_path), run_time=RUN_TIME)
    assert list_scratch_tables(spark) == earlier
    expected = [{**row, "etl_timestamp": RUN_TIME} for row in run_sql(source, sql)]
    assert_same_rows(read_table(spark, f"{tmp_path}/{query.__name__}"), expected)


def test_marts_survive_failed_tasks_and_other_partitioning(
    spark, awkward, tmp_path, configure
):
    def fail_once(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 0 and task.attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    configure({**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "3"})
    tables = {name: Shop(spark, awkward).table(name) for name in COMMERCE_SCHEMAS}
    for name in ("shop_orders", "order_items"):
        tables[name] = (
            tables[name].repartition(2).mapInArrow(fail_once, tables[name].schema)
        )
    rebuild.rebuild_marts(spark, tables, str(tmp_path))
    for query, sql in MARTS:
        stored = read_table(spark, f"{tmp_path}/marts", query.__name__)
        assert_same_rows(stored.drop("etl_timestamp"), run_sql(awkward, sql))


def test_children_of_an_order_do_not_multiply(spark, tmp_path):
    source = write_tables(
        tmp_path,
        shop_customers=[("c", "u")],
        shop_orders=[("o", "c", "delivered", "2018-01-01")],
        order_items=[("o", 1, "p1", "s", 60, 1), ("o", 2, "p2", "s", 40, 1)],
        order_payments=[("o", "credit_card", 6, 100)],
        order_reviews=[("r", "o", 5), ("r", "o", 5)],
        shop_products=[("p1", "casa"), ("p2", "livros")],
    )
    customer = customers.customer_summary(spark, source).first()
    assert (
        customer.total_spend,
        customer.delivered_orders,
        customer.five_star_percent,
    ) == (Decimal(100), 1, 1.0)
    assert (customer.rfm_score, customer.customer_segment) == ("111", "Lost")
    order = orders.order_summary(spark, source).first()
    assert (
        order.payment_installments_count,
        order.total_reviews,
        order.order_value_category,
    ) == (6, 1, "medium")
    assert (order.is_repeat_seller_purchase, order.order_value_vs_customer_avg) == (
        False,
        0.0,
    )


def test_history_follows_the_person_across_accounts(spark, tmp_path):
    source = write_tables(
        tmp_path,
        shop_customers=[("c1", "u"), ("c2", "u")],
        shop_orders=[
            ("a", "c1", None, "2018-01-01"),
            ("b", "c2", None, "2018-01-01"),
            ("c", "c2", None, "2018-01-11"),
        ],
    )
    assert collect_by_key(
        orders.order_history(spark, source), "order_id", "order_sequence_number"
    ) == {"a": 1, "b": 1, "c": 3}
    assert (
        customers.customer_order_activity(spark, source).first().avg_days_between_orders
        == 5.0
    )


def test_approximate_rfm_scores_are_within_their_error(spark, source):
    rows = collect_rows(rfm.customer_rfm_approx(spark, source))
    exact = run_sql(source, rfm_sql.CUSTOMER_RFM_SEGMENTS_SQL)
    shared = [name for name in rows[0] if not name.endswith("_score")]
    assert_same_rows(
        *(
            [{name: row[name] for name in shared} for row in side]
            for side in (rows, exact)
        )
    )
    for score, figure in (
        ("recency_score", lambda row: -row["recency_days"]),
        ("frequency_score", lambda row: row["frequency"]),
        (
            "monetary_score",
            lambda row: -math.inf if row["monetary"] is None else row["monetary"],
        ),
    ):
        figures = sorted(map(figure, rows))
        scored = sorted({(figure(row), row[score]) for row in rows})
        assert len(scored) == len(set(figures))
        assert [given for _, given in scored] == sorted(given for _, given in scored)
        for value, given in scored:
            worse = bisect_left(figures, value) / len(rows)
            slack = 0.001 + 1 / len(rows)
            assert (
                1 + int(5 * max(worse - slack, 0))
                <= given
                <= min(1 + int(5 * (worse + slack)), 5)
            )


def test_rebuild_survives_a_stop_and_replaces_the_marts(
    spark, awkward, empty, tmp_path, monkeypatch
):
    target = str(tmp_path)
    earlier = list_scratch_tables(spark)
    totals = run_sql(awkward, rebuild_sql.MART_CONTROL_TOTALS_SQL)
    assert_same_rows(
        rebuild.rebuild_marts(spark, awkward, target, run_time=RUN_TIME), totals
    )

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rebuild, "build_product_summary", stop)
        rebuild.rebuild_marts(spark, empty, target)
    assert_same_rows(rebuild.compute_control_totals(spark, target), totals)
    assert list_scratch_tables(spark) == earlier
    # With a single marker, there is no moment at which only some of the marts are published.
    assert len(list(tmp_path.rglob("_published/[0-9]*"))) == 1

    rebuild.register_mart_views(spark, target)
    stamps = " UNION ".join(
        f"SELECT etl_timestamp FROM {mart}" for mart in rebuild.FREIGHT_COLUMNS
    )
    assert collect_rows(spark.sql(stamps)) == [{"etl_timestamp": RUN_TIME}]

    spark.sql("CREATE DATABASE published")
    rebuild.register_mart_views(spark, target, "published")
    assert not spark.table("published.order_summary").isEmpty()
    emptied = rebuild.rebuild_marts(spark, empty, target, namespace="published")
    assert_same_rows(emptied, run_sql(empty, rebuild_sql.MART_CONTROL_TOTALS_SQL))
    assert spark.table("published.order_summary").isEmpty()


def test_rebuild_names_every_schema_problem(spark, awkward, tmp_path):
    tables = {
        name: Shop(spark, awkward).table(name)
        for name in COMMERCE_SCHEMAS
        if name != "shop_sellers"
    }
    tables["shop_orders"] = tables["shop_orders"].drop("order_status")
    tables["order_items"] = tables["order_items"].withColumn(
        "price", tables["order_items"].price.cast("double")
    )
    with pytest.raises(
        SchemaError,
        match="order_status is missing.*price is double.*shop_sellers is missing",
    ):
        rebuild.rebuild_marts(spark, tables, str(tmp_path))
    assert not list(tmp_path.iterdir())
