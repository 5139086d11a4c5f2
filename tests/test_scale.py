"""Tests for query plan properties that determine whether a job scales on a cluster."""

from datetime import datetime

import pytest
from feira.plans import relations
from feira.plans.exports.warehouse import copy_to_catalog
from feira.plans.legacy.fanout import legacy_customer_summary
from feira.plans.legacy.marts import legacy_order_summary, legacy_product_summary
from feira.plans.legacy.reports import legacy_payment_methods_by_category
from feira.plans.marts.customers import (
    build_customer_summary,
    customer_product_mix,
    customer_summary,
    customer_value,
)
from feira.plans.marts.facts import MartFacts
from feira.plans.marts.orders import build_order_summary, order_basket
from feira.plans.marts.products import product_review_metrics, product_sales
from feira.plans.pages.catalog import brand_directory
from feira.plans.marts.rebuild import rebuild_marts
from feira.plans.relations import AS_OF
from feira.plans.reports.sales import payment_methods_by_category, yearly_revenue
from feira.sources import scratch
from feira.sources.csv_exports import list_export_files, split_records
from feira.sources.tables import Shop, catalog_source
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    collect_by_key,
    write_tables,
)

BULK = 400
RUN_TIME = datetime(2018, 9, 5)


def get_executed_plan_nodes(df):
    """Execute ``df`` and return every node of its final physical plan."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            nodes.append(node)
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return nodes


@pytest.fixture(scope="module")
def bulk_order(tmp_path_factory):
    """One order with many products, payments and reviews, each review shared with a small order."""
    ids = range(BULK)
    return write_tables(
        tmp_path_factory.mktemp("bulk"),
        shop_customers=[("c", "u")],
        shop_orders=[
            (order_id, "c", "delivered", "2018-01-01")
            for order_id in ("bulk", *(f"o{n}" for n in ids))
        ],
        order_items=[
            (order_id, n, f"p{n}", "s", 10, 1)
            for n in ids
            for order_id in ("bulk", f"o{n}")
        ],
        order_payments=[("bulk", "voucher", 1, 10)] * BULK,
        order_reviews=[
            (f"r{n}", order_id, 5) for n in ids for order_id in ("bulk", f"o{n}")
        ],
        shop_products=[(f"p{n}", "casa") for n in ids],
    )


@pytest.mark.parametrize(
    "query",
    [
        product_review_metrics,
        legacy_product_summary,
        payment_methods_by_category,
        legacy_payment_methods_by_category,
    ],
)
def test_large_order_does_not_cause_join_fanout(spark, bulk_order, query):
    row_metrics = [
        node.metrics().get("numOutputRows")
        for node in get_executed_plan_nodes(query(spark, bulk_order))
    ]
    assert (
        BULK
        <= max(metric.get().value() for metric in row_metrics if metric.isDefined())
        <= 10 * BULK
    )


def test_large_orders_with_shared_reviews_do_not_cause_join_fanout(spark, tmp_path):
    source = write_tables(
        tmp_path,
        shop_orders=[(order_id, "c", "delivered", "2018-01-01") for order_id in "ab"],
        order_items=[
            (order_id, n, f"{order_id}{n}", "s")
            for n in range(BULK)
            for order_id in "ab"
        ],
        order_reviews=[
            (f"r{n}", order_id, 5) for n in range(BULK) for order_id in "ab"
        ],
    )
    result_df = product_review_metrics(spark, source)
    row_metrics = [
        node.metrics().get("numOutputRows")
        for node in get_executed_plan_nodes(result_df)
    ]
    assert (
        max(metric.get().value() for metric in row_metrics if metric.isDefined())
        <= 10 * BULK
    )
    assert [row.total_reviews for row in result_df.collect()] == [BULK] * 2 * BULK


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Skewed dataset in which one customer, one product and one seller each account for a third of the rows."""

    def get_skewed_key(n, offset):
        return str(n if (n + offset) % 3 else 0)

    ids = range(18_000)
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        shop_customers=[(str(n), str(n)) for n in ids],
        shop_orders=[
            (str(n), get_skewed_key(n, 0), "delivered", *["2018-01-01"] * 4)
            for n in ids
        ],
        order_items=[
            (str(n), 1, get_skewed_key(n, 1), get_skewed_key(n, 2), 10, 1) for n in ids
        ],
        order_payments=[(str(n), "voucher", 1, 10) for n in ids],
        shop_products=[(str(n), "casa") for n in ids],
        shop_sellers=[(str(n),) for n in ids],
    )


@pytest.fixture
def largest_task_share(configure, monkeypatch):
    """Return a function that measures the largest partition's share of any large shuffle in a query or its intermediate tables."""
    configure(
        {
            **CLUSTER_LIKE_CONF,
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    intermediate_dfs = []
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, *args: intermediate_dfs.append(df) or original_store(df, *args),
    )

    def measure_skew(result_df):
        shuffles = [
            node
            for df in (*intermediate_dfs, result_df)
            for node in get_executed_plan_nodes(df)
            if node.nodeName() == "Exchange"
        ]
        partition_sizes = [
            [
                len(partition)
                for partition in shuffle.execute().toJavaRDD().glom().collect()
            ]
            for shuffle in shuffles
        ]
        return max(
            max(sizes) / sum(sizes) for sizes in partition_sizes if sum(sizes) > 5000
        )

    return measure_skew


@pytest.mark.parametrize("query", [customer_value, customer_product_mix, order_basket])
def test_hot_keys_do_not_skew_shuffle_partitions(
    spark, lopsided, largest_task_share, query
):
    assert largest_task_share(query(spark, lopsided)) < 0.12


def test_csv_file_is_split_across_tasks(spark, tmp_path, configure, largest_task_share):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.maxPartitionNum": "16",
        }
    )
    (tmp_path / "shop_sellers.csv").write_text(
        "seller_id,note\n" + "".join(f'{n},"a\nb"\n' for n in range(30_000))
    )
    assert (
        largest_task_share(split_records(list_export_files(spark, str(tmp_path))))
        < 0.12
    )


def test_shared_review_is_counted_once(spark, bulk_order):
    assert {
        row.total_reviews for row in product_review_metrics(spark, bulk_order).collect()
    } == {BULK}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    scans = [
        node.metadata()
        for node in get_executed_plan_nodes(yearly_revenue(spark, awkward))
        if "Scan" in node.nodeName()
    ]
    filters_by_schema = {
        scan.apply("ReadSchema"): scan.apply("PushedFilters") for scan in scans
    }
    orders_schema = "struct<order_id:string,order_purchase_timestamp:timestamp_ntz>"
    assert filters_by_schema.keys() == {
        orders_schema,
        "struct<order_id:string,payment_value:decimal(18,2)>",
    }
    assert (
        "LessThan(order_purchase_timestamp,2019-01-01T00:00)"
        in filters_by_schema[orders_schema]
    )


def test_html_is_not_shuffled_when_scan_has_enough_partitions(spark, sample, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    shuffles = [
        node
        for node in get_executed_plan_nodes(brand_directory(spark, sample))
        if node.nodeName() == "Exchange"
    ]
    assert shuffles and not any(
        "html" in list(node.schema().fieldNames()) for node in shuffles
    )


def test_bucketed_tables_join_on_order_id_without_shuffle(spark, awkward, configure):
    assert (
        collect_by_key(
            copy_to_catalog(spark, awkward, "bucketed"), "table_name", "row_count"
        )["shop_orders"]
        == 300
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales_df = product_sales(spark, catalog_source(spark, "bucketed"))
    (shuffle,) = [
        node
        for node in get_executed_plan_nodes(sales_df)
        if node.nodeName() == "Exchange"
    ]
    assert "product_id" in shuffle.outputPartitioning().toString()
    assert_same_rows(sales_df, product_sales(spark, awkward))


@pytest.fixture
def shuffles_with(configure, monkeypatch):
    """Return a function that finds shuffles containing all the given columns in a query or its intermediate tables."""
    configure(CLUSTER_LIKE_CONF)
    intermediate_dfs = []
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, *args: intermediate_dfs.append(df) or original_store(df, *args),
    )

    def find_shuffles(result_df, *columns):
        shuffles = [
            node
            for df in (*intermediate_dfs, result_df)
            for node in get_executed_plan_nodes(df)
            if node.nodeName() == "Exchange"
        ]
        return [
            shuffle
            for shuffle in shuffles
            if set(columns) <= set(shuffle.schema().fieldNames())
        ]

    return find_shuffles


def test_materialize_bucketed_avoids_shuffle_and_leaves_no_catalog_table(
    spark, configure
):
    configure(CLUSTER_LIKE_CONF)
    tables_before = spark.catalog.listTables("default")
    bucketed_df = scratch.materialize_bucketed(
        spark.range(100).selectExpr("id", "id % 10 AS key"), "key", 4
    )
    joined_df = bucketed_df.join(bucketed_df.groupBy("key").count(), "key")
    assert "Exchange" not in {
        node.nodeName() for node in get_executed_plan_nodes(joined_df)
    }
    assert collect_by_key(joined_df, "id", "count") == dict.fromkeys(range(100), 10)
    assert spark.catalog.listTables("default") == tables_before


def test_order_mart_does_not_shuffle_basket_aggregates(spark, awkward, shuffles_with):
    assert not shuffles_with(
        build_order_summary(MartFacts(Shop(spark, awkward)), RUN_TIME), "seller_ids"
    )


def test_legacy_order_mart_shuffles_customer_seller_pairs_once(
    spark, awkward, shuffles_with
):
    assert (
        len(
            shuffles_with(
                legacy_order_summary(spark, awkward), "customer_id", "seller_id"
            )
        )
        == 1
    )


def test_customer_mart_shuffles_items_by_customer_once(spark, awkward, shuffles_with):
    mart_df = build_customer_summary(
        MartFacts.stored(Shop(spark, awkward)), AS_OF, RUN_TIME
    )
    assert len(shuffles_with(mart_df, "address", "product_category_name")) == 1
    assert not shuffles_with(mart_df, "customer_unique_id", "product_category_name")


def test_high_volume_customer_is_spread_across_buckets(spark, lopsided):
    facts = MartFacts(Shop(spark, lopsided))
    _, high_volume_facts = facts.by_person(facts.orders)
    rows_per_file = [
        row["count"]
        for row in high_volume_facts.items.selectExpr("input_file_name() AS f")
        .groupBy("f")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 6000 and max(rows_per_file) < 1500


def test_skew_handling_preserves_customer_summary(spark, awkward, monkeypatch):
    expected_df = customer_summary(spark, awkward, run_time=RUN_TIME)
    monkeypatch.setattr("feira.plans.marts.facts.BUSY_ORDERS", 3)
    assert_same_rows(customer_summary(spark, awkward, run_time=RUN_TIME), expected_df)


def test_rebuild_joins_each_dimension_once(spark, awkward, monkeypatch):
    join_keys = []
    original_join = relations.salted_join

    def salted_join_spy(rows, lookup, keys, *args, **kwargs):
        join_keys.extend(keys)
        return original_join(rows, lookup, keys, *args, **kwargs)

    monkeypatch.setattr(relations, "salted_join", salted_join_spy)
    rebuild_marts(spark, awkward)
    assert sorted(join_keys) == ["customer_id", "product_id", "seller_id"]


def test_legacy_customer_mart_finds_duplicates_and_gaps_without_extra_shuffle(
    spark, awkward, shuffles_with
):
    assert not shuffles_with(legacy_customer_summary(spark, awkward), "twins")


def test_skew_handling_preserves_legacy_customer_summary(spark, awkward, monkeypatch):
    expected_df = legacy_customer_summary(spark, awkward, run_time=RUN_TIME)
    monkeypatch.setattr("feira.plans.marts.facts.BUSY_ORDERS", 3)
    assert_same_rows(
        legacy_customer_summary(spark, awkward, run_time=RUN_TIME), expected_df
    )
