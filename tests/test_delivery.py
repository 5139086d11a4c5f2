import numpy as np
import pandas as pd
import pytest
from feira.plans.delivery import (
    exploration,
    exploration_sql,
)
from feira.sources.versions import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    query_name,
    run_sql,
    write_tables,
)

QUERIES = [
    (
        exploration.delivery_delay_distribution,
        exploration_sql.DELIVERY_DELAY_DISTRIBUTION_SQL,
    ),
    (
        exploration.delivery_correlation_matrix,
        exploration_sql.DELIVERY_CORRELATION_MATRIX_SQL,
    ),
    (
        exploration.delivery_top_correlations,
        exploration_sql.DELIVERY_TOP_CORRELATIONS_SQL,
    ),
    (
        exploration.slowest_states_and_categories,
        exploration_sql.SLOWEST_STATES_AND_CATEGORIES_SQL,
    ),
]


@pytest.mark.parametrize(("query", "sql"), QUERIES, ids=query_name)
def test_matches_sql(spark, source, query, sql):
    assert_same_rows(query(spark, source), run_sql(source, sql))


def weighted_mean(targets, distances):
    return np.average(
        targets, weights=distances == 0 if distances[0] == 0 else 1 / distances
    )


def test_top_correlations_writes_correlation_matrix(spark, awkward, tmp_path):
    ranks = collect_by_key(
        exploration.delivery_top_correlations(spark, awkward, str(tmp_path)),
        "feature",
        "signed_rank",
    )
    top_features = {feature for feature, rank in ranks.items() if rank <= 15}
    matrix = run_sql(awkward, exploration_sql.DELIVERY_CORRELATION_MATRIX_SQL)
    expected = [
        row for row in matrix if {row["feature_a"], row["feature_b"]} <= top_features
    ]
    assert_same_rows(read_table(spark, f"{tmp_path}/top_correlation_matrix"), expected)


def test_excludes_groups_with_100_or_fewer_items(spark, tmp_path):
    source = write_tables(
        tmp_path,
        shop_customers=[(state, state, 1, None, state) for state in ("RJ", "SP")],
        shop_orders=[
            (state, state, None, "2018-01-01", None, "2018-01-02", "2018-01-03")
            for state in ("RJ", "SP")
        ],
        order_items=[
            (state, n, "p", "s")
            for state, units in (("RJ", 100), ("SP", 101))
            for n in range(units)
        ],
        shop_products=[("p",)],
    )
    slowest = exploration.slowest_states_and_categories(spark, source)
    assert collect_by_key(slowest, "feature_value", "item_count") == {"SP": 101}
