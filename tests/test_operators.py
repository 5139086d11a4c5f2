import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from feira.operators.correlation import correlation_matrix
from feira.operators.joins import join_summary, salted_cogroup, salted_join
from feira.operators.ranking import (
    exact_medians,
    compute_rank_stats,
    with_rank_stats,
    with_ntiles,
)
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows


@pytest.fixture(scope="module")
def measured(spark):
    rng = random.Random(5)
    values = [
        None,
        0.0,
        0.0,
        -1e300,
        1e-300,
        *(1000 + rng.random() for _ in range(50)),
        *range(-50, 50),
    ]
    rows = [
        (n, rng.choice(["hot", "hot", "cold", None]), rng.choice(values))
        for n in range(1501)
    ]
    rows = [
        (n, group, value if value is None else float(value))
        for n, group, value in [*rows, (-1, "alone", 1)]
    ]
    return spark.createDataFrame(rows, "id int, team string, value double")


def rank_with_windows(df):
    return df.selectExpr(
        "*",
        "rank() OVER (PARTITION BY team ORDER BY value) - 1 AS rows_below",
        "count(*) OVER (PARTITION BY team, value) AS rows_tied",
        "count(*) OVER (PARTITION BY team) AS group_rows",
        "avg(id) OVER (PARTITION BY team) AS group_mean",
    )


def test_rank_stats_match_window_functions(measured, configure):
    configure(CLUSTER_LIKE_CONF)
    rank_stats_df = compute_rank_stats(measured, "team", "value", mean_of="id")
    assert_same_rows(
        join_summary(measured, rank_stats_df, ["team", "value"]),
        rank_with_windows(measured),
    )


@pytest.mark.parametrize(
    "hot_rows", [0, 500, 5000], ids=["all_hot", "one_hot", "none_hot"]
)
def test_rank_stats_are_independent_of_skew_threshold(measured, hot_rows):
    ranked_df = with_rank_stats(
        measured, "team", "value", "signum(value)", "id", hot_rows
    )
    assert_same_rows(ranked_df, rank_with_windows(measured))


def test_exact_medians_match_builtin_median(measured):
    expected_df = measured.groupBy("team").agg(F.median("value").alias("median"))
    assert_same_rows(exact_medians(measured, "team", "value"), expected_df)


@pytest.mark.parametrize("size", [0, 1, 3, 7, 1501])
def test_ntiles_match_builtin_ntile(measured, configure, size):
    configure(CLUSTER_LIKE_CONF)
    df = measured.where(f"id BETWEEN 0 AND {size - 1}")
    measures = {"up": "value", "down": "-value", "tied": "0D"}
    ntile_exprs = (
        f"ntile(5) OVER (ORDER BY {sql}, team, id) AS {name}"
        for name, sql in measures.items()
    )
    expected_df = df.selectExpr("*", *ntile_exprs)
    assert_same_rows(with_ntiles(df, measures, ["team", "id"], 5), expected_df)


def test_join_summary_allows_aqe_skew_join_optimization(spark, configure):
    skew_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
        "advisoryPartitionSizeInBytes": "10k",
    }
    configure(
        {
            **CLUSTER_LIKE_CONF,
            **{f"spark.sql.adaptive.{name}": size for name, size in skew_conf.items()},
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, NULL) AS key"
    )
    result_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.sum("count"), F.max("id")
    )
    assert tuple(result_df.collect()[0]) == (90_000**2 + 10_000, 99_999)
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure(CLUSTER_LIKE_CONF)
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id % 3000 AS key", "id AS value")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_cogroup_splits_hot_key(spark):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2900, 0, id % 5) AS key")
    lookup_df = spark.range(10).selectExpr("id % 5 AS key")
    group_sizes_df = salted_cogroup(
        skewed_df, lookup_df, ["key"], ["id"], 200
    ).applyInPandas(
        lambda left, right: pd.DataFrame(
            {"rows": [len(left)], "lookups": [len(right)]}
        ),
        "rows int, lookups int",
    )
    total_rows, max_rows, lookup_counts = group_sizes_df.selectExpr(
        "sum(rows)", "max(rows)", "collect_set(lookups)"
    ).first()
    assert (total_rows, lookup_counts) == (3000, [2]) and max_rows < 300


def test_correlations_match_pandas_across_partitions_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"a": rng.normal(size=300), "constant": 0.1, "name": "x"})
    pdf["offset"] = 1e9 + pdf.a + rng.normal(size=300)
    pdf["gappy"] = np.where(rng.random(300) < 0.8, np.nan, rng.normal(size=300))
    pdf["constant_beside_gappy"] = np.where(pdf.gappy.isna(), pdf.a, 0.3)
    pdf.loc[0, "a"] = np.inf
    expected = pdf.replace(np.inf, np.nan).corr(numeric_only=True)
    correlations_pdf = correlation_matrix(
        spark.createDataFrame(pdf).repartition(5)
    ).toPandas()
    actual = correlations_pdf.pivot(
        index="feature_a", columns="feature_b", values="correlation"
    ).reindex_like(expected)
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def generate_skewed_points(spark, struct_column, num_points, kinds, seed):
    """Generate points on a coarse grid to force distance ties, with a third of them at the same coordinates."""
    rng = random.Random(seed)

    def sample_point():
        return (
            rng.randint(-40, 40) / 8,
            int(rng.expovariate(0.2)) / 4,
            rng.choice(kinds),
        )

    rows = [
        (n, 1.0, 1.0, 0) if n % 3 == 0 else (n, *sample_point())
        for n in range(num_points)
    ]
    df = spark.createDataFrame(rows, "id int, x double, y double, kind int")
    return rows, df.selectExpr("*", f"struct(id) AS {struct_column}")
