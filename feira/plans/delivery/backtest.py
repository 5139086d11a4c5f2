"""Monthly expanding-window backtest of the linear model, using only the data available at the time.

All months are fitted from one set of sufficient statistics. Units are aggregated by the month their outcome
became known, and each month's model sums the preceding months. Missing numeric values are summed as zero
alongside a missing indicator, so that each month can apply its own imputation value afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import literal, aliased_exprs
from feira.operators.joins import salted_join
from feira.operators.least_squares import Moments, solve_least_squares
from feira.operators.parallelism import run_concurrently
from feira.operators.preparation import MISSING
from feira.operators.ranking import magnitude_bucket
from feira.plans.delivery.features import TARGET, UNIT_KEY, shipped_units
from feira.plans.delivery.training import CATEGORIES, NUMBERS
from feira.sources.scratch import materialize, scratch_scope
from feira.sources.tables import Shop, Source

_SUMMED_EXPRS = [
    TARGET,
    *(f"coalesce({name}, 0D)" for name in NUMBERS),
    *(f"double({name} IS NULL)" for name in NUMBERS),
]
_MODEL_SCHEMA = "test_month string, train_rows bigint, intercept double, fills array<double>, weights array<double>"


def delivery_backtest(
    spark: SparkSession, source: Source, min_train_rows: int = 1000
) -> DataFrame:
    """Compute error metrics per purchase month for the linear model and for the promised delivery dates.

    Each month's model is trained on units both purchased and delivered before the month began. No model
    is fitted for months with fewer than ``min_train_rows`` training rows.
    """
    with scratch_scope(spark) as persist_result:
        units = materialize(_select_units_with_dates(Shop(spark, source)))
        models, category_weights = _fit_monthly_models(units, max(min_train_rows, 1))
        # The models table is safe to broadcast: it has one row per calendar month.
        scored = units.join(F.broadcast(models), "test_month")
        for name in CATEGORIES:
            weights = (
                category_weights.where(F.col("feature") == name)
                .drop("feature")
                .toDF("test_month", name, f"w_{name}")
            )
            scored = salted_join(
                scored, weights, ["test_month", name], UNIT_KEY, "left", counted=units
            )
        terms = [
            f"weights[{index}] * coalesce({name}, fills[{index}])"
            for index, name in enumerate(NUMBERS)
        ]
        terms += [f"coalesce(w_{name}, 0)" for name in CATEGORIES]
        metrics = aliased_exprs(
            test_rows="count(*)",
            mae="avg(abs(error))",
            rmse="sqrt(avg(error * error))",
            promise_mae=f"avg(abs(estimated_delivery_time - {TARGET}))",
        )
        errors = scored.select(
            "*", *aliased_exprs(error=f"intercept + {' + '.join(terms)} - {TARGET}")
        )
        return persist_result(errors.groupBy("test_month", "train_rows").agg(*metrics))


def _select_units_with_dates(shop: Shop) -> DataFrame:
    month_expr = "date_format(to_date({}), 'yyyy-MM')".format
    columns = aliased_exprs(
        test_month=month_expr("order_purchase_timestamp"),
        known_in=month_expr(
            "greatest(order_purchase_timestamp, order_delivered_customer_date)"
        ),
        **{name: f"double({name})" for name in NUMBERS},
        **{name: f"coalesce({name}, {literal(MISSING)})" for name in CATEGORIES},
    )
    return shipped_units(shop).select(
        *UNIT_KEY, TARGET, "estimated_delivery_time", *columns
    )


def _fit_monthly_models(
    units: DataFrame, min_train_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Fit each month's model and one-hot category weights, collecting only roughly model-sized aggregates per month."""
    spark = units.sparkSession
    vectors = units.select(
        "known_in", *aliased_exprs(summed=f"array({', '.join(_SUMMED_EXPRS)})")
    )
    exploded = vectors.selectExpr("*", "posexplode(summed)")
    products_sql = ", ".join(
        f"sum(col * summed[{index}])" for index in range(len(_SUMMED_EXPRS))
    )
    sums_sql = ", ".join(f"sum({expr})" for expr in _SUMMED_EXPRS)
    feature_values = units.unpivot(
        "known_in", list(NUMBERS), "feature", "value"
    ).dropna()
    summaries = (
        units.select("test_month").distinct(),
        exploded.groupBy("known_in", "pos").agg(
            *aliased_exprs(sums=f"array({products_sql})")
        ),
        units.groupBy("known_in", *CATEGORIES).agg(
            *aliased_exprs(rows="count(*)", sums=f"array({sums_sql})")
        ),
        feature_values.groupBy(
            "known_in", "feature", *aliased_exprs(range=magnitude_bucket("value"))
        ).agg(*aliased_exprs(rows="count(*)", value="min(value)")),
    )
    months, *summaries = (
        table.to_pandas()
        for table in run_concurrently(spark, *(df.toArrow for df in summaries))
    )

    models, category_weights = [], []
    for month in months.test_month:
        products, cells, histograms = (
            table[table.known_in < month] for table in summaries
        )
        if (train_rows := int(cells.rows.sum())) < min_train_rows:
            models.append((month, train_rows, None, None, None))
            continue
        fill_values = [
            _approximate_median(histograms[histograms.feature == name])
            for name in NUMBERS
        ]
        intercept, weights, weight_records = _fit_linear_model(
            products, cells, fill_values
        )
        models.append((month, train_rows, intercept, fill_values, weights))
        category_weights += [(month, *record) for record in weight_records]
    category_weights = spark.createDataFrame(
        category_weights,
        "test_month string, feature string, value string, weight double",
    )
    return spark.createDataFrame(models, _MODEL_SCHEMA), materialize(category_weights)


def _approximate_median(histogram: pd.DataFrame) -> float:
    """Estimate the median to within about 0.1%, or return 0 for an empty histogram."""
    if histogram.empty:
        return 0.0
    bins = histogram.sort_values("value")
    cum_counts = bins.rows.cumsum().to_numpy()
    return float(
        bins.value.iloc[
            [
                cum_counts.searchsorted(cum_counts[-1] / 2, side)
                for side in ("left", "right")
            ]
        ].mean()
    )


def _fit_linear_model(
    products: pd.DataFrame, cells: pd.DataFrame, fill_values: list[float]
) -> tuple[float, list[float], list[tuple]]:
    """Return the intercept, the unscaled numeric features' weights, and categorical ``(feature, value, weight)`` tuples."""
    imputation_matrix = np.hstack(
        [np.eye(1 + len(fill_values)), np.diag([0, *fill_values])[:, 1:]]
    )
    gram_matrix = (
        imputation_matrix
        @ np.stack(products.groupby("pos").sums.sum())
        @ imputation_matrix.T
    )
    sums = np.stack(cells.sums) @ imputation_matrix.T
    counts = cells.rows.to_numpy()
    means = sums.sum(axis=0) / counts.sum()
    mean_squares = gram_matrix.diagonal() / counts.sum()
    # Constant features get zero weight. The target is not scaled.
    variances = mean_squares - means**2
    scales = 1 / np.sqrt(np.where(variances > 1e-12 * mean_squares, variances, np.inf))
    scales[0] = 1
    codes, category_levels = zip(*(pd.factorize(cells[name]) for name in CATEGORIES))
    standardized = Moments(
        products=(gram_matrix - counts.sum() * np.outer(means, means))
        * np.outer(scales, scales),
        cell_indexes=np.column_stack(codes),
        cell_rows=counts,
        cell_sums=(sums - np.outer(counts, means)) * scales,
    )
    intercept, weights, *category_weights = solve_least_squares(
        standardized, [len(levels) for levels in category_levels]
    )
    weights = weights * scales[1:]
    weight_records = [
        (name, value, weight)
        for name, levels, level_weights in zip(
            CATEGORIES, category_levels, category_weights
        )
        for value, weight in zip(levels, level_weights.tolist())
    ]
    return (
        float(intercept + means[0] - weights @ means[1:]),
        weights.tolist(),
        weight_records,
    )
