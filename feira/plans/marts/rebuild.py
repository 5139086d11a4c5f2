"""The scheduled job that rebuilds all three marts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import literal, money_sum, aliased_exprs
from feira.operators.parallelism import run_concurrently
from feira.plans.marts.customers import build_customer_summary
from feira.plans.marts.facts import MartFacts
from feira.plans.marts.orders import build_order_summary
from feira.plans.marts.products import build_product_summary
from feira.plans.relations import AS_OF, resolve_run_time
from feira.sources.filesystem import FileSystem
from feira.sources.schemas import COMMERCE_SCHEMAS
from feira.sources.scratch import resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import VersionedFolder

FREIGHT_COLUMNS = {
    "order_summary": "total_freight_value",
    "customer_summary": "total_freight_cost",
    "product_summary": "total_freight_value",
}


def rebuild_marts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    run_time: datetime | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the order, customer and product marts under ``target`` and return their control totals.

    The raw tables' schemas are validated first. A single commit marker publishes all three marts under
    ``<target>/marts``, so an interrupted run leaves the previous version in place and is safe to retry. With
    ``namespace``, its catalog views are pointed at the new marts, giving dashboards stable names to query.
    """
    shop = Shop(spark, source)
    shop.check_schemas(COMMERCE_SCHEMAS)
    target = resolve_output_folder(spark, target)
    run_time = resolve_run_time(run_time)
    with scratch_scope(spark), VersionedFolder(
        spark, f"{target}/marts"
    ).publish() as folder:
        facts = MartFacts.stored(shop, "units")
        builders = {
            "order_summary": partial(build_order_summary, facts, run_time),
            "customer_summary": partial(build_customer_summary, facts, as_of, run_time),
            "product_summary": partial(build_product_summary, facts, as_of, run_time),
        }
        run_concurrently(
            spark,
            *(
                partial(_write_mart, build, f"{folder}/{mart}")
                for mart, build in builders.items()
            ),
        )
    if namespace:
        register_mart_views(spark, target, namespace)
    return compute_control_totals(spark, target)


def compute_control_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return the row count, column count and total freight of each mart stored under ``target``.

    The order and customer marts cover the same items, so their freight totals must match.
    """
    folder = VersionedFolder(spark, f"{target}/marts").current()
    totals = []
    for mart, freight_column in FREIGHT_COLUMNS.items():
        mart_df = spark.read.parquet(f"{folder}/{mart}")
        agg_exprs = aliased_exprs(
            mart=literal(mart),
            row_count="count(*)",
            column_count=str(len(mart_df.columns)),
            total_freight=money_sum(freight_column),
        )
        totals.append(mart_df.agg(*agg_exprs))
    return reduce(DataFrame.unionByName, totals)


def register_mart_views(
    spark: SparkSession, target: str, namespace: str | None = None
) -> None:
    """Register the marts under ``target`` as catalog views in ``namespace``, or as temporary views if it is unset."""
    folder = VersionedFolder(
        spark, f"{FileSystem(spark, target).absolute(target)}/marts"
    ).current()
    for mart in FREIGHT_COLUMNS:
        view_clause = (
            f"VIEW {namespace}.{mart}" if namespace else f"TEMPORARY VIEW {mart}"
        )
        spark.sql(
            f"CREATE OR REPLACE {view_clause} AS SELECT * FROM parquet.`{folder}/{mart}`"
        )


def _write_mart(build: Callable[[], DataFrame], folder: str) -> None:
    build().write.parquet(folder)
