"""Copy the raw tables into a catalog, bucketed by the join keys that downstream jobs use."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import literal, aliased_exprs
from feira.operators.parallelism import run_concurrently, get_partition_count
from feira.sources.schemas import SCHEMAS
from feira.sources.tables import Shop, Source

# The most common join or grouping key of each large table.
BUCKET_KEYS = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "shop_customers": "customer_id",
    "shop_products": "product_id",
}


def copy_to_catalog(
    spark: SparkSession, source: Source, namespace: str, buckets: int | None = None
) -> DataFrame:
    """Copy the raw tables into a new catalog ``namespace``, bucketed by join key, and return their row counts.

    Shuffling once at write time lets jobs that read the namespace join and group by order without a
    shuffle. All rows of an order share a bucket, so use unbucketed files if the data is so skewed that
    a single order may not fit in one task.
    """
    shop, buckets = Shop(spark, source), buckets or get_partition_count(spark)
    spark.sql(f"CREATE NAMESPACE {namespace}")

    def copy_table(name: str) -> DataFrame:
        writer = shop.table(name).write
        if key := BUCKET_KEYS.get(name):
            writer = (
                shop.table(name)
                .repartition(buckets, key)
                .write.bucketBy(buckets, key)
                .sortBy(key)
            )
        writer.saveAsTable(f"{namespace}.{name}", format="parquet")
        return spark.table(f"{namespace}.{name}").agg(
            *aliased_exprs(table_name=literal(name), row_count="count(*)")
        )

    copy_tasks = (partial(copy_table, name) for name in SCHEMAS if shop.has_table(name))
    return reduce(DataFrame.unionByName, run_concurrently(spark, *copy_tasks))
