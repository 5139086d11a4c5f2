"""Ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.plans.marts.rebuild import register_mart_views
from feira.sources.tables import Shop, Source


def query(
    spark: SparkSession, source: Source, sql: str, target: str | None = None
) -> DataFrame:
    """Run Spark SQL over the raw tables and, if ``target`` is given, the three marts stored under it."""
    Shop(spark, source).register_views()
    if target:
        register_mart_views(spark, target)
    return spark.sql(sql)
