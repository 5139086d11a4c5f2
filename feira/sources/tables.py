"""Read the raw tables from Parquet, CSV, a catalog or existing DataFrames."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from feira.sources.csv_files import read_csv
from feira.sources.filesystem import FileSystem
from feira.sources.schemas import SCHEMAS

# A folder with one ``<table>.parquet`` file or directory per table, or a mapping of table names to DataFrames.
Source = str | os.PathLike | Mapping[str, DataFrame]

# Streams process a backlog in micro-batches of about this size, each committed separately.
BYTES_PER_BATCH = 64 * 2**30


class SchemaError(ValueError):
    """Raised when raw tables are missing or do not match their declared schemas."""


class Shop:
    """Lazily loaded raw tables of one marketplace."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table with only the columns declared in its schema."""
        if name not in self._opened:
            schema = SCHEMAS[name]
            if isinstance(self._source, Mapping):
                self._opened[name] = self._source[name].selectExpr(*schema.columns)
            else:
                self._opened[name] = self.spark.read.schema(schema.ddl).parquet(
                    self._path(name)
                )
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table's Parquet files as a stream. A mapping source must supply its own streaming DataFrame."""
        if isinstance(self._source, Mapping):
            return self.table(name)
        reader = self.spark.readStream.schema(SCHEMAS[name].ddl).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        # A glob pattern lets the path be either a single file or a folder.
        return reader.parquet(f"{os.fspath(self._source)}/{{{name}.parquet}}")

    @property
    def customers(self) -> DataFrame:
        """One row per account; ``customer_unique_id`` identifies the person, who can have multiple accounts."""
        return self.table("shop_customers")

    @property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        """One row per unit sold."""
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        """One row per payment; identical rows are separate payments, not duplicates."""
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        """One row per review and order; may contain duplicates."""
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        """One row per product."""
        return self.table("shop_products")

    @property
    def sellers(self) -> DataFrame:
        """One row per seller."""
        return self.table("shop_sellers")

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the source. A job requires only the tables it reads."""
        if isinstance(self._source, Mapping):
            return name in self._source
        return FileSystem(self.spark, self._path(name)).exists(self._path(name))

    def check_schemas(self, names: Iterable[str]) -> None:
        """Validate schemas, raising a ``SchemaError`` listing every missing table, missing column and type mismatch."""
        errors = []
        for name in names:
            if not self.has_table(name):
                errors.append(f"{name} is missing")
                continue
            actual_types = dict(self._as_stored(name).dtypes)
            for column, expected_type in SCHEMAS[name].columns.items():
                if actual_types.get(column) != expected_type:
                    errors.append(
                        f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
                    )
        if errors:
            raise SchemaError("; ".join(errors))

    def register_views(self) -> None:
        """Register each available table as a temporary view of the same name for ``spark.sql``."""
        for name in filter(self.has_table, SCHEMAS):
            self.table(name).createOrReplaceTempView(name)

    def _as_stored(self, name: str) -> DataFrame:
        if isinstance(self._source, Mapping):
            return self._source[name]
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{os.fspath(self._source)}/{name}.parquet"


def catalog_source(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Build a source from the raw tables that exist in a catalog namespace, such as ``lake.bronze``."""
    qualified_names = {name: f"{namespace}.{name}" for name in SCHEMAS}
    return {
        name: spark.table(table)
        for name, table in qualified_names.items()
        if spark.catalog.tableExists(table)
    }


def csv_source(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Build a source from the ``<table>.csv`` files or directories in ``folder``, matching columns by name.

    The files must be clean, as a value of the wrong type fails the job. For dirty data use
    ``load_csv_exports``, which quarantines invalid records.
    """
    file_names = FileSystem(spark, folder).names(folder)
    return {
        name: read_csv(spark, f"{folder}/{name}.csv", infer_types=False).selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in schema.columns.items()
            )
        )
        for name, schema in SCHEMAS.items()
        if f"{name}.csv" in file_names
    }
