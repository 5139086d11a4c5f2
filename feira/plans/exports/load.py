"""Incremental loading of raw CSV exports into typed tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import literal, aliased_exprs
from feira.operators.parallelism import run_concurrently
from feira.sources.csv_exports import load_export_files, parse_typed_records
from feira.sources.schemas import COMMERCE_SCHEMAS
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Source
from feira.sources.versions import VersionedFolder

_LEDGER_SCHEMA = "file_id bigint, dataset string, records bigint, loaded_records bigint, rejected_records bigint"
_QUARANTINE_SCHEMA = "file_id bigint, file_name string, dataset string, record_number int, reject_reason string, record string"


def load_csv_exports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Incrementally load new exports into ``target`` and return the record counts of all files loaded so far."""
    store = ExportStore(spark, f"{resolve_output_folder(spark, target)}/exports")
    store.load(load_export_files(spark, source, csv_folder))
    return store.ledger()


def load_review_exports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load only the review files, quarantining bad records, and return the reviews with their ``file_id``."""
    store = ExportStore(
        spark,
        f"{resolve_output_folder(spark, target)}/review_exports",
        ["order_reviews"],
    )
    store.load(load_export_files(spark, source, csv_folder))
    return store.table("order_reviews")


def rejected_export_records(
    spark: SparkSession, source: Source, csv_folder: str | None = None
) -> DataFrame:
    """Dry-run the load and return the records that would be quarantined, with source file and reject reason."""
    return select_rejected_records(
        parse_typed_records(
            load_export_files(spark, source, csv_folder), list(COMMERCE_SCHEMAS)
        )
    )


class ExportStore:
    """Append-only store with one typed table per dataset, a quarantine table and a ledger of loaded files.

    Each load commits to all tables atomically. A file is either fully loaded and recorded in the
    ledger or not loaded at all, so restarts are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        datasets: Sequence[str] = tuple(COMMERCE_SCHEMAS),
    ):
        self._spark = spark
        self._loads = VersionedFolder(spark, path)
        self._datasets = list(datasets)

    def table(self, dataset: str) -> DataFrame:
        """Return the loaded records of ``dataset``, with ``file_id`` and its declared columns."""
        return self._read(dataset, f"file_id bigint, {COMMERCE_SCHEMAS[dataset].ddl}")

    def quarantine(self) -> DataFrame:
        """Return the raw rejected records with their source file and reject reason."""
        return self._read("quarantine", _QUARANTINE_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the record counts of all files loaded so far."""
        return self._read("ledger", _LEDGER_SCHEMA)

    def load(self, files: DataFrame) -> None:
        """Load the ``files`` that belong to this store's datasets and are not yet in the ledger."""
        with scratch_scope(self._spark):
            self._load(files.filter(F.col("dataset").isin(self._datasets)))

    def _load(self, files: DataFrame) -> None:
        if self._loads.versions():
            new_ids = materialize(
                files.select("file_id").join(self.ledger(), "file_id", "left_anti")
            )
            (min_new_id,) = new_ids.agg(F.min("file_id")).first()
            if min_new_id is None:
                return
            # File IDs increase in arrival order, so this filter lets the scan skip the content of old files.
            files = files.filter(F.col("file_id") >= min_new_id).join(
                new_ids, "file_id", "left_semi"
            )
        records = materialize(
            parse_typed_records(files, self._datasets), partition_by=("dataset",)
        )
        counts = records.groupBy("file_id").agg(
            *aliased_exprs(
                records="count(*)",
                loaded_records="count_if(reject_reason IS NULL)",
                rejected_records="count(reject_reason)",
            )
        )
        outputs = {
            "ledger": files.select("file_id", "dataset")
            .join(counts, "file_id", "left")
            .fillna(0),
            "quarantine": select_rejected_records(records),
        }
        for dataset in self._datasets:
            valid_records = records.filter(
                f"dataset = {literal(dataset)} AND reject_reason IS NULL"
            )
            outputs[dataset] = valid_records.selectExpr(
                "file_id", *COMMERCE_SCHEMAS[dataset].columns
            )
        with self._loads.publish() as folder:
            write_tasks = (
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in outputs.items()
            )
            run_concurrently(self._spark, *write_tasks)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{folder}/{name}" for folder in self._loads.versions())
        )


def select_rejected_records(records: DataFrame) -> DataFrame:
    """Return the parsed ``records`` that have a reject reason, projected to the quarantine schema."""
    rejected = records.filter("reject_reason IS NOT NULL")
    return rejected.select(
        "file_id", "file_name", "dataset", "record_number", "reject_reason", "record"
    )
