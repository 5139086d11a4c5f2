"""Upsert exported order changes into the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import aliased_exprs
from feira.operators.latest import get_latest_per_key
from feira.sources.csv_exports import load_export_files, parse_typed_records
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import VersionedFolder, read_table, replace_table

# Columns identifying the source of a change, in the sort order used to pick the latest one.
PROVENANCE_COLUMNS = {
    "source_exported_at": "exported_at",
    "source_file_id": "file_id",
    "source_record": "record_number",
}


def upsert_order_exports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert exported orders into ``shop_orders`` and write the result to ``merged_orders`` under ``target``.

    The latest export of an order replaces its whole row. Applied changes are stored with their
    provenance and deduplicated against new files, so files can arrive out of order, across
    multiple runs or more than once. The source is not modified.
    """
    orders = Shop(spark, source).orders
    path = f"{resolve_output_folder(spark, target)}/merged_orders"
    records = parse_typed_records(
        load_export_files(spark, source, csv_folder), ["shop_orders"]
    )
    changes = records.filter("reject_reason IS NULL").select(
        *orders.columns, *aliased_exprs(**PROVENANCE_COLUMNS)
    )
    if VersionedFolder(spark, path).versions():
        changes = changes.unionByName(
            read_table(spark, path)
            .filter("merge_action != 'kept'")
            .drop("merge_action")
        )

    with scratch_scope(spark):
        # Materialize so that a small change set can be broadcast, avoiding a shuffle of the large order table.
        latest_changes = materialize(
            get_latest_per_key(changes, ["order_id"], list(PROVENANCE_COLUMNS))
        )
        unchanged = orders.join(latest_changes, "order_id", "left_anti").selectExpr(
            "*", "'kept' AS merge_action"
        )
        matched = orders.join(latest_changes, "order_id", "left_semi").selectExpr(
            "order_id", "'updated' AS merge_action"
        )
        upserts = latest_changes.join(matched, "order_id", "left").fillna(
            "inserted", ["merge_action"]
        )
        merged = replace_table(
            upserts.unionByName(unchanged, allowMissingColumns=True), path
        )
    return merged.select(*orders.columns, "source_file_id", "merge_action")
