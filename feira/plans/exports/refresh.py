"""Refresh job that upserts CSV exports into the commerce tables and rebuilds the order mart."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import literal, aliased_exprs
from feira.operators.joins import join_summary
from feira.operators.latest import get_latest_per_key
from feira.operators.parallelism import run_concurrently
from feira.plans.exports.load import select_rejected_records
from feira.plans.exports.upsert import PROVENANCE_COLUMNS
from feira.plans.marts.facts import MartFacts
from feira.plans.marts.orders import build_order_summary
from feira.plans.relations import resolve_run_time
from feira.sources.csv_exports import load_export_files, parse_typed_records
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import VersionedFolder

# Upsert keys per dataset. Payments have no primary key, so all payments of an order are replaced together.
MERGE_KEYS = {
    "shop_customers": ["customer_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id"],
    "order_reviews": ["review_id", "order_id"],
    "shop_products": ["product_id"],
    "shop_sellers": ["seller_id"],
}

# Mart columns used for change detection. Per-state ranks are excluded because almost any change shifts them.
TRACKED_COLUMNS = (
    "customer_unique_id",
    "customer_state",
    "order_status",
    "actual_delivery_time_days",
    "is_delivered_on_time",
    "total_items",
    "total_order_value",
    "product_categories",
    "total_payment_amount",
    "total_reviews",
    "min_review_score",
    "customer_seller_location_match",
    "order_sequence_number",
    "is_repeat_seller_purchase",
)


def refresh_order_mart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    csv_folder: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge the exports into the seven commerce tables, rebuild the order mart and return the changed orders.

    Orders are 'inserted', 'updated' or 'deleted' relative to the mart built from ``source``, which is not modified.
    One commit marker publishes the merged tables, ``order_summary`` and ``quarantine`` under ``<target>/refreshed``.
    The latest records per key are also saved there and deduplicated against later files, so out-of-order, late
    and duplicate files are safe to process.
    """
    shop = Shop(spark, source)
    versioned_output = VersionedFolder(
        spark, f"{resolve_output_folder(spark, target)}/refreshed"
    )
    previous_paths, run_time = versioned_output.versions()[-1:], resolve_run_time(
        run_time
    )
    with scratch_scope(spark), versioned_output.publish() as folder:

        def write_and_reload(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        def union_with_previous(df: DataFrame, name: str) -> DataFrame:
            return df.unionByName(
                spark.read.schema(df.schema).parquet(
                    *(f"{path}/{name}" for path in previous_paths)
                )
            )

        def upsert_dataset(dataset: str) -> DataFrame:
            table = shop.table(dataset)
            name = f"winning_records/{dataset}"
            valid_records = records.filter(
                f"dataset = {literal(dataset)} AND reject_reason IS NULL"
            )
            changes = union_with_previous(
                valid_records.select(
                    *table.columns, *aliased_exprs(**PROVENANCE_COLUMNS)
                ),
                name,
            )
            latest_changes = write_and_reload(
                _get_latest_changes(changes, dataset), name
            )
            unchanged = table.join(latest_changes, MERGE_KEYS[dataset], "left_anti")
            return write_and_reload(
                latest_changes.select(*table.columns).unionByName(unchanged), dataset
            )

        records = materialize(
            parse_typed_records(
                load_export_files(spark, source, csv_folder), list(MERGE_KEYS)
            ),
            ("dataset",),
        )
        write_and_reload(
            union_with_previous(
                select_rejected_records(records), "quarantine"
            ).distinct(),
            "quarantine",
        )
        merged = Shop(
            spark,
            dict(
                zip(
                    MERGE_KEYS,
                    run_concurrently(
                        spark, *(partial(upsert_dataset, name) for name in MERGE_KEYS)
                    ),
                )
            ),
        )
        old_mart, new_mart = run_concurrently(
            spark,
            lambda: build_order_summary(MartFacts(shop), run_time),
            lambda: write_and_reload(
                build_order_summary(MartFacts(merged), run_time), "order_summary"
            ),
        )
        return write_and_reload(_diff_snapshots(old_mart, new_mart), "changed_orders")


def _get_latest_changes(changes: DataFrame, dataset: str) -> DataFrame:
    keys = MERGE_KEYS[dataset]
    latest_changes = get_latest_per_key(changes, keys, list(PROVENANCE_COLUMNS))
    if dataset != "order_payments":
        return latest_changes
    join_keys = [*keys, "source_file_id"]
    # Identical payments have different record numbers, so distinct() only drops duplicates from reprocessed files.
    return join_summary(
        changes.distinct(), latest_changes.select(*join_keys), join_keys, "left_semi"
    )


def _diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    old = old.select("order_id", *aliased_exprs(old=tracked_struct))
    new = new.select("order_id", *aliased_exprs(new=tracked_struct))
    joined = old.join(new, "order_id", "full")
    change_type_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_type"
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        "order_id", change_type_expr, "new.*"
    )
