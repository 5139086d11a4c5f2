"""Build the product catalog from brand directories, listings and product pages.

Links are resolved by joining on URL against the current version of the stored pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import aliased_exprs
from feira.functions.urls import extract_origin
from feira.operators.parallelism import run_concurrently, get_partition_count
from feira.plans.pages.storefront import (
    DIRECTORY_SPEC,
    LISTING_SPEC,
    PRODUCT_SPEC,
    LAYOUT,
    CurrentPages,
    StoreLayout,
)
from feira.sources.csv_files import replace_csv, write_csv
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import VersionedFolder, replace_table

LINKS_PER_BRAND = 5

# Replace hyphens with underscores. File names are limited to 255 bytes and Spark escapes a special character as
# three, so names that might exceed the limit are truncated and given a hash suffix to stay unique.
_NORMALIZED_BRAND = "replace(brand, '-', '_')"
_OUTPUT_NAME = f"""IF(octet_length(brand) + 2 * regexp_count(brand, '[^-_0-9A-Za-z]') <= 240, {_NORMALIZED_BRAND},
                      left({_NORMALIZED_BRAND}, 40) || '-' || sha2({_NORMALIZED_BRAND}, 256))"""

_DETAIL_COLUMNS = ("title", "price", "description")


def brand_directory(
    spark: SparkSession, source: Source, layout: StoreLayout = LAYOUT
) -> DataFrame:
    """Return each shop's brands and their listing URLs."""
    return extract_brands(CurrentPages(Shop(spark, source), layout))


def product_page_details(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    layout: StoreLayout = LAYOUT,
) -> DataFrame:
    """Extract the title, price and description from the current version of each product page.

    Pages that yield no product are reported in ``skipped_product_pages`` under ``target``.
    """
    pages = materialize(
        CurrentPages(Shop(spark, source), layout).of_kind("product", PRODUCT_SPEC)
    )
    skipped = pages.filter("product_fault IS NOT NULL").selectExpr(
        "url", "page_id", "product_fault AS reason"
    )
    replace_table(
        skipped, f"{resolve_output_folder(spark, target)}/skipped_product_pages"
    )
    return pages.filter("product_fault IS NULL").select(
        "url", "page_id", *_DETAIL_COLUMNS
    )


def brand_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    links_per_brand: int = LINKS_PER_BRAND,
    layout: StoreLayout = LAYOUT,
) -> DataFrame:
    """Build the product catalog from the first ``links_per_brand`` links in each brand's listing.

    Publishes ``brand_catalog`` under ``target``, replacing any previous version: ``products`` with one
    CSV output per brand, the ``summary`` CSV, and ``skipped`` with the brands and links that failed.
    """
    resolved_links = _resolve_product_links(
        Shop(spark, source), layout, links_per_brand
    )
    catalog = resolved_links.filter("reason IS NULL").select(
        "brand_url", "url", "brand", "position", *_DETAIL_COLUMNS
    )
    # Range partitioning keeps a small brand in one file while spreading a brand sold by many shops across tasks.
    sort_columns = ("brand_file", "brand_url", "position")
    products = (
        catalog.select("*", *aliased_exprs(brand_file=_OUTPUT_NAME))
        .repartitionByRange(get_partition_count(spark), *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(*_DETAIL_COLUMNS, "url", "brand", "brand_file")
    )
    with VersionedFolder(
        spark, f"{resolve_output_folder(spark, target)}/brand_catalog"
    ).publish() as folder:
        run_concurrently(
            spark,
            lambda: write_csv(
                products, f"{folder}/products", partition_by=("brand_file",)
            ),
            lambda: write_csv(
                _count_products_by_brand(resolved_links), f"{folder}/summary"
            ),
            lambda: write_csv(_get_skipped_links(resolved_links), f"{folder}/skipped"),
        )
    return catalog


def brand_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    links_per_brand: int = LINKS_PER_BRAND,
    layout: StoreLayout = LAYOUT,
) -> DataFrame:
    """Export product counts per brand to ``brand_summary`` under ``target`` and return them with the grand total."""
    counts = _count_products_by_brand(
        _resolve_product_links(Shop(spark, source), layout, links_per_brand)
    )
    replace_csv(counts, f"{resolve_output_folder(spark, target)}/brand_summary")
    total = counts.agg(F.sum("products_count")).scalar()
    return counts.select(
        "url", "brand", "products_count", total.alias("total_products")
    )


def brand_catalog_skips(
    spark: SparkSession,
    source: Source,
    links_per_brand: int = LINKS_PER_BRAND,
    layout: StoreLayout = LAYOUT,
) -> DataFrame:
    """Return the skipped brands and product links with their skip reasons, so they can be refetched."""
    return _get_skipped_links(
        _resolve_product_links(Shop(spark, source), layout, links_per_brand)
    )


def extract_brands(pages: CurrentPages) -> DataFrame:
    """Extract the distinct brands from the current directory pages."""
    return (
        pages.of_kind("directory", DIRECTORY_SPEC)
        .selectExpr(f"{extract_origin('url')} AS base_url", "explode(slugs) AS brand")
        .distinct()
        .selectExpr("base_url || '/' || brand AS brand_url", "base_url", "brand")
    )


def _resolve_product_links(
    shop: Shop, layout: StoreLayout, links_per_brand: int
) -> DataFrame:
    """Return one row per product link, or per brand with no links. ``reason`` is null if a product was found.

    The limit is applied before links are resolved, so a broken link is not replaced by the next one.
    """
    reason = """CASE WHEN NOT has_listing THEN 'listing_not_stored'
                     WHEN url IS NULL THEN 'listing_without_products'
                     WHEN page_id IS NULL THEN 'product_not_stored'
                     WHEN page_kind != 'product' THEN 'not_a_product_page'
                     ELSE product_fault END"""
    with scratch_scope(shop.spark) as materialize_result:
        pages = CurrentPages(shop, layout)
        brands = materialize(extract_brands(pages))
        listings = pages.at(brands.selectExpr("brand_url AS url"), LISTING_SPEC)
        listings = listings.selectExpr(
            "url AS brand_url", f"slice(product_urls, 1, {links_per_brand:d}) AS links"
        )
        links = materialize(
            brands.join(listings, "brand_url", "left").selectExpr(
                "brand_url",
                "brand",
                "links IS NOT NULL AS has_listing",
                "posexplode_outer(links) AS (place, url)",
            )
        )
        products = pages.at(
            links.selectExpr("url", "'product' AS page_kind"), PRODUCT_SPEC
        ).drop("page_id", "page_kind")
        resolved_links = links.join(pages.index, "url", "left").join(
            products, "url", "left"
        )
        columns = (
            "brand_url",
            "url",
            "brand",
            "place + 1 AS position",
            *_DETAIL_COLUMNS,
            f"{reason} AS reason",
        )
        return materialize_result(resolved_links.selectExpr(*columns))


def _count_products_by_brand(links: DataFrame) -> DataFrame:
    counts = (
        links.filter("reason IS NULL")
        .groupBy("brand", "brand_url")
        .agg(*aliased_exprs(products_count="count(*)"))
    )
    return counts.selectExpr("brand", "products_count", "brand_url AS url")


def _get_skipped_links(links: DataFrame) -> DataFrame:
    return links.filter("reason IS NOT NULL").select(
        "brand_url", "brand", "position", "url", "reason"
    )
