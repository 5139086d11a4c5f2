"""Product counts for stored brand listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import aliased_exprs
from feira.operators.chains import follow_chains
from feira.plans.pages.catalog import extract_brands
from feira.plans.pages.storefront import LISTING_SPEC, LAYOUT, CurrentPages, StoreLayout
from feira.sources.scratch import materialize
from feira.sources.tables import Shop, Source

MAX_EXTRA_PAGES = 20


def listing_product_counts(
    spark: SparkSession, source: Source, layout: StoreLayout = LAYOUT
) -> DataFrame:
    """Count product blocks and distinct product links on the current version of each listing page."""
    listings = CurrentPages(Shop(spark, source), layout).of_kind(
        "listing", LISTING_SPEC
    )
    return listings.selectExpr(
        "url",
        "page_id",
        "product_blocks",
        "bigint(array_size(product_urls)) AS product_links",
    )


def listing_load_more(
    spark: SparkSession,
    source: Source,
    further_loads: int = MAX_EXTRA_PAGES,
    layout: StoreLayout = LAYOUT,
) -> DataFrame:
    """Count each brand's distinct products by following its listing's pagination links.

    ``stop_reason`` is 'end' (no next link), 'missing_page', 'no_new_products' (which also ends cycles)
    or 'limit' (after ``further_loads``). The full pagination chain is built first, then truncated at the
    first page that is missing or adds no new products, which avoids running the job once per page.
    """
    current_pages = CurrentPages(Shop(spark, source), layout)
    brands = materialize(extract_brands(current_pages))
    pages = _get_pagination_candidates(current_pages, brands, further_loads)
    chains = follow_chains(
        pages.filter("next_url IS NOT NULL"), "url", "next_url", further_loads
    )
    page_products = (
        brands.join(chains.withColumnRenamed("url", "brand_url"), "brand_url", "left")
        .selectExpr("brand_url", "brand", "coalesce(chain, array(brand_url)) AS chain")
        .selectExpr(
            "brand_url",
            "brand",
            "array_size(chain) AS pages",
            "posexplode(chain) AS (step, url)",
        )
        .join(pages, "url")
        # Append a null sentinel so that a stored page with no products still produces a row.
        .selectExpr(
            "brand_url",
            "brand",
            "pages",
            "step",
            "explode(array_append(product_urls, NULL)) AS product",
        )
    )
    group_keys = ("brand_url", "brand", "pages")
    new_product_counts = (
        page_products.groupBy(*group_keys, "product")
        .agg(*aliased_exprs(step="min(step)", stored="max(step) + 1"))
        .groupBy(*group_keys, "step")
        .agg(*aliased_exprs(gain="count(product)", stored="max(stored)"))
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                gains="collect_list(struct(step, gain)) FILTER (WHERE gain > 0)",
                stored="max(stored)",
            )
        )
    )
    stop_reason = f"""CASE WHEN fruitless < stored THEN 'no_new_products'
                           WHEN stored < pages THEN 'missing_page'
                           WHEN pages > {further_loads:d} THEN 'limit'
                           ELSE 'end' END"""
    return new_product_counts.selectExpr(
        "*", "array_min(array_except(sequence(1, pages), gains.step)) AS fruitless"
    ).select(
        "brand_url",
        "brand",
        *aliased_exprs(
            loads="least(fruitless + 1, stored)",
            product_links="aggregate(gains, 0L, (total, load) -> total + IF(load.step < fruitless, load.gain, 0))",
            stop_reason=stop_reason,
        ),
    )


def _get_pagination_candidates(
    current_pages: CurrentPages, brands: DataFrame, further_loads: int
) -> DataFrame:
    """Return the current listings, plus the rare non-listing pages reachable from a brand URL or next link."""
    pages = materialize(current_pages.of_kind("listing", LISTING_SPEC))
    for _ in range(further_loads + 1):
        urls = (
            brands.selectExpr("brand_url AS url")
            .union(pages.select("next_url"))
            .distinct()
        )
        unparsed_urls = materialize(
            urls.join(current_pages.index, "url", "left_semi").join(
                pages, "url", "left_anti"
            )
        )
        if unparsed_urls.isEmpty():
            break
        pages = pages.unionByName(
            materialize(current_pages.at(unparsed_urls, LISTING_SPEC))
        )
    return pages
