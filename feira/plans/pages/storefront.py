"""Parse a shop's directory, listing and product pages into structured columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.formulas import literal, aliased_exprs
from feira.functions.selectors import Selector
from feira.functions.urls import resolve_url, trim_whitespace
from feira.operators.extraction import extract
from feira.operators.latest import get_latest_per_key
from feira.sources.scratch import materialize
from feira.sources.tables import Shop

# Placeholder in the exported catalog.
NO_DESCRIPTION = "No description available"

_PRODUCT_BLOCK = Selector(css_class="product-block", text=False)


@dataclass(frozen=True)
class StoreLayout:
    """Selectors for the brands, product links and product details on a shop platform."""

    brand_tags: Selector = Selector(
        "div", "tag", {"data-item-name": ""}, read="data-item-name", text=False
    )
    brand_links: Selector = Selector(
        "a", within=Selector(css_class="brands-list"), read="href", text=False
    )
    blocks: Selector = _PRODUCT_BLOCK
    block_links: Selector = Selector(
        "a", within=_PRODUCT_BLOCK, read="href", text=False
    )
    next_links: Selector = Selector(
        "a", attributes={"rel": r"(?i)\Anext\Z"}, read="href", text=False
    )
    titles: Selector = Selector(css_class="name", first_only=True)
    prices: Selector = Selector(css_class="cmp-price-price", first_only=True)
    descriptions: Selector = Selector(css_class="text", first_only=True)


LAYOUT = StoreLayout()


@dataclass(frozen=True)
class ExtractionSpec:
    """The ``StoreLayout`` selectors to apply to a page and the columns to derive from their matches."""

    selectors: tuple[str, ...]
    columns: Mapping[str, str]


def _filter_non_blank(values: str) -> str:
    return f"filter(transform({values}, value -> {trim_whitespace('value')}), value -> value != '')"


def _targets(links: str) -> str:
    hrefs = f"array_distinct({_filter_non_blank(f'{links}.attribute')})"
    return f"array_distinct(transform({hrefs}, href -> {resolve_url('url', 'href')}))"


_LINKED_SLUGS = (
    "transform(brand_links, link -> substring_index(link.attribute, '/', -1))"
)

DIRECTORY_SPEC = ExtractionSpec(
    ("brand_tags", "brand_links"),
    {
        "slugs": _filter_non_blank(
            f"IF(array_size(brand_tags) > 0, brand_tags.attribute, {_LINKED_SLUGS})"
        )
    },
)
LISTING_SPEC = ExtractionSpec(
    ("blocks", "block_links", "next_links"),
    {
        "product_blocks": "bigint(array_size(blocks))",
        "product_urls": _targets("block_links"),
        "next_url": f"get({_targets('next_links')}, 0)",
    },
)
PRODUCT_SPEC = ExtractionSpec(
    ("titles", "prices", "descriptions"),
    {
        "title": "get(titles, 0).text",
        "price": "get(prices, 0).text",
        "description": f"coalesce(get(descriptions, 0).text, {literal(NO_DESCRIPTION)})",
        "product_fault": """CASE WHEN page_kind != 'product' THEN 'not_a_product_page'
                                 WHEN array_size(titles) = 0 THEN 'no_title'
                                 WHEN array_size(prices) = 0 THEN 'no_price' END""",
    },
)


def parse_fetches(
    pages: DataFrame,
    layout: StoreLayout,
    *specs: ExtractionSpec,
    among: DataFrame | None = None,
) -> DataFrame:
    """Parse the HTML of each successful fetch into the columns defined by ``specs``. Supports streaming input."""
    selectors = {
        name: getattr(layout, name) for spec in specs for name in spec.selectors
    }
    columns = (column for spec in specs for column in aliased_exprs(**spec.columns))
    return extract(pages, selectors, among).select(
        "url", "page_id", "page_kind", "fetched_at", *columns
    )


class CurrentPages:
    """The latest successful fetch of each URL. Parsing costs far more than joining, so only requested pages are parsed.

    ``index`` holds the ``url``, ``page_id`` and ``page_kind`` of every current page.
    """

    def __init__(self, shop: Shop, layout: StoreLayout):
        self._fetches = shop.table("stored_pages").filter("html IS NOT NULL")
        self._layout = layout
        latest_fetches = get_latest_per_key(
            self._fetches.drop("html"), ["url"], ["fetched_at", "page_id"]
        )
        self.index = materialize(latest_fetches.drop("fetched_at"))

    def of_kind(self, kind: str, spec: ExtractionSpec) -> DataFrame:
        """Parse the current pages of the given kind using ``spec``."""
        is_kind = F.col("page_kind") == kind
        return self._read(
            self._fetches.filter(is_kind), materialize(self.index.filter(is_kind)), spec
        )

    def at(self, urls: DataFrame, spec: ExtractionSpec) -> DataFrame:
        """Parse the current pages matching ``urls`` using ``spec``. Every column of ``urls`` is a join key."""
        requested = materialize(
            self.index.join(urls.distinct(), urls.columns, "left_semi")
        )
        # Requested pages are almost always of one kind, so a range filter lets the scan skip the other kinds.
        kind_bounds = requested.agg(F.min("page_kind"), F.max("page_kind")).first()
        return self._read(
            self._fetches.filter(F.col("page_kind").between(*kind_bounds)),
            requested,
            spec,
        )

    def _read(
        self, fetches: DataFrame, wanted: DataFrame, spec: ExtractionSpec
    ) -> DataFrame:
        return parse_fetches(fetches, self._layout, spec, among=wanted)
