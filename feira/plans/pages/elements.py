"""Extract configurable fields and links from all stored pages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import literal
from feira.functions.selectors import Selector
from feira.functions.urls import resolve_url, trim_whitespace
from feira.operators.extraction import extract
from feira.sources.tables import Shop, Source

LINK = Selector("a", attributes={"href": ""}, read="href")


@dataclass(frozen=True)
class Field:
    """A field to extract from pages: the attribute that ``selector`` reads, or the element's text by default."""

    selector: Selector
    text_contains: str = ""

    def values(self, matches: str) -> str:
        """Return a SQL expression for the array of this field's values in ``matches``."""
        filtered = f"filter({matches}, match -> contains(match.text, {literal(self.text_contains)}))"
        return f"{filtered}.{'attribute' if self.selector.read else 'text'}"


FIELDS = {
    "heading": Field(Selector("h1 h2")),
    "block_title": Field(Selector("h3", within=Selector(css_class="product-block"))),
    "brand": Field(
        Selector("div", "tag", {"data-item-name": ""}, read="data-item-name")
    ),
    "secure_link": Field(
        Selector("a", attributes={"href": "(?s)^https://(?!.*zuvelo)"}, read="href")
    ),
    "nineties": Field(
        Selector("span", within=Selector("div", "cZkKPy")), text_contains="199"
    ),
    "product_name": Field(Selector(css_class="name", first_only=True)),
}


def page_elements(
    spark: SparkSession, source: Source, fields: Mapping[str, Field] = FIELDS
) -> DataFrame:
    """Extract all fields in one pass, returning one row per page, field and match, numbered in document order."""
    columns = {f"matches_{index}": entry for index, entry in enumerate(fields.items())}
    pages = Shop(spark, source).table("stored_pages").select("page_id", "html")
    map_entries = ", ".join(
        f"{literal(name)}, {field.values(column)}"
        for column, (name, field) in columns.items()
    )
    return (
        extract(
            pages, {column: field.selector for column, (_, field) in columns.items()}
        )
        .selectExpr("page_id", f"explode(map({map_entries})) AS (field, found)")
        .selectExpr("page_id", "field", "posexplode(found) AS (place, value)")
        .selectExpr("page_id", "field", "place + 1 AS position", "value")
    )


def page_links(
    spark: SparkSession, source: Source, links: Selector = LINK
) -> DataFrame:
    """Return the absolute URL and text of every non-empty link in each fetch."""
    pages = Shop(spark, source).table("stored_pages").select("page_id", "url", "html")
    non_empty_links = (
        f"filter(links, link -> {trim_whitespace('link.attribute')} != '')"
    )
    return (
        extract(pages, {"links": links})
        .selectExpr("page_id", "url", f"posexplode({non_empty_links}) AS (place, link)")
        .selectExpr(
            "page_id",
            "url",
            "place",
            "link.text",
            f"{trim_whitespace('link.attribute')} AS href",
        )
        .selectExpr(
            "page_id",
            "place + 1 AS position",
            f"{resolve_url('url', 'href')} AS link_url",
            "text AS link_text",
        )
    )
