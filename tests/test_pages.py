import csv
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import cache
from itertools import groupby
from pathlib import Path
from urllib.parse import urljoin, urlsplit

import pytest

from feira.plans.pages import (
    catalog,
    charts,
    elements,
    listings,
    prices,
    search,
    storefront,
)
from feira.sources.versions import VersionedFolder, read_table
from tests.dom import parse
from tests.site import LONG_TEXT, SHOP_URL, listing, product
from tests.support import collect_by_key, run_sql, write_tables


@cache
def fetches(source):
    pages = run_sql(
        source,
        "SELECT * FROM stored_pages WHERE html IS NOT NULL ORDER BY fetched_at, page_id",
    )
    return [{**page, "root": parse(page["html"])} for page in pages]


def current(source, page_kind=None):
    pages = {page["url"]: page for page in fetches(source)}
    return {
        url: page
        for url, page in pages.items()
        if page_kind in (None, page["page_kind"])
    }


def assert_rows(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def read_csv_rows(folder, expected_header):
    rows = []
    for path in Path(folder).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == expected_header
        rows += map(tuple, records)
    return Counter(rows)


def get_first_text(nodes, default=None):
    return nodes[0].text if nodes else default


def resolve_link_urls(page, links):
    return list(
        dict.fromkeys(
            urljoin(page["url"], a.get("href").strip())
            for a in links
            if a.get("href").strip()
        )
    )


def product_urls(page):
    return resolve_link_urls(
        page, page["root"].find("a", inside=(None, "product-block"))
    )


def details(page):
    title, price = (
        get_first_text(page["root"].find(css_class=name))
        for name in ("name", "cmp-price-price")
    )
    description = get_first_text(
        page["root"].find(css_class="text"), "No description available"
    )
    return (
        None
        if page["page_kind"] != "product" or None in (title, price)
        else (title, price, description)
    )


def brand_tags(root):
    return [
        div.get("data-item-name")
        for div in root.find("div", "tag")
        if "data-item-name" in div.attributes
    ]


def expected_brands(source):
    brands = set()
    for url, page in current(source, "directory").items():
        links = page["root"].find("a", inside=(None, "brands-list"))
        slugs = brand_tags(page["root"]) or [
            a.get("href").split("/")[-1] for a in links
        ]
        base_url = "://".join(urlsplit(url)[:2])
        brands |= {
            (f"{base_url}/{slug.strip()}", base_url, slug.strip())
            for slug in slugs
            if slug.strip()
        }
    return brands


def expected_catalog(source, links_per_brand=5):
    pages = current(source)
    return [
        (brand_url, url, brand, position, *details(pages[url]))
        for brand_url, _, brand in expected_brands(source)
        if brand_url in pages
        for position, url in enumerate(
            product_urls(pages[brand_url])[:links_per_brand], 1
        )
        if url in pages and details(pages[url])
    ]


def test_page_elements(spark, site):
    expected = []
    for page in fetches(site):
        root = page["root"]
        hrefs = [a.get("href") for a in root.find("a")]
        fields = {
            "heading": [node.text for node in root.find() if node.tag in ("h1", "h2")],
            "block_title": [
                node.text for node in root.find("h3", inside=(None, "product-block"))
            ],
            "brand": brand_tags(root),
            "secure_link": [
                href
                for href in hrefs
                if href.startswith("https://") and "zuvelo" not in href
            ],
            "nineties": [
                node.text
                for node in root.find("span", inside=("div", "cZkKPy"))
                if "199" in node.text
            ],
            "product_name": [node.text for node in root.find(css_class="name")[:1]],
        }
        expected += [
            (page["page_id"], name, *match)
            for name in fields
            for match in enumerate(fields[name], 1)
        ]
    assert_rows(elements.page_elements(spark, site), expected)


def test_page_links(spark, site):
    expected = [
        (
            page["page_id"],
            position,
            urljoin(page["url"], link.get("href").strip()),
            link.text,
        )
        for page in fetches(site)
        for position, link in enumerate(
            (a for a in page["root"].find("a") if a.get("href").strip()), 1
        )
    ]
    assert_rows(elements.page_links(spark, site), expected)


def expected_search_results(source, needs_every_candidate=False):
    expected = []
    for page in (page for page in fetches(source) if page["page_kind"] == "search"):
        root, results = page["root"], {}
        nodes = root.find()
        long_text_divs = [
            d
            for d in root.find("div")
            if len(next((c for c in d.children if isinstance(c, str)), "")) > 50
        ]
        for link in root.find("a"):
            url, title = link.get("href"), link.text or get_first_text(
                root.find("h3"), "No title found"
            )
            if url.startswith("https://") and "zuvelo" not in url.lower() and title:
                candidates = [
                    get_first_text(
                        [
                            div
                            for ancestor in link.ancestors()[2:3]
                            for div in ancestor.find("div")
                            if div in long_text_divs
                        ]
                    ),
                    get_first_text(
                        [
                            div
                            for div in long_text_divs
                            if nodes.index(div) > nodes.index(link) + len(link.find())
                        ]
                    ),
                    get_first_text(
                        [
                            div
                            for div in root.find("div")
                            if re.search("desc|snippet", div.get("class"))
                        ]
                    ),
                ]
                descriptions = (
                    [] if needs_every_candidate and None in candidates else candidates
                )
                results.setdefault(
                    url,
                    (title, next(filter(None, descriptions), "No description found")),
                )
        expected += [
            (page["page_id"], url, n, *result)
            for n, (url, result) in enumerate(results.items(), 1)
        ]
    return expected


def test_search_results(spark, site, tmp_path):
    expected = expected_search_results(site)
    assert_rows(
        search.search_results(spark, site, str(tmp_path), datetime(2018, 9, 4, 6, 30)),
        expected,
    )
    exported_rows = read_csv_rows(
        tmp_path / "search_results_20180904_063000", ["Title", "URL", "Description"]
    )
    assert exported_rows == Counter(
        (title, url, description) for _, url, _, title, description in expected
    )


def parse_chart_pages(source):
    """Yield ``(page_id, (titles, years, ratings), entries)`` for each chart page."""
    for page in (page for page in fetches(source) if page["page_kind"] == "chart"):
        root, field_values, entries = page["root"], ([], [], []), []
        field_nodes = (
            [
                node
                for node in root.find("h3", "ipc-title__text")
                if "Filmarol Charts" not in node.text
            ],
            [
                node
                for node in root.find("span", "jttFlJ", ("div", "cZkKPy"))
                if re.search("199|200|201", node.text)
            ],
            root.find("span", "ipc-rating-star--rating"),
        )
        for node, field_index in (
            (node, i)
            for node in root.find()
            for i in range(3)
            if node in field_nodes[i]
        ):
            text = re.sub(r"^\d+\. ", "", node.text) if field_index == 0 else node.text
            field_values[field_index].append(text)
            if field_index == 0:
                entries.append([text, None, None])
            elif entries and entries[-1][field_index] is None:
                entries[-1][field_index] = text
        yield page["page_id"], field_values, entries


def test_chart_entries(spark, site, tmp_path):
    expected = [
        (page_id, n, *entry)
        for page_id, _, entries in parse_chart_pages(site)
        for n, entry in enumerate(entries, 1)
    ]
    assert_rows(charts.chart_entries(spark, site, str(tmp_path)), expected)
    exported_rows = read_csv_rows(
        tmp_path / "chart_entries", ["Title", "Year", "Rating"]
    )
    assert exported_rows == Counter(
        tuple(value or "" for value in row[2:]) for row in expected
    )


def test_empty_chart_export_replaces_previous_version_and_keeps_header(
    spark, small_site, empty, tmp_path
):
    for source in (small_site, empty):
        charts.chart_entries(spark, source, str(tmp_path))
    (csv_path,) = Path(
        VersionedFolder(spark, f"{tmp_path}/chart_entries").current()
    ).glob("*.csv")
    assert csv_path.read_text() == "Title,Year,Rating\n"


def test_chart_first_entry(spark, site):
    expected = [
        (page_id, *(next(iter(values), None) for values in field_values))
        for page_id, field_values, _ in parse_chart_pages(site)
    ]
    assert_rows(charts.chart_first_entry(spark, site), expected)


def test_chart_lists_by_position(spark, site):
    expected = [
        (page_id, n, *row, list(row) == entries[n - 1])
        for page_id, field_values, entries in parse_chart_pages(site)
        for n, row in enumerate(zip(*field_values), 1)
    ]
    assert_rows(charts.chart_lists_by_position(spark, site), expected)


def test_product_page_details(spark, site, tmp_path):
    pages = current(site, "product")
    expected = [
        (url, page["page_id"], *details(page))
        for url, page in pages.items()
        if details(page)
    ]
    assert_rows(catalog.product_page_details(spark, site, str(tmp_path)), expected)
    skipped_df = read_table(spark, f"{tmp_path}/skipped_product_pages")
    assert_rows(
        skipped_df.select("url"),
        [(url,) for url, page in pages.items() if not details(page)],
    )


def test_brand_directory(spark, site):
    assert_rows(catalog.brand_directory(spark, site), expected_brands(site))


def test_listing_product_counts(spark, site):
    expected = [
        (
            url,
            page["page_id"],
            len(page["root"].find(css_class="product-block")),
            len(product_urls(page)),
        )
        for url, page in current(site, "listing").items()
    ]
    assert_rows(listings.listing_product_counts(spark, site), expected)


def simulate_pagination(pages, page, max_extra_loads):
    seen_urls = set(product_urls(page))
    for load_count in range(1, max_extra_loads + 1):
        next_urls = resolve_link_urls(
            page, [a for a in page["root"].find("a") if a.get("rel") == "next"]
        )
        if not next_urls or next_urls[0] not in pages:
            return load_count, len(seen_urls), "missing_page" if next_urls else "end"
        page = pages[next_urls[0]]
        if seen_urls.issuperset(product_urls(page)):
            return load_count + 1, len(seen_urls), "no_new_products"
        seen_urls.update(product_urls(page))
    return max_extra_loads + 1, len(seen_urls), "limit"


@pytest.mark.parametrize("further_loads", [20, 2, 0])
def test_listing_load_more(spark, site, further_loads):
    pages = current(site)
    expected = [
        (url, brand, *simulate_pagination(pages, pages[url], further_loads))
        for url, _, brand in expected_brands(site)
        if url in pages
    ]
    assert_rows(listings.listing_load_more(spark, site, further_loads), expected)


def test_brand_catalog_and_csv_exports(spark, site, tmp_path):
    assert_rows(
        catalog.brand_catalog(spark, site, str(tmp_path), links_per_brand=1),
        expected_catalog(site, 1),
    )
    expected = expected_catalog(site)
    assert_rows(catalog.brand_catalog(spark, site, str(tmp_path)), expected)

    folder = Path(VersionedFolder(spark, f"{tmp_path}/brand_catalog").current())
    header = ["title", "price", "description", "url", "brand"]
    assert read_csv_rows(folder / "products", header) == Counter(
        (*row[4:], row[1], row[2]) for row in expected
    )
    partition_value = min(row[2] for row in expected if "-" in row[2]).replace("-", "_")
    partition_rows = [
        row for row in expected if row[2].replace("-", "_") == partition_value
    ]
    assert read_csv_rows(
        folder / "products" / f"brand_file={partition_value}", header
    ).total() == len(partition_rows)
    counts = Counter((row[2], row[0]) for row in expected)
    expected_summary = Counter(
        (brand, str(count), url) for (brand, url), count in counts.items()
    )
    assert (
        read_csv_rows(folder / "summary", ["brand", "products_count", "url"])
        == expected_summary
    )
    skipped_rows = read_csv_rows(
        folder / "skipped", ["brand_url", "brand", "position", "url", "reason"]
    )
    assert {row[0] for row in [*skipped_rows, *expected]} == {
        url for url, _, _ in expected_brands(site)
    }


def test_brand_summary(spark, site, tmp_path):
    counts = Counter((row[0], row[2]) for row in expected_catalog(site))
    assert_rows(
        catalog.brand_summary(spark, site, str(tmp_path)),
        [(*k, n, counts.total()) for k, n in counts.items()],
    )
    assert read_csv_rows(tmp_path, ["brand", "products_count", "url"]).total() == len(
        counts
    )


def test_brand_catalog_reports_skip_reasons(spark, small_site):
    skipped_df = catalog.brand_catalog_skips(spark, small_site).filter(
        f"startswith(brand_url, '{SHOP_URL}')"
    )
    reasons = collect_by_key(
        skipped_df.selectExpr("coalesce(url, brand) AS what", "reason").distinct(),
        "what",
        "reason",
    )
    assert reasons == {
        "gone": "listing_not_stored",
        "bare": "listing_without_products",
        "stale": "listing_without_products",
        f"{SHOP_URL}/bare": "not_a_product_page",
        f"{SHOP_URL}/p/dead": "product_not_stored",
        f"{SHOP_URL}/q/0": "product_not_stored",
        f"{SHOP_URL}/p/3": "no_title",
        f"{SHOP_URL}/p/4": "no_price",
    }


def write_site(folder, *pages):
    """Write a ``stored_pages`` table from ``(path, kind, html)`` tuples given in fetch order."""
    rows = [
        (page_id, SHOP_URL + path, kind, "2018-07-01", html)
        for page_id, (path, kind, html) in enumerate(pages)
    ]
    return write_tables(folder, stored_pages=rows)


def directory(*slugs):
    return "".join(f'<div class="tag" data-item-name="{slug}"></div>' for slug in slugs)


def test_misnested_markup_parsing_matches_browser_behavior(spark, tmp_path):
    table_html = f"""<table><caption><div>caption: {LONG_TEXT}</div></caption>
                <tr><td><a href="https://a.example">A</a><div>cell: {LONG_TEXT}</div>"""
    source = write_site(
        tmp_path,
        (
            "/p",
            "product",
            '<b><div class="name">Soap</b> 200ml</div><i class="cmp-price-price">1</i>',
        ),
        (
            "/l",
            "listing",
            '<font><div class=product-block></font><a href="/p1">x</a></div>',
        ),
        ("/d", "directory", '<ul><li><a href="/x">one<li>two</ul>'),
        ("/s", "search", table_html),
    )
    assert catalog.product_page_details(spark, source).first().title == "Soap 200ml"
    assert listings.listing_product_counts(spark, source).first().product_links == 1
    links_df = elements.page_links(spark, source).filter("page_id = 2")
    assert_rows(
        links_df, [(2, 1, f"{SHOP_URL}/x", "one"), (2, 2, f"{SHOP_URL}/x", "two")]
    )
    assert search.search_results(spark, source).first()[-1] == f"cell: {LONG_TEXT}"


def test_superseded_and_unlinked_pages_are_never_parsed(spark, tmp_path, monkeypatch):
    excluded_pages = [
        ("/", "directory", directory("old")),
        ("/a", "listing", listing("/2")),
        ("/1", "product", product("old")),
        ("/old", "listing", listing("/2")),
        ("/2", "product", product("beyond the limit")),
        ("/s", "search", ""),
    ]
    included_pages = [
        ("/", "directory", directory("a")),
        ("/a", "listing", listing("/1", "/2")),
        ("/1", "product", product("new")),
    ]
    parsed_page_ids = []
    original_extract = storefront.extract

    def spy_extract(*args):
        extracted_df = original_extract(*args)
        parsed_page_ids.extend(row.page_id for row in extracted_df.collect())
        return extracted_df

    monkeypatch.setattr(storefront, "extract", spy_extract)
    assert (
        catalog.brand_catalog(
            spark,
            write_site(tmp_path, *excluded_pages, *included_pages),
            links_per_brand=1,
        )
        .first()
        .title
        == "new"
    )
    assert parsed_page_ids == [6, 7, 8]


def test_long_brand_names_get_distinct_partitions(spark, tmp_path):
    slugs = [
        prefix + suffix
        for prefix in ("x" * 61, "y" * 400, "日" * 100)
        for suffix in "ab"
    ]
    pages = [("/", "directory", directory(*slugs)), ("/1", "product", product("one"))]
    source = write_site(
        tmp_path, *pages, *((f"/{slug}", "listing", listing("/1")) for slug in slugs)
    )
    catalog.brand_catalog(spark, source, str(tmp_path))
    partition_values = {
        folder.name.removeprefix("brand_file=")
        for folder in tmp_path.rglob("brand_file=*")
    }
    assert len(partition_values) == len(slugs) and partition_values >= set(slugs[:2])


def expected_price_history(source):
    prices_by_url = {}
    for page in fetches(source):
        match = re.fullmatch(
            r"R\$ ?(\d+|\d{1,3}(\.\d{3})+),(\d\d)",
            (details(page) or ["", ""])[1],
            re.ASCII,
        )
        if match and len(integer_part := match[1].replace(".", "")) <= 16:
            prices_by_url.setdefault(page["url"], {})[page["fetched_at"]] = Decimal(
                f"{integer_part}.{match[3]}"
            )
    for url, prices_by_time in prices_by_url.items():
        periods = [
            (price, list(timestamps))
            for price, timestamps in groupby(prices_by_time, prices_by_time.get)
        ]
        for n, (price, timestamps) in enumerate(periods):
            valid_to = periods[n + 1][1][0] if n + 1 < len(periods) else None
            yield url, n + 1, price, len(timestamps), timestamps[0], valid_to, (
                price - periods[n - 1][0] if n else None
            )


def test_price_history(spark, site):
    assert_rows(prices.catalog_price_history(spark, site), expected_price_history(site))


def test_unparseable_prices_are_reported_and_do_not_close_periods(spark, tmp_path):
    raw_prices = [
        "R$ 1.204,90",
        "R$ 12.04,90",
        "R$1204,90",
        "R$ 9,99",
        f"R$ {'1' * 17},00",
        "R$ 1.204,90",
        "R$ 1.204,90",
    ]
    pages = [
        (
            n,
            SHOP_URL,
            "product",
            f"2018-07-0{1 + n // 2} 0{n}:00",
            f'<p class="name"><p class="cmp-price-price">{text}',
        )
        for n, text in enumerate(raw_prices)
    ]
    history_df = prices.catalog_price_history(
        spark, write_tables(tmp_path, stored_pages=pages), str(tmp_path)
    )
    high_price = Decimal("1204.90")
    assert collect_by_key(history_df, "period_number", "price", "fetches") == {
        1: (high_price, 2),
        2: (Decimal("9.99"), 1),
        3: (high_price, 2),
    }
    assert_rows(
        read_table(spark, f"{tmp_path}/unreadable_prices").select("page_id"),
        [(1,), (4,)],
    )


@pytest.mark.parametrize(
    "query",
    [
        catalog.brand_catalog,
        catalog.brand_summary,
        listings.listing_load_more,
        search.search_results,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
