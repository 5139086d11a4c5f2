"""A small synthetic website with common crawl issues: refetches, dead links, pagination cycles and missing data."""

SHOP_URL = "https://shop.example"
LONG_TEXT = "a sentence that runs on for well over fifty characters in all"


def listing(*product_hrefs, next_href=None):
    blocks = "".join(
        f'<div class="col product-block"><a href=" {href} ">x</a><a>buy</a></div>'
        for href in product_hrefs
    )
    pagination = (
        ""
        if next_href is None
        else f'<a rel=next href="">no</a><a rel=next href="{next_href}">more</a>'
    )
    return f'<div class="product-block-banner"><a href="/sale">sale</a></div>{blocks}{pagination}'


def product(name):
    return f'<H1 CLASS=name>{name}</H1><span class="cmp-price-price">R$&nbsp;1,90</span><p class=text>"A", b<p>c'


def make_film_html(title, *metadata, rating=None):
    spans = "".join(f'<span class="jttFlJ">{value}</span>' for value in metadata)
    rating_html = (
        f'<span class="ipc-rating-star--rating">{rating}</span>' if rating else ""
    )
    return f'<li><h3 class="ipc-title__text">{title}</h3><div class="cZkKPy">{spans}</div>{rating_html}'


def result(href, label, snippet_html=""):
    return (
        f'<div><div><span><a href="{href}">{label}</a></span></div>{snippet_html}</div>'
    )


def make_site_pages() -> list[tuple]:
    slugs = [
        "a-b",
        "a_b",
        "a-b",
        " loop ",
        "",
        "gone",
        "bare",
        "long",
        "exact",
        "stale",
    ]
    slugs += ["ç&amp;/..", "z" * 300, "odd"]
    tags = "".join(f'<div class="tag" data-item-name="{slug}"></div>' for slug in slugs)
    old_layout = '<ul class="brands-list"><li><a href="/m/a-b"></a><li><a href="solo"></a><li><a href="/m/"></a></ul>'
    pages = [
        (f"{SHOP_URL}/p/brands?x=/1", "directory", 1, tags + old_layout),
        ("http://old.example:8080", "directory", 1, old_layout),
        ("http://old.example:8080/a-b", "listing", 1, listing(f"{SHOP_URL}/p/1")),
        (
            f"{SHOP_URL}/a-b",
            "listing",
            2,
            listing("/p/1", "p/1", "", "/p/dead", "./p/2", "/p/3", "/p/4", "/p/5"),
        ),
        (f"{SHOP_URL}/a-b", "listing", 1, listing("/p/5")),
        (f"{SHOP_URL}/a-b", "listing", 3, None),
        (
            f"{SHOP_URL}/a_b",
            "listing",
            1,
            listing("/p/1", "/bare", next_href="?page=404"),
        ),
        (f"{SHOP_URL}/loop", "listing", 1, listing("/p/1", next_href="?2")),
        (f"{SHOP_URL}/loop?2", "listing", 1, listing("/p/2", next_href="/loop")),
        (f"{SHOP_URL}/bare", "listing", 1, ""),
        (f"{SHOP_URL}/stale", "listing", 1, listing(next_href="?2")),
        (f"{SHOP_URL}/stale?2", "listing", 1, listing("/p/1", next_href="?3")),
        (f"{SHOP_URL}/stale?3", "listing", 1, listing("/p/1", next_href="/long")),
        (f"{SHOP_URL}/ç&/..", "listing", 1, listing("/p/5")),
        (f"{SHOP_URL}/{'z' * 300}", "listing", 1, listing("/p/5", next_href="z" * 300)),
        (f"{SHOP_URL}/odd", "search", 1, listing("/p/5", next_href="/bare")),
        *(
            (
                f"{SHOP_URL}/{brand}{f'?{n}' if n else ''}",
                "listing",
                1,
                listing(f"/q/{n}", next_href=f"?{n + 1}"),
            )
            for brand, page_count in (("long", 25), ("exact", 20))
            for n in range(page_count)
        ),
        (f"{SHOP_URL}/p/1", "product", 2, product("new")),
        (f"{SHOP_URL}/p/1", "product", 1, product("old")),
        (f"{SHOP_URL}/p/2", "product", 1, product("first")),
        (
            f"{SHOP_URL}/p/2",
            "product",
            1,
            '<!-- <b class="name">x</b> --><b class="name"></b><i class="cmp-price-price">',
        ),
        (f"{SHOP_URL}/p/3", "product", 1, product("replaced by an error")),
        (f"{SHOP_URL}/p/3", "product", 2, "<h1>Error</h1>"),
        (
            f"{SHOP_URL}/p/4",
            "product",
            1,
            '<h1 class="name">no price</h1><span class="cmp-price-pri',
        ),
        (
            f"{SHOP_URL}/p/5",
            "product",
            1,
            product("five <script>'<b class=name>'</script>&amp;\n six"),
        ),
        (
            "https://films.example/1",
            "chart",
            1,
            make_film_html("Filmarol Charts", "1999"),
        ),
        ("https://films.example/2", "chart", 1, ""),
        (
            "https://films.example/3",
            "chart",
            1,
            make_film_html("Filmarol Charts")
            + make_film_html("1. Same", "2001", rating="9.1")
            + make_film_html("2. Same", "1957", "2h", rating="9.0")
            + make_film_html("7. Dr. Vabo", "1994", "2010")
            + make_film_html("2046", "2004", rating="7.4"),
        ),
        (
            "https://zuvelo.example/1",
            "search",
            1,
            "<html><body>"
            + result("https://ZUVELO.example", "own site")
            + result(
                "https://a.example/?x=1&amp;y=2",
                "<h3>A</h3>",
                f"<div>{LONG_TEXT}</div>",
            )
            + result("https://a.example/?x=1&y=2", "again")
            + result(
                "https://b.example", "<img>", f"<div>short<b>{LONG_TEXT}</b></div>"
            )
            + result("https://c.example", "C", f"<div>{' ' * 60}</div>")
            + result(
                "http://d.example",
                "D",
                f'<div class="short-desc">{LONG_TEXT} too</div>',
            )
            + result("https://e.example", "E"),
        ),
        (
            "https://zuvelo.example/2",
            "search",
            1,
            '<html><body><a href="https://a.example"> </a>',
        ),
        (
            "https://zuvelo.example/3",
            "search",
            1,
            f'<html><body><div>{LONG_TEXT}</div><h3></h3><a href="https://a.example"></a><a href="https://a.example">A</a>',
        ),
    ]
    return [
        (n, url, page_type, f"2018-07-0{day}", html)
        for n, (url, page_type, day, html) in enumerate(pages, 1)
    ]
