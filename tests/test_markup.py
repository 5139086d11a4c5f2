import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feira.functions.markup import PageScanner
from feira.functions.selectors import Selector
from feira.functions.urls import resolve_url
from feira.operators.extraction import extract
from tests.support import collect_by_key

CLASS_SELECTOR = Selector(css_class="x")


def extract_texts(page, selector=CLASS_SELECTOR):
    scanner = PageScanner([selector])
    return [scanner.text_of(element) for element in scanner.scan(page)[0]]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p class=x>a<b>b</b><p>c", ["ab"]),
        ("<p class=x>a<div>b</div>", ["a"]),
        ("<ul><li class=x>a<ul><li>b</ul>c<li>d</ul>", ["abc"]),
        ("<dl><dt class=x>a<dd>b</dl>", ["a"]),
        ("<table><tr><td class=x>a<td>b<tr class=x><td>c</table>d", ["a", "c"]),
        ("<h1 class=x>a</h2>b", ["a"]),
        ("<h1 class=x>a<h2>b", ["a"]),
        ("<a class=x>a<a>b</a>c", ["a"]),
        ("<div class=x>a</span></b>b</div>c", ["ab"]),
        ("<span class=x>a<div></span>b</div></span>c", ["ab"]),
        ("<div class=x />a<br class=x>b", ["ab", ""]),
        ("<svg><path class=x /></svg>a", [""]),
        ("<body><div class=x>a</body></html>b", ["ab"]),
        ("<DIV CLASS='y\tx'>a</DiV>b", ["a"]),
        ("<i class='X x-y x\xa0z'>a</i><i class=y class=x>b</i>", []),
        (
            "<i title='>' class=x>1 < 2 &lt;3&nbsp;&amp;\r\n &copy 4</i>",
            ["1 < 2 <3 & © 4"],
        ),
        ("<!-- <i class=x> --><!--><i class=x>a<!-- b", ["a"]),
        ("<i class=x>a<SCRIPT>'</i><i class=x>'</script ><style>b</style>c", ["ac"]),
        ("<title class=x><i class=x>&amp;</title>", ["<i class=x>&"]),
        ('<i class=x>a<i class="x" title="b>', ["a"]),
        ("<i class=x>a<script>b", ["a"]),
        ("<b><div class=x>a</b>b</div>c", ["ab"]),
        ("<a class=x>a<div>b</a>c</div>d", ["a", "b"]),
        ("<b><i class=x>a</b>b</i>c", ["a", "b"]),
        ("<ul><li><a class=x>a<li>b</a>c</ul>", ["a", "b"]),
        ("<p><a class=x>a</p></a>b", ["a"]),
        ("<table><td><a class=x>a<td>b</table>c", ["a"]),
        ("<p><a class=x>a</p><table> <tr><td>b", ["a"]),
        ("<table><caption class=x>a<tr><td>b", ["a"]),
        ("<table><thead class=x><th>a<tbody><td>b", ["a"]),
    ],
)
def test_html_parsing_matches_browser_behavior(page, expected):
    assert extract_texts(page) == expected


def test_query_parameters_are_not_decoded_as_entities():
    (link,) = PageScanner([Selector("a")]).scan(
        '<a href="?x=1&amp;y=&#50;&copy=3&region&reg">'
    )[0]
    assert link.attributes["href"] == "?x=1&y=2&copy=3&region®"


def test_element_is_not_its_own_ancestor():
    selector = Selector("div", within=Selector("div", within=CLASS_SELECTOR))
    assert extract_texts(
        "<div class=x>a<div>b<div>c<div>d</div></div></div></div><div>e", selector
    ) == ["cd", "d"]


def test_implicit_html_and_body_count_as_ancestors():
    (link,) = PageScanner([Selector("a")]).scan(
        "<title>t</title><div><a></a></div><p>"
    )[0]
    assert (link.ancestor(3).start, link.ancestor(4)) == (0, None)


def test_unclosed_tags_are_parsed_in_linear_time():
    start = time.process_time()
    assert extract_texts("<div>" * 100_000 + "</b>" * 100_000 + "<i class=x>a") == ["a"]
    assert extract_texts(
        "<b>" * 20_000 + "<div>" * 20_000 + "</b>" * 20_000 + "<i class=x>a"
    ) == ["a"]
    assert time.process_time() - start < 30


TAGS = "<p <li> <a> </a> <b> </b> <div> </div> <script <table> <td> <tr> <head> <title> class=x".split()


@given(st.lists(st.sampled_from([*"<>/='\"&#; a-!", *TAGS])))
def test_arbitrary_markup_does_not_raise(fragments):
    extract_texts("".join(fragments), Selector())


def test_corrupt_pages_do_not_fail_the_job(spark):
    # Synthetic corrupt pages: invalid UTF-8, an oversized numeric character reference and very deep nesting.
    pages = [
        b"<i class=x>\xff</i>",
        b"<i class=x>a</i>&#" + b"9" * 5000,
        b"<span>" * 50000 + b"<i class=x>a",
    ]
    raw_df = spark.createDataFrame([(page,) for page in pages], "raw binary")
    html_df = raw_df.selectExpr("1 AS id", "string(raw) AS html")
    assert sorted(
        row.found[0].text
        for row in extract(html_df, {"found": CLASS_SELECTOR}).collect()
    ) == ["a", "a", "�"]


def test_url_resolution_follows_rfc_3986(spark):
    # Examples from RFC 3986 section 5.4, followed by cases that other resolvers normalize away.
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
        "g//h?": "http://a/b/c/g//h?",
        "#": "http://a/b/c/d;p?q#",
        "HTTPS://X/a/../%7e": "HTTPS://X/%7e",
        "mailto:a/../b": "mailto:a/../b",
    }
    links_df = spark.createDataFrame([(href,) for href in expected], "href string")
    resolved_df = links_df.selectExpr(
        "href", f"{resolve_url(repr('http://a/b/c/d;p?q#f'), 'href')} AS url"
    )
    assert collect_by_key(resolved_df, "href", "url") == expected
    assert (
        spark.sql(f"SELECT {resolve_url(repr('http://a?b/c'), repr('g'))}").first()[0]
        == "http://a/g"
    )
