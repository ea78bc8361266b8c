"""Tests for parsing individual HTML pages. The malformed markup is synthetic."""

import random
import time
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.functions.markup import Element, Reader
from aulario.functions.selectors import Each, Link, Selector, Text
from aulario.functions.urls import resolve_url_sql
from aulario.layouts import COURSE_PAGE, LISTING_PAGE
from aulario.operators.extraction import extract_fields
from tests.support import make_df, rows, values

BASE_URL = "http://a/b/c/d;p?q"
TEXT_CASES = [
    ("<div class=x> a <i>b</i>\n c&nbsp;</div>d", "a b c"),
    ("<div class=x>a  b &amp; c &lt; d < e</div>", "a  b & c < d < e"),
    ("<DIV CLASS='y x'>a</Div>b", "a"),
    ('<div title="a>b" class="x">c</div>', "c"),
    ("<div class=x>a<!-- <b>no</b> -->b</div>", "a b"),
    ('<div class=x>a<script>"</div>"</script><style>p{}</style>b</div>', "a b"),
    ("<script><div class=x>no</div></script><!-- <div class=x> -->", None),
    ("<title><div class=x>no</div></title><textarea><p class=x>no</textarea>", None),
    ("<template><p class=x>no</p></template><p class=x>a", "a"),
    ("<p class=x>a<p>b", "a"),
    ("<p class=x><b>a<div>b</div>", "a"),
    ("<ul><li class=x>a<ul><li>b</ul>c<li>d</ul>", "a b c"),
    ("<dl><dt class=x>a<dd>b</dl>", "a"),
    ("<table><tr class=x><td>a<td>b<tr><td>c</table>", "a b"),
    ("<div class=x><table><tr><td>a</div>b</table>c</div>d", "ab c"),
    ("<h1 class=x>a<h2>b</h2>", "a"),
    ("<h1 class=x>a</h3>b", "a"),
    ("<div class=x>a</span>b</p>c<br>d</div>", "ab c d"),
    ("<span class=x><div>a</span>b</div>c</span>d", "ab c"),
    ("<div class=x><p><b>a<p>b</b>c</div>", "a b c"),
    ("<div class=x><b><p>a</b>b</p></div>c", "a b"),
    ('<div class="x"/>a</div>b', "a"),
    ("<div class=x>a</body></html>b", "ab"),
    ("<div class=x>a<a href='cut", "a"),
    ("<div class=x>a<!-- cut <b>b</b>", "a"),
    ("<div class=x>a<script>cut", "a"),
    ("<div class=x>a\r\nb</div>", "a\nb"),
    ("<svg><title/></svg><p class=x>a", "a"),
    ("<svg><title>icon</title><path class=x /><text>no</text></svg>", ""),
    ("<svg><path><p class=x>a<textarea><b></textarea>", "a <b>"),
    ("<div class=x>a<td>b</div><footer>no</footer>", "ab"),
    ("<iframe><h1 class=x>no</h1></iframe><h1 class=x>a</h1>", "a"),
    ("<![if old]><p class=x>a &amp", "a &"),
    ("<div class=x></div>", ""),
    ("<div class=xy>a</div>", None),
    ("", None),
    (
        "<template><template></template><h1 class=x>no</h1></template><h1 class=x>a</h1>",
        "a",
    ),
    (
        "<p class=x>a<template><b></p><td><script>'</template>'</script>no</template>b<template>no",
        "a b",
    ),
    (
        "<table><tr><td><h2 class=x>Cell</h2></td></tr><h1 class=x>Real</h1></table>",
        "Real",
    ),
    (
        "<div class=x>a<table> <tr><td>d</td>b</tr><p>c<tr><td>e</table>f</div>",
        "ab c d e f",
    ),
    ("<table class=x><form><tr><td>a</td></tr>no</form><table><tr><td>no</table>", "a"),
    ("<div class=x><table><tr><td><b>a</td></tr></table>b</b>c</div>", "a bc"),
    (
        "<div class=x><p><font size=1><font size=2>a<p>b</font>c</font>d</font>e</div>",
        "a b c de",
    ),
]
LABEL_CASES = [
    ('<h6 class="font-title-color m-0">Tipo de TUTORÍA</h6>', "Virtual"),
    ('<h6 class="font-title-color m-0"><span><i>Tutoría</i></span></h6>', "Virtual"),
    ('<h6 class="font-title-color m-0"><i></i>Tutoría</h6>', None),
    ('<h6 class="font-title-color m-0">Tutoría<!-- x --></h6>', None),
    ('<h6 class="font-title-color m-0">Tutoria</h6>', None),
    ('<h6 class="m-0 font-title-color">Tutoría</h6>', None),
    ('<h6 class="font-title-color m-0"></h6>', None),
]
STANDARD_HREFS = """g:h g ./g g/ /g //g ?y g?y #s g?y#s ;x . ./ .. ../ ../g ../..
    ../../../g /./g /../g g. ..g ./../g g/../h g?y/../x""".split()
LINK_CASES = [
    *((BASE_URL, href, urljoin(BASE_URL, href)) for href in STANDARD_HREFS),
    (BASE_URL, "\N{NO-BREAK SPACE}/Año?#\n", "http://a/Año?#"),
    (BASE_URL, "HTTPS://Other/a/../b", "HTTPS://Other/a/../b"),
    (BASE_URL, "http://A/c/../x?y/../z", "http://A/x?y/../z"),
    (BASE_URL, "http://a", "http://a"),
    (BASE_URL, "javascript:void(0)", "javascript:void(0)"),
    ("http://a", "g", "http://a/g"),
    (BASE_URL, "//[::1]:80/g", "http://[::1]:80/g"),
    (BASE_URL, "http://[broken/g", None),
    (BASE_URL, " ", None),
    ("no-scheme", "g", None),
    (None, "http://a/", None),
]
TAGS = "a b svg p li div h1 h2 h6 td tr table template caption button script title br".split()
FUZZ_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    *"<>&\"'=/ x",
    "<!--",
    "-->",
    "<![",
    "<a x",
]
PATHOLOGICAL_FRAGMENTS = [
    "<div>",
    "<b>x<p>",
    "<span></i>",
    "<div></ul>",
    "<a b='",
    "<!--",
    "<",
    "x</q>",
    "<table>x<td>",
    "<template>",
]


def read(spark, layout, *pages, base=BASE_URL):
    pages_df = make_df(
        spark,
        "no int, url string, html string",
        [(i, base, html) for i, html in enumerate(pages)],
    )
    records = sorted(
        rows(extract_fields(pages_df, layout).drop("html")), key=lambda row: row["no"]
    )
    assert [row["parse_error"] for row in records] == [None] * len(pages)
    return records


def extract_with_rule(spark, rule, *pages, base=BASE_URL):
    return [row["value"] for row in read(spark, {"value": rule}, *pages, base=base)]


@pytest.fixture(scope="module")
def texts(spark):
    return dict(
        zip(
            dict(TEXT_CASES),
            extract_with_rule(spark, Text(Selector(classes="x")), *dict(TEXT_CASES)),
        )
    )


@pytest.fixture(scope="module")
def links(spark):
    links_df = make_df(spark, "base string, href string", LINK_CASES).selectExpr(
        "*", f"{resolve_url_sql('base', 'href')} AS url"
    )
    return {
        (base, href): url for base, href, url in values(links_df, "base", "href", "url")
    }


@pytest.mark.parametrize(("html", "expected"), TEXT_CASES)
def test_extracted_text_matches_browser_rendering(texts, html, expected):
    assert texts[html] == expected


@pytest.mark.parametrize(("base", "href", "expected"), LINK_CASES)
def test_links_follow_standard_url_resolution(links, base, href, expected):
    assert links[base, href] == expected


def test_entity_decoding_preserves_query_parameters(spark):
    page = '<a href="?a=1&amp;b=2&copy=3&region=&#52;">'
    assert extract_with_rule(spark, Link(Selector("a")), page, base="http://h/p") == [
        "http://h/p?a=1&b=2&copy=3&region=4"
    ]


def test_each_rule_is_scoped_to_matched_element(spark):
    items_rule = Each(Selector("li"), {"name": Text(Selector("b"))})
    (lists,) = extract_with_rule(
        spark,
        Each(Selector("ul"), {"items": items_rule}),
        "<ul><li><b>a</b><li>none<li><b>c</ul><ul>",
    )
    assert lists == [
        {"items": [{"name": name} for name in ("a", None, "c")]},
        {"items": []},
    ]


def test_empty_preferred_heading_does_not_trigger_fallback(spark):
    assert extract_with_rule(
        spark,
        COURSE_PAGE["title"],
        '<h1>Portal</h1><h2 class="mb-md-0 font-weight-bold"></h2>',
    ) == [""]


def test_sidebar_labels(spark):
    pages = [
        f'<div class="row">{heading}<div class="col"><div>Virtual</div></div></div>'
        for heading, _ in LABEL_CASES
    ]
    assert extract_with_rule(spark, COURSE_PAGE["tutoria"], *pages) == [
        expected for _, expected in LABEL_CASES
    ]


def test_blank_href_in_card_body_yields_null_url(spark):
    card_template = '<li class="item-programa ais-Hits-item"><a href="/img"></a><div class="card-body"><a {}></a></div></li>'
    (cards,) = extract_with_rule(
        spark,
        LISTING_PAGE["cards"],
        (card_template.format('href=" "') + card_template.format("")) * 5000,
    )
    assert [card["url"] for card in cards] == [None, "http://a/img"] * 5000


def test_extracts_fields_under_deeply_nested_unclosed_tags(spark):
    (record,) = read(
        spark,
        COURSE_PAGE,
        "<div>" * 400
        + '<h2 class="font-weight-bold mb-md-0"><span>Python</span></h2><span class="course-price"><b>$5</b></span>'
        + '<div class="row"><h6 class="font-title-color m-0">NIVEL</h6><div class="col"><div>Básico</div></div></div>',
    )
    assert (record["title"], record["price"], record["category"]) == (
        "Python",
        "$5",
        "Básico",
    )


def test_all_unclosed_formatting_tags_carry_over_to_next_block(spark):
    body = Selector(classes="card-body")
    fonts = "".join(f"<font class=c{i}>" for i in range(50))
    layout = {
        "link": Link(Selector("a", inside=body)),
        "text": Text(Selector("font", "c30", inside=body)),
    }
    (record,) = read(
        spark,
        layout,
        f'<p><a href="/x"><b><i>{fonts}<u><em>a</p><div class="card-body">b</div>',
    )
    assert (record["link"], record["text"]) == ("http://a/x", "b")


@pytest.mark.parametrize("attribute", ["color", "class"])
def test_node_count_is_linear_with_unclosed_formatting_tags(attribute):
    nodes = Reader()("".join(f"<p><font {attribute}=c{i}>x</p>" for i in range(20_000)))
    assert nodes.count("x") == 20_000 and len(nodes) <= 4 * 20_000


@settings(max_examples=300, database=None, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=40))
def test_fuzzed_html_parses_to_valid_node_ranges(fragments):
    nodes = Reader()("".join(fragments))
    assert all(
        node.id == i < node.stop <= len(nodes)
        for i, node in enumerate(nodes)
        if type(node) is Element
    )


def test_field_extraction_handles_malformed_html(spark):
    rng, layout_fragments = random.Random(1), [
        '<h6 class="font-title-color m-0">nivel',
        "<b class='row col'>",
        "<a href=..>",
    ]
    layout_fragments += [
        '<li class="item-programa ais-Hits-item card-body">',
        '<b class="font-weight-bold text-primary">',
    ]
    pages = [
        "".join(rng.choices(FUZZ_FRAGMENTS + layout_fragments * 3, k=rng.randrange(60)))
        for _ in range(5000)
    ]
    assert (
        len(
            read(
                spark,
                {**COURSE_PAGE, **LISTING_PAGE},
                *pages,
                *(fragment * 40_000 for fragment in PATHOLOGICAL_FRAGMENTS),
            )
        )
        > 5000
    )


@pytest.mark.parametrize("piece", PATHOLOGICAL_FRAGMENTS)
def test_parse_time_is_linear_on_pathological_html(piece):
    start_time = time.process_time()
    Reader()(piece * 40_000)
    assert time.process_time() - start_time < 10
