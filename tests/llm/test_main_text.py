"""All pages in this module, including the malformed markup, are synthetic test data."""

import random
import re
from collections import Counter
from html import unescape

from aulario.llm import jobs
from aulario.llm.main_text import extract_main_text
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import make_df, rows, values

PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE = random_text(1, 30)
TWO = random_text(2, 40)
NOISE = random_text(3, 90)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul>'
LAYOUTS = [
    f"<title>x</title><header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>{NOISE}</footer>",
    f'<div class="has-sidebar"><div class="k">{BODY}</div><div id="sideBar"><p>{NOISE}</div></div>',
    f'<main>{BODY}<section class="comments"><article><p>{NOISE}</article></section></main><aside>{NOISE}</aside>',
    f"<article><header><h1>Title</h1></header><section><p>{ONE}</section><div><div>{TWO}</div></div></article>",
    f'<article><h1>Title</h1>{ONE}<div class="ad">Buy</div>{TWO}{MENU}<form>Sign up<input></form></article>',
    f"<table><tr><td>{MENU}<td>Title<br><br>{ONE}<br>{TWO}<td>Weather</table>",
    f'<form id="page"><div>{MENU}</div><div>{BODY}</div><div>© 2024</div></form>',
    f'<div class="cookie-notice">{NOISE}</div><div hidden>{NOISE}</div><script>"</p>"</script><!-- x -->{BODY}',
    f'<div class="post">{BODY}</div><div class="post-comments"><div class="post">{NOISE}</div></div>',
    "<div>" * 3000 + BODY,
]


def texts(spark, data):
    return values(
        extract_main_text(with_clashing_columns(make_df(spark, PAGES_SCHEMA, data))),
        "page_id",
        "text",
    )


def test_extracts_main_text_from_single_pages_across_layouts(spark):
    inline = '<p> a\n\t<b>b</b>c &amp;lt; <a href="/">d</a>&#233;&nbsp;<span class="share">e</span><p><a href="/">f</a>'
    data = [
        (i, f"http://host{i}.example/", html)
        for i, html in enumerate([*LAYOUTS, inline])
    ]
    assert texts(spark, data) == list(
        enumerate([f"Title\n{ONE}\n{TWO}"] * len(LAYOUTS) + ["a bc &lt; dé e\nf"])
    )


def test_host_consensus_overrides_page_choice_for_short_article(spark, as_if_large):
    def make_page(i, article):
        return f'<div class="k n-{1000 + i}"><div id="y"><p>{article}</div><div id="z"><p>{random_text(i, 20)}</div></div>'

    typical = [(i, f"https://a.example/{i}", make_page(i, NOISE)) for i in range(5)]
    other_template = [
        (i, f"https://a.example/{i}", f'<section class="q">{ONE}</section>')
        for i in (5, 6)
    ]
    short = [
        (7, "http://A.example/7", make_page(7, "Short.")),
        (8, "http://b.example/8", make_page(8, "Short.")),
    ]
    actual = [text for _, text in texts(spark, typical + other_template + short)]
    assert actual == [*[NOISE] * 5, ONE, ONE, "Short.", random_text(8, 20)]


def test_article_with_uneven_sections_is_fully_extracted(spark):
    long = random_text(4, 150)
    short = random_text(5, 45)
    shortest = random_text(6, 30)
    a, b, c = (f'<div class="text">{part}</div>' for part in (long, short, shortest))
    widget = '<div class="z">Weather</div>'
    layouts = {
        f"<div><h1>Title</h1>{a}{b}{c}</div>": f"Title\n{long}\n{short}\n{shortest}",
        f"Site<div><h1>Title</h1>{widget}{c}<div>Quote</div>{a}<p>End</p>{widget}</div>": (
            f"Title\n{shortest}\nQuote\n{long}\nEnd"
        ),
    }
    pages = [(url, html) for url in (None, "https://a.example/") for html in layouts]
    actual = texts(spark, [(i, *page) for i, page in enumerate(pages)])
    assert actual == list(enumerate(layouts[html] for _, html in pages))


def test_article_includes_sections_headings_and_sources(spark):
    long = "A search halves the list at every step. " * 20 + "So it is fast."
    end = "That is all."
    sources = '<ul><li><a href="/first">First source</a><li><a href="https://b.example/">Second source</a></ul>'
    comments = "<p>Thanks!<p>Me too."
    layouts = {
        f"<main><h1>T</h1><section>{long}</section><section>{end}</section></main>": [
            long,
            end,
        ],
        f"<div><h1>T</h1><section>{long}</section><section>{end}</section></div>": [
            long,
            end,
        ],
        f'<div><h1>T</h1><section class="a">{long}</section><section class="b">{end}</section></div>': [
            long,
            end,
        ],
        f"<div><h1>T</h1><div>{long}</div><div>{end}</div></div>": [long, end],
        f"<div><div><h1>T</h1>{long}</div><div>{end}</div></div>": [long, end],
        f'<div><h1>T</h1><p>By me</p><div class="text">{long}</div><div class="z">Weather</div></div>': [
            "By me",
            long,
        ],
        f'<article><h1>T</h1>{long}<section id="discussion">{end}</section></article>': [
            long,
            end,
        ],
        f'<article><h1>T</h1>{long}<section id="related-work">{end}</section></article>': [
            long,
            end,
        ],
        f'<article><h1>T</h1>{long}<div id="related-work">{end}</div></article>': [
            long,
            end,
        ],
        f'<article><h1>T</h1><h2 id="binary-search">Binary search</h2>{long}</article>': [
            "Binary search",
            long,
        ],
        f'<main><section id="binary-search"><h1>T</h1>{long}</section></main>': [long],
        f'<div><h1>T</h1>{long}<div id="search"><h2>3. Search</h2>{end}</div></div>': [
            long,
            "3. Search",
            end,
        ],
        f"<article><h1>T</h1>{long}{sources}</article>": [
            long,
            "First source",
            "Second source",
        ],
        f'<main><h1>T</h1>{long}<div id="comentarios">{comments}</div></main>': [long],
        f'<main><h1>T</h1>{long}<section id="comments"><h2>Comments</h2>{comments}</section></main>': [
            long
        ],
        f'<main><h1>T</h1>{long}<div id="related-posts">Read on</div></main>': [long],
    }
    pages = [
        (url, html)
        for i, html in enumerate(layouts)
        for url in (None, *[f"https://h{i}.example/"] * 3)
    ]
    actual = texts(spark, [(i, *page) for i, page in enumerate(pages)])
    assert actual == list(
        enumerate("\n".join(["T", *layouts[html]]) for _, html in pages)
    )


def test_block_repeated_in_most_host_articles_is_removed_as_boilerplate(spark):
    def make_page(host, text):
        widget = '<div class="k">Follow us</div><ul><li><a href="/p">Print</a><li><a href="/m">Mail</a></ul>'
        return (
            f"https://{host}/",
            f'<article><section>{text}</section>{widget}<div class="q">{text[:9]}</div></article>',
        )

    typical = [random_text(i, 30) for i in range(4)]
    few = [ONE, TWO]
    duplicates = [ONE] * 5
    articles_by_host = {"usual": typical, "few": few, "copies": duplicates}
    pages = [
        make_page(host, text)
        for host, articles in articles_by_host.items()
        for text in articles
    ]
    assert [
        text for _, text in texts(spark, [(i, *page) for i, page in enumerate(pages)])
    ] == [
        *(f"{text}\n{text[:9]}" for text in typical),
        *(f"{text}\nFollow us\nPrint\nMail\n{text[:9]}" for text in few + duplicates),
    ]


def test_rare_template_on_large_host_keeps_its_consensus(spark):
    common = [f"<article>{random_text(i, 5)}</article>" for i in range(2000)]
    rare = [
        f'<div id="y">{article}</div><div id="z">{ONE}</div>'
        for article in (NOISE, NOISE + " more", "Short.")
    ]
    actual = texts(
        spark, [(i, "https://a.example/", html) for i, html in enumerate(rare + common)]
    )
    assert actual[:3] == [(0, NOISE), (1, NOISE + " more"), (2, "Short.")]


def test_consensus_vote_matches_reference_implementation(spark, as_if_large):
    rng = random.Random(1)
    templates = ["abc", "ad", "be", "fg", "h"]
    pages = [
        (
            f"h{rng.choice([0] * 9 + list(range(30)))}",
            dict(zip(names, rng.sample(range(1, 60), len(names)))),
        )
        for names in rng.choices(templates, k=400)
    ]
    n_pages = Counter((host, name) for host, sizes in pages for name in sizes)
    n_votes = Counter((host, max(sizes, key=sizes.get)) for host, sizes in pages)
    winners = {
        key: (n / n_pages[key], n)
        for key, n in n_votes.items()
        if n >= 2 and 2 * n > n_pages[key]
    }

    def make_html(sizes):
        return "".join(
            f'<article class="{name}">{name * size}</article>'
            for name, size in sizes.items()
        )

    df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (i, f"http://{host}/", make_html(sizes))
            for i, (host, sizes) in enumerate(pages)
        ],
    )
    actual = values(extract_main_text(df), "page_id", "text", "by_consensus")
    for (host, sizes), (_, text, by_consensus) in zip(pages, actual, strict=True):
        consensus = {
            name: winners[host, name] for name in sizes if (host, name) in winners
        }
        scores = consensus or sizes
        assert (text, scores[text[0]], by_consensus) == (
            text[0] * sizes[text[0]],
            max(scores.values()),
            bool(consensus),
        )
    assert 50 < sum(by_consensus for *_, by_consensus in actual) < 350


def test_unclosed_formatting_in_every_paragraph_takes_linear_space(spark):
    html = "".join(f'<p><font color="#{i:06x}">x</p>' for i in range(20_000))
    assert texts(spark, [(1, None, html)]) == [(1, "\n".join("x" * 20_000))]


def test_job_extracts_articles_from_input_pages(spark, data_dir, given):
    def extract_article(html):
        inner_html = (html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = sorted(
        (page["page_id"], text := extract_article(page["html"]), len(text))
        for page in given("pages")
    )
    assert (
        values(jobs.page_texts(spark, data_dir), "page_id", "text", "n_chars")
        == expected
    )


def test_edge_case_rows(spark):
    paragraphs = [random_text(i, 20) for i in range(10_000)]
    data = [
        (1, None, None),
        (2, "no host", ""),
        (3, "http://a/", f"<nav>{MENU}</nav><article></article><footer>{ONE}</footer>"),
        (4, "http://b/", '<div class="x">one</div><div class="y">two</div>'),
        (4, "http://b/", '<div class="x">one</div><div class="y">two</div>'),
        (None, None, "<p>" + "<p>".join(paragraphs)),
    ]
    assert texts(spark, data) == [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "one"),
        (4, "one"),
        (None, "\n".join(paragraphs)),
    ]


def test_empty_input(spark):
    assert rows(extract_main_text(make_df(spark, PAGES_SCHEMA, []))) == []
