"""Main text of pages made up for the test."""

import pytest

from hatesift.llm.main_text import extract_main_text, main_text

LONG = "A long sentence, with commas, that reads like prose, as articles do. " * 3
PROSE = " ".join(LONG.split())
FURNITURE = """<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, many of them.</div>"""

PAGES = [
    ("", ""),
    ("<p>only this", "only this"),
    (f"<body>{FURNITURE}<article><h1>Title</h1><p>{LONG}<p>Tom &amp; Jerry&nbsp;&lt;3<br>new <b>li</b>ne</article><footer>(c)</footer>",
     f"Title {PROSE} Tom & Jerry <3 new line"),
    # no semantic elements: headline and short sections beside the container stay, lists of links go
    (f"""<head><title>x</title><style>p {{}}</style></head><body><div id="header"><h1>Site</h1></div><div id="wrap">
     <div class="top"><h1>Title</h1></div><div class="text"><p>{LONG}</p><ul><li>one</li><li>two</li></ul></div>
     <div class="text"><p>Short end.</p></div><div class="sidebar"><p>{LONG}</p></div>
     <div><a href="/a">Other article, with commas, many</a></div></div>""", f"Title {PROSE} one two Short end."),
    # an article's own header stays; forms, adverts and reader comments in it go
    (f"""<main class="has-sidebar"><header><h1>T</h1></header><p>{LONG}</p><div class="ad">Buy, buy, buy</div><script>var p="<p>";</script>
     <form><p>Mail</p></form><aside>{LONG}</aside><table><tr><td>a<td>b</table><section id="comments"><article class="comment"><p>{LONG * 9}
     </p></article></section></main>""", f"T {PROSE} a b"),
    # cut off in the middle
    (f"<div><article><p><b>{LONG}<p>end &am", f"{PROSE} end &am"),
    (f"<nav><a href='/'>Home</a></nav>", ""),
    ("<div hidden>no</div><p>yes</p><p style='display: none'>no</p>", "yes"),
    ("<i>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_table_of_pages(spark):
    rows = [(i, html, "old") for i, (html, _) in enumerate(PAGES)] + [(99, None, "old"), (0, "", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "html", "text", "n_chars"]
    want = [(i, text, len(text)) for i, (_, text) in enumerate(PAGES)] + [(99, "", 0), (0, "", 0)]
    assert sorted(map(tuple, got.drop("html").collect())) == sorted(want)
    assert extract_main_text(pages.limit(0)).count() == 0
