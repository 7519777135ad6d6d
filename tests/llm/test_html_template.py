import time

import pytest

from feedrelay.llm import html_template as H
from tests.llm.helpers import with_clashing_columns

PAGES = "page_id bigint, url string, html string"


def test_surroundings_are_left_out():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><header>Site</header>
    <div id=cookie-notice>We use cookies</div><nav><ul><li><a href=/>Home</a></ul></nav><script>var t="</p><p>no";</script>
    <article><header><h1>Head &amp; line</h1></header><p>one<br>two  <b>bold</b><p>&lt;3 &#233;&nbsp;x<aside>side</aside>
    <form>name <input></form><div class="ad">Buy</div></article><section class=comments><article class=comment>Nice!</article></section>
    <footer>&copy; us</footer>"""
    assert H.main_text(html) == "Head & line\n\none two bold\n\n<3 é x"
    assert H.main_text('<div><a href=a>menu</a></div><div>Plain text page.</div>') == "Plain text page."
    assert H.main_text(None) == H.main_text("") == H.main_text("<p>") == "" and H.main_text("1 < 2 & 3") == "1 < 2 & 3"


def test_template_texts_of_a_host_are_found(spark):
    page = "<body><div class=top>Welcome to our site</div><div><p>Own text of page {0}.</p><p>More of {0}, {0}.</p></div><div>All rights reserved</div>"
    rows = [(k, f"http://www.Site.example/{k}", page.format(k)) for k in range(12)]
    rows += [(20 + k, "http://copies.example/", page.format("x")) for k in range(12)]  # copies of one page make no template
    rows += [(40, None, None), (41, "odd", ""), (42, "http://site.example:80/", page.format(0))]
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGES), "host", "text", "fixed", "tokens")
    got = {r.page_id: r.text for r in H.extract_text(pages).collect()}
    assert got[3] == "Own text of page 3.\n\nMore of 3, 3."
    assert got[20] == "Welcome to our site\n\nOwn text of page x.\n\nMore of x, x.\n\nAll rights reserved"
    assert (got[40], got[41], len(got)) == ("", "", 27)
    assert H.extract_text(spark.createDataFrame([], PAGES)).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<p>One</p><svg/><p>Two</p>", "One\n\nTwo"), ("<p>One</p><canvas/><p>Two</p>", "One\n\nTwo"),
    ("<p>One</p><button>Go<p>Two</p>", "One\n\nTwo"), ("<div><button>Go</div><p>Two</p><button>Go</button> on", "Two\n\non"),
    ("<p>one <button>Go <div>x</div></button> two</p>", "one two"), ('<p class="a"">Hello</p>', "Hello"),
    ('<p class="a>Hello</p> you', "Hello\n\nyou"), ('<p title="1>2" class=x>Hello', "Hello"), ("foo<custom-x>bar</custom-x>", "foobar"),
    ("one<!-->two<!-- three", "onetwo"), ("<!DOCTYPE html><title/>one</>two", "onetwo"), ("1 <3 x <a hre", "1 <3 x"),
    ("<script>if (a<b) '</p>'</script>x<script>y", "x"), ("<p>a<div>b</p>c</div>d", "a\n\nb\n\nc\n\nd")])
def test_odd_markup_loses_no_text(html, text):
    assert H.main_text(html) == text


@pytest.mark.parametrize("part", ['<p a="', "<a", "<div>", "</td>", "<svg>", "<!--", "='\"", "<button>a<i>", "<a b = \"c", " =", "<p " + " " * 50])
def test_time_grows_with_the_length_only(part):
    html, start = "<div>" + part * (2_000_000 // len(part)), time.process_time()
    H.parse(html)
    assert time.process_time() - start < 20  # a square of the length would take hours


def test_a_host_with_several_layouts_has_the_texts_of_each(spark):
    """Pages whose elements don't say what they hold: only the template can tell."""
    layouts = ["<div class=k1><div><div>Read by thousands</div><div>{0}</div></div></div>",
               "<div class=k-two><ul><li>Ask us anything</ul><div><p>{0}</div></div>", "<table><tr><td>Since last year<td>{0}</table>"]
    layouts[0] = layouts[0].replace("k1", "wide")
    rows = [(k, f"http://site.example/{k}", f"<body>{layouts[k % 3].format(f'Own words {k}.')}<div>So long</div>") for k in range(30)]
    # One article, published ten times in an element of its own, is no layout.
    rows += [(100 + k, f"http://site.example/a{k}", f"<body><h1>Part {k}</h1><section class=solar><p>The sun.<p>It shines.</section>") for k in range(10)]
    got = {r.page_id: r.text for r in H.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert {k: got[k] for k in range(30)} == {k: f"Own words {k}.\n\nSo long" for k in range(30)}
    assert all(got[100 + k] == f"Part {k}\n\nThe sun.\n\nIt shines." for k in range(10))
