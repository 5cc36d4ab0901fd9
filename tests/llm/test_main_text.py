"""Tests for main text extraction from synthetic HTML pages."""

import pytest

from coursemill.llm.main_text import extract_main_text
from tests.llm.support import SCHEMAS, create_df, add_conflicting_columns
from tests.support.compare import assert_rows

PAGE_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Title</title><style>p > a {}</style>
<script>var end = "</p>";</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header>
<nav><ul><li><a href="/">Home<li><a href="/a">About</a></ul></nav>
<div id="cookie-notice">We use cookies, and this notice is longer than the article itself.</div>
<div class="page with-sidebar"><article class="post tag-social">
  <header><h1>Fish &amp; chips</h1><span>by somebody</span></header><!-- <p>remark</p> -->
  <p title="a > b">First   <b>bo</b>ld\n line<br>goes on.<div class="ad">Buy!</div>
  <div><p>1 < 2 &euro;&#33; <a href="x">A link</a>.</p><ul><li>one<li>two</ul></div>
  <p hidden>Unseen</p><form><label>Your name</label><input></form>
  <section class="comments"><article><p>A reader's long and heartfelt reply.</p></article></section>
</article><aside>More to read</aside></div><footer>&copy; Site</footer></body></html>"""

SINGLE_PAGE_CASES = {
    PAGE_WITH_BOILERPLATE: "Fish & chips\n\nFirst bold line goes on.\n\n1 < 2 €! A link.\n\none\n\ntwo",
    None: "",
    "": "",
    "<nav>menu</nav><footer>only furniture</footer>": "",
    "no markup at all": "no markup at all",
    "<ARTICLE><P><B>left open<BR><P>next</ARTICLE>outside<div": "left open\n\nnext",
    "</div></p><p>stray ends</span></p><script>never closed": "stray ends",
    "<form><main><p>The page is one form.</p></main></form>": "The page is one form.",
    "<div><a href=/>a menu made of links</a></div><div>Text</div>": "Text",
    "<div>first</div><nav></nav><div>equal</div>": "first\n\nequal",
    "<p>&#" + "9" * 5_000 + ";</p>": "�",
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>long" * 100_000: "\n\n".join(["long"] * 100_000),
}


def run_extraction(spark, rows):
    pages_df = add_conflicting_columns(
        create_df(spark, rows, SCHEMAS["pages"]), "key paths votes text"
    )
    return extract_main_text(pages_df)


def test_removes_only_boilerplate_from_single_pages(spark):
    rows = [(page_id, None, html) for page_id, html in enumerate(SINGLE_PAGE_CASES)]
    results = run_extraction(spark, rows).orderBy("page_id").collect()
    assert [row.text for row in results] == list(SINGLE_PAGE_CASES.values())
    assert (
        results[0].path == "body > div.page > article.post" and results[1].path is None
    )
    assert {(row.key, row.by_consensus) for row in results} == {("extra", False)}


def render_template_page(class_suffix, article, teaser):
    return f'<div class="box-{class_suffix}"><p>{article}</p></div><div class="more"><p>{teaser}</p></div>'


@pytest.mark.usefixtures("as_at_scale")
def test_host_consensus_overrides_path_of_page_with_long_teaser(spark):
    long_text = "many words " * 20 + "end"
    outlier_html = render_template_page(77, "Short.", "teaser " * 50 + "end")
    rows = [
        (n, f"https://news.example/{n}", render_template_page(n, long_text, "teaser"))
        for n in range(4)
    ]
    rows += [
        (10, "HTTP://user@NEWS.example:8080?q", outlier_html),
        (11, "https://other.example", outlier_html),
    ]
    rows += [
        (12, "https://news.example/new", "<main>New layout</main>"),
        (13, "no url", outlier_html),
    ]
    result_df = (
        run_extraction(spark, rows)
        .where("page_id > 2")
        .select("page_id", "path", "by_consensus")
    )
    expected = [(3, "body > div.box-#", True), (10, "body > div.box-#", True)]
    expected += [(11, "body > div.more", False), (13, "body > div.more", False)]
    assert_rows(result_df, [*expected, (12, "body > main", False)])


def test_handles_multiple_templates_and_duplicate_rows_per_host(spark):
    layouts = ["<main>in main</main>", "<section>in a section</section>"]
    rows = [(None, "https://site.example/", html) for html in layouts * 2]
    result_df = run_extraction(spark, rows).select("text", "by_consensus")
    assert_rows(result_df, [("in main", True), ("in a section", True)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).collect() == []
