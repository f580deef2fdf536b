"""Main text of made-up web pages."""

import pytest

from lunette.llm import pages

LINE = "This made-up sentence speaks about lenses, frames and light, for readers who like details."

SAMPLES = {
    "columns without telling names": (
        f"""<html><body class="has-sidebar"><div><a href=/>Home</a> <a href=/n>News</a> <a href=/a>About</a></div><div class=page>
        <div class=left><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div>
        <div class=middle><h1>The title</h1><p>{LINE} {LINE}<p>Short.<ul><li>First<li>Second point</ul>
        <table><tr><td>a<td>b</table></div><div class=right><p>Buy</p><p>Now</p></div></div></body></html>""",
        ["The title", f"{LINE} {LINE}", "Short.", "First", "Second point", "a", "b"]),
    "comments longer than the article": (
        f"""<header><h1>Site</h1></header><div class=content><div class="post-header"><h1>Title</h1></div><div><p>{LINE}</p>
        <p>End.</p></div></div><div id="comments"><div><p>{LINE * 9}</p></div></div><div class="cookie-notice">{LINE}</div>
        <form><p>{LINE}</p></form>""", ["Title", LINE, "End."]),
    "short article among long notes": (
        f"""<nav><a href=1>{LINE}</a></nav><div class="ad">{LINE}</div><article><h1>A heading</h1><p>x</p><aside>{LINE}</aside>
        </article><footer>{LINE}</footer>""", ["A heading", "x"]),
    "open tags, references and white space": (
        "<article><p><b>one &amp;amp; two&#33;<br>three\n\t four<p hidden>no</p><p>fi<i>ve</i>&nbsp; six</p><!-- <p>no</p> -->"
        "<script>var t='</p>no';</script></article>", ["one &amp; two! three four", "five six"]),
    "a form around the page": (f"<form><div><h1>T</h1><p>{LINE}</p></div></form>", ["T", LINE]),
    "cut off in a tag": (f"<p>{LINE}</p><p>last <a href=\"x", [LINE, "last"]),
    "text alone": ("a < b &copy", ["a < b ©"]),
    "nothing": ("", []),
    "markup alone": ("<div><br></div>", []),
}


@pytest.mark.parametrize("name", SAMPLES)
def test_main_text(name):
    page, lines = SAMPLES[name]
    assert pages.main_text(page).split("\n") == (lines or [""])


def test_long_page_keeps_every_block():
    lines = [f"{LINE} {i}" for i in range(5000)]
    page = "<article>" + "".join(f"<p>{line}</p>" for line in lines) + "</article>" + "<div>" * 3000
    assert pages.main_text(page) == "\n".join(lines)


def test_extraction_keeps_other_columns_and_rows(spark):
    rows = [(1, "<p>one</p>", "x"), (1, "<p>one</p>", "x"), (2, None, "y"), (None, "", None)]
    df = spark.createDataFrame(rows, "id long, html string, main_text string")
    found = pages.extract_main_text(df, "html")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "one"), (1, "one"), (2, ""), (None, "")]
    assert pages.extract_main_text(df.where("false"), "html").count() == 0
