from html.parser import HTMLParser

from pyspark.sql import functions as F

from lunette.functions.text import normalize_image_url, resolve_engraving, strip, strip_html


def _python_text(value):
    if value is None:
        return ""
    pieces = []
    parser = HTMLParser()
    parser.handle_data = pieces.append
    parser.feed(value)
    parser.close()
    return "".join(pieces).strip()


def test_strip_html_matches_stdlib(spark):
    values = ["<b> A&amp;B </b>", "a&nbsp;", " x　", "&lt;p&gt;", "&#233;t&#xE9;", "&unknown; &amp",
              "plain", "", None, "<p class='x'>Orma</p>", "caf&eacute; &copy; &#128512;",
              '<img alt="a>b">x', "l&#146;indice", '<input value="<b>Varilux</b>">Varilux', "<a title='1 > 0'>y</a>"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_html(F.col("v"))).collect()]
    assert got == [_python_text(v) for v in values]


def test_strip_unicode_spaces(spark):
    df = spark.createDataFrame([("  a b \t\n",)], "v string")
    assert df.select(strip(F.col("v"))).first()[0] == "a b"


def test_resolve_engraving(spark):
    rows = [('<img src="/a.png">', "/a.png"), ("<b> A&amp;B </b>", "A&B"), (None, ""),
            ('<IMG SRC="x.png">', ""), ('<p><img class="g" src="//h/n.png" alt="D"></p>', "//h/n.png")]
    df = spark.createDataFrame([(a,) for a, _ in rows], "v string")
    assert [r[0] for r in df.select(resolve_engraving(F.col("v"))).collect()] == [b for _, b in rows]


def test_normalize_image_url(spark):
    rows = [('<img src="//h/a.png">', "https://h/a.png"), ('<img src="/a.png">', "https://a.png"), ("AB", None),
            ("https://x/y.png", "https://x/y.png"), ("HTTP://x/y.png", None), ("", None), (None, None),
            ('<IMG SRC="http://h/b.png">', "http://h/b.png"), ('<img alt="x">', None)]
    df = spark.createDataFrame([(a,) for a, _ in rows], "v string")
    assert [r[0] for r in df.select(normalize_image_url(F.col("v"))).collect()] == [b for _, b in rows]
