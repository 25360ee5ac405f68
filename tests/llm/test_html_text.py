"""Rendered pages, worked out by hand."""

import re

import pytest

from txnflow.llm.html_text import extract_text, page_text

PAGES = {
    "<p>One <b>bold</b>\n  word<p>Two<br>lines</p><div>a</div><div>b</div>": "One bold word\n\nTwo\nlines\n\na\nb",
    "<ul><li>x<li>y<ol start=3><li>in<li>ner</ol></ul>after": "- x\n- y\n\n  3. in\n  4. ner\n\nafter",
    "<table><tr><th>Name<th>n<tr><td>long name<td>1<tr><td colspan=2>both</table>": "Name       n\nlong name  1\nboth",
    "<head><title>t</title><style>p{}</style></head><script>var t='</p>';</script>x<!-- y -->z": "xz",
    "<div style='display:none'>no<p>no</p></div><p hidden>no</p><span style='visibility:hidden'>no<i style='visibility: visible'>yes</i></span>": "yes",
    "<details><summary>more</summary>closed<p>no</p></details><details open><summary>s</summary>open</details>": "more\ns\nopen",
    "<pre>a  b\n   c</pre>": "a  b\n   c",
    "&lt;p&gt; &amp; &copy; &eacute;": "<p> & © é",
    "</p></div>stray<td>cell": "stray\ncell",
    "plain  text\nonly": "plain text only",
    "": "",
    "<ul><li><p>a</p><pre>b\n\n c\n</pre><li> <li><br><li><ul><li>in<br>two</ul></ul>": "- a\n\n  b\n\n   c\n- - in\n    two",
    "<blockquote>q<p>r</blockquote>s": "  q\n\n  r\n\ns",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert page_text(html) == PAGES[html]


def test_deep_pages_end():
    assert page_text("<b><div>" * 20_000 + "x") == "x"
    assert page_text("<ul><li>" * 20_000 + "x") == "- " * 20_000 + "x"
    text = page_text("".join(f"<ul><li>w{i} <blockquote>q" for i in range(20_000)))
    assert len(text) < 100 * 40_000 and all(f"w{i}" in text for i in range(0, 20_000, 997))


def test_all_visible_words_stay(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    for row in extract_text(pages).join(pages, "page_id").limit(100).collect():
        bare = re.sub(r"(?s)<!--.*?-->|<(title|style|script)\b.*?</\1>|<[^>]*>", " ", row.html or "")
        count = len(re.findall(r"\w+", re.sub(r"&\w+;", " ", bare)))
        assert abs(len(re.findall(r"[^\W_]+", row.text)) - count) <= 0.02 * count + 2


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, None, "t"), (None, "<p>a", "t"), (1, "", "t")], "page_id long, html string, text string")
    assert sorted(r.text for r in extract_text(table).collect()) == ["", "", "a"]
    assert extract_text(table.limit(0)).collect() == []
