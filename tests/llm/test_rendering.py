"""Rendered pages against the layout that their markup asks for."""

from __future__ import annotations

from launchbay.llm.rendering import render, visible_text

PAGES = {
    "<p>One <b>two</b>\n three<p>Four<br>five</p>six": "One two three\n\nFour\nfive\n\nsix",
    "<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol></ul>e": "- a\n- b\n  3. c\n  4. d\n\ne",
    "<table><tr><th>Name<th>N<tr><td>long name<td>1<tbody><tr><td>x</td><td>22</td></tr></table>":
        "Name       N\nlong name  1\nx          22",
    "<head><title>t</title><style>p{}</style></head><script>var a='</p>'</script>&lt;b&gt; &amp; c": "<b> & c",
    "<div>a</div><div hidden>b</div><span style='display: none'>c</span><div data-hidden=1>d</div>": "a\nd",
    "<pre>\n a  b\n  c</pre>after": " a  b\n  c\n\nafter",
    "<dl><dt>t<dd>d</dl><blockquote>q</blockquote>": "t\n  d\n\n  q",
    "a <!-- b > c --> d<hr>e </nothing> f <": "a d\n\n---\n\ne f <",
    "<table><tr><td>a<table><tr><td>b<td>c</table><td>d</table>": "a b  c  d",
    "<!doctype html><html><head><meta charset=utf-8><title>t</title><p>a<p>b": "a\n\nb",
    "<head><noscript><img src=x><div>n</div></noscript><title>t</title>\n text": "text",
    "<p title='Find hidden gems'>a</p><nav class='nav hidden md:block'>b</nav><i aria-hidden=true>c</i>": "a\n\nb\nc",
    "<p title='style=\"display:none\"'>a<b HIDDEN=''>b</b><b style='color:red; Visibility : hidden'>c</b>": "a",
    "<b style='--display:none'>a</b><b hidden style='display:block'>b</b><b class=x hidden>c</b>": "ab",
    "": "", "  \n ": "", "<p": "<p",
}


def test_pages():
    assert {page: render(page) for page in PAGES} == PAGES


def test_deep_pages_need_no_deep_stack():
    assert render("<div>" * 5000 + "x" + "<b>" * 5000 + "y") == "xy"


def test_table(spark):
    pages = [(i, page, "clash") for i, page in enumerate(PAGES)] + [(None, None, None), (1, "<p>again", "")]
    frame = spark.createDataFrame(pages, "page_id long, html string, text string")
    got = visible_text(frame).collect()
    assert [(r.page_id, r.text) for r in got] == [(i, render(html or "")) for i, html, _ in pages]
    assert visible_text(frame.limit(0)).isEmpty()
