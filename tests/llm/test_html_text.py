"""Tests for HTML text extraction. The malformed markup is synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.llm import queries
from footfall.llm.html_layout import render
from footfall.llm.html_text import extract_text
from footfall.llm.html_tree import parse
from tests.llm.support import sample_rows
from tests.support import collect_sorted_rows, get_sample_folder, table

RENDERING_CASES = {
    "<h1>Title</h1><p>One\n  <b>two</b>three<p>Four<div>five</div>six": "Title\n\nOne twothree\n\nFour\n\nfive\nsix",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<p><b>open<br><p>next</p>": "open\n\nnext",
    "&lt;&copy;&#x1F600;&nbsp;x &amp y 1 < 2": "<©😀 x & y 1 < 2",
    '<title>T</title><style>p{}</style><script>t="</p>"</script><!-- c -->a<template><p>t</template>b': "ab",
    "<p hidden>x<p>a<span style='DISPLAY : none'>x</span><input type=hidden value=x>b": "ab",
    "<div style='visibility:hidden'>x<i style='visibility:visible'>a</i></div>": "a",
    "<details><summary>a</summary>x</details><details open><summary>b</summary>c</details><dialog>x": "a\nb\nc",
    "a<span style='display:block'>b</span><div style='display:inline'>c</div>d": "a\nb\ncd",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f": "* a\n  9. b\n  10. c\n      d\n* e\n\nf",
    "<ol reversed><li>a<li>b</ol><ol><li value=5>c<li hidden>x<li>d": "2. a\n1. b\n\n5. c\n6. d",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>": "a\n  b\nc\n\n  d\n\n  e",
    "a<pre>\n  x\n\n   y\n</pre>b": "a\n\n  x\n\n   y\n\nb",
    "<table><caption>C<tr><th>name<th>n<tr><td>x<td>12<tr><td>日本語<td>3": "C\nname    n\nx       12\n日本語  3",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>f<td>g": "a  b   c\n   dd  e\nf      g",
    "<table><td>a<br>b<td><table><td>c<td>d</table><tr hidden><td>x</table>z": "a  c  d\nb\n\nz",
    "<table>stray<tfoot><td>last<thead><td>first</table>": "stray\n\nfirst\nlast",
    "<svg><desc/><text>a</text></svg><![if x]>b<![endif]><a href='cut": "ab",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<b><ol><li>a</b> b<li>c</ol>": "1. a b\n2. c",
    "<b hidden>x<div><p>x</b>a</p>b</div>": "a\n\nb",
    "<span><div hidden>x</span>x</div>a": "a",
    "<table><i><p>a</i>b<tr><td>c</table>": "ab\n\nc",
    "<textarea><b>&amp;lt;</b></textarea> <textarea>open": "<b>&lt;</b> open",
    "hy&shy;phen<xmp>a\r<b>": "hyphen\n\na\n<b>",
}
TAGS = "p div b a span ul ol li dl dd table tr td th tbody caption colgroup col pre h1 br select option button".split()


@pytest.mark.parametrize("html", RENDERING_CASES)
def test_layout(html):
    assert render(parse(html)) == RENDERING_CASES[html]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<{}>", "<{}>", "</{}>"]),
            st.sampled_from(TAGS),
            st.booleans(),
        )
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(tag_specs):
    html = "".join(
        template.format(tag) + f" w{i}. " * has_text
        for i, (template, tag, has_text) in enumerate(tag_specs)
    )
    assert sorted(re.findall(r"w\d+", render(parse(html)))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<ul><li>", "<table><td>", "<td>", "<tr><td colspan=999 rowspan=0>"],
)
def test_extreme_nesting_and_width_preserve_all_text(opening):
    assert render(parse("<table><td>" + f"{opening}word" * 3000)).count("word") == 3000


@pytest.mark.parametrize("depth", [127, 2000])
@pytest.mark.parametrize("wrapper", ["<section>", "<font>", "<span class=a>"])
def test_deeply_nested_wrappers_preserve_layout(wrapper, depth):
    expected = RENDERING_CASES | {
        "<div hidden><p>x</p></div>a": "a",
        "<table><tr><td>a</td><td>b</td><td>c": "a  b  c",
    }
    assert {
        html: render(parse(wrapper * depth + html)) for html in expected
    } == expected


def test_deeply_nested_lists_tables_and_hidden_elements_preserve_structure():
    assert render(parse("<ul><li>a" * 600)).split("\n") == [
        "  " * depth + "* a" for depth in range(600)
    ]
    assert render(parse("<table><td>a<td>" * 600)).split("  ") == ["a"] * 600
    assert (
        render(
            parse("<div hidden>" + "<div>" * 50_000 + "</div>" * 50_000 + "x</div>a")
        )
        == "a"
    )


def test_repeated_misnested_tags_preserve_all_text():
    assert render(parse("<b><i><div>word</b>" * 3000)).count("word") == 3000


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!?-[]&#;='\" ax\0",
                "<![CDATA[",
                "<!--",
                "<script",
                "<td",
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_malformed_markup_does_not_raise_or_emit_nul(fragments):
    assert "\0" not in render(parse("".join(fragments)))


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (None, "<p>a"),
        (1, None),
        (2, ""),
        (3, "<script>"),
        (4, "b"),
        (4, "b"),
        (5, "<p>long" * 30_000),
    ]
    pages = table(spark, rows, "page_id bigint, html string").withColumn(
        "text", lit("mine")
    )
    expected = ["a", "", "", "", "b", "b", "\n\n".join(["long"] * 30_000)]
    assert [
        text for _, text in collect_sorted_rows(extract_text(pages), "page_id", "text")
    ] == expected
    assert extract_text(pages.limit(0)).collect() == []


def test_page_texts_preserves_all_body_words_in_order(spark):
    actual = collect_sorted_rows(
        queries.page_texts(spark, get_sample_folder("sf0.01")), "page_id", "text"
    )
    for (_, html), (_, text) in zip(
        sample_rows("pages", "page_id", "html", scale="sf0.01"), actual, strict=True
    ):
        body_text = re.sub(
            r"</?\w[^<>]*>|<!--.*?-->|&\w+;", " ", html.split("<body>")[1]
        )
        assert re.findall(r"\w+", text) == re.findall(r"\w+", body_text)
