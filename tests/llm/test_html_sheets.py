"""Tests for CSS stylesheet handling. All pages and malformed stylesheets are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.html_layout import render
from footfall.llm.html_sheets import apply_stylesheets
from footfall.llm.html_text import extract_text
from footfall.llm.html_tree import parse
from tests.support import collect_sorted_rows, table

SAMPLE_HTML = '<div class="a b" id=c>one</div><div class=a>two</div><span class=a style="display:inline">three</span>'


def words(html):
    return " ".join(render(apply_stylesheets(parse(html))).split())


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        (".b { color: red; DISPLAY : None }", "two three"),
        ("p, #c { visibility: hidden }", "two three"),
        ("DIV.a { display: none } span.b { display: none }", "three"),
        (".a { display: none }", "three"),
        (".a { display: none !important } #c { display: block }", ""),
        (
            "#c { display: block } .a { display: none } div { display: block }",
            "one three",
        ),
        (".a { display: none } .b { display: flex }", "one three"),
        (".b { display: flex } .a { display: none }", "three"),
        ("@import 'x'; /* .a { display: none } */ .b { display: none", "two three"),
        (".A, #C { display: none }", "one two three"),
    ],
)
def test_simple_rules_follow_css_cascade(sheet, shown):
    assert (
        words(f"<style>{sheet}</style>{SAMPLE_HTML}")
        == words(f"{SAMPLE_HTML}<style>{sheet}</style>")
        == shown
    )


@pytest.mark.parametrize(
    ("head", "shown"),
    [
        ("<style>@media print { .a { display: none } }</style>", "one two three"),
        ("<style media=print>.a { display: none }</style>", "one two three"),
        ("<noscript><style>.a { display: none }</style></noscript>", "one two three"),
        (
            "<style>nav .a, .a:hover, .a::before { display: none } { display: none }</style>",
            "one two three",
        ),
        (
            "<style>nav > .b:hover { display: block } .a { display: none }</style>",
            "one three",
        ),
        (
            "<style>.a { display: none } @media (min-width: 9px) { #c { display: block } }</style>",
            "one three",
        ),
        (
            "<style>.a { display: none } nav [open] { display: block }</style>",
            "one two three",
        ),
    ],
)
def test_preserves_conditionally_visible_text(head, shown):
    assert words(head + SAMPLE_HTML) == shown


@given(
    st.lists(
        st.sampled_from(
            [*"{}();:,.#[]*\\ >@", "/*", "*/", "x", "display:none", "display:block"]
        )
    )
)
def test_malformed_css_does_not_raise_or_hide_unmatched_elements(fragments):
    assert words(f"<style>{''.join(fragments)}</style><p>kept") == "kept"


def test_extract_text_applies_stylesheets(spark):
    pages = table(
        spark, [(f"<style>.b {{ display: none }}</style>{SAMPLE_HTML}",)], "html string"
    )
    assert collect_sorted_rows(extract_text(pages), "text") == [("two\nthree",)]
