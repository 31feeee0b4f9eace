"""Unit tests for HTML parsing and CSS selector matching. These run without Spark."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leaselake.operators.markup import SelectorMatcher, extract_text_fragments
from leaselake.operators.page_columns import FirstMatchExtractor, CandidateExtractor
from tests.by_hand.markup import parse_html

HTML_FRAGMENTS = [
    "<div>",
    "<DIV class='a b'>",
    '<div id=x class="b">',
    "</div>",
    "<p>",
    "<p class=a>",
    "</P>",
    "<span/>",
    "<span data-k='v>w'>",
    "<span data-k=v>",
    "</span>",
    "<br>",
    "</br>",
    "<img src=/a/b/>",
    "</nothing>",
    "<!-- <p> -->",
    "<script>'<p>'</script>",
    "<style>p > a {}</style>",
    "text",
    " ",
    "&nbsp;",
    "&lt;p&gt;",
    "a < b",
]
SELECTOR_STEPS = [
    "div",
    "p",
    "span",
    "*",
    ".a",
    "div.b.a",
    "#x",
    "[data-k]",
    "span[data-k='v']",
    "p:nth-child(2)",
    ":nth-child(1)",
]

html_pages = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map(
    lambda parts: "".join(parts) + "<hr>"
)
selectors = st.builds(
    lambda first, rest: first + "".join(combinator + step for combinator, step in rest),
    st.sampled_from(SELECTOR_STEPS),
    st.lists(
        st.tuples(st.sampled_from([" ", " > "]), st.sampled_from(SELECTOR_STEPS)),
        max_size=3,
    ),
)


def select_texts(html, selector):
    tokens, matches = SelectorMatcher([selector]).find(html)
    return [extract_text_fragments(tokens, match) for match in matches[selector]]


@settings(max_examples=500, deadline=None, database=None)
@given(html_pages, st.lists(selectors, min_size=1, max_size=4))
def test_matches_agree_with_reference_dom_parser(html, selector_list):
    tokens, matches = SelectorMatcher(selector_list).find(html)
    for selector in selector_list:
        expected = [
            (element.pieces(), element.attributes)
            for element in parse_html(html).select(selector)
        ]
        assert [
            (extract_text_fragments(tokens, match), match[2].attributes)
            for match in matches[selector]
        ] == expected


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a<p>b</p>c", [["a", "b", "c"], ["b"]]),
        ("<div><p>a<b>b</div>c", [["a", "b"]]),
        ("<p>a</span>b</p>", [["a", "b"]]),
        ("<p> a <!-- b --> c&nbsp;</p>", [["a", "c"]]),
        ("<p></p>", [[]]),
        ("<p>a<script>never closed <p>b", [["a"]]),
        ("<p>a<!-- never closed <p>b", [["a"]]),
        ('<p>a<p class="cut off', [["a"]]),
        ("<p>&#" + "9" * 5000 + ";</p>", [["\N{REPLACEMENT CHARACTER}"]]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_tolerates_malformed_html(html, expected):
    assert select_texts(html, "p") == expected


def test_script_element_counts_toward_nth_child():
    assert select_texts(
        "<div><script>x</script><p>second</p></div>", "p:nth-child(2)"
    ) == [["second"]]


def test_preserves_query_strings_in_attributes():
    _, matches = SelectorMatcher(["a"]).find('<a href="/x?a=1&copy=2&amp;b=3">')
    assert matches["a"][0][2].attributes["href"] == "/x?a=1&copy=2&b=3"


@pytest.mark.parametrize(
    "selector", ["", "a + b", "a, b", "a >", "> a", "a:first-child", "[a^='b']"]
)
def test_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError):
        SelectorMatcher([selector])


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<div></p>", "<a b='", "<a b=", "<!--", "<script>", "<", "&#", "<a "],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.monotonic()
    SelectorMatcher(["div div p"]).find(piece * 200_000)
    assert time.monotonic() - start_time < 10


def apply_extractor(extractor, html: str, *inputs):
    tokens, matches = SelectorMatcher(extractor.selectors).find(html)
    return extractor.take(matches[extractor.selector], tokens, matches, *inputs)


def test_candidate_extractor_returns_only_elements_that_may_contain_target_values():
    list_items = "".join(f"<li>Unit {n}</li>" for n in range(100, 600))
    html = (
        f"<main id=m><h1>Oak<br>&amp; Elm</h1><ul>{list_items}</ul><img src=a.png><p>7<br>012 units</p>"
        "<p>3<!---->4 Renter Reviews</p><b>+.39e1</b><b>3.8</b></main>"
    )
    candidates = apply_extractor(
        CandidateExtractor("texts", "numbers"),
        html,
        ["Oak& Elm", None],
        [12.0, 34.0, 3.9, None],
    )
    assert [fragments for fragments, *_ in candidates] == [
        ["Oak", "& Elm"],
        [],
        ["7", "012 units"],
        ["3", "4 Renter Reviews"],
        ["+.39e1"],
    ]
    assert candidates[0][2:] == (
        ["h1", "main#m > h1:nth-child(1)", "main#m h1"],
        ("main#m",),
    )


def test_element_matched_by_multiple_selectors_is_extracted_once():
    extractor = FirstMatchExtractor(["p", "table", "div > p", "img", ".a"])
    elements, indices = apply_extractor(
        extractor, "<div><p class=a>One</p><img src=b.png><p>Two</p></div>"
    )
    assert elements == [(["One"], None), ([], "b.png")] and indices == [
        0,
        None,
        0,
        1,
        0,
    ]


def test_only_first_only_selectors_stop_after_first_match():
    matcher = SelectorMatcher(["div p", "*", "p", "div > b"], first_only={"div p"})
    _, matches = matcher.find("<p></p><div><p></p><b></b><p></p><b></b></div>")
    assert [len(matches[selector]) for selector in ("*", "p", "div > b")] == [6, 3, 2]
    assert matches["div p"] == matches["p"][1:2]
