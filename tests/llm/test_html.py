import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_text import extract_text, render
from riskloom.runtime import create_small_dataframe
from tests.support import collect_by_key, read_rows

BLOCK_CASES = [
    (
        "<h1>Title</h1><p>One <b> two</b>\n three<p>Four",
        "Title\n\nOne two three\n\nFour",
    ),
    ("<div>a</div><div><div>b</div></div>c<br>d<br><br>e", "a\nb\nc\nd\n\ne"),
    ("<p><b>open<br><p>next</b> one</p>", "open\n\nnext one"),
    ("<p>a<div>b</div>c</p>d", "a\n\nb\nc\n\nd"),
    ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
    ("<b><p>a</b>b</p>", "ab"),
    ("a<pre>\n if x:\r\n\n   y &lt; 1</pre>", "a\n\n if x:\n\n   y < 1"),
    ("<div style='white-space: pre-line'>a   b\n  c</div>", "a b\nc"),
    ("a<blockquote>b<br>c</blockquote>", "a\n\n  b\n  c"),
    (
        "<span style='display:block'>a</span>b<div style='display: inline'>c</div>",
        "a\nbc",
    ),
]
LIST_CASES = [
    (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>",
        "* a\n* b\n  9. c\n     d\n  10. e\n* f",
    ),
    ("<ol><li><p>a<li value=7>b<li hidden>c<li>d</ol>", "1. a\n\n7. b\n8. d"),
    ("<ol reversed><li>a<li>b<li hidden>c<li>d</ol>", "3. a\n2. b\n1. d"),
    ("<ol type=a start=26><li>x<li>y<li value=0>z</ol>", "z. x\naa. y\n0. z"),
    (
        "<ol type=I start=4><li>x<li value=1994>y<li value=4000>z",
        "IV. x\nMCMXCIV. y\n4000. z",
    ),
    ("<ul><li></li></ul>after", "after"),
    ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
]
TABLE_CASES = [
    ("<table><tr><th>Name<th>N<tr><td>Al<td>1</table>z", "Name  N\nAl    1\n\nz"),
    ("<table><td>a<td align=right>1<tr><td>b<td align=right>100", "a    1\nb  100"),
    (
        "<table><tr><td colspan=2>wide one<td>x<tr><td>a<td>b<td>y",
        "wide one  x\na  b      y",
    ),
    ("<table><tr><td rowspan=2>tall<td>a<tr><td>b</table>", "tall  a\n      b"),
    (
        "<table><tr><td rowspan=0>all<td>a" + "<tr><td>b" * 70,
        "all  a" + "\n     b" * 70,
    ),
    ("<table><tr><td>a<br>bbb<td>c<tr><td>中文<td>d", "a     c\nbbb\n中文  d"),
    ("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>", "a  b  c"),
    (
        "<table><caption>Top<thead><tr><td>a</tr>stray<tbody><tr><td>b</table>",
        "Top\nstray\na\nb",
    ),
]
VISIBILITY_CASES = [
    (
        "<head><title>t</title><style>p{}</style><script>'</p><!--'</script><p>seen",
        "seen",
    ),
    ("a<p hidden>b<p>c<i style='DISPLAY: none !important'>d</i><!-- e -->", "a\n\nc"),
    (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b><i>c</i></div>",
        "b",
    ),
    (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    (
        "<template><p>a</template><noscript>b</noscript><svg/>c<svg><text>d</text></svg>",
        "c",
    ),
    (
        "<a title='1 > 0' href=x>a</a> &amp;&nbsp;&#x41;&#0000000066; 1 < 2 <b",
        "a & AB 1 < 2",
    ),
]

STYLESHEET_CASES = [
    (".x { display: none }", "bc"),
    ("#y, U {color: red; DISPLAY:none}", "a"),
    (".X, u.x {display: none}", "abc"),
    ("i.x {display: inline} .x {display: none}", "abc"),
    (".x {display: none} .z {display: block}", "a\nbc"),
    ("i {display: none !important} i.x {display: inline}", "bc"),
    ("u {visibility: hidden}", "abc"),
    ("u {visibility: hidden !important}", "ab"),
    ("@import 'a{'; /* b {display: none} */ .x {content: '}'; display: none", "bc"),
    ("@media print { .x {display: none} } b {display: none}", "ac"),
    ("nav .x, b:hover, u[title] {display: none}", "abc"),
    (".x, b {display: none} @media (min-width: 9em) { .z {display: block} }", "ac"),
    (".x, b {display: none} p > #y {display: inline}", "bc"),
]


@pytest.mark.parametrize(("css", "text"), STYLESHEET_CASES)
def test_stylesheets_cascade_and_drop_only_unambiguously_hidden_text(css, text):
    body = (
        "<p><i class='x z'>a</i><b id=y>b</b><u style='visibility: visible'>c</u></p>"
    )
    stylesheet = f"<style>{css}</style>"
    assert render(stylesheet + body) == render(body + stylesheet) == text
    for inert_wrapper in (
        "<!--{}-->",
        "<template>{}</template>",
        "<noscript>{}</noscript>",
    ):
        assert render(inert_wrapper.format(stylesheet) + body) == "abc"
    assert render(f"<style media=print>{css}</style>{body}") == "abc"


# Synthetic adversarial stylesheets.
@pytest.mark.parametrize(
    "piece", ["{", "}", "a,", "/*", "'", "a ", "b{display:none}", "display:;"]
)
def test_malformed_stylesheets_render_in_linear_time(piece):
    css = piece * 50_000
    assert render(f"<style>{css}{{{css}}}</style>" + "<i>x</i>" * 5_000) == "x" * 5_000


@pytest.mark.parametrize(
    ("html", "text"), BLOCK_CASES + LIST_CASES + TABLE_CASES + VISIBILITY_CASES
)
def test_render_matches_expected_layout(html, text):
    assert render(html) == text


TAGS = "p div b ul ol li dd table tbody tr td caption pre br h1 button blockquote option".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{end}{tag}>" for tag in TAGS for end in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


# Synthetic adversarial pages.
@pytest.mark.parametrize(
    ("piece", "n_seen"),
    [
        ("<div>x", 20_000),
        ("<table><td>x", 20_000),
        ("<ul><li>x", 20_000),
        ("<b>x</i></p>", 20_000),
    ]
    + [("<a x='", 0), ("<!--x", 0), ("<script>x", 0), ("&#" + "9" * 50, 0)],
)
def test_deeply_nested_and_unclosed_markup_renders_in_linear_time(piece, n_seen):
    assert render(piece * 20_000 + "&#" + "9" * 9_000).count("x") == n_seen


def test_extract_text_handles_nulls_long_pages_duplicates_and_column_collisions(spark):
    pages = [None, "", "plain", "plain", "<p>word" * 50_000]
    pages_df = create_small_dataframe(
        spark,
        ((None, html, 1) for html in pages),
        "page_id long, html string, text int",
    )
    expected = ["", "", "plain", "plain", "\n\n".join(["word"] * 50_000)]
    assert [row.text for row in extract_text(pages_df).collect()] == expected
    assert not extract_text(pages_df.limit(0)).collect()


def test_sample_page_text_includes_body_and_excludes_head(spark, small):
    actual = collect_by_key(queries.page_texts(spark, small), "page_id")
    for page in read_rows(small, "pages"):
        text = actual[page["page_id"]]["text"]
        assert text.count("* ") >= page["html"].count("<li>") and "©" in text
        assert "track(" not in text and "margin" not in text
