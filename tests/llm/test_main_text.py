"""Tests for main text extraction on synthetic and sample pages."""

import html
import re

import pytest

from tallylake.llm.corpus import read_table
from tallylake.llm.main_text import extract_main_text, main_text, page_texts
from tallylake.runtime.actions import create_local_df
from tests.llm.support import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import assert_rows, sample_data_dir

_PROSE = " ".join(
    [
        "The river rose in the night and it was not clear to the town that the bridge had held."
    ]
    * 3
)
_LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>News and weather</a></ul>"


def test_extracts_article_text_from_sample_pages(spark):
    data_dir, expected = sample_data_dir("sf0.01"), []
    for page in read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            r"</?(?:h1|p)>",
            re.search(r"<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub(r"<br?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(page_texts(spark, data_dir), expected)


def test_short_blocks_are_classified_by_neighbours_without_semantic_markup():
    page = f"""
        <div>Daily Gazette</div>{_LINKS}<div>Sunny, 21°</div>{_LINKS}
        <div><h2>Flood</h2></div><div><p>{_PROSE}</div><div>It held.</div><div><p>{_PROSE}<p>The end.</div>
        <div>Print this page</div>{_LINKS}
        <div>© 2020 The Gazette, a paper of the town and of the county around it</div>
    """
    assert main_text(page).split("\n") == [
        "Flood",
        _PROSE,
        "It held.",
        _PROSE,
        "The end.",
    ]


def test_stop_words_distinguish_prose_from_keyword_lists():
    keywords = "cheap flights hotels insurance loans " * 8
    page = _LINKS.join(f"<div>{block}</div>" for block in (keywords, _PROSE, _PROSE))
    assert main_text(page) == f"{_PROSE}\n{_PROSE}"


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{_PROSE}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form", "noscript")
        ),
        *(
            f'<div class="box {name}"><p>{_PROSE}</div>'
            for name in ("ad", "cookie-notice", "userComments", "sidebar")
        ),
        f'<section id="comments"><article><h3>Ann</h3><p>{_PROSE}</p></article></section>',
        f'<div role="navigation">{_PROSE}</div><p hidden>{_PROSE}</p><p style="display: none">{_PROSE}</p>',
        '<script>write("</p><p>code")</script><style>p {}</style><!-- <p>note --><![odd[ x ]]>',
        _LINKS,
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_around_and_inside_main_text(furniture, container):
    page = f"{furniture}<{container}><h1>Title</h1><p>{_PROSE}</p>{furniture}<p>Short.</p></{container}>{furniture}"
    assert main_text(page) == f"Title\n{_PROSE}\nShort."


def test_extracts_article_element_content_and_ignores_surrounding_text():
    page = f"""
        <body class="sidebar"><form><div class="with-sidebar"><div><p>{_PROSE}</div>
        <article><header><h1>Title</h1><p>By someone</header>x | y | z<p><a href=/>A link</a>
        <table><tr><td>1<td>2</table></article></div></form>
    """
    assert main_text(page) == "Title\nx | y | z\nA link\n1\n2"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout-sidebar"><article><h1>Title</h1><p>{_PROSE}<div class="ad">Buy</div></article></div>',
        f"<main><div>You are here</div><article><h1>Title</h1><p>{_PROSE}</article><div>{_PROSE}</div></main>",
        f'<main><h1>Title</h1><p>5 minutes to read</p><div class="entry-content"><p>{_PROSE}</div></main>',
        f'<div id="header"><h1>Gazette</h1></div><div id="content"><h1>Title</h1>{_PROSE}</div><div>{_PROSE}</div>',
        f"<div><h1>Title</h1><p>{_PROSE}</div>{_LINKS}<article>A teaser</article>",
        f'<div class="post-header"><h1>Title</h1>By someone</div><div class="post-body">{_PROSE}</div>',
    ],
    ids=[
        "misnamed wrapper",
        "article in main",
        "title before body",
        "named by id",
        "teaser",
        "header and body",
    ],
)
def test_selects_narrowest_plausible_content_region(page):
    assert main_text(page) == f"Title\n{_PROSE}"


def test_preserves_comments_in_code_blocks():
    assert (
        main_text(
            '<article><pre>x = 1 <span class="comment"># one</span></pre></article>'
        )
        == "x = 1 # one"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<main><p> a&amp;b\n\t&lt;p&gt;&nbsp;caf&eacute; &#x1F600; "
    page += "un<b>bro</b>ken<br>line<br> <br>next &amp;lt; &copy"
    assert main_text(page) == "a&b <p> café 😀 unbroken line\nnext &lt; ©"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        ("<p>text</div></b></p></p><a href='never closed", "text"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>a &#" + "9" * 5000 + "; b", "a � b"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=["plain", "stray tags", "deep", "endless number", "all furniture"],
)
def test_handles_malformed_and_minimal_pages(page, text):
    assert main_text(page) == text


def test_handles_null_long_and_duplicate_rows_with_extra_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>twice"),
        (None, "<p>twice"),
        (3, f"<p>{_PROSE}" * 8000),
    ]
    pages_df = with_clashing_columns(
        create_local_df(spark, rows, "page_id bigint, html string").selectExpr(
            "*", "1 AS text"
        )
    )
    extracted_df = extract_main_text(pages_df)
    expected = [
        (1, ""),
        (2, ""),
        (None, "twice"),
        (None, "twice"),
        (3, "\n".join([_PROSE] * 8000)),
    ]
    assert_rows(extracted_df.select("page_id", "text"), expected)
    assert_clashing_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
