"""Tests for main text extraction. All pages, including their comments and ads, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepset.llm.main_text import extract_main_text, main_text
from keepset.llm.queries import page_articles
from tests.llm.corpora import sort_rows, read_table_rows
from tests.support import make_df, collect_sorted_tuples

SENTENCE = (
    "The river rose overnight, and by morning the lower road was closed to all traffic."
)
BLOCKS = [
    "Flood",
    f"{SENTENCE} {SENTENCE}",
    "Short.",
    "What next",
    "Boats",
    f"Later: {SENTENCE}",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY_TEMPLATE = (
    "<p>{}</p><p>{}<h2>{}</h2><ul><li>{}</ul><blockquote><p>{}</p></blockquote>"
)
BODY = BODY_TEMPLATE.format(*BLOCKS[1:])
LINKS = (
    "<ul>" + '<li><a href="/x">Another story that is worth reading</a>' * 8 + "</ul>"
)
COOKIE_NOTICE = (
    "We use cookies, as most sites do, to count visits. Please agree to them."
)
COMMENTS = (
    "<div><b>Reader</b><p>I was there, and it was worse than that. Much worse!</p></div>"
    * 9
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}
        </header>{BODY}<aside>{COOKIE_NOTICE}</aside><footer>Tags</footer><article>{COOKIE_NOTICE}</article>
        </article><section>{COMMENTS}</section></main><form>{COOKIE_NOTICE}</form><footer>{COOKIE_NOTICE}""",
    "named_divs": f"""<div class="cookieBanner"><p>{COOKIE_NOTICE * 9}</div><div class="has-sidebar">
        <div class="post">{TITLE}<div class="ad-slot">{COOKIE_NOTICE}</div>{BODY}
        <div id="comments">{COMMENTS}</div></div><div role="complementary">{COOKIE_NOTICE}</div></div>""",
    "joined_names": f"""<div id="cookiebar">{COOKIE_NOTICE * 9}</div><div class="commentary">{TITLE}{BODY}
        <ol class="commentlist"><li>{COOKIE_NOTICE * 3}</ol></div><div id="pagefooter">{COOKIE_NOTICE}</div>""",
    "title_apart": f"""<div>{COOKIE_NOTICE * 4}</div><main><div>{TITLE}<p><a href=a>Author</a></div>
        <div class="text with-ads"><div>{BODY}</div></div></main>""",
    "header_of_a_post": f"""<header><h1>Site</h1></header>
        <div class="post"><header>{TITLE}</header><div class="no-sidebar">{BODY}</div></div>""",
    "in_two_parts": f"""<div>{COOKIE_NOTICE}</div><div>{TITLE}<div>{BODY.replace("<h2", "</div><div><h2")}
        </div><div>{LINKS}<p>{COOKIE_NOTICE}</div><div><h3>Your say</h3>{COMMENTS}</div></div>""",
    "unnamed_divs": f"""<div>{LINKS}</div><div>{COOKIE_NOTICE}</div><div>{TITLE}{BODY}</div>
        <div><h3>About</h3><p>{COOKIE_NOTICE}</p></div><div>{COMMENTS}</div><div><p>{COOKIE_NOTICE}</p></div>""",
    "opaque_classes": f"""<div class="x1">{LINKS}</div><div class="x2">{TITLE}<div class="x3">{BODY}
        </div><div class="x4">{COMMENTS}</div></div><div class="x5"><p>{COOKIE_NOTICE}</p></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td><p>{COOKIE_NOTICE}<tr><td>{COOKIE_NOTICE}</table>",
    "in_a_form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}<button>Send</button></div></form>",
    "bare": f"""<title>Site</title><script>x = "<p>no</p>"</script><style>p {{}}</style>{TITLE}
        <!-- <p>no</p> --><p hidden>{COOKIE_NOTICE}</p>{BODY}<div style="display: none">{COOKIE_NOTICE}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b &lt;i&gt; &#x1F600;\n\t&eacute;<br>x <b>bo<i>ld</b>!"
    page += "<p>see <a href=u>it</a> now"
    assert main_text(page) == "a&b <i> 😀 é x bold!\n\nsee it now"


HTML_FRAGMENTS = "<p> </p> <li> <td> </div> <div> <a <![ <!-- <svg> < & x. </b>".split()


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    for block in main_text("".join(fragments)).split("\n\n"):
        assert block == " ".join(block.split())


def test_handles_edge_case_duplicate_nested_and_long_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "no markup": "no markup",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{SENTENCE}" * 20_000: "\n\n".join([SENTENCE] * 20_000),
    }
    duplicated_rows = [(None, page, "old") for page in expected_by_page] * 2
    pages_df = make_df(spark, duplicated_rows, "page_id int, html string, text string")
    result_df = extract_main_text(pages_df).select("text", "n_chars")
    assert collect_sorted_tuples(result_df) == sort_rows(
        (text, len(text)) for text in [*expected_by_page.values()] * 2
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_articles_query_returns_article_element_text(spark, larger_data_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        larger_data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(page_articles(spark, larger_data_dir)) == sort_rows(
        expected
    )
