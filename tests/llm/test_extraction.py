"""Main text extraction tests. All pages, including ads, comments and broken HTML, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import thorough_settings, prose, with_conflicting_columns
from tests.support import rows
from tillwise.llm import queries
from tillwise.llm.extraction import find_max_subarray, extract_main_text, learn_weights
from tillwise.llm.markup import parse_page
from tillwise.sources.tables import read_table, create_small_df

FIRST = prose(1, 60)
SECOND = prose(2, 40)
CHATTER = prose(3, 150)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n{FIRST}\n{SECOND}\nEnd."
MENU = "<ul>" + "<li><a href='/a'>Some section</a></li>" * 6 + "</ul>"

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section><h2>Readers</h2><p>{CHATTER}</p></section></main><aside>{CHATTER}</aside>",
    "class names": f"<div class='cookieBar'>{CHATTER}</div><div id=menu>{MENU}</div>"
    f"<div>{BODY}</div><div class='user-comments'><p>{CHATTER}</p></div>",
    "no hints": f"<div>{MENU}</div><div><div>Buy now</div></div><div>{BODY}</div><div>{MENU}</div>"
    "<div>All by us</div>",
    "unmarked comments": f"<div><p>{SECOND}</p></div><div><div>{BODY}</div><div><h2>Readers</h2>"
    f"<div><p>{CHATTER[:300]}</p></div><div><p>{SECOND}</p></div></div></div>",
    "describing classes": "<article class='tag-social has-comments'><h2>Title</h2>"
    f"<p>{FIRST}</p><p>{SECOND}</p><p>End.</p></article>",
    "table": f"<table><tr><td>{MENU}</td><td>{BODY}</td><td>{MENU}</td></tr></table>",
    "wrapped": f"<form><div class='with-sidebar'><div>{BODY}</div><aside>More</aside></div></form>",
    "comments as articles": f"<article>{BODY}</article><article><p>{CHATTER}</p></article>",
    "furniture inside": f"<article><header><h1>Title</h1></header><p>{FIRST}<aside>Also</aside>"
    f"<script>a = '</p><p>b'</script><p>{SECOND}<form>Mail <input></form><div hidden>x</div>"
    "<div class=ad><div>Buy</div> now</div><!-- <p>old --><p>End.<footer>Tags</footer></article>",
}


def pages(spark, html_pages):
    return create_small_df(
        spark, list(enumerate(html_pages)), "page_id long, html string"
    )


def extract_texts(pages_df, weights):
    return [
        text
        for _, text in rows(extract_main_text(pages_df, weights), "page_id", "text")
    ]


def extract_article_text(markup):
    blocks = re.split(
        "</?(?:h1|p|br)>", markup.split("<article>")[1].split("</article>")[0]
    )
    texts = (
        " ".join(html.unescape(block.replace("<b>", "")).split()) for block in blocks
    )
    return "\n".join(filter(None, texts))


@pytest.fixture(scope="module", params=["assumed", "learned"])
def weights(request, spark, small_shop):
    pages_df = read_table(spark, small_shop, "pages")
    return learn_weights(pages_df if request.param == "learned" else pages(spark, []))


@thorough_settings
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(len(scores) + 1)
    )
    assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -9, 2]) == range(1)


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight < 0) == kind.startswith("<") for (_, kind), weight in weights.items()
    )


def test_extracts_article_across_layouts(spark, weights):
    actual = dict(zip(LAYOUTS, extract_texts(pages(spark, LAYOUTS.values()), weights)))
    assert actual == dict.fromkeys(LAYOUTS, TEXT)


def test_handles_edge_case_pages_and_conflicting_columns(spark, weights):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav><script>never closed": "",
        "plain  text, 1 < 2": "plain text, 1 < 2",
        "<p>A &amp;lt; B&nbsp;&#233;\n C</p>": "A &lt; B é C",
        "<P title='a>b'>un<B>bro</B>ken<br>line</P>": "unbroken\nline",
        f"<p><a href=x>Link</a> {FIRST} <a>too</a></p>": f"Link {FIRST} too",
        "<p>a&#" + "9" * 5000 + ";</p><p class='": "a\ufffd",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        "<article>"
        + "<p>one more line</p>" * 20_000: "\n".join(["one more line"] * 20_000),
    }
    df = with_conflicting_columns(pages(spark, cases), "text")
    assert extract_texts(df.union(df), weights) == [
        t for t in cases.values() for _ in range(2)
    ]


@thorough_settings
@given(
    st.lists(
        st.sampled_from(
            "<a> </a> <p> <nav> </nav> <article> <h1> <!-- < & x ='".split()
        )
    )
)
def test_parses_malformed_html(fragments):
    page = parse_page(" ".join(fragments))
    assert page.landmark is None or page.landmark.stop <= len(page.tokens)


def test_learns_extraction_weights_from_labelled_pages(spark):
    layout = "<div><h1>Title</h1><p>{}</p><blockquote>{}</blockquote></div>"
    samples = [
        (layout.format(prose(n), prose(-n, 4)), f"Title\n{prose(n)}")
        for n in range(1, 200)
    ]
    supervised_weights = learn_weights(
        create_small_df(spark, samples, "html string, truth string"), label="truth"
    )
    page_df = pages(spark, [layout.format(FIRST, "Our motto")])
    assert extract_texts(page_df, learn_weights(page_df)) == [
        f"Title\n{FIRST}\nOur motto"
    ]
    assert extract_texts(page_df, supervised_weights) == [f"Title\n{FIRST}"]


def test_extracts_held_out_pages_without_article_tags(spark, medium_shop):
    pages_df = read_table(spark, medium_shop, "pages")
    test_df = pages_df.filter("page_id % 2 = 1")
    stripped_df = test_df.withColumn(
        "html", F.regexp_replace("html", "(</?)article>", "$1div>")
    )
    actual = extract_texts(
        stripped_df, learn_weights(pages_df.filter("page_id % 2 = 0"))
    )
    assert actual == [
        extract_article_text(markup) for _, markup in rows(test_df, "page_id", "html")
    ]


def test_query_extracts_every_article(spark, medium_shop):
    samples = rows(read_table(spark, medium_shop, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in samples
    ]
    assert rows(queries.page_main_texts(spark, medium_shop)) == expected
