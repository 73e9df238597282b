"""Tests for HTML block parsing, the BiLSTM and main-text extraction on synthetic pages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnel_analytics.llm.bilstm import BiLstm
from funnel_analytics.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    extract_leaf_blocks,
)
from funnel_analytics.llm.html_extraction import extract_main_text, fit_block_labeller
from tests.llm.corpora import collect_sorted_by_id, with_conflicting_columns, words


def make_sentence(num_words, seed):
    return " ".join(words(num_words, seed)) + "."


def page(seed, marked=True):
    """Return a page's HTML and article text. If not `marked`, plain divs replace semantic tags."""
    rng = random.Random(seed)
    article = [
        make_sentence(rng.randint(2, 60), rng.random())
        for _ in range(rng.randint(2, 9))
    ]
    sections = {
        "nav": "<ul>"
        + "".join(f"<li><a href=/{w}>{w}</a>" for w in words(5, seed))
        + "</ul>",
        "aside": make_sentence(rng.randint(3, 25), -seed),
        "article": f"<h1>{article[0]}</h1><p>" + "<p>".join(article[1:]),
        "footer": make_sentence(rng.randint(3, 25), seed + 0.5),
    }
    elements = [(tag if marked else "div", inner) for tag, inner in sections.items()]
    body = "".join(f"<{tag}>{inner}</{tag}>" for tag, inner in elements)
    return f"<body>{body}", "\n".join(article)


def pages(spark, htmls, ids=None):
    columns = {
        "page_id": ids or range(len(htmls)),
        "url": [None] * len(htmls),
        "html": htmls,
    }
    schema = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns, schema)))


def extract_texts(spark, network, htmls, ids=None):
    return [
        row["text"]
        for row in collect_sorted_by_id(
            extract_main_text(pages(spark, htmls, ids), network)
        )
    ]


@pytest.fixture(scope="module")
def network(spark):
    return fit_block_labeller(
        pages(spark, [None, *(page(seed)[0] for seed in range(200))])
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a<b>b </B>\n c<br>d<p>&lt;p&gt;&nbsp;&#233;&amp;amp;",
            ["ab c", "d", "<p> é&amp;"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c<title>t</title>',
            ["ac"],
        ),
        ('<a title="a > b">1 < 2</a></div></i> <3', ["1 < 2", "<3"]),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ('a<p class="never closed', ["a"]),
        ("<p>Hel<x-term>lo</x-term> <math><mi>y</mi></math><o:p>!</o:p>", ["Hello y!"]),
        ("<b><p>one</b> two</p>three", ["one two", "three"]),
        (
            'a<script src=/x/>code</script>b<script src="y"/>c<svg/>d<br/>e',
            ["abcd", "e"],
        ),
        (
            "<p>a<video><p>No player</video>b<svg><svg></svg><text>x</text></svg>c",
            ["abc"],
        ),
        ("<div>a<svg><text>never closed</div>b", ["a", "b"]),
        pytest.param(
            "<b>" * 9000 + "<div>" * 9000 + "x</b>" * 9000, ["x" * 9000], id="crossed"
        ),
        pytest.param(
            "&#" + "0" * 9000 + "65;&#" + "9" * 9000 + ";", ["A�"], id="long numbers"
        ),
        pytest.param(
            "<div><b>" * 50_000 + "deep" + "</u>" * 50_000, ["deep"], id="deep"
        ),
    ],
)
def test_blocks_contain_only_visible_text(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'&#!- x", "<p>", "</p>", "<li>", "<a", "<nav>", "<!--"]
        )
    )
)
@settings(deadline=None)
def test_blocks_are_trimmed_and_non_empty_for_any_input(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


def test_detects_article_despite_wrappers_and_descriptive_classes():
    html = """<body class=sidebar><form><article class="has-comments">a</article>
        <aside><article>teaser</article></aside></form><div id=menu-wrap><main>b</main></div>"""
    assert [
        block.text for block in extract_leaf_blocks(html) if block.zone == ARTICLE
    ] == ["a", "b"]


@pytest.mark.parametrize(
    ("html", "article"),
    [
        (
            "<div class=sidebar-right><article>story</article><p class=sidebar>links",
            ["story"],
        ),
        (
            '<main><article class="post comments-open"><header>A</header>story',
            ["A", "story"],
        ),
        (
            "<div class=sidebar-right><article>long teaser</article></div><article>story",
            ["story"],
        ),
        ("<p>an unmarked story<div class=related-posts><article>teaser", []),
        (
            "<div class=comment-list><article>first</article><article>second</article>",
            [],
        ),
        ("<div class=comments><article>the only comment", []),
        (
            "<article><h2 id=related-work>A</h2><h2><i id=Social_life>B</h2><h2 id=ads>C",
            ["A", "B"],
        ),
        (
            "<article><p>One <span class=ad>Buy</span> two<button><p>Copy</button>.",
            ["One two."],
        ),
        (
            "<article><p>One <span class=ad>never closed</p><p>two<label>cut off",
            ["One", "two"],
        ),
        ("<article><b><nav>menu</b> more menu</nav>story", ["story"]),
    ],
)
def test_article_detection_handles_misleading_names_and_inline_boilerplate(
    html, article
):
    assert [
        block.text for block in extract_leaf_blocks(html) if block.zone == ARTICLE
    ] == article


TAGS = [
    "p",
    "li",
    "div",
    "b",
    "a",
    "button",
    "article",
    "span class=ad",
    "div class=ad-free",
]


@given(
    st.lists(
        st.sampled_from(
            ["x", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_tag_nesting_never_drops_or_duplicates_text(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    assert "".join(block.text for block in blocks) == "x" * fragments.count("x")
    assert all(block.zone in (UNMARKED, ARTICLE, FURNITURE) for block in blocks)
    assert all(0 <= block.link_share <= 1 for block in blocks)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm.initial(rng.normal(size=3), 2, rng)
    seq_lengths = np.array([2, 0, 5, 1])
    inputs = rng.normal(size=(8, 3))
    targets = np.array([0, 1, 1, np.nan, 0, 1, 0, 1])

    def compute_loss():
        logits = network.logits(inputs, seq_lengths)
        return np.nansum(np.logaddexp(0, logits) - targets * logits) / 8

    for name, gradient in network.gradients(inputs, seq_lengths, targets).items():
        for idx in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.weights[name][idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-6
            )


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(0)
    network = BiLstm.initial(np.zeros(3), 4, rng)
    inputs = rng.normal(size=(9, 3))
    perturbed = inputs + (np.arange(9) == 4)[:, None]
    logits = [
        network.logits(batch, np.array([2, 5, 2])) for batch in (inputs, perturbed)
    ]
    assert np.flatnonzero(logits[0] != logits[1]).tolist() == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("marked", [True, False])
def test_extracts_held_out_articles_with_or_without_semantic_tags(
    spark, network, marked
):
    htmls, articles = zip(*(page(seed, marked) for seed in range(1000, 1100)))
    assert extract_texts(spark, network, list(htmls)) == list(articles)


def test_pages_with_duplicate_ids_are_sampled_independently(spark):
    train_df = pages(spark, [page(seed)[0] for seed in range(2000)], ids=[7] * 2000)
    htmls, articles = zip(*(page(seed, marked=False) for seed in range(3000, 3020)))
    network = fit_block_labeller(train_df, max_pages=200)
    assert extract_texts(spark, network, list(htmls)) == list(articles)


def test_unseen_layouts_are_extracted_using_semantic_markup(spark, network):
    filler = make_sentence(40, 1)
    html = f"""<header><h1>Site</h1></header><div class="cookie-notice"><p>{filler}</div>
        <main><article><header><h2>Title</h2></header><ul><li><a href=x>one</a><li>two</ul>
        <p>Before <span class=ad>Buy</span></p><table><tr><td>cell<td>next</table>
        <form><label>Name</label></form><p hidden>{filler}<blockquote>Quote</blockquote>
        <section id=comments><article><p>{filler}</p></article></section></article></main>
        <div>{f"<p>{filler}" * 50}</div>"""
    assert extract_texts(spark, network, [html]) == [
        "Title\none\ntwo\nBefore\ncell\nnext\nQuote"
    ]


def test_extraction_handles_edge_case_pages(spark, network):
    long_html = "<article>" + "<p>again" * 20_000
    htmls = [None, "", "<nav>menu</nav>", long_html, long_html, "<main>last"]
    texts = extract_texts(spark, network, htmls, ids=[0, 1, 2, 3, 3, None])
    assert texts == ["", "", "", *["\n".join(["again"] * 20_000)] * 2, "last"]


def test_untrained_network_removes_only_boilerplate(spark):
    untrained = fit_block_labeller(pages(spark, []))
    assert extract_texts(spark, untrained, ["<nav>menu</nav><p>text"]) == ["text"]
    assert extract_texts(spark, untrained, []) == []
