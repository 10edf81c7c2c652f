"""Tests for HTML leaf block parsing, the LSTM and main text extraction, using synthetic pages."""

import html
import re
from itertools import compress
from random import Random

import numpy as np
import pytest

from starloom.llm.html_blocks import leaf_blocks, infer_markup_labels
from starloom.llm.lstm import SequenceLabeller
from starloom.llm.main_text import BlockLabeller
from starloom.llm.page_layouts import SyntheticPageGenerator
from starloom.llm.queries import page_main_texts
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, read_source_records

_FIRST, _SECOND, _REMARK = (" ".join(prose(seed, 70).split()) for seed in range(3))
_PAGE_HTML = f"""<html><head><title>Site</title></head><body class="sidebar-left">
<div id="cookie-notice">We use cookies. <button>Accept</button></div>
<header><h1>The site</h1><nav><a href="/">Home</a> <a href="/a">About</a></nav></header>
<main class="has-sidebar"><article><header><h1>Salt &amp; pepper</h1></header>
<p>{_FIRST}</p><div class="advert">Buy one now.</div><h2>More</h2><p>{_SECOND}
<ul><li>One<li>Two</ul></article>
<section id="comments"><article><p>{_REMARK}</p></article></section>
<form><label>Name</label><input></form></main>
<aside><p>{_REMARK}</p></aside><footer>&copy; Nobody</footer>"""
_EXPECTED_ARTICLE_TEXT = f"Salt & pepper\n{_FIRST}\nMore\n{_SECOND}\nOne\nTwo"


@pytest.fixture(scope="module")
def labeller():
    return BlockLabeller.from_html([])


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_weights = SequenceLabeller.untrained(3, 4, 2).weights
    return SequenceLabeller(
        {name: rng.normal(size=w.shape) for name, w in initial_weights.items()}
    )


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a <b>b</b>c\n d<P>e<br/>f", ["a bc d", "e", "f"]),
        ("<script>x='</p>'</SCRIPT >a<!-- <p>b -->c<style>d", ["ac"]),
        (
            "<a title='>' b=\">\">1 < 2 &lt;p&gt; &amp;amp;&nbsp;&#x41;",
            ["1 < 2 <p> &amp; A"],
        ),
        ("</div>a</b><svg/>b</p><p>c<i", ["ab", "c"]),
        pytest.param(
            "&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"], id="references"
        ),
        pytest.param(
            "<div>" * 20_000 + "a" + "<a href='" * 20_000, ["a"], id="unclosed"
        ),
    ],
)
def test_parses_malformed_html_into_blocks(markup, texts):
    assert [block.text for block in leaf_blocks(markup)] == texts


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.normal(size=(9, 3)), np.array([3, 1, 5]), rng.integers(2, size=9)
    loss, gradients = network.gradients(*batch)
    for name, weights in network.weights.items():
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numerical_gradient = (network.gradients(*batch)[0] - loss) / 1e-7
            weights[index] -= 1e-7
            assert gradients[name][index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_context_is_bidirectional_and_does_not_leak_across_sequences(network):
    features = np.random.default_rng(2).normal(size=(7, 4))
    lengths = np.array([2, 0, 3, 2])
    baseline_logits = network.logits(features, lengths)
    features[3] += 1
    assert np.flatnonzero(
        network.logits(features, lengths) != baseline_logits
    ).tolist() == [2, 3, 4]


def test_predictions_match_markup_labels_on_held_out_layouts(labeller):
    generator = SyntheticPageGenerator(prose(5, 3000).split(), Random(5))
    pages = [generator.page() for _ in range(300)]
    expected = [
        "\n".join(
            block.text for block in compress(blocks, infer_markup_labels(blocks) or [])
        )
        for blocks in map(leaf_blocks, pages)
    ]
    assert np.mean(np.equal(labeller.main_texts(pages), expected)) > 0.95


def test_extracts_main_text_without_semantic_markup(labeller):
    menu = "<div><ul><li><a>Home</a><li><a>About us</a><li><a>Contact</a></ul></div>"
    page = f"{menu}<div><h1>A title</h1><p>{_FIRST}</p><p>{_SECOND}</p></div>{menu}"
    assert labeller.main_texts([page]) == [f"A title\n{_FIRST}\n{_SECOND}"]


def test_extract_returns_one_row_per_edge_case_page(spark, labeller):
    long_page = f"<nav><a>Home</a></nav><article>{f'<p>{_FIRST}' * 6000}</article>"
    cases = [
        *[(1, "a", _PAGE_HTML, _EXPECTED_ARTICLE_TEXT)] * 2,
        (None, None, None, ""),
        (2, "b", "", ""),
        (3, "c", "<nav><a>Home</a></nav><footer>Nothing else</footer>", ""),
        (4, "d", long_page, "\n".join([_FIRST] * 6000)),
    ]
    pages_df = make_df(
        spark, "page_id long, url string, html string, text string", cases
    )
    assert_rows_equal(
        labeller.extract(with_conflicting_columns(pages_df)), pages_df.drop("html")
    )
    assert (
        BlockLabeller.fit(pages_df.limit(0)).extract(pages_df.limit(0)).collect() == []
    )


def test_extracts_articles_from_sample_data(spark, large_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = [
            html.unescape(part).split() for part in re.split("<[^>]*>", article_html)
        ]
        text = "\n".join(" ".join(words) for words in parts if words)
        return page["page_id"], page["url"], text, len(text)

    assert_rows_equal(
        page_main_texts(spark, large_dir),
        map(build_expected_row, read_source_records(large_dir, "pages")),
    )
