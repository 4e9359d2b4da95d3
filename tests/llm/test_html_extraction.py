"""Tests for HTML parsing, the CRF, and main-text extraction from handwritten layouts."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import apply_column_function, create_df
from tests.llm.corpora import random_text
from wirehouse.llm import crf, html_blocks
from wirehouse.llm.html_extraction import fit_extractor, label_by_markup
from wirehouse.schemas import LONG, STRING, struct

HEADLINE = "River town opens its new bridge"
FIRST_PARAGRAPH = "After three years of work, the bridge over the river opened on Monday to a large crowd."
SECOND_PARAGRAPH = "The mayor said that the old ferry will still run in summer, since visitors ask for it."
ARTICLE_HTML = f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}<h2>Ferry stays</h2><p>{SECOND_PARAGRAPH}<ul><li>Open daily</ul>"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
COMMENT_HTML = "<p>I have crossed it twice already and must say that it was well worth the long wait.</p>"

LAYOUTS = [
    f"<header><h1>Town Post</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}"
    f'<section id="comments"><article>{COMMENT_HTML * 3}</article></section></article></main>'
    f"<aside>{COMMENT_HTML}</aside><footer>Town Post</footer>",
    f'<body class="has-sidebar"><div class="cookieBanner">{COMMENT_HTML}</div><div id="nav">{MENU_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy boats today.</div></div>'
    f'<div class="comment-list">{COMMENT_HTML * 5}</div><form>{COMMENT_HTML}<button>Send</button></form>',
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table><div>&copy; Town Post</div>",
    f'<form id="page"><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div class="footer">Imprint</div></form>',
]


def parse_block_texts(html: str) -> list[str]:
    return [block.text for block in html_blocks.parse(html)[0]]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n\te<P>f", ["a bc d e", "f"]),
        ("<div>a<p>b</p>c</div>d</span></p>e", ["a", "b", "c", "d", "e"]),
        ("&lt;p&gt; &amp;amp; &#x1F600; &nope; 1 < 2", ["<p> &amp; 😀 &nope; 1 < 2"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a>b">a<button>no</button></p><div hidden><p>no</div><svg/>b',
            ["a", "b"],
        ),
        ("<p>an <svg><path/></svg>icon</p>", ["an icon"]),
        ("a<script>cut off", ["a"]),
        ("a<p class='cut", ["a"]),
    ],
)
def test_parses_html_into_visible_blocks(html, expected):
    assert parse_block_texts(html) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&", "<p>", "</p>", "<h1>", "<td>", "<a href>", "</div>", "<!--"]
        )
    )
)
def test_feature_extraction_handles_arbitrary_markup(fragments):
    blocks, elements = html_blocks.parse("".join(fragments))
    features = html_blocks.extract_features(blocks, elements)
    boundaries = html_blocks.joints(blocks)
    assert len(features) == len(boundaries) == len(blocks)


def test_crf_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=6)
    transitions = rng.normal(size=(crf.NUM_BOUNDARY_TYPES, 2, 2))
    boundaries = rng.integers(crf.NUM_BOUNDARY_TYPES, size=6)
    indices = np.arange(6)
    scores = {
        labels: weights @ labels
        + transitions[boundaries[1:], labels[:-1], labels[1:]].sum()
        for labels in product((0, 1), repeat=6)
    }
    decoded = crf.viterbi(weights.tolist(), boundaries, transitions.tolist())
    assert tuple(decoded) == max(scores, key=scores.get)

    labels = (0, 1, 1, 0, 1, 0)
    sequences = crf.LabelledSequences(
        np.array([6]), np.array(labels), boundaries, indices, indices
    )
    loss, weight_grad, transition_grad = crf.negative_log_likelihood(
        sequences, weights, transitions
    )
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[labels]
    )
    deltas = rng.normal(0, 1e-7, weights.shape), rng.normal(0, 1e-7, transitions.shape)
    perturbed_loss, *_ = crf.negative_log_likelihood(
        sequences, weights + deltas[0], transitions + deltas[1]
    )
    assert perturbed_loss - loss == pytest.approx(
        weight_grad @ deltas[0] + (transition_grad * deltas[1]).sum(), rel=1e-3
    )


def test_extracts_articles_from_unseen_layouts(spark):
    rng = random.Random(2)

    def make_page(page_id: int) -> dict:
        body = "".join(
            f"<p>{random_text(rng, rng.choice([2, 8, 30, 60]))}.</p>" for _ in range(6)
        )
        html = f"<nav>{MENU_HTML}</nav><article><h1>{random_text(rng, 5)}</h1>{body}</article>"
        return {"page_id": page_id, "html": html, "main_text": "mine"}

    rows = [*map(make_page, range(100)), {"page_id": None}, {"page_id": 1, "html": ""}]
    pages = create_df(spark, rows, struct(page_id=LONG, html=STRING, main_text=STRING))
    extractor = fit_extractor(label_by_markup(pages))
    expected_text = "\n".join(
        [HEADLINE, FIRST_PARAGRAPH, "Ferry stays", SECOND_PARAGRAPH, "Open daily"]
    )
    assert apply_column_function(spark, extractor.main_text, LAYOUTS) == [
        expected_text
    ] * len(LAYOUTS)
    large_html = f"<article>{'<div>' * 5_000}{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    edge_cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        large_html: "\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    assert apply_column_function(spark, extractor.main_text, edge_cases) == list(
        edge_cases.values()
    )
