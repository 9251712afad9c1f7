"""Tests for main text extraction. All pages are synthetic."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from fleetlake.llm import crf
from fleetlake.llm.extraction import extract_main_text, fit_extractor, main_text
from fleetlake.llm.html_blocks import extract_leaf_blocks
from fleetlake.llm.jobs import page_texts, read_corpus_table
from fleetlake.llm.layouts import generate_example_pages
from tests.comparing import rows
from tests.llm.corpus import prose

LABELLED_PAGE_SCHEMA = "page_id bigint, html string, main_text string"


def make_paragraph(seed, length=60):
    return " ".join(prose(seed, length).split()) + "."


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(
        read_corpus_table(spark, sample_dir, "pages").selectExpr(
            "*", "NULL AS main_text"
        )
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>bo</b>ld\n\t &amp;&nbsp;&#233;&eacute; </p>tail",
            ["a bold & éé", "tail"],
        ),
        ("<p><b>one<br><p>two<ul><li>x<li>y</ul>", ["one", "two", "x", "y"]),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- c --><p hidden>h</p>seen',
            ["seen"],
        ),
        (
            "</div></p>a < b <![if x]><p title='>'>c<svg><text>d</text></svg>",
            ["a < b", "c"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
        ("<svg/>before" + "<a " * 100_000, ["before"]),
        ("", []),
    ],
    ids=[
        "inline",
        "unclosed",
        "unseen",
        "broken",
        "deep",
        "long references",
        "never closed",
        "empty",
    ],
)
def test_extract_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(6)
    for length in range(1, 8):
        scores, transition_matrices = rng.normal(0, 2, length), rng.normal(
            0, 2, (2, 2, 2)
        )
        boundaries = rng.integers(2, size=length)
        paths = np.array(list(product([0, 1], repeat=length)))
        transitions = transition_matrices[boundaries[1:]]
        pair_indicators = np.eye(4)[2 * paths[:, :-1] + paths[:, 1:]].reshape(
            len(paths), transitions.size
        )
        path_scores = paths @ scores + pair_indicators @ transitions.ravel()
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()

        crf_model = crf.LinearChainCRF(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transition_matrices.tolist(),
        )
        features = [
            [str(i), *[crf.BOUNDARY] * boundary]
            for i, boundary in enumerate(boundaries)
        ]
        assert crf_model.decode(features) == paths[path_scores.argmax()].tolist()
        padded = np.append(scores, [0, 0]), np.concatenate(
            [transitions, np.zeros((2, 2, 2))]
        )
        unary_marginals, pairwise_marginals = crf.compute_marginals(
            *(values[:, None] for values in padded)
        )
        assert unary_marginals[:length, 0] == pytest.approx(path_probs @ paths)
        assert pairwise_marginals[: length - 1].ravel() == pytest.approx(
            path_probs @ pair_indicators
        )


def test_precision_and_recall_on_held_out_layouts(model):
    true_positives = n_predicted = n_expected = 0
    for html, expected_text in generate_example_pages(300, first_seed=10**6):
        lines = set(main_text(html, model).split("\n"))
        true_lines = set(expected_text.split("\n"))
        true_positives = true_positives + len(lines & true_lines)
        n_predicted = n_predicted + len(lines)
        n_expected = n_expected + len(true_lines)
    assert true_positives / n_predicted >= 0.97 and true_positives / n_expected >= 0.97


@pytest.mark.parametrize(
    "layout",
    [
        """<header><h1>Site</h1><nav><a href=/>Home</a></nav></header><main><article><header><h1>{title}</h1></header>
        <p>{first}<div class="ad-slot">{advert}</div><h2>{heading}</h2><p>{second}</p><p>{short}</p></article>
        <section id="comments"><h3>Comments</h3><article><p>{comment}</p></article></section></main>
        <aside><p>{side}</p></aside><footer>© Site</footer>""",
        """<div id="cookieBanner">We use cookies. <a href=#>OK</a></div><div class="wrap has-sidebar"><div class="post">
        <h1>{title}</h1><div class="entry-content"><p>{first}</p><h2>{heading}</h2><p>{second}</p><p>{short}</p></div>
        </div><div class="comment-list"><div class="comment"><p>{comment}</p></div></div>
        <div id="sidebar"><p>{side}</p></div></div>""",
        """<div class="x1"><a href=a>One</a> <a href=b>Two</a></div><div class="x2">{advert}</div><div class="x3">
        <h1>{title}</h1><p>{first}</p><h2>{heading}</h2><p>{second}</p><p>{short}</p></div>
        <div class="x4"><div><p>{comment}</p></div></div><form><p>Sign up for our letter.</p></form>
        <div>© Site</div>""",
        """<table><tr><td><a href=a>One</a><br><a href=b>Two</a><td><h1>{title}</h1>{first}<br><br><h2>{heading}</h2>
        {second}<br><br>{short}<td>{advert}<tr><td>© Site</table>""",
        """<form id="page"><div class="menu"><a href=a>One</a></div><div id="content"><h1>{title}</h1><p>{first}
        <h2>{heading}</h2><p>{second}<p>{short}</div><div class="footer">{side}</div></form>""",
        """<article class="post tag-social comments-open"><h1>{title}</h1><p>{first}<aside>{side}</aside>
        <h2>{heading}</h2><p>{second}<div class="advert"><p>{advert}</div><p>{short}
        <footer><p>Filed under news.</footer></article>""",
    ],
    ids=["semantic", "named", "anonymous", "table", "all in a form", "clutter inside"],
)
def test_extracts_only_article_from_handwritten_pages(model, layout):
    article = {
        "title": "A title",
        "first": make_paragraph(1),
        "heading": "More",
        "second": make_paragraph(2),
        "short": "End.",
    }
    boilerplate = {
        "advert": make_paragraph(3, 10),
        "comment": make_paragraph(4, 40),
        "side": make_paragraph(5, 30),
    }
    assert main_text(layout.format(**article, **boilerplate), model).split(
        "\n"
    ) == list(article.values())


def test_boilerplate_only_page_returns_empty_text(model):
    boilerplate = f'<nav><a href=/>Home</a></nav><div class="ad">{make_paragraph(1, 12)}</div><footer>© Site</footer>'
    assert main_text(boilerplate, model) == main_text("", model) == ""


def test_learns_atypical_layout_from_provided_labels(spark):
    def make_page(page_id):
        lines = [
            make_paragraph((page_id, i), random.Random(page_id).randint(3, 30))
            for i in range(3)
        ]
        html = f"<article><p>{make_paragraph(page_id)}</article><aside><pre>{'<br>'.join(lines)}</pre></aside>"
        return page_id, html, "\n".join(lines)

    pages_df = spark.createDataFrame(map(make_page, range(40)), LABELLED_PAGE_SCHEMA)
    train_df = pages_df.filter("page_id < 30")
    held_out_df = pages_df.filter("page_id >= 30")
    extracted_df = extract_main_text(
        held_out_df, fit_extractor(train_df, examples=0), keep=["main_text"]
    )
    assert all(expected == actual for expected, actual in rows(extracted_df))


def test_extracts_article_from_sample_pages(spark, sample_dir):
    html_by_id = dict(
        rows(read_corpus_table(spark, sample_dir, "pages"), "page_id", "html")
    )
    for page_id, _, text, n_chars in rows(page_texts(spark, sample_dir)):
        article = (
            html_by_id[page_id]
            .partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("</?(?:h1|p|br)>", article)
        )
        assert text == "\n".join(filter(None, blocks)) and n_chars == len(text)
