"""Tests for HTML parsing, exact marginals and held-out accuracy. All pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from fundflow.llm.dom import DomForest
from fundflow.llm.html_extraction import (
    extract_main_text,
    sum_product,
    train_content_model,
)
from tests.llm.corpora import generate_text
from tests.tables import make_dataframe, collect_sorted_rows

MENU = '<ul><li><a href="/">Home</a><li><a href="/more">More to read</a></ul>'
TRAINING_LAYOUTS = [
    f"<nav>{MENU}</nav><article>{{article}}</article><footer>{{other}}</footer>",
    "<header>{short}</header><main>{article}<aside><p>{other}</aside></main><div>{short}</div>",
    '<div id="content">{article}</div><div class="comments"><p>{other}</p></div>',
    f"<div>{MENU}</div><div>{{article}}</div><div>{{short}}</div>",
]
UNSEEN_LAYOUTS = [
    '<div class="cookieBanner">{other}</div><div class="post">{article}<form>{short}</form></div>',
    '<article>{article}<section id="replies"><article><p>{other}</article></section></article>',
    f'<form><div class="with-sidebar">{MENU}<main>{{article}}</main></div></form>',
    f"<table><tr><td>{MENU}<td>{{article}}</table><p hidden>{{other}}</p>",
]


def make_labelled_page(layout, seed):
    rng = random.Random(seed)
    word_counts = [
        4,
        *(rng.choice([2, 30, 60, 90]) for _ in range(rng.randint(2, 6))),
        70,
    ]
    headline, *blocks = [
        " ".join(generate_text(rng.random(), n_words).split())
        for n_words in word_counts
    ]
    article = (
        f"<h1>{headline}</h1>" + "".join(f"<p>{block}" for block in blocks) + "</p>"
    )
    page = layout.format(
        article=article,
        other=generate_text(seed, 60),
        short=generate_text(seed + 999, 3),
    )
    return page, "\n".join([headline, *blocks])


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        make_labelled_page(layout, seed)
        for seed, layout in enumerate(TRAINING_LAYOUTS * 30)
    ]
    training_df = make_dataframe(
        spark, [*pages, (None, ""), ("", None)], "html string, main_text string"
    )
    return train_content_model(training_df, max_pages=100)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>un<b>brok</b>en<br>line\n &amp;lt; &#233;<P>next",
            ["unbroken line &lt; é", "next"],
        ),
        (
            '<script>"</p>"</script><style>p{}</style><title>t</title><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<a title="a > b" href=x/>1 < 2</a></span></div>3<script>open',
            ["1 < 2", "3"],
        ),
        (
            "<div>before<ul><li>one<li>two</ul>after</div>",
            ["before", "one", "two", "after"],
        ),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert list(filter(None, DomForest([page]).texts)) == blocks


def test_marginals_match_brute_force_enumeration():
    forest = DomForest(["<div><p>a</p>b<ul><li>c</ul></div>", "d"])
    n_nodes = len(forest.parent)
    scores, couplings = np.random.default_rng(0).normal(0, 2, (2, n_nodes))
    labels = np.array(list(product([0, 1], repeat=n_nodes)))
    pairs = labels * labels[:, forest.parent] * (forest.parent != np.arange(n_nodes))
    weights = np.exp(labels @ scores + pairs @ couplings)
    expected = [weights @ indicators / weights.sum() for indicators in (labels, pairs)]
    assert np.allclose(sum_product(forest, scores, couplings), expected)


@pytest.mark.parametrize("layout", TRAINING_LAYOUTS + UNSEEN_LAYOUTS)
def test_accuracy_on_held_out_pages(model, layout):
    pages, labels = zip(*(make_labelled_page(layout, seed) for seed in range(500, 540)))
    predictions = model.main_texts(pages)
    assert (
        np.mean(
            [
                text == label.replace("\n", " ")
                for text, label in zip(predictions, labels)
            ]
        )
        >= 0.95
    )


def test_extracts_article_text_from_sample_pages(spark, model, medium_dir):
    path = f"{medium_dir}/pages.parquet"
    expected = []
    for page in pq.read_table(path).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        words = html.unescape(re.sub("<[^>]*>", " ", article)).split()
        expected.append((page["page_id"], page["url"], " ".join(words)))
    assert collect_sorted_rows(
        extract_main_text(spark.read.parquet(path), model)
    ) == sorted(expected)


def test_edge_case_rows_and_empty_input(spark, model):
    text = " ".join(generate_text(1, 40_000).split())
    nested_html = "<article>" + "<div>" * 3000 + f"<p>{text}"
    rows = [
        (None, None, "old"),
        *[(1, "", "old")] * 2,
        (2, f"<nav>{MENU}", None),
        (3, nested_html, ""),
    ]
    pages = make_dataframe(spark, rows, "page_id long, html string, text string")
    expected = [(None, ""), (1, ""), (1, ""), (2, ""), (3, text)]
    assert collect_sorted_rows(extract_main_text(pages, model)) == expected
    assert extract_main_text(pages.limit(0), model).collect() == []
    with pytest.raises(ValueError, match="no labelled pages"):
        train_content_model(pages.limit(0), label_column="text")
