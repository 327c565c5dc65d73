"""Main-text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node has a hidden binary label: whether it contains main content. Node potentials are linear in
the node's features, and a parent-child potential, one per child kind, rewards labelling both as
content. Sum-product message passing from the leaves to the root and back gives exact marginals,
which also provide the gradient for training the potentials on labelled pages.

Extraction is a single scan with no shuffle. Only the bounded training sample is collected.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from fundflow.llm.arrays import slice_batches
from fundflow.llm.dom import NODE_KINDS, NAMED_CONTENT, NAMED_FURNITURE, DomForest

_L2_PENALTY = 0.05
_NUM_ITERATIONS = 150


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return one feature row per node: its kind, ancestor context and subtree text statistics."""

    def any_in_subtree(mask: np.ndarray) -> np.ndarray:
        return forest.sum_below(mask) > 0

    def broadcast_from_root(values: np.ndarray) -> np.ndarray:
        return values[forest.roots][forest.page]

    is_text = forest.is_kind("text")
    length = forest.sum_below(forest.length)
    page_fraction = length / np.maximum(broadcast_from_root(length), 1)
    link_density = forest.sum_below(forest.linked) / np.maximum(length, 1)

    has_content_hint = forest.is_kind("article", "main") | (
        forest.naming == NAMED_CONTENT
    )
    in_content = forest.within(has_content_hint)
    in_article = forest.within(forest.is_kind("article"))
    has_boilerplate_hint = forest.is_kind("furniture", "control") | (
        forest.naming == NAMED_FURNITURE
    )
    has_boilerplate_hint |= forest.is_kind("header") & ~in_content
    # Page-level wrappers, such as a form or a container named after its sidebar, are not boilerplate.
    contains_article = any_in_subtree(
        forest.is_kind("headline", "main")
    ) & any_in_subtree(has_content_hint)
    is_page_wrapper = contains_article & (page_fraction > 0.5)
    is_candidate = is_text & ~forest.within(has_boilerplate_hint & ~is_page_wrapper)
    has_article, has_content = (
        broadcast_from_root(any_in_subtree(is_candidate & region))
        for region in (in_article, in_content)
    )
    is_main_candidate = is_candidate & np.where(has_article, in_article, in_content)

    needs_fallback = any_in_subtree(is_candidate) & ~has_content
    in_prose = forest.within(forest.is_kind("paragraph", "headline", "heading"))
    non_link_length = forest.sum_below(is_candidate * (forest.length - forest.linked))
    fallback_features = (
        link_density,
        np.log1p(non_link_length) / 5,
        page_fraction,
        any_in_subtree(is_candidate & in_prose),
        1,
    )
    return np.column_stack(
        (
            np.eye(len(NODE_KINDS))[forest.kind],
            np.ones(len(length)),
            any_in_subtree(is_candidate),
            any_in_subtree(is_main_candidate),
            any_in_subtree(is_candidate & in_article),
            link_density * ~in_article,
            *(needs_fallback * feature for feature in fallback_features),
        )
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sum_product(
    forest: DomForest, scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's marginal probability of being content, alone and jointly with its parent.

    A labelling's log weight is the sum of ``scores`` over its content nodes, plus ``couplings`` for
    each content node whose parent is also content. Messages are represented as log odds.
    """
    subtree_log_odds = scores.copy()
    for level in reversed(forest.levels):
        log_odds = subtree_log_odds[level]
        message = np.logaddexp(0, log_odds + couplings[level]) - np.logaddexp(
            0, log_odds
        )
        np.add.at(subtree_log_odds, forest.parent[level], message)
    marginals = _sigmoid(subtree_log_odds)
    pair_marginals = np.zeros(len(scores))
    for level in forest.levels:
        parent_marginals = marginals[forest.parent[level]]
        pair_marginals[level] = parent_marginals * _sigmoid(
            subtree_log_odds[level] + couplings[level]
        )
        marginals[level] = (
            pair_marginals[level] + (1 - parent_marginals) * marginals[level]
        )
    return marginals, pair_marginals


class ContentModel(NamedTuple):
    """CRF parameters: node feature weights and one parent-child potential per child kind."""

    node_weights: np.ndarray
    couplings: np.ndarray

    def main_texts(
        self, pages: Sequence[str | None], threshold: float = 0.5
    ) -> list[str]:
        """Return each page's text blocks with a marginal of at least ``threshold``, space-joined."""
        forest = DomForest(pages)
        scores = compute_node_features(forest) @ self.node_weights
        marginals, _ = sum_product(forest, scores, self.couplings[forest.kind])
        blocks = [[] for _ in pages]
        for node in np.flatnonzero(forest.is_kind("text") & (marginals >= threshold)):
            blocks[forest.page[node]].append(forest.texts[node])
        return [" ".join(page_blocks) for page_blocks in blocks]


def fit_content_model(pages: Sequence[str], main_texts: Sequence[str]) -> ContentModel:
    """Fit the CRF by maximising the L2-regularised log-likelihood with Rprop."""
    forest = DomForest(pages)
    target_blocks = [
        {" ".join(line.split()) for line in text.split("\n")} - {""}
        for text in main_texts
    ]
    is_target = np.array(
        [text in target_blocks[page] for text, page in zip(forest.texts, forest.page)]
    )
    labels = (forest.sum_below(is_target) > 0).astype(float)
    pair_labels = labels * (forest.parent != np.arange(len(labels)))
    features = compute_node_features(forest)

    weights = np.zeros(features.shape[1] + len(NODE_KINDS))
    model = ContentModel(*np.split(weights, [features.shape[1]]))
    step_sizes = np.full(len(weights), 0.1)
    prev_signs = np.zeros(len(weights))
    for _ in range(_NUM_ITERATIONS):
        scores = np.einsum("nf,f->n", features, model.node_weights)
        marginals, pair_marginals = sum_product(
            forest, scores, model.couplings[forest.kind]
        )
        node_grad = np.einsum("nf,n->f", features, labels - marginals)
        coupling_grad = np.bincount(
            forest.kind, pair_labels - pair_marginals, len(NODE_KINDS)
        )
        signs = np.sign(
            np.concatenate((node_grad, coupling_grad)) - _L2_PENALTY * weights
        )
        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(step_sizes * np.where(sign_changed, 0.5, 1.2), 1.0)
        prev_signs = signs * ~sign_changed
        weights += step_sizes * prev_signs
    return model


def train_content_model(
    labelled_pages: DataFrame,
    *,
    max_pages: int = 2000,
    html_column: str = "html",
    label_column: str = "main_text",
) -> ContentModel:
    """Train on at most ``max_pages`` labelled pages, sampled deterministically by content hash.

    A label is the page's main text with one block per line, or empty if the page has none. Rows
    with null HTML or a null label are ignored.

    Raises:
        ValueError: If there are no labelled pages.
    """
    examples = labelled_pages.select(html_column, label_column).dropna()
    sample = examples.orderBy(xxhash64(html_column, label_column)).take(max_pages)
    if not sample:
        raise ValueError("There are no labelled pages to train on")
    return fit_content_model(*zip(*sample))


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    *,
    threshold: float = 0.5,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Replace each page's HTML with its main text, or an empty string if it has none.

    Pages are parsed in full regardless of size or depth, and null HTML is treated as empty. Every
    input row produces one output row, including duplicates. Other columns pass through unchanged,
    including nulls, but an existing ``text_column`` is overwritten. Empty input produces an empty
    result.
    """
    passthrough_df = pages.drop(html_column, text_column)
    input_df = pages.withColumn(text_column, col(html_column).cast("string"))
    input_df = input_df.select(
        *(f"`{name}`" for name in (*passthrough_df.columns, text_column))
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, text_column):
            texts = pa.array(
                model.main_texts(batch[text_column].to_pylist(), threshold)
            )
            yield batch.set_column(batch.num_columns - 1, text_column, texts)

    return input_df.mapInArrow(extract_batches, input_df.schema)
