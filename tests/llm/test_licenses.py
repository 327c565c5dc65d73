"""Tests that license scanning finds exact phrases, and reworded notices with key phrases intact."""

import random
import re

import pytest

from fundflow.llm import queries
from fundflow.llm.license_templates import LICENSE_TEMPLATES, Template
from fundflow.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    folded,
    generate_text,
)
from tests.tables import collect_sorted_rows


def brute_force_license_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))
    matches = [
        (start, phrase.label)
        for phrase in queries.BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.text.split())] == phrase.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_every_occurrence_of_base_phrases(spark, tmp_path):
    rng = random.Random(1)
    fragments = "under the|MIT|License|Apache license,|version|2.0|CC|by-NC|cc_by|nc|ncé|mit".split(
        "|"
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} CC BY-NC",
        "under the",
        "mit license",
        "cc by nc " * 50,
    ]
    rows = [(None, "cc by nc"), (0, texts[0]), *enumerate(texts)]
    actual = queries.license_findings(
        spark, write_corpus(documents(spark, rows), tmp_path)
    )
    expected = [(doc_id, *brute_force_license_scan(text)) for doc_id, text in rows]
    assert collect_sorted_rows(actual.drop("labels", "score")) == expected
    for base_labels, labels, score in collect_sorted_rows(
        actual, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.7 <= score <= 1 if labels else score == 0


def test_each_embedded_template_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(1, 30)} {template.text}. {generate_text(2, 30)}"
        for template in LICENSE_TEMPLATES
    ]
    for doc_id, _, matches in collect_sorted_rows(
        scan_licenses(documents(spark, texts))
    ):
        assert {match.label for match in matches} == {LICENSE_TEMPLATES[doc_id].label}
        assert (doc_id, 30, 1.0) in [
            (m.template, m.first_word, m.score) for m in matches
        ]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases_and_word_order(spark):
    # Synthetic license text.
    license_text = "Anyone may freely copy and sell this parchment provided the seal stays unbroken"
    texts = [
        license_text.replace("Anyone", "Any reader in 2031").replace(
            "this", "this very old"
        ),
        license_text.replace("and sell", "but not sell"),
        "unbroken stays seal the provided parchment this freely may anyone copy and sell",
        license_text.replace("sell", f"sell {generate_text(1, 40)}"),
    ]
    actual = scan_licenses(
        documents(spark, texts), [Template("seal", license_text, ("copy and sell",))]
    )
    (reworded_match,), *other_matches = [
        matches for _, _, matches in collect_sorted_rows(actual)
    ]
    assert 0.85 < reworded_match.score < 1 and other_matches == [[], [], []]


def test_empty_input_and_invalid_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(documents(spark, []), [Template("odd", "some words", ("other",))])
