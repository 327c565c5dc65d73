"""Licence scanning with a positional index of rare words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its words with the highest inverse document frequency (IDF), using enough of these anchors that
any match must contain at least two. The second pass looks up the anchors in every document and
intersects their postings: two hits form a candidate only if their distance matches the template.
Only candidates are verified, by checking the required key phrases and the IDF-weighted coverage.

Text is never shuffled. Only one count per template word is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fundflow.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    expand_indices,
    slice_batches,
)
from fundflow.llm.corpus import select_texts
from fundflow.llm.hashing import hash_words
from fundflow.llm.license_templates import LICENSE_TEMPLATES, Template

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class _Vocabulary:
    """Maps template words to ids starting at 1. Out-of-vocabulary words map to 0."""

    def __init__(self, templates: Sequence[Template]):
        hashes, _ = hash_words(
            [template.text.encode() for template in templates], _SEPARATORS
        )
        self._hashes = pa.array(np.unique(hashes))
        self.size = len(self._hashes) + 1

    def number(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = hash_words(texts, _SEPARATORS)
        return pc.index_in(hashes, self._hashes).fill_null(-1).to_numpy() + 1, offsets

    def spell(self, text: str) -> str:
        return _encode_as_string(self.number([text.encode()])[0])


def _encode_as_string(word_ids: np.ndarray) -> str:
    """Encode each word id as one character, so phrases can be found by substring search."""
    return "".join(map(chr, word_ids.tolist()))


def _compute_idf(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocabulary.size, np.int64)
        for batch in slice_batches(batches, "text"):
            word_ids, offsets = vocabulary.number(to_bytes_list(batch["text"]))
            has_word = np.zeros((len(batch), vocabulary.size), bool)
            has_word[np.repeat(np.arange(len(batch)), np.diff(offsets)), word_ids] = (
                True
            )
            has_word[:, 0] = True
            doc_freqs += has_word.sum(axis=0)
        yield pa.record_batch(
            {"word": np.arange(vocabulary.size), "holders": doc_freqs}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "word long, holders long"
    )
    doc_freqs = np.zeros(vocabulary.size)
    for word_id, total in partial_counts.groupBy("word").sum("holders").collect():
        doc_freqs[word_id] = total
    n_documents = doc_freqs[0]
    return 1 + np.log((1 + n_documents) / (1 + doc_freqs))


class _CompiledTemplate:
    """A template encoded as word ids, with the positions of the rare anchor words that index it."""

    def __init__(
        self,
        template: Template,
        vocabulary: _Vocabulary,
        idf: np.ndarray,
        min_score: float,
        slack: int,
    ):
        self.label = template.label
        self.text = vocabulary.spell(template.text)
        self.key_phrases = [
            vocabulary.spell(phrase) for phrase in template.key_phrases
        ] or [self.text]
        if not all(phrase and phrase in self.text for phrase in self.key_phrases):
            raise ValueError(
                f"A template of {self.label} is empty or lacks one of its key phrases"
            )
        self.min_score, self.slack = (
            (min_score, slack) if template.key_phrases else (1.0, 0)
        )
        self.words = np.array([ord(char) for char in self.text])
        self.weights = idf[self.words] / idf[self.words].sum()

        rarest_first = np.argsort(-self.weights, kind="stable")
        exceeds_max_loss = (
            np.cumsum(self.weights[rarest_first[1:]]) > 1 - self.min_score
        )
        self.needs_two = bool(exceeds_max_loss.any())
        self.anchors = rarest_first[: 2 + np.count_nonzero(~exceeds_max_loss)]

    def verify(self, region: str) -> tuple[int, int, float] | None:
        """Return the start, end and score of the match in ``region``, or None if there is none."""
        if (start := region.find(self.text)) >= 0:
            return start, start + len(self.text), 1.0
        if not all(phrase in region for phrase in self.key_phrases):
            return None
        *blocks, _ = SequenceMatcher(
            None, self.text, region, autojunk=False
        ).get_matching_blocks()
        score = min(
            1.0, sum(self.weights[pos : pos + size].sum() for pos, _, size in blocks)
        )
        if score < self.min_score:
            return None
        return blocks[0].b, blocks[-1].b + blocks[-1].size, score


class _PositionalIndex:
    """Inverted index from each anchor word to its (template, position) postings."""

    def __init__(self, rules: Sequence[_CompiledTemplate], n_words: int):
        postings = sorted(
            (rule.words[position], rule_idx, position)
            for rule_idx, rule in enumerate(rules)
            for position in rule.anchors
        )
        word_ids, self._rule, self._place = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self._counts = np.bincount(word_ids, minlength=n_words)
        self._first = lengths_to_offsets(self._counts)
        self._rules = rules
        self._slack = np.array([rule.slack for rule in rules], np.int64)
        self._needs_two = np.array([rule.needs_two for rule in rules], bool)

    def _candidates(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return the document index, rule index and estimated start of each candidate match."""
        hits = np.flatnonzero((self._counts > 0)[word_ids])
        hit_idx, posting_offset = expand_indices(self._counts[word_ids[hits]])
        positions = hits[hit_idx]
        posting_idx = self._first[word_ids[positions]] + posting_offset
        doc_idx = np.searchsorted(offsets, positions, "right") - 1
        votes = np.column_stack(
            (doc_idx, self._rule[posting_idx], positions - self._place[posting_idx])
        )
        votes = votes[np.lexsort(votes.T[::-1])]
        rule_idx = votes[:, 1]
        gaps = np.diff(votes, axis=0)
        is_aligned = (gaps[:, :2] == 0).all(axis=1) & (
            gaps[:, 2] <= self._slack[rule_idx[1:]]
        )
        is_candidate = ~self._needs_two[rule_idx]
        is_candidate[1:] |= is_aligned
        return np.unique(votes[is_candidate], axis=0).tolist()

    def search(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        """Return each document's matches, sorted by start position."""
        matches_by_doc = [{} for _ in offsets[1:]]
        for doc_idx, rule_idx, start in self._candidates(word_ids, offsets):
            rule = self._rules[rule_idx]
            left = max(start - rule.slack, offsets[doc_idx])
            right = min(start + len(rule.text) + rule.slack, offsets[doc_idx + 1])
            if match := rule.verify(_encode_as_string(word_ids[left:right])):
                begin, end, score = match
                first_word = left + begin - offsets[doc_idx]
                matches_by_doc[doc_idx][first_word, rule_idx] = (
                    rule.label,
                    rule_idx,
                    first_word,
                    end - begin,
                    score,
                )
        return [[matches[key] for key in sorted(matches)] for matches in matches_by_doc]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    *,
    min_score: float = 0.7,
    slack: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find licence templates in each row, returning ``doc_id``, ``n_words`` and ``matches``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A match has a
    ``label``, a ``template`` index, ``first_word`` (zero-based), ``n_words`` and a ``score``: the
    fraction of the template's IDF weight matched in order, at least ``min_score``. Up to ``slack``
    words, such as names and years, may be inserted or deleted. A template without key phrases
    requires an exact match, and every occurrence is reported.

    Texts are never truncated; null and empty texts have no words and no matches. Every input row
    produces an output row, including rows with null or duplicate ids. Empty input returns no rows.
    """
    texts = select_texts(docs, id_column, text_column)
    vocabulary = _Vocabulary(templates)
    idf = _compute_idf(texts, vocabulary)
    rules = [
        _CompiledTemplate(template, vocabulary, idf, min_score, slack)
        for template in templates
    ]
    index = _PositionalIndex(rules, vocabulary.size)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            word_ids, offsets = vocabulary.number(to_bytes_list(batch["text"]))
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                index.search(word_ids, offsets),
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)

    return texts.mapInArrow(scan_batches, from_arrow_schema(_RESULT_SCHEMA))
