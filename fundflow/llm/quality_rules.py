"""Score document quality with weak supervision, using only built-in Spark functions.

Each rule votes that a document is good or bad, or abstains. No labels are needed: expectation-
maximisation estimates each rule's accuracy from the agreement between rules, as in Dawid and
Skene, "Maximum Likelihood Estimation of Observer Error-Rates" (1979). Documents are scored by the
posterior probability of good quality, so a single unreliable rule does not reject a document.

Metrics are computed in one scan and text is never shuffled. Fitting needs only the document count
for each combination of votes, of which there are at most ``3 ** n_rules``.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    col,
    exp,
    expr,
    length,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from fundflow.llm.corpus import WHITESPACE_CLASS, store, select_texts

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12


class QualityRule(NamedTuple):
    """Two SQL predicates on ``compute_text_metrics`` columns. Abstains if neither is true."""

    name: str
    bad_when: str
    good_when: str


QUALITY_RULES = (
    QualityRule("length", "n_words < 50", "n_words >= 100"),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
        "word_chars BETWEEN 4 * n_words AND 8 * n_words",
    ),
    QualityRule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    QualityRule(
        "wordlike",
        "n_letterless_words > 0.3 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    QualityRule(
        "punctuation", "n_marks > 0.45 * n_words", "n_marks BETWEEN 1 AND 0.3 * n_words"
    ),
    QualityRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 2",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    QualityRule(
        "variety",
        "n_distinct_words < 3 * sqrt(n_words)",
        "n_distinct_words > 6 * sqrt(n_words)",
    ),
    QualityRule("stop_words", "n_stop_words = 0", "n_stop_words >= 4"),
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by are this".split(),
    *"de la le et les en des un du une que est pour dans qui pas sur".split(),
    *"der die und den von zu das mit sich auf für ist im nicht ein eine".split(),
    *"el y los las se del por con no una su para es al lo".split(),
)

# Prior probabilities, and their strength as a pseudo-count of documents.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 10

# Sorting makes identical word trigrams adjacent; each matching pair contributes six word positions.
_SORTED_WINDOWS = """if(n_words < 4, NULL, sort_array(arrays_zip(
    slice(words, 1, n_words - 2), slice(words, 2, n_words - 2), slice(words, 3, n_words - 2),
    sequence(0, n_words - 3))))"""
_REPEATED_WORD_COUNT = """if(n_words < 4, 0, size(array_distinct(flatten(transform(
    filter(sequence(1, n_words - 3), i -> windows[i].`2` = windows[i - 1].`2`
        AND windows[i].`1` = windows[i - 1].`1` AND windows[i].`0` = windows[i - 1].`0`),
    i -> concat(sequence(windows[i].`3`, windows[i].`3` + 2),
        sequence(windows[i - 1].`3`, windows[i - 1].`3` + 2)))))))"""


def compute_text_metrics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the quality rules for each row.

    Words are split on ASCII whitespace. ``word_chars`` counts code points in words, and
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words within a
    repeated trigram, ``n_stop_words`` distinct stop words, and ``n_marks`` all punctuation and
    symbols. Texts are never truncated, and all counts are 0 for a null or empty text.
    """

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("not_lower_case", f"[^{char_class}]+", ""))

    tokenized = select_texts(docs, id_column, text_column).select(
        "doc_id",
        array_remove(split("text", f"[{WHITESPACE_CLASS}]"), "").alias("words"),
        split("text", "\n").alias("lines"),
        regexp_replace("text", rf"[\p{{Ll}}{WHITESPACE_CLASS}]+", "").alias(
            "not_lower_case"
        ),
    )
    tokenized = tokenized.withColumns(
        {
            "n_words": size("words"),
            "vocabulary": array_distinct("words"),
            "lines": F.filter(
                "lines", lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
            ),
        }
    ).withColumn("windows", expr(_SORTED_WINDOWS))
    non_alpha_words = F.filter(
        "words", lambda word: ~(word.between("a", "z") | word.rlike(r"\p{L}"))
    )
    metrics = {
        "n_words": col("n_words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_chars(r"#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(_REPEATED_WORD_COUNT),
        "n_lines": size("lines"),
        "n_distinct_words": size("vocabulary"),
        "n_stop_words": size(array_intersect("vocabulary", lit(list(STOP_WORDS)))),
        "n_letterless_words": size(non_alpha_words),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_marks": count_chars(r"\p{P}\p{S}"),
        "n_non_letters": count_chars(r"\p{P}\p{S}\p{N}\p{C}"),
    }
    return tokenized.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


class LabelModel(NamedTuple):
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio per vote, clamped so it never opposes the vote."""
        return [
            {
                BAD: min(0.0, math.log((1 - good_accuracy) / bad_accuracy)),
                ABSTAIN: 0.0,
                GOOD: max(0.0, math.log(good_accuracy / (1 - bad_accuracy))),
            }
            for good_accuracy, bad_accuracy in zip(self.on_good, self.on_bad)
        ]


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)


def _estimate_accuracies(
    soft_counts: Mapping[tuple, float], n_rules: int, label: int, prior: float
) -> list[float]:
    return [
        _smoothed_rate(
            sum(
                weight
                for votes, weight in soft_counts.items()
                if votes[rule_idx] == label
            ),
            sum(
                weight
                for votes, weight in soft_counts.items()
                if votes[rule_idx] != ABSTAIN
            ),
            prior,
        )
        for rule_idx in range(n_rules)
    ]


def fit_label_model(
    counts: Mapping[tuple, int],
    n_rules: int,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> LabelModel:
    """Fit the model by expectation-maximisation on document counts per vote combination.

    A document is initially labelled good only if no rule votes bad.
    """
    posteriors = {votes: float(BAD not in votes) for votes in sorted(counts)}
    for _ in range(max_iterations):
        good_counts = {
            votes: counts[votes] * probability
            for votes, probability in posteriors.items()
        }
        bad_counts = {
            votes: counts[votes] - weight for votes, weight in good_counts.items()
        }
        model = LabelModel(
            _smoothed_rate(
                sum(good_counts.values()), sum(counts.values()), _PRIOR_GOOD
            ),
            _estimate_accuracies(good_counts, n_rules, GOOD, _PRIOR_ON_GOOD),
            _estimate_accuracies(bad_counts, n_rules, BAD, _PRIOR_ON_BAD),
        )
        log_ratios, previous = model.evidence(), dict(posteriors)
        for votes in posteriors:
            log_odds = model.prior_log_odds + sum(map(dict.get, log_ratios, votes))
            posteriors[votes] = 1 / (1 + math.exp(-log_odds))
        if all(
            abs(posteriors[votes] - previous[votes]) < tolerance for votes in posteriors
        ):
            break
    return model


def score_quality(
    metrics: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> tuple[DataFrame, LabelModel]:
    """Add ``votes`` (one per rule) and the posterior ``quality`` (0 to 1); also return the model.

    A rule votes bad if both its predicates are true, and abstains if they are null. All rows are
    used for fitting and are scored, including those with null or duplicate ids. Empty input
    returns no rows and the prior model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules, which bounds the combinations of votes"
        )
    vote_columns = [
        when(expr(rule.bad_when), BAD)
        .when(expr(rule.good_when), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules
    ]
    with_votes = store(metrics, "text_measures").withColumn(
        "votes", array(*vote_columns)
    )
    counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(counts, len(rules))
    log_odds = lit(model.prior_log_odds)
    for rule_idx, log_ratios in enumerate(model.evidence()):
        log_ratio_by_vote = lit(
            [log_ratios[BAD], log_ratios[ABSTAIN], log_ratios[GOOD]]
        )
        log_odds += log_ratio_by_vote[col("votes")[rule_idx] - BAD]
    return with_votes.withColumn("quality", 1 / (1 + exp(-log_odds))), model
