"""Quality filtering by weak supervision.

Each rule is a labeling function that votes prose or junk, or abstains. No ground truth is needed:
expectation-maximisation estimates each rule's accuracy from the agreement between rules (Dawid and Skene, 1979;
Ratner et al., 2016). Documents are then scored by their posterior probability of being prose, so a false
positive from a single rule does not reject a document.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exp,
    expr,
    lit,
    when,
)

from boardflow.llm.rows import (
    bytes_or_empty,
    filter_documents,
    read_corpus_table,
    with_row_results,
)
from boardflow.llm.shingles import hash_shingles, hash_words
from boardflow.session import materialize

log = logging.getLogger(__name__)

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_letters",
    "n_capitals",
    "n_letterless_words",
    "n_doubled_marks",
)

# Reject documents that are too short or too repetitive to train on, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_WHITE_SPACE = list(b" \t\n\v\f\r")
_SYMBOLS = list(b"#*$%&|<>")
_CAPITALS = list(string.ascii_uppercase.encode())
_LETTERS = [*string.ascii_letters.encode(), *range(0xC0, 0x100)]
_NON_LETTERS = bytes(
    byte for byte in range(0x80) if byte not in _LETTERS + _WHITE_SPACE
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_REPEAT_WORDS = 3

JUNK, ABSTAIN, PROSE = range(3)

# Priors for the class balance (junk, prose) and for a rule's vote distribution given each class.
_PRIOR_SHARES = np.array([0.5, 0.5])
_PRIOR_VOTES = np.array([[0.35, 0.45, 0.2], [0.02, 0.45, 0.53]])
# Prior strength in pseudo-counts: a fixed number of documents plus a fraction of the corpus. This prevents a
# corpus without junk from being split into two classes of prose.
_PRIOR_DOCUMENTS, _PRIOR_CORPUS_SHARE = 20, 0.005
# Rules are correlated, so cap each vote's likelihood ratio, however well the rule agrees with the others.
_MAX_ODDS = 30
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL predicates on the metrics.

    The rule abstains if neither predicate matches or the text has no words.
    """

    name: str
    junk_if: str
    prose_if: str = "false"

    def vote(self) -> Column:
        label = when(expr(self.junk_if), JUNK).when(expr(self.prose_if), PROSE)
        return coalesce(when(col("n_words") > 0, label), lit(ABSTAIN))


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("letters", "n_letters < 0.72 * word_chars", "n_letters >= 0.9 * word_chars"),
    Rule("letterless_words", "n_letterless_words > 0.2 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("doubled_marks", "n_doubled_marks > 0.3 * n_words"),
    Rule("shouting", "n_capitals > 0.5 * n_letters"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.45 * n_words",
        "n_repeat_words <= 0.15 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("dominant_word", "n_top_word > 2 + 0.2 * n_words"),
    Rule("small_vocabulary", "n_distinct_words < least(0.3 * n_words, 500)"),
)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the prior log odds of prose, a log-odds weight per rule and vote, and rule accuracies."""

    prior_log_odds: float
    weights: np.ndarray
    accuracies: np.ndarray


def expectation_maximisation(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model to the vote patterns in votes[pattern, rule] and their counts.

    Vote distributions are estimated separately for junk and prose, because most rules detect only one kind of junk.
    """
    one_hot_votes = np.eye(3)[votes]
    pseudo_counts = (
        _PRIOR_DOCUMENTS + _PRIOR_CORPUS_SHARE * counts.sum()
    ) * _PRIOR_SHARES
    expected_counts = np.zeros((2, len(counts)))
    for _ in range(_MAX_ITERATIONS):
        class_sizes = expected_counts.sum(axis=1) + pseudo_counts
        confusion = np.tensordot(expected_counts, one_hot_votes, 1)
        p_vote_junk, p_vote_prose = (
            confusion + (pseudo_counts[:, None] * _PRIOR_VOTES)[:, None]
        ) / class_sizes[:, None, None]
        prior_log_odds = np.log(class_sizes[1] / class_sizes[0])
        weights = np.log(np.clip(p_vote_prose / p_vote_junk, 1 / _MAX_ODDS, _MAX_ODDS))

        p_prose = 1 / (
            1 + np.exp(-prior_log_odds - np.tensordot(one_hot_votes, weights))
        )
        previous_counts = expected_counts
        expected_counts = counts * np.array([1 - p_prose, p_prose])
        if np.allclose(expected_counts, previous_counts):
            break
    correct = confusion[0, :, JUNK] + confusion[1, :, PROSE]
    incorrect = confusion[0, :, PROSE] + confusion[1, :, JUNK]
    return LabelModel(
        float(prior_log_odds), weights, (correct + 1) / (correct + incorrect + 2)
    )


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit a label model on all documents. Collects only one count per vote pattern, at most 3 ** len(rules) rows."""
    patterns = sorted(
        metrics_df.groupBy(*(rule.vote() for rule in rules)).count().collect()
    )
    pattern_counts = np.array(patterns, np.int64).reshape(-1, len(rules) + 1)
    model = expectation_maximisation(pattern_counts[:, :-1], pattern_counts[:, -1])
    log.info(
        "rule accuracies: %s",
        {
            rule.name: f"{accuracy:.3f}"
            for rule, accuracy in zip(rules, model.accuracies)
        },
    )
    return model


def _with_verdict(
    metrics_df: DataFrame, rules: Sequence[Rule], model: LabelModel, threshold: float
) -> DataFrame:
    """Add `base_failed`, `kept`, the posterior `quality` and the `junk_votes` that explain it."""
    vote_weights = (
        lit(weights)[rule.vote()]
        for rule, weights in zip(rules, model.weights.tolist())
    )
    log_odds = sum(vote_weights, lit(model.prior_log_odds))
    quality = when(col("n_words") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    junk_votes = array_compact(
        array(*(when(rule.vote() == JUNK, rule.name) for rule in rules))
    )
    failed = expr(BASE_FAILURE_CONDITION)
    kept = ~failed & (quality >= threshold)
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "kept": kept,
            "quality": quality,
            "junk_votes": junk_votes,
        }
    )


def with_metrics(docs: DataFrame) -> DataFrame:
    """Add the `METRICS` columns, computed over the full text. All are 0 for null or blank text.

    Words are split on ASCII whitespace, and every non-ASCII character counts as a letter.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts the words
    covered by any trigram that occurs more than once.
    """
    return with_row_results(
        docs,
        _compute_metrics,
        ", ".join(f"{name} long" for name in METRICS),
        bytes_or_empty("text"),
    )


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    data = np.frombuffer(text, np.uint8)
    byte_counts = np.bincount(data, minlength=256)
    word_hashes = hash_words(text.split())
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    lines = [line for line in text.split(b"\n") if line.strip()]
    metrics = {
        "n_words": len(word_hashes),
        "word_chars": len(text)
        - byte_counts[0x80:0xC0].sum()
        - byte_counts[_WHITE_SPACE].sum(),
        "n_symbols": byte_counts[_SYMBOLS].sum(),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(word_hashes),
        "n_lines": len(lines),
        "n_distinct_words": len(word_counts),
        "n_top_word": word_counts.max(initial=0),
        "n_letters": byte_counts[_LETTERS].sum(),
        "n_capitals": byte_counts[_CAPITALS].sum(),
        "n_letterless_words": len(word_hashes)
        - len(text.translate(None, _NON_LETTERS).split()),
        "n_doubled_marks": _IS_PUNCTUATION[data[1:][data[1:] == data[:-1]]].sum(),
    }
    return tuple(int(metrics[name]) for name in METRICS)


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    _, inverse, counts = np.unique(
        hash_shingles(word_hashes, _REPEAT_WORDS),
        return_inverse=True,
        return_counts=True,
    )
    starts = np.flatnonzero(counts[inverse] > 1)
    return np.minimum(np.diff(starts, append=len(word_hashes)), _REPEAT_WORDS).sum()


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the id, metrics and verdict of each (doc_id, text) row. Text is read once and never shuffled.

    Null or blank text has quality 0 and is rejected. The threshold is inclusive. Duplicate rows and null ids are
    scored like any other row, extra columns are ignored, and empty input returns an empty result.
    """
    metrics_df = materialize(with_metrics(docs.select("doc_id", "text")).drop("text"))
    return _with_verdict(
        metrics_df, rules, fit_label_model(metrics_df, rules), threshold
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`.

    Metrics are computed twice to avoid copying or shuffling the documents.
    """
    model = fit_label_model(with_metrics(docs.select("text")), rules)

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return _with_verdict(with_metrics(df), rules, model, threshold).filter("kept")

    return filter_documents(docs, filter_by_quality)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and whether it passes the quality filter."""
    scored_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality", "junk_votes"
    )
