"""Span-level language identification.

Each word's Unicode script narrows its candidate languages. Candidates are scored on character unigram, trigram and
whole-word features counted in labelled documents. Viterbi decoding then labels the word sequence with a penalty for
each language switch, so that a quoted sentence gets its own span but an isolated foreign name does not.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size

from boardflow.llm.rows import bytes_or_empty, read_corpus_table, with_row_results
from boardflow.llm.viterbi import find_best_spans

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
# Limits the model size: it is sent to every task and takes 256 KiB per language.
MAX_LANGUAGES = 256

# The main Unicode blocks of each script. All other letters are grouped into a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_MARK = len(SCRIPT_RANGES) + 2
_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
# Length of each language's count vector: one slot per feature, followed by one per script.
_COUNTS = _FEATURES + _MARK
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_SCRIPT_SHARE = 0.01
_SMOOTHING = 0.05
# Scores are fixed-point integers with this many units per nat. A word's features overlap, so each is down-weighted.
_UNITS_PER_NAT = 64
_FEATURE_SHARE = 0.3
_MAX_WORD_EVIDENCE = 4 * _UNITS_PER_NAT
_OUTPUT_COLUMNS = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Its range covers every Unicode letter."""
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(0x40000)]
    )
    table = np.full(len(categories), _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[categories != "L"] = _NO_LETTER
    table[categories == "M"] = _MARK
    return table


class _Words:
    """Word offsets and hashed features for a text. A word is a run of same-script letters and their combining marks."""

    def __init__(self, text: bytes, script_table: np.ndarray):
        # Replace the dotted capital I, the only character that expands when lowercased, to preserve offsets.
        lowercased = text.decode(errors="replace").replace("İ", "I").lower()
        code_points = np.frombuffer(f" {lowercased} ".encode("utf-32-le"), "<u4")
        scripts = script_table.take(code_points, mode="clip")
        if (is_mark := scripts == _MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
            ]
        is_letter = scripts != _NO_LETTER
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1])
        self.starts = boundaries[is_letter[boundaries + 1]]
        self.ends = boundaries[is_letter[boundaries]]
        self.scripts = scripts[self.starts + 1]
        self.lengths = self.ends - self.starts
        self.first_letters = np.cumsum(self.lengths) - self.lengths

        unigrams = code_points * is_letter * _HASH_MULTIPLIER
        trigrams = (
            (
                (unigrams[:-2] * _HASH_MULTIPLIER + unigrams[1:-1]) * _HASH_MULTIPLIER
                + unigrams[2:]
            )
            * _HASH_MULTIPLIER
        )[is_letter[1:-1]]
        word_hashes = (
            np.add.reduceat(
                trigrams ^ (trigrams >> 15), self.first_letters, dtype=np.uint32
            )
            * _HASH_MULTIPLIER
        )
        self.letters, self.triples, self.wholes = (
            (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)
            for hashes in (unigrams[is_letter], trigrams, word_hashes)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model holding each language's feature weights and supported scripts."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray
    script_table: np.ndarray

    def label(
        self, text: bytes, penalty: int
    ) -> tuple[str, float, list[tuple[int, int, str]]]:
        words = _Words(text, self.script_table)
        if not len(words.starts) or not self.languages:
            return UNDETERMINED, 0.0, []
        script_mask = self.uses_script.take(words.scripts, axis=1)
        candidates = np.flatnonzero(script_mask.any(axis=1))
        scores = self._word_scores(words, candidates, script_mask[candidates])

        letter_counts = np.zeros(len(candidates))
        spans = []
        for start, end, state in find_best_spans(scores, penalty):
            span_scores = scores[:, start:end].sum(axis=1)
            likelihoods = np.exp((span_scores - span_scores.max()) / _UNITS_PER_NAT)
            letter_counts += (
                words.lengths[start:end].sum() * likelihoods / likelihoods.sum()
            )
            spans.append(
                (
                    words.starts[start],
                    words.ends[end - 1],
                    self.languages[candidates[state]],
                )
            )
        return (
            self.languages[candidates[letter_counts.argmax()]],
            letter_counts.max() / letter_counts.sum(),
            spans,
        )

    def _word_scores(
        self, words: _Words, candidates: np.ndarray, script_mask: np.ndarray
    ) -> np.ndarray:
        """Return non-positive scores indexed by [candidate, word].

        The feature penalty is capped per word, while the penalty for a script mismatch grows with word length.
        """
        scores = np.empty(script_mask.shape, np.int64)
        for row, language_index in enumerate(candidates):
            weights = self.weights[language_index]
            letter_scores = weights[words.letters] + weights[words.triples]
            scores[row] = (
                np.add.reduceat(letter_scores, words.first_letters, dtype=np.int64)
                + weights[words.wholes]
            )
        scores -= np.where(script_mask, scores, scores.min()).max(axis=0)
        return np.where(
            script_mask,
            np.maximum(scores, -_MAX_WORD_EVIDENCE),
            -_MAX_WORD_EVIDENCE * (words.lengths + 1),
        )


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model from the feature counts of (text, lang) rows. Rows with a null label or no letters are ignored.

    Each task pre-aggregates into fixed-size arrays, so shuffle and collect sizes scale with the number of languages
    rather than the number of rows.
    """
    script_table = _build_script_table()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(_COUNTS, np.int64))
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = _Words(text.as_py(), script_table)
                np.add.at(
                    counts_by_language[language],
                    np.concatenate([words.letters, words.triples, words.wholes]),
                    1,
                )
                np.add.at(
                    counts_by_language[language][_FEATURES:],
                    words.scripts,
                    words.lengths,
                )
        for language, slot_counts in counts_by_language.items():
            slots = np.flatnonzero(slot_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(slots)),
                    "slot": slots,
                    "n": slot_counts[slots],
                }
            )

    train_df = labelled_df.select(
        col("lang").cast("string"), bytes_or_empty("text").alias("text")
    ).filter("lang IS NOT NULL")
    if train_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    partial_counts_df = train_df.mapInArrow(
        count_features, "lang string, slot long, n long"
    )
    totals = (
        partial_counts_df.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _COUNTS), np.float32)
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["slot"].to_numpy()
    ] = totals["n"].to_numpy()
    feature_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_FEATURES])
    )
    mean_freqs = feature_freqs.sum(axis=0) / max(len(languages), 1)
    lift = np.divide(
        feature_freqs, mean_freqs, out=np.ones_like(feature_freqs), where=mean_freqs > 0
    )
    weights = (
        np.log(_SMOOTHING + (1 - _SMOOTHING) * lift) * _FEATURE_SHARE * _UNITS_PER_NAT
    )
    # If no language uses a script, allow it for all of them so that it does not eliminate every candidate.
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    uses_script |= ~uses_script.any(axis=0)
    return LanguageModel(
        tuple(languages.to_pylist()),
        weights.round().astype(np.int16),
        uses_script,
        script_table,
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` (start, exclusive end and lang, in code points) from each row's full `text`.

    `lang_pred` is the language with the highest expected letter count, and `score` is its fraction of all letters.
    Ties go to the language that sorts first. Null text, text without letters, or an empty model produces `und` with
    score 0 and no spans. `switch_penalty` is in nats. Rows are labelled independently, existing columns with the
    same names are overwritten, and empty input returns an empty DataFrame.
    """
    penalty = max(round(switch_penalty * _UNITS_PER_NAT), 1)
    return with_row_results(
        docs_df,
        partial(model.label, penalty=penalty),
        _OUTPUT_COLUMNS,
        bytes_or_empty("text"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds, split by `doc_id` hash.

    Documents with a null id have no fold, so they are neither used for training nor marked `held_out`.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 4
    model = fit_language_model(docs_df.filter(fold != 2))
    predictions_df = identify_languages(
        docs_df.select("doc_id", fold.eqNullSafe(2).alias("held_out"), "text"), model
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        size("spans").cast("long").alias("n_spans"),
    )
