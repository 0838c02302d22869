"""Brute-force reference implementations of the exact operators, over (doc_id, text) rows."""

from __future__ import annotations

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def runs(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def compute_base_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    counts = Counter(runs(words, 3))
    repeated = {
        pos + offset
        for pos, ngram in enumerate(runs(words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def near_duplicates(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    doc_words = [
        split_on_whitespace((text or "").translate(_LOWER)) for _, text in rows
    ]
    shingle_sets = [
        set(runs(words, min(shingle_size, len(words)))) if words else set()
        for words in doc_words
    ]
    groups = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and Fraction(
            n_shared, len(left) + len(right) - n_shared
        ) >= Fraction(threshold):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def compute_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        if words := split_normalized_words(text):
            for item_ngram in runs(words, min(10, len(words))):
                ngram_index.setdefault(item_ngram, set()).add(item_id)
    result = []
    for doc_id, text in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(item_ngram) for item_ngram in ngram_index}:
            for start, ngram in enumerate(runs(words, size)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return result


def repeats(rows: list[tuple], size: int) -> list[tuple]:
    """Remove repeated windows of `size` bytes and return (doc_id, removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if counts[text[start : start + size]] > 1:
                removal_mask[start : start + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result
