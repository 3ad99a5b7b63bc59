"""Exact full-text statistics, computed one chunk of texts at a time without language-specific word lists."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow.compute as pc

from ledgersift.llm.ragged import RaggedArray, dictionary_encode
from ledgersift.llm.texts import CharacterTable, code_points, is_whitespace, split_words

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?\"'"

_CHARACTER_CLASSES = (
    "blanks",
    "capitals",
    "small_letters",
    "digits",
    "n_symbols",
    "exclamations",
    "other_signs",
)

# Monotonic constraint on each feature's effect on text quality: increasing (+1), decreasing (-1) or none (0).
FEATURES = {
    "n_words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "distinct_word_share": 0,
    "other_sign_share": 0,
    "letter_share": +1,
    "finished_line_share": +1,
    "capital_share": -1,
    "digit_share": -1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "top_word_share": -1,
    "duplicate_line_share": -1,
    "repeated_pair_share": -1,
    "repeated_passage_share": -1,
}


def build_character_class_table() -> CharacterTable:
    """Build the character class lookup table used by ``compute_text_counts``."""

    def classify_character(character: str) -> int:
        checks = (
            is_whitespace(ord(character)),
            character.isupper(),
            character.isalpha(),
            character.isdigit(),
        )
        return 1 + (*checks, character in SYMBOLS, character == "!", True).index(True)

    return CharacterTable(classify_character)


def compute_text_counts(
    texts: RaggedArray, class_table: CharacterTable
) -> dict[str, np.ndarray]:
    """Return character, word and line counts keyed by name, with one value per text."""
    characters = code_points(texts)
    width = len(_CHARACTER_CLASSES) + 1
    class_counts = np.bincount(
        characters.owners * width + class_table(characters.values),
        minlength=len(texts) * width,
    )
    counts = dict(zip(_CHARACTER_CLASSES, class_counts.reshape(-1, width).T[1:]))
    return {
        **counts,
        "word_chars": characters.lengths - counts["blanks"],
        **_count_words(texts),
        **_count_lines(texts),
    }


def feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry of ``FEATURES``. A ratio of 0/0 is treated as 0."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    words = counts["n_words"]
    lines = counts["lines"]
    characters = counts["word_chars"]
    letters = counts["capitals"] + counts["small_letters"]
    features = {
        "n_words": words,
        "word_length": safe_divide(characters, words),
        "words_per_line": safe_divide(words, lines),
        "distinct_word_share": safe_divide(counts["distinct_words"], words),
        "other_sign_share": safe_divide(counts["other_signs"], characters),
        "letter_share": safe_divide(letters, characters),
        "finished_line_share": safe_divide(counts["finished_lines"], lines),
        "capital_share": safe_divide(counts["capitals"], letters),
        "digit_share": safe_divide(counts["digits"], characters),
        "symbols_per_word": safe_divide(counts["n_symbols"], words),
        "exclamations_per_word": safe_divide(counts["exclamations"], words),
        "top_word_share": safe_divide(counts["top_word"], words),
        "duplicate_line_share": safe_divide(counts["n_dup_lines"], lines),
        "repeated_pair_share": safe_divide(counts["repeated_pair_words"], words),
        "repeated_passage_share": safe_divide(counts["n_repeat_words"], words),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _renumber_per_text(items: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (text, item) pairs, returning the codes and the number of distinct items per text."""
    base = items.values.max(initial=0) + 1
    codes, distinct = dictionary_encode(items.owners * base + items.values)
    return codes, np.bincount(distinct.to_numpy() // base, minlength=len(items))


def _count_words(texts: RaggedArray) -> dict[str, np.ndarray]:
    """Compute word and n-gram repetition counts for each text.

    Each n-gram is encoded from the codes of its two halves. Codes are specific to a text, so an n-gram that spans two
    texts never matches another.
    """
    words, _ = split_words(texts)
    unigrams, n_distinct = _renumber_per_text(words)
    ngrams = {1: unigrams}
    for half in (1, 2, 4):
        ngrams[2 * half], _ = dictionary_encode(
            ngrams[half][:-half] * len(words.values) + ngrams[half][half:]
        )

    def count_occurrences(width: int) -> np.ndarray:
        return np.bincount(ngrams[width]).take(ngrams[width])

    def count_words_in_repeated_ngrams(width: int) -> np.ndarray:
        starts = np.flatnonzero(count_occurrences(width) > 1)
        is_covered = np.zeros(len(words.values), bool)
        for offset in range(width):
            is_covered[starts + offset] = True
        return words.reduce(is_covered)

    return {
        "n_words": words.lengths,
        "distinct_words": n_distinct,
        "top_word": words.reduce(count_occurrences(1), np.maximum),
        "repeated_pair_words": count_words_in_repeated_ngrams(2),
        "n_repeat_words": count_words_in_repeated_ngrams(8),
    }


def _count_lines(texts: RaggedArray) -> dict[str, np.ndarray]:
    """Count each text's total, sentence-ending and duplicate lines, ignoring blank lines."""
    split_lines = pc.split_pattern(texts.to_binary(), b"\n")
    codes, distinct = dictionary_encode(split_lines.flatten())
    line_bytes = RaggedArray.from_binary(distinct)
    non_whitespace = line_bytes.where(~is_whitespace(line_bytes.values))
    lines = RaggedArray.of_lengths(codes, split_lines.value_lengths().to_numpy()).where(
        non_whitespace.lengths.take(codes) > 0
    )
    last_bytes = non_whitespace.values.take(
        non_whitespace.offsets.take(lines.values + 1) - 1
    )
    return {
        "lines": lines.lengths,
        "finished_lines": lines.reduce(
            np.isin(last_bytes, list(SENTENCE_ENDS.encode()))
        ),
        "n_dup_lines": lines.lengths - _renumber_per_text(lines)[1],
    }
