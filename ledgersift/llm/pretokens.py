"""Split texts into byte-level BPE pre-tokens, the pieces whose boundaries merges never cross.

The boundaries match the tokenizer's regex and are computed for a whole batch by comparing adjacent characters.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from ledgersift.llm.ragged import RaggedArray, dictionary_encode
from ledgersift.llm.texts import CharacterTable, code_points

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _SIGN, _SPACE = range(1, 5)

Value = TypeVar("Value")


def read_tokenizer(path: str | None = None) -> dict:
    """Read a byte-level BPE ``tokenizers`` file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Only the driver reads the file. Its truncation and padding settings are ignored.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = json.loads(Path(path).read_bytes())
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def special_tokens(tokenizer: dict) -> dict[bytes, int]:
    """Map each special token to its id. These strings encode as a single token wherever they occur."""
    return {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }


def byte_alphabet() -> str:
    """Return each byte's vocabulary character. Visible bytes map to themselves, others to code points after U+00FF."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


class PreTokenizer:
    """Splits texts on special tokens, then by the byte-level regex."""

    def __init__(self, tokenizer: dict) -> None:
        longest_first = sorted(special_tokens(tokenizer), key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = CharacterTable(_classify_character)

    def split(self, texts: RaggedArray) -> tuple[RaggedArray, pa.Array]:
        """Return each text's pre-tokens as dictionary indices, and the dictionary of distinct byte strings."""
        characters = code_points(texts)
        byte_offsets = np.flatnonzero(np.append(texts.values >> 6 != 2, True))
        special_spans = np.searchsorted(byte_offsets, self._special_spans(texts))
        is_boundary = np.zeros(len(byte_offsets), bool)
        is_boundary[characters.offsets] = is_boundary[special_spans] = True

        is_start = self._cuts(characters.values, is_boundary)
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        split_offsets = byte_offsets.take(np.flatnonzero(is_start))
        indices, pieces = dictionary_encode(
            RaggedArray(texts.values, split_offsets).to_binary()
        )
        return (
            RaggedArray(indices, np.searchsorted(split_offsets, texts.offsets)),
            pieces,
        )

    def _special_spans(self, texts: RaggedArray) -> np.ndarray:
        spans, data = [], texts.values.data
        if self._special and self._special.search(data):
            for start, stop in zip(texts.offsets, texts.offsets[1:]):
                spans.extend(
                    match.span() for match in self._special.finditer(data, start, stop)
                )
        return np.array(spans, np.int64).reshape(-1, 2)

    def _cuts(self, characters: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start positions. No rule crosses a text or special-token boundary."""
        char_classes = self._kinds(characters)
        class_changes = char_classes[1:] != char_classes[:-1]
        is_start = is_boundary.copy()
        # A run of one character class includes one leading space, so split whitespace before its last character.
        is_start[1:-1] |= class_changes & (characters[:-1] != ord(" "))
        is_start[:-2] |= (
            class_changes & (char_classes[:-1] == _SPACE) & ~is_boundary[1:-1]
        )

        apostrophes = np.flatnonzero((characters == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[characters[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start


def _classify_character(character: str) -> int:
    """Classify a character with the tokenizer's own regex, so that the result matches its Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(split(sample + character)) == 1
        ),
        _SPACE,
    )


class PieceCache(Generic[Value]):
    """Caches results for recently used short pre-tokens, in two generations of about ``capacity`` entries each."""

    LONGEST_KEPT = 64

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._young: dict[bytes, Value] = {}
        self._old: dict[bytes, Value] = {}

    def __len__(self) -> int:
        return len(self._young) + len(self._old)

    def get_all(
        self, pieces: Sequence[bytes], compute: Callable[[bytes], Value]
    ) -> list[Value]:
        """Return the result for each piece, calling ``compute`` on cache misses."""
        if len(self._young) >= self._capacity:
            self._young, self._old = {}, self._young
        results = list(map(self._young.get, pieces))
        for index in [index for index, result in enumerate(results) if result is None]:
            piece = pieces[index]
            results[index] = self._old.get(piece) or compute(piece)
            if len(piece) <= self.LONGEST_KEPT:
                self._young[piece] = results[index]
        return results
