"""Byte-pair encoding (BPE) and decoding. Encoding uses dynamic programming over prefixes.

A token sequence is a valid encoding of its bytes if and only if every adjacent pair is. Each prefix of a pre-token
therefore has exactly one possible last token: the suffix token that is compatible with the last token of the remaining
prefix. This runs in linear time and produces the same ids as applying the merges in order.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Callable
from typing import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from ledgersift.llm.pretokens import (
    PieceCache,
    PreTokenizer,
    byte_alphabet,
    read_tokenizer,
    special_tokens,
)
from ledgersift.llm.ragged import RaggedArray
from ledgersift.llm.texts import CHUNK_BYTES, annotate, share

CACHED_PIECES = 150_000
CACHED_PAIRS = 1 << 17

# Merge rank for single-byte tokens, which precede all merges.
_UNMERGED = -1


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without adding special tokens, truncating or padding.

    Special token strings in the text are encoded as those tokens. Null or empty text produces no ids. Rows are encoded
    independently, so duplicate rows get the same ids and empty input produces empty output.
    """
    codec = share(docs.sparkSession, BytePairCodec(read_tokenizer(tokenizer_path)))
    return annotate(
        docs,
        lambda texts: [codec.value.encode(texts).to_lists()],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = share(
        encoded_df.sparkSession, BytePairCodec(read_tokenizer(tokenizer_path))
    )

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                codec.value.decode, RaggedArray.from_lists(batch).chunks(CHUNK_BYTES)
            )

    return encoded_df.withColumn("decoded", decode_udf(array_compact("token_ids")))


def encode_and_verify(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode in one pass, so a single job can write training shards and verify the round trip.

    Adds ``n_tokens``, ``packed_ids`` (the ids as little-endian 32-bit integers) and ``decoded``.
    """
    codec = share(docs.sparkSession, BytePairCodec(read_tokenizer(tokenizer_path)))

    def round_trip(texts: RaggedArray) -> list:
        ids = codec.value.encode(texts)
        return [ids.lengths, ids.to_binary(), codec.value.decode(ids)]

    return annotate(
        docs, round_trip, "n_tokens bigint, packed_ids binary, decoded string"
    )


class BytePairCodec:
    """BPE codec holding the vocabulary and each token's merge rule. Each worker builds its own automaton and caches."""

    def __init__(self, tokenizer: dict) -> None:
        vocab = tokenizer["model"]["vocab"]
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        self._splitter = PreTokenizer(tokenizer)
        self._specials = special_tokens(tokenizer)
        self._encodings: PieceCache[bytes] = PieceCache(CACHED_PIECES)

        token_bytes = {token: special for special, token in self._specials.items()}
        for token_str, token in vocab.items():
            if token not in token_bytes:
                token_bytes[token] = token_str.translate(char_to_byte).encode("latin-1")
        self._spellings = RaggedArray.from_binary(
            pa.array([token_bytes.get(token) for token in range(max(token_bytes) + 1)])
        )

        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {
            vocab[char]: (_UNMERGED, vocab[char], vocab[char])
            for char in byte_alphabet()
        }
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[first]
            right = vocab[second]
            merged = vocab[first + second]
            is_in_order = (
                left in self._origins
                and right in self._origins
                and merged not in self._origins
            )
            if not (is_in_order and self._stay_apart(left, right)):
                raise ValueError(
                    f"The merge of {first!r} and {second!r} cannot have been learned in this order"
                )
            self._ranks[left, right], self._origins[merged] = rank, (rank, left, right)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each UTF-8 text as token ids."""
        indices, pieces = self._splitter.split(texts)
        encodings = self._encodings.get_all(
            pieces.to_numpy(zero_copy_only=False).tolist(), self._encode_piece
        )
        return RaggedArray.from_binary(
            pa.array(encodings, pa.binary()).take(indices.values), "<i4"
        ).joined(indices.offsets)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        text_bytes = self._spellings.take(valid_ids.values).joined(valid_ids.offsets)
        return pa.array(
            [str(row.data, "utf-8", "replace") for row in text_bytes], pa.string()
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        if piece in self._specials:
            return struct.pack("<i", self._specials[piece])
        can_follow = self._can_follow
        last_tokens, backpointers, position = [], [], -1
        for end, (token, length) in self._suffixes.iter(piece.decode("latin-1")):
            if end > position and (
                length > end or can_follow(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                backpointers.append(end - length)
                position = end
        reversed_ids = []
        while position >= 0:
            reversed_ids.append(last_tokens[position])
            position = backpointers[position]
        return struct.pack(f"<{len(reversed_ids)}i", *reversed_ids[::-1])

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes their merges in reverse rank order. At each step, the pair at the token boundary must not have a merge
        that takes priority over the one just undone. Ties in rank go to the leftmost merge.
        """
        rank_limit = len(self._ranks)
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank != _UNMERGED:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    @functools.cached_property
    def _can_follow(self) -> Callable[[int, int], bool]:
        return functools.lru_cache(CACHED_PAIRS)(self._stay_apart)

    @functools.cached_property
    def _suffixes(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that yields the tokens ending at each input position, longest first."""
        automaton = ahocorasick.Automaton()
        for token in self._origins:
            token_bytes = self._spellings[token]
            automaton.add_word(
                str(token_bytes.data, "latin-1"), (token, len(token_bytes))
            )
        automaton.make_automaton()
        return automaton
