"""Exact token counts without shuffling pre-tokens.

A text's token count is the sum of its pre-tokens' token counts. Counts for the corpus's frequent pre-tokens are
broadcast in a compact hash table. The rest are encoded locally, using a per-worker cache that persists across tasks.
The contents of the table affect only performance, not results.
"""

from __future__ import annotations

import codecs
import functools
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer
from tokenizers.models import Model

from ledgersift.llm.pretokens import (
    PieceCache,
    PreTokenizer,
    byte_alphabet,
    read_tokenizer,
    special_tokens,
)
from ledgersift.llm.ragged import RaggedArray, dictionary_encode
from ledgersift.llm.texts import (
    annotate,
    arrow_schema,
    fingerprints,
    share,
    iter_text_chunks,
    use_small_batches,
    sanitize_utf8,
)
from ledgersift.workspace import get_target_partition_count

MAX_FREQUENT_PIECES = 1 << 17
CACHED_PIECES = 150_000

# Maximum number of frequent pre-token summaries merged by a single process.
_FAN_IN = 16
_SUMMARY_SCHEMA = "pieces array<binary>, counts array<bigint>"


@dataclass(frozen=True, eq=False)
class TokenCountTable:
    """Open-addressing hash table from a pre-token's 64-bit fingerprint to its token count. Uses nine bytes per slot."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, lengths: np.ndarray) -> TokenCountTable:
        """Build a table mapping ``keys`` to ``lengths`` (1 to 255), with a load factor of at most 0.5."""
        n_slots = 1 << (2 * len(keys) - 1).bit_length()
        table = cls(np.zeros(n_slots, np.uint64), np.zeros(n_slots, np.uint8))
        slots = keys % n_slots
        while len(keys):
            is_free = table.lengths[slots] == 0
            table.keys[slots[is_free]] = keys[is_free]
            is_inserted = is_free & (table.keys[slots] == keys)
            table.lengths[slots[is_inserted]] = lengths[is_inserted]
            keys = keys[~is_inserted]
            lengths = lengths[~is_inserted]
            slots = (slots[~is_inserted] + 1) % n_slots
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 if the key is missing."""
        result = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = keys % len(self.keys)
        while len(pending):
            lengths = self.lengths[slots]
            is_match = self.keys[slots] == keys[pending]
            result[pending[is_match]] = lengths[is_match]
            is_collision = ~is_match & (lengths > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.keys)
        return result


@dataclass(frozen=True, eq=False)
class TokenCounter:
    """Tokenizer with precomputed counts for a corpus's frequent pre-tokens. Results are exact on any corpus."""

    tokenizer: dict
    frequent: TokenCountTable

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        table_size: int = MAX_FREQUENT_PIECES,
    ) -> TokenCounter:
        """Precompute counts for the ``table_size`` most frequent pre-tokens in ``docs``. A size of 0 skips the scan."""
        tokenizer = read_tokenizer(tokenizer_path)
        pieces = (
            find_frequent_pieces(docs, PreTokenizer(tokenizer), table_size)
            if table_size
            else pa.array([], pa.binary())
        )
        lengths = np.fromiter(
            map(_PieceEncoder(tokenizer).count, pieces.to_pylist()), np.uint8
        )
        return cls(tokenizer, TokenCountTable.build(fingerprints(pieces), lengths))

    def count(self, docs: DataFrame) -> DataFrame:
        """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for the full ``text``, without adding special tokens.

        A special token that appears in the text counts as one token. Both columns are 0 for null or empty text. Rows
        are processed independently, so duplicates get the same counts and empty input produces empty output.
        """
        components = (
            PreTokenizer(self.tokenizer),
            self.frequent,
            PieceCache(CACHED_PIECES),
            _PieceEncoder(self.tokenizer),
        )
        components_bc = share(docs.sparkSession, components)

        def count_bytes_and_tokens(texts: RaggedArray) -> list[np.ndarray]:
            pre_tokenizer, frequent, cache, encoder = components_bc.value
            codes, pieces = pre_tokenizer.split(texts)
            lengths = frequent.get(fingerprints(pieces))
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = cache.get_all(
                pieces.take(misses).to_numpy(zero_copy_only=False).tolist(),
                encoder.count,
            )
            return [texts.lengths, codes.reduce(lengths.take(codes.values))]

        return annotate(docs, count_bytes_and_tokens, "n_bytes bigint, n_tokens bigint")


class _PieceEncoder:
    """Counts the tokens in individual pre-tokens using a lazily loaded ``tokenizers`` model."""

    def __init__(self, tokenizer: dict) -> None:
        self._source = json.dumps(tokenizer)
        self._specials = special_tokens(tokenizer)
        self._alphabet = byte_alphabet()

    def count(self, piece: bytes) -> int:
        if piece in self._specials:
            return 1
        return len(
            self._model.tokenize(
                codecs.charmap_decode(piece, "strict", self._alphabet)[0]
            )
        )

    @functools.cached_property
    def _model(self) -> Model:
        return Tokenizer.from_str(self._source).model


def find_frequent_pieces(
    docs: DataFrame, pre_tokenizer: PreTokenizer, size: int, fan_in: int = _FAN_IN
) -> pa.Array:
    """Return an approximation of the ``size`` most frequent short pre-tokens in the corpus.

    Each task reduces its partition to one summary of that size. With more than ``fan_in`` tasks, summaries are merged
    by tree aggregation, so shuffle volume depends on the number of cores rather than the corpus size.
    """
    use_small_batches(docs.sparkSession)
    schema = arrow_schema(_SUMMARY_SCHEMA)
    pre_tokenizer_bc = share(docs.sparkSession, pre_tokenizer)

    def build_summary_row(
        partial_counts: Iterable[tuple[pa.Array, np.ndarray]],
    ) -> pa.Table:
        columns = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in _merge_heavy_hitters(partial_counts, size)
        ]
        return pa.table(columns, schema=schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splits = map(
            pre_tokenizer_bc.value.split,
            iter_text_chunks(batch[0] for batch in batches),
        )
        yield from build_summary_row(
            (pieces, np.bincount(codes.values)) for codes, pieces in splits
        ).to_batches()

    n_summaries = get_target_partition_count(docs.sparkSession)
    summaries = (
        docs.select(sanitize_utf8())
        .coalesce(n_summaries)
        .mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
    )
    while n_summaries > fan_in:
        n_summaries = math.ceil(n_summaries / fan_in)
        summaries = summaries.repartitionById(
            n_summaries, spark_partition_id()
        ).mapInArrow(
            lambda batches: iter(
                build_summary_row(_iter_piece_counts(batches)).to_batches()
            ),
            _SUMMARY_SCHEMA,
        )
    return _merge_heavy_hitters(
        _iter_piece_counts(summaries.toArrow().to_batches()), size
    )[0]


def _iter_piece_counts(
    summaries: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in summaries:
        for pieces, counts in zip(batch["pieces"], batch["counts"]):
            yield pieces.values, counts.values.to_numpy()


def _merge_heavy_hitters(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]], size: int
) -> tuple[pa.Array, np.ndarray]:
    """Sum pre-token frequencies, pruning to the top ``size`` whenever the buffer grows to several times that size."""

    def compact(buffer: list) -> tuple[pa.Array, np.ndarray]:
        codes, pieces = dictionary_encode(
            pa.concat_arrays([pieces for pieces, _ in buffer])
        )
        totals = np.bincount(
            codes, np.concatenate([counts for _, counts in buffer])
        ).astype(np.int64)
        short_indices = np.flatnonzero(
            RaggedArray.from_binary(pieces).lengths <= PieceCache.LONGEST_KEPT
        )
        top_indices = short_indices[
            np.argsort(-totals[short_indices], kind="stable")[:size]
        ]
        return pieces.take(top_indices), totals[top_indices]

    buffer = [(pa.array([], pa.binary()), np.zeros(0, np.int64))]
    for partial in partial_counts:
        buffer.append(partial)
        if sum(len(counts) for _, counts in buffer) > 6 * size:
            buffer = [compact(buffer)]
    return compact(buffer)
