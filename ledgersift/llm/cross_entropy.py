"""Score documents by cross-entropy difference (Moore and Lewis, 2010): lower means more similar to the target.

The target model is trained on selected documents and the background model on the whole corpus. Both use the same
n-gram order, smoothing and target vocabulary, and background counts are scaled to the target's size. Scoring is
leave-one-out: a document's own counts are subtracted from both models, so being in the target set gives it no
advantage.

The vocabulary is never collected into one process. Each block of documents requests the global counts of its words,
which identify the out-of-vocabulary ones, and then those of its n-grams. Both are keyed by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ledgersift.llm.ngram_counts import (
    REQUEST_SCHEMA,
    CountExchange,
    decode_varints,
    encode_varints,
)
from ledgersift.llm.ragged import RaggedArray, dictionary_encode, ranges
from ledgersift.llm.relations import with_membership
from ledgersift.llm.texts import (
    arrow_schema,
    rebatch_by_bytes,
    splitmix64_mix,
    iter_text_chunks,
    sanitize_utf8,
    word_fingerprints,
)
from ledgersift.workspace import (
    materialize_and_clean_shuffles,
    get_target_partition_count,
)

_BLOCK_SCHEMA = """doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>, words binary, tokens binary,
    n_words bigint, n_target bigint, n_background bigint"""
_SCORES_SCHEMA = """doc_id bigint, n_tokens bigint, in_target boolean,
    target_loss double, background_loss double, loss_difference double"""

# Special tokens that share the word hash space. 0 is avoided because it is a fixed point of splitmix64_mix.
_START, _END, _UNKNOWN = np.arange(1, 4, dtype=np.uint64)


@dataclass(frozen=True)
class NgramModelSettings:
    """Settings for n-grams up to ``order``, each smoothed with ``prior_strength`` pseudo-counts from the order below.

    Words that occur at least ``min_word_count`` times in the target form the vocabulary; the rest map to one unknown
    token. ``block_bytes``, ``shard_ngrams`` and ``fan_in`` limit task memory. Each of the ``passes`` aggregates a
    subset of the n-grams, so more passes use less disk but take longer. None of these four affects the result.
    """

    order: int = 2
    prior_strength: float = 1000.0
    min_word_count: int = 2
    block_bytes: int = 3 << 20
    shard_ngrams: int = 1_000_000
    fan_in: int = 8192
    passes: int = 2

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior_strength <= 0 or self.passes < 1:
            raise ValueError("order, prior_strength and passes must be positive")
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    settings: NgramModelSettings = NgramModelSettings(),
) -> DataFrame:
    """Score every row of ``docs``, using the rows whose ``doc_id`` is in ``target`` as the target set.

    Returns ``doc_id``, ``n_tokens``, ``in_target``, and, in bits per token, ``target_loss``, ``background_loss`` and
    ``loss_difference``. Tokens are the ASCII-lowercased words of the full text, followed by an end token.

    A text that is null or has no words gets zero tokens and null losses. Duplicate rows are each counted and get equal
    scores, and a null id is never in the target. If the target has no words, both models are uniform and every
    difference is 0. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    target_ids = materialize_and_clean_shuffles(
        target.select(col("doc_id").cast("long"))
    )
    tokenized = _build_token_blocks(
        with_membership(texts, target_ids, "doc_id", "in_target"), settings
    )
    blocks = materialize_and_clean_shuffles(
        tokenized.withColumn("block", monotonically_increasing_id())
    )

    totals = blocks.agg(
        count("*"), F.sum("n_words"), F.sum("n_target"), F.sum("n_background")
    ).first()
    n_blocks, n_words, *sizes = (total or 0 for total in totals)
    word_exchange = _build_count_exchange(
        docs.sparkSession, n_words, n_blocks, settings
    )
    ngram_exchange = _build_count_exchange(
        docs.sparkSession, sizes[1] * (settings.order - 1), n_blocks, settings
    )
    vocab_size = _vocabulary_size(blocks, settings) + len((_END, _UNKNOWN))
    schema = arrow_schema(_SCORES_SCHEMA)

    def request_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _read_blocks(batches, settings):
            yield word_exchange.ask(block.number, block.words, block.word_counts())

    def request_ngram_counts(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TokenBlock(block_table.to_struct_array()[0], settings)
        ngrams, ngram_ids = block.ngrams(word_exchange.totals(block.words, responses))
        counts = block.own_counts(ngram_ids, len(block.words) + len(ngrams))
        return pa.table(
            ngram_exchange.ask(block.number, ngrams, counts[len(block.words) :])
        )

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TokenBlock(block_table.to_struct_array()[0], settings)
        word_totals = word_exchange.totals(
            block.words, responses.filter(responses["of_words"])
        )
        ngrams, ngram_ids = block.ngrams(word_totals)
        ngram_totals = ngram_exchange.totals(
            ngrams, responses.filter(pc.invert(responses["of_words"]))
        )
        target_loss, background_loss = block.losses(
            ngram_ids, np.vstack([word_totals, ngram_totals]), sizes, vocab_size
        )
        lengths = block.tokens.lengths
        losses = (target_loss, background_loss, target_loss - background_loss)
        per_token_losses = [
            pa.array(loss / np.maximum(lengths, 1), mask=lengths == 0)
            for loss in losses
        ]
        return pa.table(
            [block.doc_ids, lengths, block.in_target, *per_token_losses], schema=schema
        )

    def cogroup_with_blocks(responses: DataFrame) -> PandasCogroupedOps:
        return blocks.groupBy("block").cogroup(responses.groupBy("block"))

    word_responses = materialize_and_clean_shuffles(
        word_exchange.answers(
            blocks.mapInArrow(request_word_counts, REQUEST_SCHEMA), n_blocks
        )
    )
    ngram_requests = cogroup_with_blocks(word_responses).applyInArrow(
        request_ngram_counts, REQUEST_SCHEMA
    )
    responses = word_responses.withColumn("of_words", lit(True))
    for pass_index in range(settings.passes):
        ngram_responses = ngram_exchange.answers(
            ngram_requests.where(col("shard") % settings.passes == pass_index), n_blocks
        )
        responses = responses.union(
            materialize_and_clean_shuffles(ngram_responses).withColumn(
                "of_words", lit(False)
            )
        )
    return cogroup_with_blocks(responses).applyInArrow(score_block, _SCORES_SCHEMA)


def _build_count_exchange(
    spark: SparkSession, n_keys: int, n_blocks: int, settings: NgramModelSettings
) -> CountExchange:
    """Build an exchange of target and background counts, sized for up to ``n_keys`` keys across all blocks."""
    keys_per_relay = n_keys / max(math.ceil(n_blocks / settings.fan_in), 1)
    n_shards = max(
        math.ceil(keys_per_relay / settings.shard_ngrams),
        get_target_partition_count(spark),
    )
    return CountExchange(n_shards, np.dtype(np.uint64), width=2, fan_in=settings.fan_in)


def _extract_words(rows: pa.Table) -> RaggedArray:
    chunks = [
        word_fingerprints(texts) for texts in iter_text_chunks(rows["text"].chunks)
    ]
    values, lengths = zip(*((chunk.values, chunk.lengths) for chunk in chunks))
    return RaggedArray.of_lengths(np.concatenate(values), np.concatenate(lengths))


def _vocabulary_size(blocks: DataFrame, settings: NgramModelSettings) -> int:
    """Count the distinct words that occur at least ``min_word_count`` times in the target."""

    def count_target_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _read_blocks(batches, settings):
            counts = block.word_counts()[:, 0]
            is_target_word = (counts > 0) & (block.words != _END)
            yield pa.record_batch(
                {
                    "word": block.words[is_target_word].view(np.int64),
                    "n": counts[is_target_word],
                }
            )

    partial_counts = blocks.where("n_target > 0").mapInArrow(
        count_target_words, "word bigint, n bigint"
    )
    vocabulary = (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= settings.min_word_count)
    )
    return materialize_and_clean_shuffles(vocabulary.agg(count("*"))).first()[0]


def _build_token_blocks(
    flagged_docs: DataFrame, settings: NgramModelSettings
) -> DataFrame:
    """Tokenize documents into one row per block. Frequent words get the lowest ids, keeping most varints short."""
    schema = arrow_schema(_BLOCK_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_bytes(batches, "text", settings.block_bytes):
            words = _extract_words(rows)
            in_target = rows["in_target"].to_numpy()
            tokens, dictionary = dictionary_encode(
                np.insert(words.values, words.offsets[1:][words.lengths > 0], _END)
            )
            freq_order = np.argsort(-np.bincount(tokens), kind="stable")
            packed = (
                dictionary.to_numpy().take(freq_order),
                encode_varints(np.argsort(freq_order).take(tokens)).values,
            )
            lengths = words.lengths + (words.lengths > 0)
            sizes = len(dictionary), lengths[in_target].sum(), len(tokens)
            row = (
                rows["doc_id"].to_pylist(),
                in_target,
                lengths,
                *(part.tobytes() for part in packed),
                *sizes,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)

    return flagged_docs.mapInArrow(tokenize, _BLOCK_SCHEMA)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], settings: NgramModelSettings
) -> Iterator[_TokenBlock]:
    return (
        _TokenBlock(row, settings)
        for batch in batches
        for row in batch.to_struct_array()
    )


class _TokenBlock:
    """A deserialized block of documents. ``tokens`` index into the distinct ``words``, which include the end token."""

    def __init__(self, row: pa.StructScalar, settings: NgramModelSettings) -> None:
        self.doc_ids = row["doc_ids"].values
        self.in_target = row["in_target"].values.to_numpy(zero_copy_only=False)
        self.number = row["block"].as_py()
        self.words = np.frombuffer(row["words"].as_py(), np.uint64)
        values = decode_varints(np.frombuffer(row["tokens"].as_py(), np.uint8))
        self.tokens = RaggedArray.of_lengths(values, row["lengths"].values.to_numpy())
        self._settings = settings
        self._places = ranges(
            np.zeros(len(self.tokens), np.int64), self.tokens.lengths
        ).values

    def word_counts(self) -> np.ndarray:
        """Return the block-local target and background counts of each word."""
        return self.own_counts(self.tokens.values[None], len(self.words))

    def own_counts(self, ngram_ids: np.ndarray, n_ngrams: int) -> np.ndarray:
        """Count each n-gram in the block's target documents and in all of its documents."""
        target_ngram_ids = ngram_ids[:, np.repeat(self.in_target, self.tokens.lengths)]
        return np.column_stack(
            [
                np.bincount(ids.ravel(), minlength=n_ngrams)
                for ids in (target_ngram_ids, ngram_ids)
            ]
        )

    def ngrams(self, word_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the unknown token and the distinct higher-order n-grams, along with ``ngram_ids``.

        ``ngram_ids[k]`` is the id of the (k + 1)-gram ending at each token. The hashes' ids start at ``len(words)``.
        """
        n_words = len(self.words)
        in_vocab = (word_totals[:, 0] >= max(self._settings.min_word_count, 1)) | (
            self.words == _END
        )
        unigrams = np.where(in_vocab, np.arange(n_words), n_words).take(
            self.tokens.values
        )
        keys = [np.append(self.words, _UNKNOWN).take(unigrams)]
        for lag in range(1, self._settings.order):
            keys.append(
                splitmix64_mix(keys[-1])
                + np.where(self._places < lag, _START, np.roll(keys[0], lag))
            )
        indices, dictionary = dictionary_encode(np.concatenate([[_UNKNOWN], *keys[1:]]))
        return dictionary.to_numpy(), np.append(
            unigrams, n_words + indices[1:]
        ).reshape(self._settings.order, -1)

    def losses(
        self,
        ngram_ids: np.ndarray,
        totals: np.ndarray,
        sizes: Sequence[int],
        vocab_size: int,
    ) -> Iterator[np.ndarray]:
        """Yield per-document losses in bits, first under the target model and then under the background model.

        A context's count is that of the shorter n-gram ending at the previous token, or the document count at position 0.
        """
        doc_indices = self.tokens.owners
        has_words = self.tokens.lengths > 0
        doc_counts_by_order = []
        for ids in ngram_ids:
            doc_ngram_ids, _ = dictionary_encode(doc_indices * len(totals) + ids)
            doc_counts_by_order.append(np.bincount(doc_ngram_ids).take(doc_ngram_ids))

        for counts, size, is_member in zip(
            totals.T, sizes, (self.in_target, has_words)
        ):
            weight = sizes[0] / max(size, 1) / self._settings.prior_strength
            in_training = is_member.take(doc_indices)
            n_documents = counts[np.flatnonzero(self.words == _END)].sum() - in_training
            probs = 1 / vocab_size
            context_counts = size - in_training * self.tokens.lengths.take(doc_indices)
            for ids, doc_counts in zip(ngram_ids, doc_counts_by_order):
                ngram_counts = counts.take(ids) - in_training * doc_counts
                probs = (weight * ngram_counts + probs) / (weight * context_counts + 1)
                context_counts = np.where(
                    self._places == 0, n_documents, np.roll(ngram_counts, 1)
                )
            yield self.tokens.reduce(-np.log2(probs))
