"""Compute corpus-wide counts for the n-grams in each block, without pruning or broadcasting.

Each block pre-aggregates its n-grams, so even the most frequent one is sent only once per block. The n-grams are
hash-partitioned into shards as binary requests. Each shard sums the counts it receives and returns the totals to each
block in request order.

The shard of a frequent n-gram would receive a request from every block. With more than ``fan_in`` blocks, relays
therefore form an aggregation tree: each merges the requests of that many blocks and queries finer shards as if it were
a block itself. At any corpus size, a task receives at most about ``fan_in`` requests, each batching many n-grams.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ledgersift.llm.ragged import RaggedArray, dictionary_encode
from ledgersift.llm.texts import splitmix64_mix

REQUEST_SCHEMA = "shard bigint, block bigint, ngrams binary, counts binary"
RESPONSE_SCHEMA = "block bigint, shard bigint, totals binary"

# Most counts are small, so they are encoded as base-128 varints, with this bit set in each value's last byte.
_VARINT_STOP_BIT = 128
_VARINT_THRESHOLDS = 128 ** np.arange(1, 9, dtype=np.int64)


@dataclass(frozen=True)
class CountExchange:
    """Requests, aggregates and collects counts. N-grams are ``key_type`` integers, each with ``width`` counts."""

    n_shards: int
    key_type: np.dtype
    width: int
    fan_in: int

    def ask(self, block: int, ngrams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Serialize a block's distinct n-grams and local counts as one ``REQUEST_SCHEMA`` row per shard."""
        order, shards = self._route(ngrams)
        shards, sizes = np.unique(shards, return_counts=True)
        return pa.record_batch(
            {
                "shard": shards.astype(np.int64),
                "block": np.full(len(shards), block),
                "ngrams": RaggedArray.of_lengths(
                    ngrams.take(order).astype(self.key_type), sizes
                ).to_binary(),
                "counts": self._pack(counts.take(order, axis=0), sizes),
            }
        )

    def answers(self, requests: DataFrame, n_blocks: int) -> DataFrame:
        """Return one ``RESPONSE_SCHEMA`` row for each request from ``n_blocks`` blocks."""

        def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
            indices, _ = self._number(shard_requests)
            return self._reply(
                shard_requests, indices, self._sums(shard_requests, indices)
            )

        if n_blocks > self.fan_in:
            return self._through_relays(requests, math.ceil(n_blocks / self.fan_in))
        return requests.groupBy("shard").applyInArrow(aggregate_shard, RESPONSE_SCHEMA)

    def totals(self, ngrams: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode all of a block's responses into the corpus-wide counts of the n-grams it requested."""
        totals = np.empty((len(ngrams), self.width), np.int64)
        totals[self._route(ngrams)[0]] = self._unpack(
            responses.sort_by("shard")["totals"]
        )
        return totals

    def _through_relays(self, requests: DataFrame, n_relays: int) -> DataFrame:
        """Aggregate through relays. Each sorts its requests so that n-gram indices match in both directions."""
        next_level = replace(self, n_shards=self.n_shards * min(n_relays, self.fan_in))

        def merge_requests(batch: pa.Table) -> pa.Table:
            batch = batch.sort_by("block")
            indices, ngrams = self._number(batch)
            return pa.table(
                next_level.ask(
                    batch["relay"][0].as_py(), ngrams, self._sums(batch, indices)
                )
            )

        def fan_out_responses(batch: pa.Table, responses: pa.Table) -> pa.Table:
            batch = batch.sort_by("block")
            indices, ngrams = self._number(batch)
            return self._reply(batch, indices, next_level.totals(ngrams, responses))

        relays = requests.withColumn(
            "relay", pmod(xxhash64("block"), lit(n_relays))
        ).groupBy("relay", "shard")
        responses = next_level.answers(
            relays.applyInArrow(merge_requests, REQUEST_SCHEMA), n_relays
        )
        routed = responses.withColumn(
            "coarse_shard", col("shard") % self.n_shards
        ).groupBy("block", "coarse_shard")
        return relays.cogroup(routed).applyInArrow(fan_out_responses, RESPONSE_SCHEMA)

    def _number(self, requests: pa.Table) -> tuple[RaggedArray, np.ndarray]:
        """Dictionary-encode the requested n-grams, returning each request's indices and the distinct n-grams."""
        ngrams = RaggedArray.from_binary(requests["ngrams"], self.key_type)
        indices, dictionary = dictionary_encode(ngrams.values)
        return ngrams.with_values(indices), dictionary.to_numpy()

    def _sums(self, requests: pa.Table, indices: RaggedArray) -> np.ndarray:
        counts = self._unpack(requests["counts"])
        return np.column_stack(
            [
                np.bincount(indices.values, column).astype(np.int64)
                for column in counts.T
            ]
        )

    def _reply(
        self, requests: pa.Table, indices: RaggedArray, totals: np.ndarray
    ) -> pa.Table:
        packed = self._pack(totals.take(indices.values, axis=0), indices.lengths)
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], "totals": packed}
        )

    def _route(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shards = (splitmix64_mix(ngrams.astype(np.uint64)) % self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )
        return np.argsort(shards, kind="stable"), shards

    def _pack(self, rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
        counts = RaggedArray.of_lengths(rows.ravel(), sizes * self.width)
        return encode_varints(counts.values).joined(counts.offsets).to_binary()

    def _unpack(self, column: pa.ChunkedArray) -> np.ndarray:
        return decode_varints(RaggedArray.from_binary(column).values).reshape(
            -1, self.width
        )


def encode_varints(counts: np.ndarray) -> RaggedArray:
    """Encode each count as a base-128 varint, most significant byte first."""
    offsets = np.append(
        0, np.cumsum(np.searchsorted(_VARINT_THRESHOLDS, counts, "right") + 1)
    )
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[1:] - 1
    stop_bit = _VARINT_STOP_BIT
    while len(positions):
        encoded[positions] = counts & 127 | stop_bit
        remaining = np.flatnonzero(counts > 127)
        counts = counts.take(remaining) >> 7
        positions = positions.take(remaining) - 1
        stop_bit = 0
    return RaggedArray(encoded, offsets)


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by ``encode_varints`` back into counts."""
    ends = np.flatnonzero(encoded >= _VARINT_STOP_BIT)
    leading = np.flatnonzero(encoded < _VARINT_STOP_BIT)
    counts = (encoded.take(ends) & 127).astype(np.int64)
    count_indices = leading - np.arange(len(leading))
    np.add.at(
        counts,
        count_indices,
        encoded.take(leading).astype(np.int64)
        << 7 * (ends.take(count_indices) - leading),
    )
    return counts
