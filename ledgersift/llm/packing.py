"""Pack documents into training sequences of several allowed lengths, using variable-capacity best-fit decreasing.

Only documents longer than the maximum sequence length are split, and no tokens are dropped. Pieces are hash-partitioned
into bounded-size shards, each of which has the corpus's length distribution and is packed by a single task.
"""

from __future__ import annotations

import bisect
import itertools
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ledgersift.llm.texts import arrow_schema
from ledgersift.workspace import materialize

_PLACED = """doc_id bigint, piece_no bigint, token_start bigint, n_tokens bigint,
    sequence_id bigint, sequence_offset bigint, sequence_tokens bigint, sequence_length bigint"""

_COPIES_AT_A_TIME = 1 << 16


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing: the allowed sequence ``lengths`` and the ``separator_tokens`` appended to each document.

    A sequence costs ``overhead_tokens``, plus one per position, plus a quadratic attention term that equals the linear
    term at length ``attention_parity``. Each shard holds about ``pieces_per_shard`` pieces.
    """

    lengths: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    separator_tokens: int = 1
    overhead_tokens: float = 128.0
    attention_parity: float = 24_576.0
    pieces_per_shard: int = 20_000

    def __post_init__(self) -> None:
        if (
            min(self.lengths, default=0) < 1
            or min(self.separator_tokens, self.overhead_tokens) < 0
        ):
            raise ValueError(
                "Lengths must be positive, and separators and overhead must not be negative"
            )

    def cost(self, length: int) -> float:
        """Return the training cost of one sequence of the given length, regardless of how much is padding."""
        return self.overhead_tokens + length * (1 + length / self.attention_parity)


def pack_documents(
    sizes: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign every token of ``(doc_id, n_tokens)`` to a sequence, returning one row per document piece.

    Piece ``piece_no`` covers ``n_tokens`` tokens of the document starting at ``token_start``, including separators. It
    is placed at ``sequence_offset`` in sequence ``sequence_id``, which holds ``sequence_tokens`` and is padded to
    ``sequence_length``.

    Null or negative counts are treated as 0, leaving only the separators. Null ids are packed normally, and duplicate
    rows are packed once per occurrence. Ties in size are broken by id, so the result is independent of partitioning.
    Empty input returns no rows, and other columns are ignored.
    """
    max_length = max(settings.lengths)
    total_tokens = (
        greatest(col("n_tokens").cast("long"), lit(0)) + settings.separator_tokens
    )
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_length))
    n_tokens = least(col("total") - col("token_start"), lit(max_length))
    pieces = materialize(
        _number_duplicates(
            sizes.select(col("doc_id").cast("long"), total_tokens.alias("total"))
        )
        .select("*", posexplode(starts).alias("piece_no", "token_start"))
        .select(
            "doc_id",
            col("piece_no").cast("long"),
            "token_start",
            n_tokens.alias("n_tokens"),
            "copy_no",
        )
    )
    n_shards = max(math.ceil(pieces.count() / settings.pieces_per_shard), 1)
    schema = arrow_schema(_PLACED)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece_no", "ascending"),
            ]
        )
        bins, offsets, loads, lengths = best_fit(
            shard["n_tokens"].to_numpy().tolist(), settings
        )
        sequence_ids = bins * n_shards + shard["shard"].to_numpy()
        return pa.table(
            [*shard.columns[:4], sequence_ids, offsets, loads[bins], lengths[bins]],
            schema=schema,
        )

    shard_id = pmod(
        xxhash64("doc_id", "piece_no", "n_tokens") % n_shards + col("copy_no"),
        lit(n_shards),
    )
    return (
        pieces.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACED)
    )


def build_training_sequences(
    encoded: DataFrame,
    separator_id: int,
    padding_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack ``(doc_id, token_ids)`` rows with ``pack_documents`` and assemble one row per training sequence.

    Returns ``sequence_id``, the padded ``token_ids``, and the ordered document ``spans`` for building attention masks.
    A null list is treated as an empty document, and null ids and duplicate rows are packed normally. Empty input
    returns no rows, and other columns are ignored. Rows are identified by their position in the input, so which rows
    share a sequence depends on the input's partitioning.
    """
    max_length = max(settings.lengths)
    separators = array_repeat(lit(separator_id), settings.separator_tokens)
    tokens = concat(coalesce("token_ids", array()), separators).alias("tokens")
    docs = materialize(
        encoded.select("doc_id", tokens, monotonically_increasing_id().alias("row_no"))
    )
    sizes = docs.select("row_no", F.size("tokens") - settings.separator_tokens).toDF(
        "doc_id", "n_tokens"
    )
    placements = (
        pack_documents(sizes, settings)
        .withColumnRenamed("doc_id", "row_no")
        .where("n_tokens > 0")
    )

    starts = sequence(lit(1), greatest(F.size("tokens"), lit(1)), lit(max_length))
    pieces = posexplode(
        transform(starts, lambda start: F.slice("tokens", start, max_length))
    )
    span = struct("sequence_offset", "n_tokens", "doc_id", "token_start").alias("span")
    padding = array_repeat(
        lit(padding_id), expr("int(sequence_length - sequence_tokens)")
    )
    padded = concat(flatten("parts.piece"), padding)
    return (
        docs.select("row_no", "doc_id", pieces.alias("piece_no", "piece"))
        .join(placements, ["row_no", "piece_no"])
        .groupBy("sequence_id", "sequence_tokens", "sequence_length")
        .agg(sort_array(collect_list(struct(span, "piece"))).alias("parts"))
        .select(
            "sequence_id", padded.alias("token_ids"), col("parts.span").alias("spans")
        )
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy_no`` to identical rows, counting and re-exploding them to avoid collecting duplicates."""
    max_copy_no = col("count") - 1
    step = _COPIES_AT_A_TIME
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("first", explode(sequence(lit(0), max_copy_no, lit(step))))
        .withColumn(
            "copy_no",
            explode(sequence("first", least(col("first") + step - 1, max_copy_no))),
        )
        .drop("count", "first")
    )


def best_fit(
    sizes: Sequence[int], settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces sorted by descending size. Return each piece's bin and offset, and each bin's load and length.

    Each piece goes into the open bin, of any length, with the least remaining capacity that fits it. If none fits, a
    bin is opened at the length with the lowest expected cost per token. Finally, each bin is shrunk to the smallest
    allowed length that holds its contents.
    """
    lengths = sorted(settings.lengths)
    suffix_sums = list(itertools.accumulate(reversed(sizes), initial=0))[::-1]
    open_bins: list[tuple[int, int]] = []
    bins, offsets, loads, total_free = [], [], [], 0

    def estimate_load(length: int, index: int) -> int:
        """Sum the next pieces that are guaranteed to fit, plus smaller ones that exceed the open bins' capacity."""
        stop = min(index + length // max(sizes[index], 1), len(sizes))
        load = suffix_sums[index] - suffix_sums[stop]
        filler_start = bisect.bisect_left(sizes, load - length, stop, key=operator.neg)
        return max(min(length, load + suffix_sums[filler_start] - total_free), load, 1)

    for index, size in enumerate(sizes):
        best_index = bisect.bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            candidates = lengths[bisect.bisect_left(lengths, size) :]
            _, free_space = min(
                (settings.cost(length) / estimate_load(length, index), length)
                for length in candidates
            )
            bin_id, total_free = len(loads), total_free + free_space
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        total_free -= size
        bisect.insort(open_bins, (free_space - size, bin_id))

    bins, offsets, loads = (
        np.array(values, np.int64) for values in (bins, offsets, loads)
    )
    return bins, offsets, loads, np.take(lengths, np.searchsorted(lengths, loads))
