"""Exact top-k search by integer inner product, with distributed histogram selection.

Queries are broadcast in blocks of bounded size and scored locally against each candidate partition. Each pass
aggregates one score histogram per query across the cluster and narrows the range containing its k-th highest score.
Once that range is a single value, a final pass keeps the scores at or above it. Candidates are read once and
materialized as packed bytes for these passes; neither the candidates nor the full score matrix is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    row_number,
    size,
    transform,
)

from ledgersift.functions.numeric import is_finite
from ledgersift.llm.ragged import RaggedArray, ranges
from ledgersift.llm.texts import arrow_schema, share
from ledgersift.sources.files import HadoopPath
from ledgersift.workspace import make_unique_path, materialize, create_small_dataframe

_RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"
_PACKED = "ids binary, offsets binary, components binary, component_type string, largest_norm double"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Number of scores, or candidate vector components, that a task holds in memory at a time.
_TILE_CELLS = 1 << 19

# Target block fill factor. With this headroom, uneven partitions rarely overflow into a small block with extra passes.
_BLOCK_FILL = 0.9


@dataclass(frozen=True)
class SearchSettings:
    """Top-k search settings. A block holds at most ``block_queries`` queries and ``block_components`` components, and
    a histogram has ``2 ** bin_bits`` bins. These three settings do not affect the result.
    """

    k: int = 5
    block_queries: int = 8192
    block_components: int = 1 << 22
    bin_bits: int = 9

    def __post_init__(self) -> None:
        if min(self.k, self.block_queries, self.bin_bits) < 1:
            raise ValueError("k, block_queries and bin_bits must be positive")


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each component of ``embedding`` as ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, or if any component is null or non-finite.
    """
    valid_df = embeddings.where(
        col("vec_id").isNotNull() & forall("embedding", lambda x: is_finite(x))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top candidates per query, excluding self-matches.

    Both inputs must be in the format returned by ``quantize``. Ties are broken by ascending id. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. Queries are deduplicated, but a duplicate candidate can
    occupy several ranks. The result is empty if either input is empty. Other columns are ignored.
    """
    spark = candidates.sparkSession
    candidates = materialize(_pack_candidates(candidates))
    n_queries, width = queries.agg(count("*"), F.max(size("vector"))).first()
    largest_norm = candidates.agg(F.max("largest_norm")).first()[0]
    if not n_queries or largest_norm is None:
        return create_small_dataframe(spark, [], _RESULT)

    block_size = max(
        min(settings.block_queries, settings.block_components // max(width, 1)), 1
    )
    output_dir = make_unique_path(spark, "top-k")
    for query_table in _iter_query_blocks(queries, n_queries, block_size):
        block = _QueryBlock.of(query_table, largest_norm)
        block_bc = share(spark, block)
        thresholds = _kth_scores(
            candidates, block_bc, len(query_table), block.score_bits, settings
        )
        _best(candidates, block_bc, thresholds, settings.k).write.mode(
            "append"
        ).parquet(output_dir)
        block_bc.destroy()
    return spark.read.schema(_RESULT).parquet(output_dir)


def _pack_candidates(candidates: DataFrame) -> DataFrame:
    """Pack each batch of candidates into one row, sorted by id, using the narrowest dtype that fits the components."""
    schema = arrow_schema(_PACKED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_batch = batch.sort_by("vec_id")
            ids = sorted_batch["vec_id"].to_numpy()
            vectors = RaggedArray.from_lists(sorted_batch["vector"])
            dtype = np.min_scalar_type(
                min(vectors.values.min(initial=0), -1 - vectors.values.max(initial=0))
            )
            norm = math.sqrt(
                vectors.reduce(np.square(vectors.values, dtype=float)).max()
            )
            row = (
                ids.tobytes(),
                vectors.offsets.tobytes(),
                vectors.values.astype(dtype).tobytes(),
                dtype.str,
                norm,
            )
            yield pa.record_batch([[cell] for cell in row], schema=schema)

    return candidates.select("vec_id", "vector").mapInArrow(pack, _PACKED)


def _unpack_candidates(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield ids and vectors from the output of ``_pack_candidates``, at most ``n_rows`` at a time."""
    for packed in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        ids, offsets = (
            np.frombuffer(packed[name], np.int64) for name in ("ids", "offsets")
        )
        vectors = RaggedArray(
            np.frombuffer(packed["components"], packed["component_type"]), offsets
        )
        for start in range(0, len(ids), n_rows):
            yield ids[start : start + n_rows], vectors.between(start, start + n_rows)


def _iter_query_blocks(
    queries: DataFrame, n_queries: int, block_size: int
) -> Iterator[pa.Table]:
    """Yield deduplicated queries in blocks. Each block is written to its own file so it can be read independently."""
    spark = queries.sparkSession
    deduplicated = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    staging_dir = make_unique_path(spark, "queries")
    repartitioned = deduplicated.repartition(
        math.ceil(n_queries / (_BLOCK_FILL * block_size))
    )
    repartitioned.write.option("maxRecordsPerFile", block_size).parquet(staging_dir)
    files = (
        f"{staging_dir}/{name}"
        for name in HadoopPath(spark, staging_dir).names()
        if name.endswith(".parquet")
    )
    yield from filter(
        len,
        (
            spark.read.schema(repartitioned.schema).parquet(file).toArrow()
            for file in files
        ),
    )


class _Scores(NamedTuple):
    """Parallel arrays of in-block query indices, candidate ids and scores, sorted by query index and then id."""

    queries: np.ndarray
    ids: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class _QueryBlock:
    """Query matrix stored in the fastest dtype that exactly represents signed scores of up to ``score_bits`` bits."""

    ids: np.ndarray
    matrix: np.ndarray
    score_bits: int

    @classmethod
    def of(cls, query_table: pa.Table, largest_norm: float) -> _QueryBlock:
        vectors = RaggedArray.from_lists(query_table["vector"])
        matrix = _as_matrix(vectors, max(vectors.lengths.max(), 1))
        # Bound the scores with the Cauchy-Schwarz inequality, leaving a margin for rounding error in the norms.
        bits = (
            math.ceil(
                np.linalg.norm(matrix.astype(float), axis=1).max()
                * largest_norm
                * 1.001
            ).bit_length()
            + 1
        )
        dtype = (
            np.float32
            if bits <= 24
            else np.float64 if bits <= 53 else np.int64 if bits <= 64 else object
        )
        return cls(
            query_table["vec_id"].to_numpy(), matrix.astype(dtype), min(bits, 64)
        )

    def contenders(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[_Scores]:
        """Score all query-candidate pairs tile by tile, yielding the scores that could be in each query's top k."""
        width = self.matrix.shape[1]
        for ids, vectors in _unpack_candidates(batches, max(_TILE_CELLS // width, 1)):
            candidate_matrix = _as_matrix(vectors, width).astype(self.matrix.dtype).T
            step = max(_TILE_CELLS // len(ids), 1)
            for start in range(0, len(self.ids), step):
                query_slice = slice(start, start + step)
                scores = _prune_scores(
                    self.matrix[query_slice] @ candidate_matrix,
                    self.ids[query_slice],
                    ids,
                    k,
                )
                yield scores._replace(queries=start + scores.queries)


def _prune_scores(
    tile: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> _Scores:
    """Drop self-matches and scores below a lower bound on each query's k-th highest score.

    Each query's scores are split into k segments, and the bound is the smallest segment maximum. ``ids`` must be sorted.
    """
    if tile.dtype == object:
        tile = tile.clip(_LOWEST, _HIGHEST).astype(np.int64)
    self_match_starts = np.searchsorted(ids, query_ids)
    self_matches = ranges(
        self_match_starts, np.searchsorted(ids, query_ids, "right") - self_match_starts
    )
    tile[self_matches.owners, self_matches.values] = _LOWEST

    n_segments = min(k, len(ids))
    maxima = np.maximum.reduceat(
        tile, np.arange(n_segments) * len(ids) // n_segments, axis=1
    )
    rows, columns = np.divmod(
        np.flatnonzero(tile >= maxima.min(axis=1, keepdims=True)), len(ids)
    )
    is_not_self = query_ids[rows] != ids[columns]
    rows = rows[is_not_self]
    columns = columns[is_not_self]
    return _Scores(rows, ids[columns], tile[rows, columns].astype(np.int64))


def _as_matrix(vectors: RaggedArray, width: int) -> np.ndarray:
    lengths = np.minimum(vectors.lengths, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.values[
        ranges(vectors.offsets[:-1], lengths).values
    ]
    return matrix


def _kth_scores(
    candidates: DataFrame,
    block: Broadcast,
    n_queries: int,
    bits: int,
    settings: SearchSettings,
) -> np.ndarray:
    """Return each query's k-th highest score, or a value below any score if it has fewer than k candidates."""
    lower_bounds = np.full(n_queries, -(1 << bits - 1), np.int64)
    descending_window = Window.partitionBy("query").orderBy(desc("bin"))
    while bits:
        shift = max(bits - settings.bin_bits, 0)
        histogram = _histogram(
            candidates,
            block,
            lower_bounds >> shift,
            shift,
            1 << bits - shift,
            settings.k,
        )
        cumulative = histogram.withColumn(
            "n_from_here", F.sum("n").over(descending_window)
        )
        eligible_bins = cumulative.where(col("n_from_here") >= settings.k)
        kth_bins = (
            eligible_bins.groupBy("query").agg(F.max("bin").alias("bin")).toArrow()
        )
        lower_bounds[kth_bins["query"].to_numpy()] += (
            kth_bins["bin"].to_numpy() << shift
        )
        bits = shift
    return lower_bounds


def _histogram(
    candidates: DataFrame,
    block: Broadcast,
    first_bins: np.ndarray,
    shift: int,
    n_bins: int,
    k: int,
) -> DataFrame:
    """Return score counts as ``(query, bin, n)`` with bin width ``2 ** shift``, clamping outliers to the edge bins.

    Each task omits the bins below its local k-th score, since the global k-th score cannot be lower.
    """

    def build_partial_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(first_bins), n_bins), np.int64)
        for queries, _, scores in block.value.contenders(batches, k):
            bin_offsets = first_bins[queries]
            bins = (scores >> shift).clip(
                bin_offsets, bin_offsets + (n_bins - 1)
            ) - bin_offsets
            np.add.at(counts.reshape(-1), queries * n_bins + bins, 1)
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        queries, bins = np.nonzero((counts > 0) & (n_above < k))
        yield pa.record_batch(
            {"query": queries, "bin": bins, "n": counts[queries, bins]}
        )

    partial_histograms = candidates.mapInArrow(
        build_partial_histogram, "query bigint, bin bigint, n bigint"
    )
    return partial_histograms.groupBy("query", "bin").agg(F.sum("n").alias("n"))


def _best(
    candidates: DataFrame, block: Broadcast, thresholds: np.ndarray, k: int
) -> DataFrame:
    """Rank the scores at or above each query's threshold and keep the top k, breaking ties by ascending id."""

    def filter_by_threshold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for queries, ids, scores in block.value.contenders(batches, k):
            tie_indices = np.flatnonzero(scores == thresholds[queries])
            tie_ranks = np.arange(len(tie_indices)) - np.searchsorted(
                queries[tie_indices], queries[tie_indices]
            )
            keep_indices = np.append(
                np.flatnonzero(scores > thresholds[queries]), tie_indices[tie_ranks < k]
            )
            yield pa.record_batch(
                {"query_id": block.value.ids[queries], "vec_id": ids, "score": scores}
            ).take(keep_indices)

    selected = candidates.mapInArrow(
        filter_by_threshold, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return selected.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
