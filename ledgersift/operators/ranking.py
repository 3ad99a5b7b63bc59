"""Ranking metrics for anomaly scores: threshold sweeps, ROC and precision-recall curves, and the areas under them.

Metrics are computed from *points*: rows ``(keys..., threshold, _hits, _alarms)`` that count the positives (anomalies,
``_hits``) and negatives (normal transactions, ``_alarms``) at each distinct score in a group. Tied scores therefore
cross a threshold together and take up a single row.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    exp,
    explode,
    expr,
    floor,
    from_json,
    get,
    lead,
    lit,
    log,
    monotonically_increasing_id,
    percentile_approx,
    rint,
    row_number,
    sequence,
    signum,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from ledgersift.functions.detectors import apply_threshold
from ledgersift.functions.features import LABEL, is_anomalous, is_labelled, is_normal
from ledgersift.functions.numeric import min_max_scale, safe_divide
from ledgersift.functions.tabular import optimizer_barrier
from ledgersift.operators.joins import skew_safe_join, join_materialized, null_safe_join
from ledgersift.operators.metrics import confusion_counts, precision_recall_f1
from ledgersift.operators.quantiles import SKETCH_ACCURACY, approx_quantiles
from ledgersift.workspace import materialize, get_target_partition_count

# Approximate metrics split each group's positives into 2 ** 11 quantile buckets.
_SLICE_BITS = 11

POINTS_PER_RANGE = 4_000_000
_SAMPLES_PER_RANGE = 64

# Caps the scores broadcast by compress_negatives at 8 MB, regardless of the number of positives.
MAX_POOLING_CUTS = 1_000_000

# The best-F1 search starts with log-scale score bands whose relative width is about 1/64.
_BANDS_PER_LOG_UNIT = 64

# Each task holds one packed range for one round in memory.
POINTS_PER_PACKED_RANGE = 1_000_000

_PACKED_POINTS = """round_no int, _range int, _hits_above bigint, _alarms_above bigint,
    threshold array<double>, _hits array<bigint>, _alarms array<bigint>"""
_RANGE_AREAS = (
    "round_no int, _hits bigint, _alarms bigint, _pairs_lost double, _precisions double"
)


def score_points(
    cases: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = LABEL,
    weight: Column | int = 1,
) -> DataFrame:
    """Aggregate labelled cases into points. Each row counts as ``weight`` identical cases."""
    return _summed(_to_score_points(cases, keys, score, label, weight), keys)


def condensed_points(
    cases: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = LABEL,
    weight: Column | int = 1,
) -> DataFrame:
    """Like ``score_points``, but merge negatives between adjacent positives. ``ranking_quality`` is unaffected.

    The cases are shuffled once into sorted range partitions, which can split tied scores, and nothing is broadcast. At
    a 1% anomaly rate, about 2% of the points remain for downstream steps.
    """

    def merge_batch_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_merge_negative_runs(batch, keys) for batch in batches if len(batch))

    points = _to_score_points(cases, keys, score, label, weight)
    partitioned_points = points.withColumn(
        "_source", spark_partition_id()
    ).repartitionByRange(*keys, "threshold", "_source")
    sorted_points = partitioned_points.drop("_source").sortWithinPartitions(
        *keys, "threshold"
    )
    return _summed(sorted_points.mapInArrow(merge_batch_runs, points.schema), keys)


def compress_negatives(
    cases: DataFrame, keys: Sequence[str], score: str = "score", label: str = LABEL
) -> DataFrame:
    """Compress the materialized cases of a few groups into rows with a ``weight``, preserving ``ranking_quality``.

    Negatives between the same two positives rank equivalently, so they are aggregated map-side before the shuffle.
    This requires broadcasting the positives' scores. If there are too many, only the lowest are used, since a useful
    model scores most negatives in that range. Negatives with higher scores remain individual rows.
    """
    cases = cases.where(is_labelled(label) & col(score).isNotNull()).select(
        *keys, score, label
    )
    boundaries = materialize(
        _lowest_score_boundaries(cases.where(is_anomalous(label)), keys, score)
    )
    joined_df = null_safe_join(cases, broadcast(boundaries), keys, "left")
    is_compressible = is_normal(label) & (
        col("_cuts").isNull() | (col(score) <= element_at("_cuts", -1))
    )
    compressed_df = materialize(
        _with_bucket_index(
            joined_df.where(is_compressible),
            col("_cuts"),
            col(score),
            MAX_POOLING_CUTS.bit_length(),
        )
        .groupBy(*keys, _bucket_rank(score).alias("_rank"))
        .agg(F.min(score).alias(score), lit(0).alias(label), count("*").alias("weight"))
    )
    uncompressed_df = joined_df.where(~is_compressible).select(
        *cases.columns, lit(1).alias("weight")
    )
    return uncompressed_df.union(compressed_df.select(uncompressed_df.columns))


def sweep(points: DataFrame, keys: Sequence[str], only_hits: bool = False) -> DataFrame:
    """Add confusion counts for ``score >= threshold`` at each point, and number the points by descending score.

    A group can be too large for one window partition, so running totals are computed within ranges of bounded size.
    Only groups that span a range boundary need a correction, so there are at most two correction rows per range.
    ``only_hits`` drops most points with no positives before materializing, as they contribute to neither area.
    """
    range_window = Window.partitionBy("_range", *keys)
    desc_window = range_window.orderBy(desc("threshold"))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_range_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step = struct(col("_hits").alias("hits"), col("_alarms").alias("alarms"))
    window_exprs = {
        "point_no": row_number().over(desc_window).cast("long"),
        "tp": F.sum("_hits").over(running_window),
        "fp": F.sum("_alarms").over(running_window),
        "_next": lead(step).over(desc_window),
        "_n_points": count("*").over(full_range_window),
        "n_anomalies": F.sum("_hits").over(full_range_window),
        "n_normals": F.sum("_alarms").over(full_range_window),
        "_lowest": F.min("threshold").over(full_range_window),
        "_highest": F.max("threshold").over(full_range_window),
    }
    partitioned_points = _partition_by_score_range(materialize(points), keys)
    is_first = col("point_no") == 1
    local_totals = materialize(
        partitioned_points.withColumns(window_exprs).where(
            is_first | (col("_hits") > 0) | lit(not only_hits)
        )
    )

    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        "point_no": F.sum("_n_points").over(preceding_window),
        "tp": F.sum("n_anomalies").over(preceding_window),
        "fp": F.sum("n_normals").over(preceding_window),
    }
    group_stats = {
        "n_anomalies": F.sum("n_anomalies").over(full_group_window),
        "n_normals": F.sum("n_normals").over(full_group_window),
        "_lowest": F.min("_lowest").over(full_group_window),
        "_highest": F.max("_highest").over(full_group_window),
    }
    fields = {
        **offsets,
        **group_stats,
        "_next": lead(step).over(group_window),
        "ranges": count("*").over(full_group_window),
    }
    corrections = (
        local_totals.where(is_first)
        .select(
            "_range",
            *keys,
            struct(*(value.alias(name) for name, value in fields.items())).alias(
                "_border"
            ),
        )
        .where(col("_border.ranges") > 1)
    )
    correction = col("_border")
    return (
        null_safe_join(local_totals, broadcast(corrections), ["_range", *keys], "left")
        .withColumns(
            {name: col(name) + coalesce(correction[name], lit(0)) for name in offsets}
        )
        .withColumns({name: coalesce(correction[name], name) for name in group_stats})
        .withColumn("_next", coalesce("_next", correction["_next"]))
        .withColumns(
            {"fn": col("n_anomalies") - col("tp"), "tn": col("n_normals") - col("fp")}
        )
    )


def roc_curve(swept: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each group's ROC curve from a ``sweep``, dropping intermediate points between identical steps.

    Thresholds are min-max scaled to [0, 1] so that curves from different models are comparable.
    """
    repeats_step = (col("_next.hits") == col("_hits")) & (
        col("_next.alarms") == col("_alarms")
    )
    vertices = swept.where(
        (col("point_no") == 1) | col("_next").isNull() | ~repeats_step
    )
    rates = {
        "fpr": (0.0, try_divide("fp", "n_normals")),
        "tpr": (0.0, try_divide("tp", "n_anomalies")),
    }

    # The sweep output is already sorted, so number the vertices within each partition and add a per-range offset.
    indexed_df = vertices.withColumn("_place", monotonically_increasing_id())
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        coalesce(F.sum(count("*")).over(preceding_window), lit(0)) + 1 - F.min("_place")
    )
    offsets = indexed_df.groupBy("_range", *keys).agg(offset.alias("_shift"))
    renumbered_df = skew_safe_join(indexed_df, offsets, ["_range", *keys]).withColumn(
        "point_no", col("_place") + col("_shift")
    )
    return _build_curve(renumbered_df, keys, rates)


def pr_curve(swept: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each group's precision-recall curve from a ``sweep``; ``baseline`` is the precision of random scores."""
    prevalence = col("n_anomalies") / (col("n_anomalies") + col("n_normals"))
    metrics = {
        "precision": (1.0, precision_recall_f1()["precision"]),
        "recall": (0.0, try_divide("tp", "n_anomalies")),
        "baseline": (prevalence, prevalence),
    }
    return _build_curve(swept, keys, metrics)


def ranking_quality(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact metrics as one row ``(keys..., n_cases, n_anomalies, auroc, average_precision)`` per group.

    Tied pairs count as 0.5 in ``auroc``, which is null unless both classes are present. ``average_precision`` is the
    step-wise (not trapezoidal) sum of precision times the increase in recall, and is null if there are no positives.
    """
    return _aggregate_auc_metrics(
        sweep(points, keys, only_hits=True), keys, precision_recall_f1()["precision"]
    )


def ranking_quality_by_round(
    cases: DataFrame,
    keys: Sequence[str],
    scores: Column,
    label: str = LABEL,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``ranking_quality`` per group and ``round_no`` for materialized cases with one score per round.

    Exploding ``scores`` would add too much per-row overhead, so points are shuffled as arrays, one per batch, round and
    score range. Each also carries its batch's class counts in higher ranges, so ranges can be evaluated independently.
    """
    cases = cases.where(is_labelled(label))
    boundaries = _range_boundaries_by_round(cases, scores)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for start, end in itertools.pairwise(
                [*np.flatnonzero(_group_start_mask(batch, keys)), len(batch)]
            ):
                yield _pack_score_points(batch[start:end], keys, boundaries)

    def compute_partial_auc(packed: pa.Table) -> pa.Table:
        return _partial_auc_for_range(packed, [*keys, "round_no"])

    def build_keyed_schema(ddl: str) -> StructType:
        return StructType(
            [*(cases.schema[key] for key in keys), *StructType.fromDDL(ddl)]
        )

    sorted_cases = cases.sortWithinPartitions(*keys) if keys else cases
    partial_metrics = (
        sorted_cases.select(
            *keys, scores.alias("_scores"), *_class_counts(label, weight)
        )
        .mapInArrow(pack_batches, build_keyed_schema(_PACKED_POINTS))
        .groupBy(*keys, "round_no", "_range")
        .applyInArrow(compute_partial_auc, build_keyed_schema(_RANGE_AREAS))
    )
    n_positives = F.sum("_hits")
    n_negatives = F.sum("_alarms")
    n_pairs = n_positives.cast("double") * n_negatives
    return partial_metrics.groupBy(*keys, "round_no").agg(
        (n_positives + n_negatives).alias("n_cases"),
        n_positives.alias("n_anomalies"),
        try_divide(n_pairs - F.sum("_pairs_lost"), n_pairs).alias("auroc"),
        try_divide(F.sum("_precisions"), n_positives).alias("average_precision"),
    )


def best_f1_threshold(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's best-F1 threshold with its counts and metrics, breaking ties by highest threshold."""
    candidates = sweep(
        _prune_f1_candidates(points, keys), keys, only_hits=True
    ).withColumns(precision_recall_f1())
    output_cols = ("threshold", "tp", "fp", "fn", "precision", "recall")
    best_df = candidates.groupBy(*keys).agg(
        F.max(struct("f1", *output_cols)).alias("_best")
    )
    return best_df.select(*keys, "_best.*").select(*keys, *output_cols, "f1")


def estimate_ranking_quality(
    cases: DataFrame, keys: Sequence[str], score: str = "score", label: str = LABEL
) -> DataFrame:
    """Approximate ``ranking_quality`` with two map-side aggregations instead of a sort.

    Scores are bucketed at 2,047 quantiles of the group's positives. Cases on a boundary keep their exact rank, and the
    classes are assumed to be uniformly mixed within a bucket. Each bucket holds about 1/2,000 of the positives, which
    bounds the error at 0.001 for AUROC and 0.006 for average precision, regardless of the score distribution.
    """
    cases = materialize(
        cases.where(is_labelled(label) & col(score).isNotNull()).select(
            *keys, score, label
        )
    )
    n_buckets = 2**_SLICE_BITS
    probabilities = expr(
        f"array({', '.join(f'{step / n_buckets}D' for step in range(1, n_buckets))})"
    )
    positives = cases.where(is_anomalous(label))
    boundaries = positives.groupBy(*keys).agg(
        percentile_approx(score, probabilities, SKETCH_ACCURACY).alias("_cuts")
    )
    ranked_df = _replace_scores_with_ranks(cases, boundaries, keys, score, _SLICE_BITS)

    # In a uniformly mixed bucket, a positive ranks above half of the bucket's other cases on average.
    is_mixed = col("threshold") % 2
    tp = col("tp") - is_mixed * (col("_hits") - 1) / 2
    fp = col("fp") - is_mixed * col("_alarms") / 2
    return _aggregate_auc_metrics(
        sweep(score_points(ranked_df, keys, score, label), keys, only_hits=True),
        keys,
        tp / (tp + fp),
    )


def model_score_points(
    scored_df: DataFrame, models: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute points keyed by ``model`` from a table with one score column per model."""
    return score_points(
        scored_df.unpivot(label, list(models), "model", "score"), ["model"], label=label
    )


def compare_models(
    scored_df: DataFrame,
    thresholds: Mapping[str, float],
    label: str = LABEL,
    swept: DataFrame | None = None,
) -> DataFrame:
    """Return one row per model with AUROC, average precision, and recall and precision for ``score >= threshold``.

    Pass an existing sweep of ``model_score_points`` as ``swept`` to avoid ranking the scores again.
    """
    if swept is None:
        swept = sweep(
            model_score_points(scored_df, list(thresholds), label),
            ["model"],
            only_hits=True,
        )
    flags = {
        model: apply_threshold(model, threshold)
        for model, threshold in thresholds.items()
    }
    counts = confusion_counts(
        scored_df.withColumns(flags), {model: model for model in flags}, label
    )
    auc_metrics = _aggregate_auc_metrics(
        swept, ["model"], precision_recall_f1()["precision"]
    ).drop("n_cases")
    threshold = coalesce(
        *(when(col("model") == model, value) for model, value in thresholds.items())
    )
    n_cases = col("tp") + col("fp") + col("fn") + col("tn")
    return (
        counts.withColumnRenamed("detector", "model")
        .join(auc_metrics, "model", "left")
        .withColumns(
            {"threshold": threshold, "n_cases": n_cases, **precision_recall_f1()}
        )
        .select(
            "model",
            "threshold",
            "n_cases",
            "average_precision",
            "auroc",
            "recall",
            "precision",
        )
    )


def _to_score_points(
    cases: DataFrame, keys: Sequence[str], score: str, label: str, weight: Column | int
) -> DataFrame:
    scored_df = cases.where(is_labelled(label) & col(score).isNotNull())
    return scored_df.select(
        *keys, col(score).alias("threshold"), *_class_counts(label, weight)
    )


def _class_counts(label: str, weight: Column | int) -> tuple[Column, Column]:
    return (
        when(is_anomalous(label), weight).otherwise(0).cast("long").alias("_hits"),
        when(is_normal(label), weight).otherwise(0).cast("long").alias("_alarms"),
    )


def _summed(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return points.groupBy(*keys, "threshold").agg(
        *(F.sum(name).alias(name) for name in ("_hits", "_alarms"))
    )


def _lowest_score_boundaries(
    cases: DataFrame, keys: Sequence[str], score: str
) -> DataFrame:
    """Collect each group's lowest distinct scores as sorted ``_cuts``, splitting ``MAX_POOLING_CUTS`` by group size."""
    n_cases = cases.count()
    if n_cases > MAX_POOLING_CUTS:
        # Reduce the fraction to allow for the sketch's rank error.
        fraction = max(MAX_POOLING_CUTS / n_cases - 1 / SKETCH_ACCURACY, 0.0)
        cutoffs = approx_quantiles(cases, score, keys, {"_limit": fraction})
        cases = skew_safe_join(cases, cutoffs, keys).where(col(score) <= col("_limit"))
    return cases.groupBy(*keys).agg(sort_array(collect_set(score)).alias("_cuts"))


def _prune_f1_candidates(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse each score band that cannot contain its group's best F1 into one point at the band's minimum score.

    A band's F1 is bounded above by flagging all of its positives and none of its negatives. If that bound is below the
    F1 another band achieves at its minimum score, only the band's totals are needed.
    """
    banded_points = materialize(
        points.select(
            *keys, "threshold", "_hits", "_alarms", _band("threshold").alias("_band")
        )
    )
    band_totals = banded_points.groupBy(*keys, "_band").agg(
        F.min("threshold").alias("threshold"),
        *(F.sum(name).alias(name) for name in ("_hits", "_alarms")),
    )
    group_window = Window.partitionBy(*keys)
    tp, fp = (
        F.sum(name).over(group_window.orderBy(desc("_band")))
        for name in ("_hits", "_alarms")
    )
    n_positives = F.sum("_hits").over(group_window)
    f1_bounds = {
        "_reached": safe_divide(2 * tp, tp + fp + n_positives),
        "_at_most": safe_divide(2 * tp, tp + fp - col("_alarms") + n_positives),
    }
    is_candidate = col("_at_most") >= F.max("_reached").over(group_window)
    bands = materialize(
        band_totals.withColumns(f1_bounds).select(
            *banded_points.columns, is_candidate.alias("_may_win")
        )
    )
    candidates = join_materialized(
        banded_points,
        bands.where("_may_win").select(*keys, "_band"),
        [*keys, "_band"],
        "left_semi",
    )
    return candidates.union(
        bands.where(~col("_may_win")).select(candidates.columns)
    ).drop("_band")


def _band(score: str) -> Column:
    """Round the score on a log scale. This preserves order without needing the score range."""
    magnitude = exp(rint(log(F.abs(score)) * _BANDS_PER_LOG_UNIT) / _BANDS_PER_LOG_UNIT)
    return coalesce(signum(score) * magnitude, lit(0.0))


def _merge_negative_runs(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Merge runs of negatives in a sorted batch. The first and last scores stay separate, as ties may span batches."""
    scores, positives, negatives = (
        batch[name].to_numpy() for name in ("threshold", "_hits", "_alarms")
    )
    is_group_start = _group_start_mask(batch, keys)
    tie_starts = np.flatnonzero(
        is_group_start | np.append(True, scores[1:] != scores[:-1])
    )
    keep_separate = np.add.reduceat(positives, tie_starts) > 0
    keep_separate[[0, -1]] = True
    run_starts = tie_starts[
        is_group_start[tie_starts] | keep_separate | np.roll(keep_separate, 1)
    ]
    counts = (
        np.add.reduceat(positives, run_starts),
        np.add.reduceat(negatives, run_starts),
    )
    return pa.record_batch(
        [*batch.take(run_starts).columns[:-2], *counts], schema=batch.schema
    )


def _group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows whose keys differ from the previous row's."""

    def detect_changes(name: str) -> np.ndarray:
        return (
            np.diff(
                batch[name]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy(),
                prepend=-1,
            )
            != 0
        )

    return np.logical_or.reduce(
        [np.arange(len(batch)) == 0, *map(detect_changes, keys)]
    )


def _range_boundaries_by_round(
    cases: DataFrame, scores: Column
) -> dict[int, np.ndarray]:
    """Sample score boundaries per ``round_no`` if multiple ranges are needed. They only affect load balancing."""
    n_cases = cases.count()
    if n_cases <= POINTS_PER_PACKED_RANGE:
        return {}
    n_ranges = math.ceil(n_cases / POINTS_PER_PACKED_RANGE)
    stride = max(n_cases // (n_ranges * _SAMPLES_PER_RANGE), 1)
    sample = [
        row[0]
        for row in cases.where(xxhash64(*cases.columns) % stride == 0)
        .select(scores)
        .collect()
    ]
    boundary_indices = np.arange(1, n_ranges) * len(sample) // n_ranges
    return {
        round_no: np.sort(round_scores)[boundary_indices]
        for round_no, round_scores in enumerate(zip(*sample), 1)
    }


def _pack_score_points(
    cases: pa.RecordBatch, keys: Sequence[str], boundaries: Mapping[int, np.ndarray]
) -> pa.RecordBatch:
    """Pack a single-group batch into arrays of points, with one row per round and range, including empty ranges."""
    counts = [cases[name].to_numpy() for name in ("_hits", "_alarms")]
    rows = []
    for round_no, scores in enumerate(
        cases["_scores"].flatten().to_numpy().reshape(len(cases), -1).T, 1
    ):
        thresholds, positives, negatives = _aggregate_counts_by_score(scores, *counts)
        offsets = [
            0,
            *thresholds.searchsorted(boundaries.get(round_no, [])),
            len(thresholds),
        ]
        for range_no, (start, end) in enumerate(itertools.pairwise(offsets)):
            range_arrays = (
                values[start:end] for values in (thresholds, positives, negatives)
            )
            rows.append(
                (
                    np.int32(round_no),
                    np.int32(range_no),
                    positives[end:].sum(),
                    negatives[end:].sum(),
                    *range_arrays,
                )
            )
    names = [
        *keys,
        "round_no",
        "_range",
        "_hits_above",
        "_alarms_above",
        "threshold",
        "_hits",
        "_alarms",
    ]
    return pa.record_batch(
        [
            *(pa.repeat(cases[key][0], len(rows)) for key in keys),
            *map(pa.array, zip(*rows)),
        ],
        names,
    )


def _partial_auc_for_range(packed: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Reduce a range's packed points to one row of partial sums for its group's counts and AUC metrics."""
    points = (
        packed[name].combine_chunks().flatten().to_numpy()
        for name in ("threshold", "_hits", "_alarms")
    )
    _, positives, negatives = map(np.flip, _aggregate_counts_by_score(*points))
    tp = packed["_hits_above"].to_numpy().sum() + positives.cumsum()
    fp = packed["_alarms_above"].to_numpy().sum() + negatives.cumsum()
    terms = {
        "_hits": positives,
        "_alarms": negatives,
        "_pairs_lost": positives * (fp - negatives / 2),
        "_precisions": positives * (tp / np.maximum(tp + fp, 1)),
    }
    return pa.table(
        {key: packed[key][:1] for key in keys}
        | {name: [values.sum()] for name, values in terms.items()}
    )


def _aggregate_counts_by_score(
    scores: np.ndarray, *counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct scores in ascending order, followed by each of ``counts`` summed per score."""
    thresholds, inverse_indices = np.unique(scores, return_inverse=True)
    return thresholds, *(
        np.bincount(inverse_indices, values).astype(np.int64) for values in counts
    )


def _partition_by_score_range(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition materialized points by group and descending score using sampled boundaries, adding ``_range``."""
    n_points = points.count()
    n_ranges = max(
        math.ceil(n_points / POINTS_PER_RANGE),
        get_target_partition_count(points.sparkSession),
    )
    keyed_df = points.withColumn(
        "_position", struct(*keys, (-col("threshold")).alias("depth"))
    )
    stride = max(n_points // (n_ranges * _SAMPLES_PER_RANGE), 1)
    sample = sort_array(collect_list("_position"))
    range_numbers = sequence(lit(1).cast("long"), lit(n_ranges))
    boundaries_expr = array_compact(
        transform(
            range_numbers, lambda n: get(sample, floor(n * size(sample) / n_ranges))
        )
    )
    boundaries_json = (
        keyed_df.where(xxhash64("_position") % stride == 0)
        .agg(to_json(boundaries_expr))
        .first()[0]
    )

    boundaries = from_json(
        lit(boundaries_json), ArrayType(keyed_df.schema["_position"].dataType)
    )
    bucketed_df = _with_bucket_index(
        keyed_df, boundaries, col("_position"), (n_ranges - 1).bit_length()
    )
    points_with_range = bucketed_df.select(
        *points.columns, optimizer_barrier(col("_passed")).alias("_range")
    )
    # A window's default hash partitioning would cause skew, giving some tasks several ranges and others none.
    return points_with_range.repartitionById(n_ranges, "_range")


def _with_bucket_index(
    df: DataFrame, boundaries: Column, value: Column, bits: int
) -> DataFrame:
    """Add ``_passed``, the number of sorted boundaries at or below ``value``.

    Uses a binary search, unrolled for code generation. Requires fewer than ``2 ** bits`` boundaries.
    """
    df = df.withColumn("_passed", lit(0))
    for stride in (2**bit for bit in reversed(range(bits))):
        should_advance = get(boundaries, col("_passed") + (stride - 1)) <= value
        df = df.withColumn(
            "_passed", col("_passed") + when(should_advance, stride).otherwise(0)
        )
    return df


def _replace_scores_with_ranks(
    cases: DataFrame, boundaries: DataFrame, keys: Sequence[str], score: str, bits: int
) -> DataFrame:
    """Replace scores with ranks among fewer than ``2 ** bits`` sorted boundaries: even on a boundary, odd otherwise."""
    joined_df = skew_safe_join(cases.where(col(score).isNotNull()), boundaries, keys)
    bucketed_df = _with_bucket_index(joined_df, col("_cuts"), col(score), bits)

    # Block predicate pushdown: a filter on the rank would double in size at every step of the binary search.
    return bucketed_df.withColumn(score, optimizer_barrier(_bucket_rank(score))).drop(
        "_cuts", "_passed"
    )


def _bucket_rank(score: str) -> Column:
    is_on_boundary = get("_cuts", col("_passed") - 1) == col(score)
    return 2 * col("_passed") + when(is_on_boundary, 0).otherwise(1)


def _build_curve(
    swept: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, tuple[Column | float, Column]],
) -> DataFrame:
    """Prepend point 0 to each group's curve. ``metrics`` maps each column to (value at point 0, value elsewhere)."""
    point_numbers = when(col("point_no") == 1, array(lit(0), "point_no")).otherwise(
        array("point_no")
    )
    is_start = col("point_no") == 0
    return swept.withColumn("point_no", explode(point_numbers)).select(
        *keys,
        "point_no",
        when(
            ~is_start, min_max_scale("threshold", col("_lowest"), col("_highest"))
        ).alias("threshold"),
        *(
            when(is_start, start).otherwise(value).alias(name)
            for name, (start, value) in metrics.items()
        ),
    )


def _aggregate_auc_metrics(
    swept: DataFrame, keys: Sequence[str], precision: Column
) -> DataFrame:
    n_positives = F.max("n_anomalies")
    n_negatives = F.max("n_normals")
    concordant_pairs = F.sum(col("_hits") * (col("tn") + col("_alarms") / 2))
    return swept.groupBy(*keys).agg(
        (n_positives + n_negatives).alias("n_cases"),
        n_positives.alias("n_anomalies"),
        try_divide(concordant_pairs, n_positives.cast("double") * n_negatives).alias(
            "auroc"
        ),
        try_divide(F.sum(col("_hits") * precision), n_positives).alias(
            "average_precision"
        ),
    )
