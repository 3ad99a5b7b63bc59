"""Exact quantiles for groups of any size, without sorting or shuffling the input rows.

Spark's ``percentile`` holds all of a group's distinct values in one buffer. This module instead builds a histogram in
one scan to find the buckets that contain the target ranks. Each later scan refines only those buckets, until each
contains a single distinct value. Groups with millions of values take two scans and groups with trillions take three.
Only bucket counts are shuffled, and the number of buckets a task processes per group is bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    percentile_approx,
    sort_array,
)

from ledgersift.operators.joins import join_materialized, total_bytes
from ledgersift.operators.moments import (
    unpivot_values,
    merge_partial_moments,
    partial_moments,
)
from ledgersift.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

CELLS_PER_LOG_UNIT = 128
SUBCELLS = 65_536
SORTABLE_VALUES = 250_000

# At this accuracy, the sketch's rank error is at most 1/10,000 of the group size.
SKETCH_ACCURACY = 10_000

_GROUP_FIGURES = ("n_values", "mu", "sigma", "lowest", "highest")
_LOG_OF_SMALLEST_DOUBLE = -745


def summarize(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute summary statistics for ``columns`` per group. Values must be finite or null; nulls are ignored.

    Returns one row ``(keys..., column_name, n_values, mu, sigma, lowest, highest, quantiles...)`` per group and column
    with a non-null value. A quantile ``p`` is interpolated linearly at the zero-based rank ``(n - 1) * p``.
    """
    ranks, quantile_exprs = {}, {}
    for name, probability in quantiles.items():
        position = f"(n_values - 1) * double('{probability}')"
        lower = f"_{name}_below"
        upper = f"_{name}_above"
        ranks |= {lower: f"floor({position})", upper: f"ceil({position})"}
        quantile_exprs[name] = expr(
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )
    doubles_df = rows.select(*keys, *(col(name).cast("double") for name in columns))
    return (
        order_statistics(doubles_df, columns, keys, ranks)
        .withColumns(quantile_exprs)
        .drop(*ranks)
    )


def order_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    ranks: Mapping[str, str],
) -> DataFrame:
    """Like ``summarize``, but return the values at zero-based ``ranks``, preserving the columns' numeric type.

    Each rank is a SQL expression over the keys and ``n_values``. An out-of-range rank yields null.
    """
    group_cols = [*keys, "column_name"]
    rank_conditions = {
        name: f"{rank} BETWEEN _before AND _before + _n - 1"
        for name, rank in ranks.items()
    }
    has_target_rank = " OR ".join(rank_conditions.values())

    all_buckets = buckets = materialize(
        _summarize_coarse_buckets(
            _bucket_by_magnitude(rows, columns, keys), group_cols
        ).where(has_target_rank)
    )
    is_last_scan = False
    while not is_last_scan:
        unresolved = buckets.where("_low < _high").select(
            *group_cols, "_cell", "n_values", "_before", "_n", "_low", "_high"
        )
        unresolved_stats = unresolved.agg(
            sort_array(collect_set("column_name")), F.max("_n"), total_bytes(unresolved)
        )
        columns, max_bucket_size, size_bytes = unresolved_stats.first()
        if not columns:
            break
        bucket_values = join_materialized(
            _bucket_by_magnitude(rows, columns, keys),
            unresolved,
            [*group_cols, "_cell"],
            "inner",
            size_bytes,
        )
        buckets = _split_buckets(bucket_values, group_cols).where(has_target_rank)
        is_last_scan = max_bucket_size <= SORTABLE_VALUES
        if not is_last_scan:
            buckets = materialize(buckets)
        all_buckets = all_buckets.unionByName(buckets, allowMissingColumns=True)

    return all_buckets.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in _GROUP_FIGURES),
        *(
            expr(f"max(_low) FILTER (WHERE _low = _high AND {condition}) AS `{name}`")
            for name, condition in rank_conditions.items()
        ),
    )


def quantile_edges(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], bins: int
) -> DataFrame:
    """Return the lower edges of at most ``bins`` roughly equal-frequency bins as ``(keys..., column_name, edge)``.

    Takes one scan and, unlike a sketch, is deterministic regardless of row order and partitioning.
    """
    group_cols = [*keys, "column_name"]
    grouped = _bucket_by_magnitude(rows, columns, keys).groupBy(*group_cols, "_cell")
    buckets = grouped.agg(
        count("*").alias("_n"), F.min("_value").alias("_low")
    ).withColumns(
        {
            "_before": _preceding_value_count(*group_cols),
            "n_values": F.sum("_n").over(Window.partitionBy(*group_cols)),
        }
    )
    bin_index = expr(f"floor({bins} * (_before + _n / 2) / n_values)")
    return (
        buckets.groupBy(*group_cols, bin_index.alias("_bin"))
        .agg(F.min("_low").alias("edge"))
        .drop("_bin")
    )


def approx_quantiles(
    rows: DataFrame,
    value: str,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Estimate quantiles in one scan, returning ``(keys..., n_values, quantiles...)`` per group with non-null values."""
    percentiles = percentile_approx(value, list(quantiles.values()), SKETCH_ACCURACY)
    return (
        rows.where(col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _bucket_by_magnitude(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Assign each value a log-scale bucket id, ``_cell``. This preserves order without needing the value range."""
    magnitude = f"ceil((ln(abs(double(_value))) - ({_LOG_OF_SMALLEST_DOUBLE})) * {CELLS_PER_LOG_UNIT})"
    bucket_id = expr(f"if(_value = 0, 0, bigint(sign(_value)) * {magnitude})")
    return unpivot_values(rows, columns, keys).withColumn("_cell", bucket_id)


def _preceding_value_count(*scope: str) -> Column:
    """Count the values in all lower buckets, partitioned by ``scope``."""
    running_window = (
        Window.partitionBy(*scope)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_n").over(running_window) - col("_n")


def _summarize_coarse_buckets(
    bucket_values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each non-empty bucket with its rank offset and its group's summary statistics."""
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        bucket_values.groupBy(*group_cols, "_cell")
        .agg(*partial_moments())
        .withColumn("_before", _preceding_value_count(*group_cols))
    )
    mean = expr("sum(_n * _mean)").over(group_window) / F.sum("_n").over(group_window)
    return merge_partial_moments(buckets, mean, group_window).drop("_mean", "_m2")


def _split_buckets(bucket_values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Split small buckets by distinct value and large buckets into equal-width sub-buckets."""
    sub_bucket = f"if(_n <= {SORTABLE_VALUES}, _value, floor((_value - _low) / (_high - _low) * {SUBCELLS})) AS _subcell"
    return (
        bucket_values.where("_value BETWEEN _low AND _high")
        .groupBy(*group_cols, "_cell", "n_values", "_before", expr(sub_bucket))
        .agg(
            count("*").alias("_n"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .withColumn(
            "_before", col("_before") + _preceding_value_count(*group_cols, "_before")
        )
        .drop("_subcell")
    )
