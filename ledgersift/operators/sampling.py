"""Shuffle, split and weight training data. Results depend on the seed and the ids, never on the partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    try_divide,
    when,
)

from ledgersift.functions.clock import epoch_microsecond
from ledgersift.functions.draws import DEFAULT_SEED, SeededRandom
from ledgersift.functions.features import LABEL, is_anomalous, is_labelled, is_normal
from ledgersift.functions.tabular import inline_rows
from ledgersift.operators.ordering import add_row_index
from ledgersift.operators.quantiles import order_statistics
from ledgersift.workspace import materialize, create_small_dataframe

TEST_SHARE = Fraction(1, 5)

# Random values are first counted in 2 ** 12 equal-width buckets.
_SLICE_BITS = 12


def count_by_class(rows: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """Return the normal and anomalous row counts."""
    n_normals, n_anomalies = rows.agg(
        count_if(is_normal(label)), count_if(is_anomalous(label))
    ).first()
    return n_normals, n_anomalies


def class_weights(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row per class present, with its row count, its proportion and two class-balancing weights.

    ``balanced_weight`` keeps the total weight equal to the row count; ``boosting_weight`` keeps normal rows at 1.
    """
    return class_weights_from_counts(
        rows.sparkSession, count_by_class(rows, label), label
    )


def class_weights_from_counts(
    spark: SparkSession, sizes: tuple[int, int], label: str = LABEL
) -> DataFrame:
    """Compute ``class_weights`` from precomputed class counts."""
    n_normals = col("normals")
    n_anomalies = col("anomalies")
    weight_rows = (
        {
            label: class_label,
            "n_rows": size,
            "share": try_divide(size, n_normals + n_anomalies),
            "balanced_weight": try_divide(n_normals + n_anomalies, 2 * size),
            "boosting_weight": try_divide(n_normals, size),
        }
        for class_label, size in enumerate((n_normals, n_anomalies))
    )
    counts_df = create_small_dataframe(
        spark, [sizes], "normals bigint, anomalies bigint"
    )
    return counts_df.select(inline_rows(weight_rows)).where(col("n_rows") > 0)


def shuffle(
    rows: DataFrame, seed: int = DEFAULT_SEED, key: str = "txn_id"
) -> DataFrame:
    """Put the rows in a random order and number them as ``row_index``."""
    keyed_df = rows.withColumn("_draw", SeededRandom(seed, key).bits("shuffle"))
    return add_row_index(keyed_df, "_draw", key).drop("_draw")


def allocate_holdout_counts(
    sizes: tuple[int, int], share: Fraction = TEST_SHARE
) -> tuple[int, int]:
    """Allocate the holdout size, rounded up, between the two classes using the largest remainder method."""
    n_holdout = math.ceil(sum(sizes) * share)
    n_anomalies = round(Fraction(n_holdout * sizes[1], max(sum(sizes), 1)))
    return n_holdout - n_anomalies, n_anomalies


def stratified_sample_predicate(
    rows: DataFrame,
    sample_sizes: tuple[int, int],
    random_value: Column,
    label: str = LABEL,
) -> Column:
    """Build a row-level predicate that selects exactly the requested number of labelled ``rows`` from each class.

    Each row must have a distinct 64-bit ``random_value``, and the lowest values in each class are selected. The cutoff
    is an order statistic computed within the one bucket that contains it, so the rows are neither sorted nor shuffled.
    """
    random_df = rows.where(is_labelled(label)).select(
        label, random_value.alias("_draw")
    )
    bucket_id = shiftright("_draw", 64 - _SLICE_BITS)
    ranks = [sample_size - 1 for sample_size in sample_sizes]
    cutoff_buckets = {}
    for class_label, bucket, size in sorted(
        random_df.groupBy(col(label).cast("int"), bucket_id).count().collect()
    ):
        if class_label not in cutoff_buckets and ranks[class_label] >= size:
            ranks[class_label] -= size
        else:
            cutoff_buckets.setdefault(class_label, bucket)
    cutoff_bucket = when(is_anomalous(label), cutoff_buckets.get(1)).otherwise(
        cutoff_buckets.get(0)
    )
    candidates = materialize(random_df.where(bucket_id == cutoff_bucket))
    cutoff_rank = f"if(`{label}` = 0, {ranks[0]}, {ranks[1]})"
    cutoffs = dict(
        order_statistics(candidates, ["_draw"], [label], {"limit": cutoff_rank})
        .select(label, "limit")
        .take(2)
    )
    return coalesce(
        random_value
        <= when(is_anomalous(label), cutoffs.get(1)).otherwise(cutoffs.get(0)),
        lit(False),
    )


def holdout_predicate(
    rows: DataFrame,
    seed: int = DEFAULT_SEED,
    share: Fraction = TEST_SHARE,
    key: str = "txn_id",
    label: str = LABEL,
) -> Column:
    """Build a predicate that holds out a random ``share`` of each class, based on the seed and the integer ``key``."""
    holdout_counts = allocate_holdout_counts(count_by_class(rows, label), share)
    return stratified_sample_predicate(
        rows, holdout_counts, SeededRandom(seed, key).bits("split"), label
    )


def stratified_split(
    rows: DataFrame,
    seed: int = DEFAULT_SEED,
    share: Fraction = TEST_SHARE,
    key: str = "txn_id",
    label: str = LABEL,
) -> DataFrame:
    """Return the labelled rows with ``split`` set to 'test' or 'train', using exact per-class holdout counts."""
    labelled_df = rows.where(is_labelled(label))
    return labelled_df.withColumn(
        "split", _split_name(holdout_predicate(labelled_df, seed, share, key, label))
    )


def time_split(rows: DataFrame, share: Fraction = TEST_SHARE) -> DataFrame:
    """Add ``split``: 'test' for the latest ``share`` of rows, rounded up, and 'train' for the rest. Break ties by id.

    The cutoff timestamp and id are computed as order statistics, so the rows are neither sorted nor shuffled.
    """

    def get_value_at_rank(df: DataFrame, value: Column, rank: int) -> Column:
        row = order_statistics(
            df.select(value.alias("value")), ["value"], [], {"found": str(rank)}
        ).first()
        return lit(row and row.found).cast("long")

    event_time = epoch_microsecond("ts")
    n_train = math.floor(rows.count() * (1 - share))
    cutoff_time = get_value_at_rank(rows, event_time, n_train)
    n_earlier = rows.where(event_time < cutoff_time).count()
    cutoff_id = get_value_at_rank(
        rows.where(event_time == cutoff_time), col("txn_id"), n_train - n_earlier
    )
    is_holdout = (event_time > cutoff_time) | (
        (event_time == cutoff_time) & (col("txn_id") >= cutoff_id)
    )
    return rows.withColumn("split", _split_name(is_holdout))


@dataclass(frozen=True)
class TrainingSample:
    """Training rows for the supervised models, with the (normal, anomalous) counts ``available`` and ``used``."""

    rows: DataFrame
    available: tuple[int, int]
    used: tuple[int, int]

    @classmethod
    def draw(
        cls, train_df: DataFrame, max_rows: int | None, seed: int = DEFAULT_SEED
    ) -> TrainingSample:
        """Draw a seeded stratified sample of at most ``max_rows`` labelled rows, or use all rows if it is None."""
        available = count_by_class(train_df)
        if max_rows is None or sum(available) <= max_rows:
            return cls(train_df, available, available)
        used = allocate_holdout_counts(available, Fraction(max_rows, sum(available)))
        is_sampled = stratified_sample_predicate(
            train_df, used, SeededRandom(seed).bits("training sample")
        )
        return cls(materialize(train_df.where(is_sampled)), available, used)

    def report(self) -> DataFrame:
        """Return the sample's ``class_weights``, with each class's row count before sampling as ``n_available``."""
        available = (
            when(is_anomalous(), self.available[1])
            .otherwise(self.available[0])
            .cast("long")
        )
        return class_weights_from_counts(self.rows.sparkSession, self.used).withColumn(
            "n_available", available
        )


def is_test() -> Column:
    """Return a predicate that matches rows in the test split."""
    return col("split") == "test"


def _split_name(is_holdout: Column) -> Column:
    return when(is_holdout, "test").otherwise("train")
