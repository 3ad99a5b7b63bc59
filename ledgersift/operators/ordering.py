"""Assign globally ordered row indices without moving all rows to a single partition."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from ledgersift.workspace import materialize, create_small_dataframe

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def add_row_index(
    df: DataFrame, *sort_cols: Column | str, name: str = "row_index"
) -> DataFrame:
    """Add a zero-based row index ordered by ``sort_cols``, which must not have ties. The result is in that order.

    Rows are range-partitioned, then sorted and numbered within each partition. Cumulative partition counts give each
    partition's starting offset.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_place": monotonically_increasing_id() % 2**_POSITION_BITS,
            }
        )
    )
    partition_sizes = dict(sorted(partitioned_df.groupBy("_range").count().collect()))
    offsets = zip(
        partition_sizes, itertools.accumulate(partition_sizes.values(), initial=0)
    )
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range int, _start bigint"
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_start") + col("_place")).alias(name)
    )


def add_time_order_index(transactions_df: DataFrame) -> DataFrame:
    """Add a row index ordered by timestamp, breaking ties by ascending transaction id."""
    return add_row_index(transactions_df, "ts", "txn_id")


def get_earliest_transactions(transactions_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the earliest ``n_rows`` transactions. Each task emits only its local top ``n_rows``."""
    return transactions_df.orderBy("ts", "txn_id").limit(n_rows)
