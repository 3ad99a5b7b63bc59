"""Skew-safe joins for enriching a DataFrame with statistics and lookup tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ledgersift.workspace import materialize

ROWS_PER_SALT = 500_000
MAX_SALTED_KEYS = 10_000

ROWS_OF_A_HOT_VALUE = 100_000
_SAMPLES_OF_A_HOT_VALUE = 100


def with_global_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row as literals, avoiding a join."""
    stats_rows = stats_df.take(2)
    if len(stats_rows) > 1:
        raise ValueError(
            "Table-wide statistics must have a single row; use attach for statistics by key"
        )
    values = stats_rows[0] if stats_rows else [None] * len(stats_df.columns)
    literals = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(stats_df.schema, values)
    }
    return df.withColumns(literals)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. Only the left side's key columns are kept."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with few rows per key to ``df``, whose join keys may be arbitrarily skewed.

    The lookup is materialized and measured first. Adaptive query execution would also find its size, but only after
    shuffling ``df``. If ``keys`` is empty, the lookup must be a single row of global statistics.
    """
    return (
        join_materialized(df, materialize(lookup_df), keys, how)
        if keys
        else with_global_stats(df, lookup_df)
    )


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a lookup that is cheap to re-read: broadcast it if it fits the session's threshold, else salt the keys."""
    if not keys:
        return with_global_stats(df, lookup_df)
    if lookup_bytes is None:
        lookup_bytes = lookup_df.agg(total_bytes(lookup_df)).first()[0]
    if lookup_bytes <= broadcast_limit(df.sparkSession):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how)


def join_on_unique_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Like ``join_materialized``, but for a key that is non-null and unique in ``df``, so no salting is needed."""
    can_broadcast = lookup_df.agg(total_bytes(lookup_df)).first()[0] <= broadcast_limit(
        df.sparkSession
    )
    return df.join(broadcast(lookup_df) if can_broadcast else lookup_df, key, how)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return key values with roughly ``ROWS_OF_A_HOT_VALUE`` rows or more. This is an estimate, meant for planning."""
    sample_df = (
        df.select(key)
        .dropna()
        .sample(_SAMPLES_OF_A_HOT_VALUE / ROWS_OF_A_HOT_VALUE, seed=0)
    )
    hot_keys_df = (
        sample_df.groupBy(key).count().where(col("count") >= _SAMPLES_OF_A_HOT_VALUE)
    )
    return [
        row[key] for row in hot_keys_df.orderBy(desc("count")).take(MAX_SALTED_KEYS)
    ]


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the size of ``df`` in bytes.

    Supports strings, fixed-width types and arrays of fixed-width types.
    """
    row_bytes = lit(_fixed_bytes(df.schema))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += _fixed_bytes(field.dataType.elementType) * coalesce(
                array_size(field.name), lit(0)
            )
    return coalesce(F.sum(row_bytes), lit(0))


def _fixed_bytes(data_type: DataType) -> int:
    return (
        8 + sum(_fixed_bytes(field.dataType) for field in data_type)
        if isinstance(data_type, StructType)
        else 8
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across several tasks, replicating only the lookup rows for those keys.

    The hot key list is capped so that it can be broadcast. A key excluded by the cap accounts for less than
    ``1 / MAX_SALTED_KEYS`` of the rows and is joined without salting.
    """
    hot_keys_df = materialize(
        df.groupBy(*keys)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, broadcast(hot_keys_df), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Salt by partition id: it spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    salted_df = add_salt(df, pmod(spark_partition_id(), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
