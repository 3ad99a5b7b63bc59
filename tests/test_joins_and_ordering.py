import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id, when

from ledgersift.operators import joins
from ledgersift.operators.joins import (
    skew_safe_join,
    with_global_stats,
    broadcast_limit,
    null_safe_join,
)
from ledgersift.operators.ordering import add_row_index
from ledgersift.workspace import create_small_dataframe
from tests.support import assert_same_rows, configured, get_physical_plan


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where identical rows for the null key and for key 1 each make up a third."""
    key = when(col("id") % 3 == 1, 1).when(col("id") % 3 == 2, col("id") % 500)
    return spark.range(0, 9000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return create_small_dataframe(
        spark,
        [(key, f"name of {key}") for key in (None, *range(400))],
        "key bigint, name string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, as_if_large, monkeypatch, lopsided, lookup, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 125)
    assert_same_rows(
        skew_safe_join(lopsided, lookup, ["key"], how),
        null_safe_join(lopsided, lookup, ["key"], how),
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, as_if_large, monkeypatch, lopsided, lookup
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 125)
    joined_df = skew_safe_join(lopsided, lookup, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        joined_df.groupBy("key", "task").count().agg(F.max("count")).first()[0] <= 1000
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1m", True), ("4k", False)])
def test_table_is_broadcast_only_within_threshold(
    spark, lopsided, lookup, limit, is_broadcast
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            "_salt" not in get_physical_plan(skew_safe_join(lopsided, lookup, ["key"]))
        ) == is_broadcast


@pytest.mark.parametrize(
    ("setting", "size"),
    [("4096b", 4096), ("64MB", 64 << 20), ("1g", 1 << 30), ("-1", -1)],
)
def test_broadcast_limit_parses_size_units(spark, setting, size):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == size


def test_global_stats_are_added_as_typed_literals(spark):
    df = spark.range(3)
    assert [
        row.mean
        for row in with_global_stats(df, df.agg(avg("id").alias("mean"))).collect()
    ] == [1.0] * 3
    null_stats_df = with_global_stats(
        df, create_small_dataframe(spark, [], "mean double")
    )
    assert (
        null_stats_df.dtypes[1] == ("mean", "double")
        and null_stats_df.first().mean is None
    )
    with pytest.raises(ValueError, match="single row"):
        with_global_stats(df, df.toDF("other"))


def test_row_index_is_contiguous_across_range_partitions_with_skewed_sort_key(
    spark, as_if_large
):
    df = spark.range(5000).withColumn(
        "rank", when(col("id") % 3 == 0, 50).otherwise(col("id") * 7 % 101)
    )
    indexed_rows = add_row_index(df.repartition(5), "rank", "id").collect()
    assert [row.row_index for row in indexed_rows] == list(range(5000))
    assert indexed_rows == sorted(indexed_rows, key=lambda row: (row.rank, row.id))
