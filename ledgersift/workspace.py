"""The cluster's shared scratch directory, and helpers for materializing and repartitioning intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MIN_PARTITIONS_FOR_PARQUET = 4

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None) or _create_temp_dir(sc.master)
            )
        return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgersift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a frequently read scan as Parquet, which allows column pruning and vectorized reads.

    A scan with few partitions would gain little, so it uses a checkpoint, which Spark can clean up automatically.
    """
    if df.rdd.getNumPartitions() < _MIN_PARTITIONS_FOR_PARQUET:
        return materialize(df)
    path = make_unique_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete only this step's shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A query captures the setting when it is built.
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(cleanup_enabled_df)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before work that is expensive relative to its input size.

    Adaptive query execution would coalesce the small partitions unless their count is explicit. The keys are hashed
    because Spark would also skip the shuffle if the rows were already partitioned by the same keys.
    """
    return df.repartition(get_target_partition_count(df.sparkSession), xxhash64(*keys))


def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
    """Repartition by ``key`` across all cores, then group by it."""
    return df.repartition(get_target_partition_count(df.sparkSession), key).groupBy(key)


def repartition_if_underpartitioned(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or materialized DataFrame only if it would leave cores idle, to avoid shuffling large inputs."""
    is_underpartitioned = (
        df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(df, *keys) if is_underpartitioned else df


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition a scan or materialized DataFrame by ``keys`` across all cores to co-locate similar rows."""
    return df.repartitionByRange(
        max(df.rdd.getNumPartitions(), get_target_partition_count(df.sparkSession)),
        *keys,
    )


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, clamped to between one and two partitions per core."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores), 2 * cores
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as fitted parameters, using Arrow to avoid a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list:
    """Run independent steps in a thread pool, so that one step's short stages use the cores another leaves idle."""
    with ThreadPoolExecutor(max_workers or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
