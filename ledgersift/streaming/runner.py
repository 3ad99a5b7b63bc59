"""Write streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgersift.sources.stored import VersionedTable
from ledgersift.workspace import materialize

# Duplicates can arrive arbitrarily late, so no watermark can expire the dedup state. Keep it on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch size and trigger interval for a file stream.

    By default the query processes the available files and terminates. With an ``interval`` such as '1 minute' it
    polls at that interval until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerSettings()


def append_stream(
    stream_df: DataFrame, path: str, trigger_settings: TriggerSettings = AVAILABLE_NOW
) -> DataFrame:
    """Append the stream to a Parquet table and return the table. The sink's metadata log hides uncommitted files."""
    _run_query(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", path),
        path,
        trigger_settings,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def upsert_stream(
    agg_df: DataFrame,
    table: VersionedTable,
    to_table_rows: Callable[[DataFrame], DataFrame],
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
    after_batch: Callable[[list[str]], None] = lambda updated_partitions: None,
) -> DataFrame:
    """Upsert a streaming aggregation into ``table`` and return the table's rows.

    ``to_table_rows`` converts the groups updated by a micro-batch into table rows. These hold totals, not increments,
    so replaying a batch after a restart is idempotent. ``after_batch`` is called with the updated partitions.
    """
    spark = agg_df.sparkSession
    if not table.exists():
        table.create(to_table_rows(spark.createDataFrame([], agg_df.schema).limit(0)))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        after_batch(table.upsert(to_table_rows(materialize(batch_df))))

    _run_query(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
        trigger_settings,
    )
    return table.read().drop(table.partition)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    trigger_settings: TriggerSettings,
) -> None:
    trigger = (
        {"processingTime": trigger_settings.interval}
        if trigger_settings.interval
        else {"availableNow": True}
    )
    with _state_store_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{path}_checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the session config when it starts."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
