"""Readers for input tables, each stored under the data directory as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.numeric import finite_or_null
from ledgersift.sources.files import HadoopPath
from ledgersift.sources.schemas import FEED, LEDGER, Table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table and conform it to its declared schema, without cleaning its values."""
    return table.conform(spark.read.parquet(table_path(data_dir, table.name)))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A stream would silently read a missing column as nulls, so one existing file is validated first.
    """
    path = table_path(data_dir, table.name)
    for sample_file in spark.read.schema(table.schema).parquet(path).inputFiles()[:1]:
        table.conform(spark.read.parquet(unquote(sample_file)))
    if not HadoopPath(spark, path).is_folder():
        # A file stream requires a directory or glob, so match a single file using a glob with one alternative.
        path = table_path(data_dir, f"{{{table.name}}}")
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


def with_finite_amount(transactions_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null, since they would corrupt sums and can exceed any upper threshold."""
    return transactions_df.withColumn("amount", finite_or_null("amount"))


def read_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled transactions, replacing non-finite amounts with null."""
    return with_finite_amount(read_table(spark, data_dir, LEDGER))


def read_live_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live transactions without deduplicating, replacing non-finite amounts with null."""
    return with_finite_amount(read_table(spark, data_dir, FEED))
