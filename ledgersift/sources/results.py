"""Read and write named result tables in an output directory."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgersift.sources.files import HadoopPath
from ledgersift.workspace import run_concurrently, make_unique_path

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class ResultFolder:
    """Stores one Parquet table per result. ``root`` defaults to a new directory in the shared scratch area."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else make_unique_path(spark, "results")
        )

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the result was fully written, based on its ``_SUCCESS`` marker."""
        return (HadoopPath(self.spark, self.path(name)) / "_SUCCESS").exists()

    def read(self, name: str) -> DataFrame:
        """Read a previously saved result."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result, overwriting any existing or partial output, and read it back."""
        df.write.mode("overwrite").option(_SUCCESS_MARKER_KEY, True).parquet(
            self.path(name)
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the saved result, calling ``build_fn`` and writing its output only if no complete result exists."""
        return self.read(name) if self.has(name) else self.write(name, build_fn())

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several results concurrently and read them back, keyed by name."""
        write_tasks = (
            functools.partial(self.write, name, df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))


def manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as ``(name, n_rows)``."""
    count_dfs = (
        df.select(lit(name).alias("name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return functools.reduce(DataFrame.unionByName, count_dfs)
