"""Helpers shared by the tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgersift.operators.classifiers import BoostingSettings, ForestSettings
from ledgersift.operators.ensemble import EnsembleSettings
from ledgersift.operators.isolation import IsolationSettings
from ledgersift.sources.schemas import Table

# Enough trees to exercise every step of a job. Accuracy is tested at full size.
SMALL_ENSEMBLE_SETTINGS = EnsembleSettings(
    IsolationSettings(trees=20),
    ForestSettings(trees=6, max_depth=6),
    BoostingSettings(trees=4),
)


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to one Parquet file atomically, so streams never read a partial file. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), temp_path)
    temp_path.replace(path)


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a sort order that is robust to floating-point noise."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )

    def sort_key(row: tuple) -> list[str]:
        values = (row[index] for index in column_order)
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in values
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, within floating-point tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert list(actual_row) == approx_row


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Collect a small result into a pandas DataFrame sorted by ``sort_columns``."""
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute average precision by definition: the mean precision using each anomaly's score as the threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def auroc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute AUROC as the fraction of anomaly-normal pairs where the anomaly scores higher. Ties count as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    normal_scores = scores[labels == 0]
    return float(
        np.mean(
            [
                (score > normal_scores).mean() + (score == normal_scores).mean() / 2
                for score in scores[labels == 1]
            ]
        )
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


# Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
