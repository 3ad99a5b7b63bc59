"""Parse raw CSV export lines into typed transactions. Malformed lines are rejected without failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    split,
    trim,
    when,
)

from ledgersift.functions.tabular import optimizer_barrier
from ledgersift.operators.ordering import add_row_index
from ledgersift.sources.mapping import time_feature_columns


@dataclass(frozen=True)
class ExportField:
    """Definition of a CSV field: its target column, validation regex and data type."""

    name: str
    pattern: str
    data_type: str
    required: bool = False


_ID = "[0-9]{1,18}"
_COUNT = "[0-9]{1,9}"
_FLAG = "[01]"
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

EXPORT_LAYOUT = (
    ExportField("txn_id", _ID, "bigint", required=True),
    ExportField("ts", _TIMESTAMP_PATTERN, "timestamp_ntz", required=True),
    ExportField("merchant_id", _ID, "bigint"),
    ExportField("amount", _DECIMAL_PATTERN, "double"),
    ExportField("num_items", _COUNT, "int"),
    ExportField("country_risk", _FLAG, "int"),
    ExportField("sessions_today", _COUNT, "int"),
    ExportField("is_anomaly", _FLAG, "int"),
)

# Field values treated as null after trimming spaces.
NULL_MARKERS = ("", "NaN")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, line)`` rows, numbered by file path and then position in the file."""
    lines_df = spark.read.text(path).select(
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_arrival"),
    )
    return add_row_index(
        lines_df, "_path", "_block", "_arrival", name="line_id"
    ).select("line_id", "file_name", "line")


def parse_lines(
    lines_df: DataFrame, layout: Sequence[ExportField] = EXPORT_LAYOUT
) -> DataFrame:
    """Add a typed column per field and a rejection ``reason``, which is null for valid lines.

    The reason is 'blank', 'field_count', or the name of the leftmost field that is malformed or required but missing.
    """
    typed_columns, field_errors = {}, []
    for field in layout:
        text = col(f"_text_{field.name}")
        typed_columns[field.name] = when(
            text.rlike(rf"\A(?:{field.pattern})\z"), text.try_cast(field.data_type)
        )
        is_allowed_null = text.isin(*NULL_MARKERS) & lit(not field.required)
        field_errors.append(
            when(col(field.name).isNull() & ~is_allowed_null, field.name)
        )
    reason = coalesce(
        when(coalesce(trim("line"), lit("")) == "", "blank"),
        when(size("_fields") != len(layout), "field_count"),
        *field_errors,
    )
    text_columns = {
        f"_text_{field.name}": trim(get("_fields", index))
        for index, field in enumerate(layout)
    }
    fields_df = lines_df.withColumn("_fields", optimizer_barrier(split("line", ",")))
    return (
        fields_df.withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("_fields", *text_columns)
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reasons."""
    return parsed_df.where(col("reason").isNotNull()).select(
        "line_id", "file_name", "line", "reason"
    )


def get_latest_versions(
    parsed_df: DataFrame, layout: Sequence[ExportField] = EXPORT_LAYOUT
) -> DataFrame:
    """Return the latest valid record per transaction, with ``hour`` and ``day_of_week`` derived from ``ts``."""
    latest_values = (
        max_by(field.name, "line_id").alias(field.name)
        for field in layout
        if field.name != "txn_id"
    )
    valid_df = parsed_df.where(col("reason").isNull())
    return (
        valid_df.groupBy("txn_id")
        .agg(*latest_values)
        .withColumns(time_feature_columns())
    )
