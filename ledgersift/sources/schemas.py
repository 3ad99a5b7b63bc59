"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when an input column is missing or its type is incompatible with the declared type."""


@dataclass(frozen=True)
class Table:
    """An input table's name and schema."""

    name: str
    schema: StructType

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of ``df``, or raise a ``SchemaError`` listing every mismatch."""
        actual_types = {field.name: field.dataType for field in df.schema}
        errors = []
        for field in self.schema:
            if field.name not in actual_types:
                errors.append(f"column {field.name} is missing")
            elif not isinstance(
                actual_types[field.name], _COMPATIBLE_TYPES[type(field.dataType)]
            ):
                actual = actual_types[field.name].simpleString()
                expected = field.dataType.simpleString()
                errors.append(f"column {field.name} is {actual}, not {expected}")
        if errors:
            raise SchemaError(
                f"{self.name} does not fit its schema: {'; '.join(errors)}"
            )
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )


_COMPATIBLE_TYPES = {
    LongType: IntegralType,
    IntegerType: IntegralType,
    DoubleType: NumericType,
    StringType: StringType,
    TimestampNTZType: (TimestampNTZType, TimestampType),
}


def _table(name: str, /, **columns: DataType) -> Table:
    return Table(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


TRANSACTION_TYPES = {
    "txn_id": LongType(),
    "ts": TimestampNTZType(),
    "merchant_id": LongType(),
    "amount": DoubleType(),
    "hour": IntegerType(),
    "num_items": IntegerType(),
    "day_of_week": IntegerType(),
    "country_risk": IntegerType(),
    "sessions_today": IntegerType(),
}

# Labelled transactions. txn_id is unique; txn_id and ts are non-null.
LEDGER = _table(
    "txn_history", **TRANSACTION_TYPES, is_anomaly=IntegerType(), memo=StringType()
)

# Live transactions with at-least-once delivery. Rows with the same txn_id are duplicates.
FEED = _table(
    "txn_feed", **TRANSACTION_TYPES, memo=StringType(), sent_at=TimestampNTZType()
)

# Raw lines of CSV exports. line_id is unique and increases in export order.
EXPORT_LINES = _table(
    "export_lines", line_id=LongType(), file_name=StringType(), line=StringType()
)

# Scores from external services. Rows with the same txn_id and scorer are duplicates.
RISK_SCORES = _table(
    "risk_scores", txn_id=LongType(), scorer=StringType(), score=DoubleType()
)

# Analyst review decisions. review_id is unique, but a transaction can have multiple reviews.
REVIEWS = _table(
    "txn_reviews",
    review_id=LongType(),
    txn_id=LongType(),
    reviewed_at=TimestampNTZType(),
    is_anomaly=IntegerType(),
    note=StringType(),
)

# Hourly transaction counts per gateway. Rows with the same gateway_id and hour_bucket are duplicates.
GATEWAY_COUNTS = _table(
    "gateway_counts",
    gateway_id=LongType(),
    hour_bucket=TimestampNTZType(),
    txn_count=LongType(),
)
