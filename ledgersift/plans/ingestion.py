"""Jobs that ingest and validate transactions, and incrementally update the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersift.functions.features import LABEL, is_anomalous
from ledgersift.operators import planting, upkeep
from ledgersift.operators.ordering import (
    get_earliest_transactions,
    add_time_order_index,
)
from ledgersift.operators.validation import validation_report
from ledgersift.sources.exports import get_latest_versions, parse_lines, rejected_lines
from ledgersift.sources.mapping import map_to_transactions
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.schemas import (
    EXPORT_LINES,
    FEED,
    LEDGER,
    REVIEWS,
    TRANSACTION_TYPES,
)
from ledgersift.sources.tables import (
    read_live_transactions,
    read_labelled_transactions,
    read_table,
    table_path,
)
from ledgersift.workspace import create_small_dataframe

# Maps each transaction column to its source column in the events table.
EVENT_MAPPING = {
    "txn_id": "event_id",
    "ts": "ts",
    "segment": "event_type",
    "amount": "value",
    "buyer_id": "user_id",
}

PREVIEW_ROWS = 5


def load_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw export lines as typed transactions, keeping the latest valid version of each.

    Writes ``transactions``, the ``quarantine`` of rejected lines, and a ``load_report`` that reconciles the line counts.
    """
    results = ResultFolder(spark, output_dir)
    lines = read_table(spark, data_dir, EXPORT_LINES)
    parsed = parse_lines(lines)
    saved = results.write_all(
        transactions=get_latest_versions(parsed).select(*TRANSACTION_TYPES, LABEL),
        quarantine=rejected_lines(parsed),
    )
    n_read = lines.count()
    n_loaded = saved["transactions"].count()
    n_rejected = saved["quarantine"].count()
    counts = (n_read, n_loaded, n_read - n_rejected - n_loaded, n_rejected)
    schema = "n_read bigint, n_loaded bigint, n_superseded bigint, n_rejected bigint"
    results.write("load_report", create_small_dataframe(spark, [counts], schema))
    return saved["transactions"]


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected export lines, each with its first validation error."""
    return rejected_lines(parse_lines(read_table(spark, data_dir, EXPORT_LINES)))


def map_events_to_transactions(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = EVENT_MAPPING
) -> DataFrame:
    """Map an external ``events`` table to the transaction schema, deriving the hour, weekday and session count."""
    return map_to_transactions(
        spark.read.parquet(table_path(data_dir, "events")), mapping
    ).drop("buyer_id")


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, out-of-range and valid values in the raw ledger and feed, before downstream processing."""
    ledger_report, feed_report = (
        validation_report(read_table(spark, data_dir, table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (LEDGER, FEED)
    )
    return ledger_report.unionByName(feed_report)


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected feed transactions into the stored ``ledger``, preserving existing labels."""
    ledger_table = upkeep.get_or_create_ledger(
        read_labelled_transactions(spark, data_dir),
        ResultFolder(spark, output_dir).path("ledger"),
    )
    upkeep.merge_feed(ledger_table, read_live_transactions(spark, data_dir))
    return ledger_table.read().drop(upkeep.DATE_COLUMN)


def apply_review_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored ``labels`` with analysts' verdicts, and report which are new, confirmed or flipped.

    Reviews with no matching transaction in the ledger or the feed are written to ``unknown_reviews``.
    """
    results = ResultFolder(spark, output_dir)
    labels = upkeep.get_or_create_labels(
        read_labelled_transactions(spark, data_dir),
        read_live_transactions(spark, data_dir),
        results.path("labels"),
    )
    results.write(
        "unknown_reviews",
        upkeep.apply_reviews(labels, read_table(spark, data_dir, REVIEWS)),
    )
    return upkeep.label_outcomes(labels.read())


def refresh_hourly_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored ``merchant_hours`` rollup with the feed, recomputing only the affected hours."""
    ledger = read_labelled_transactions(spark, data_dir)
    rollup = upkeep.get_or_create_rollup(
        ledger, ResultFolder(spark, output_dir).path("merchant_hours")
    )
    upkeep.refresh_rollup(rollup, ledger, read_live_transactions(spark, data_dir))
    return rollup.read().drop(upkeep.DATE_COLUMN)


def time_ordered_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the ledger's rows in time order. Writes the sorted rows to ``ordered_ledger``, along with a ``preview``."""
    results = ResultFolder(spark, output_dir)
    ordered = results.write(
        "ordered_ledger", add_time_order_index(read_table(spark, data_dir, LEDGER))
    )
    results.write(
        "preview",
        get_earliest_transactions(
            ordered.where(col("row_index") < PREVIEW_ROWS), PREVIEW_ROWS
        ),
    )
    return ordered.select("txn_id", "ts", "row_index")


def time_ordered_head(
    spark: SparkSession, data_dir: str, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the ledger's earliest ``n_rows`` transactions without a full sort."""
    return get_earliest_transactions(
        read_labelled_transactions(spark, data_dir).drop("memo"), n_rows
    )


def filter_by_class(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Return the transactions with the given label, by default the confirmed anomalies."""
    return read_labelled_transactions(spark, data_dir).where(col(LABEL) == label)


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed, assumed normal, and the ledger's confirmed anomalies into one labelled table."""
    anomalies = read_labelled_transactions(spark, data_dir).where(is_anomalous())
    return planting.union_with_labels(
        read_live_transactions(spark, data_dir), anomalies
    ).drop("memo")
