"""Incrementally update the stored ledger, labels and hourly rollup as corrections and review verdicts arrive.

The tables are partitioned by transaction date, and an update rewrites only the affected partitions. Updates are
idempotent because they write the final value of a row instead of applying a delta.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from ledgersift.functions.clock import calendar_date, truncate_to_hour, is_on_days
from ledgersift.functions.features import LABEL, is_labelled
from ledgersift.operators.joins import join_on_unique_key, join_materialized
from ledgersift.operators.series import hourly_rollup
from ledgersift.sources.schemas import TRANSACTION_TYPES
from ledgersift.sources.stored import CopyOnWriteTable
from ledgersift.workspace import materialize

DATE_COLUMN = "txn_date"
ROLLUP_KEYS = ("merchant_id", "hour_bucket")

_ROLLUP_INPUT_COLUMNS = ("txn_id", "ts", "merchant_id", "amount")


def with_partition_date(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the date column used to partition stored tables."""
    return df.withColumn(DATE_COLUMN, calendar_date(ts_col))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``txn_id``, assuming that redelivered records are exact duplicates.

    In batch mode, Spark drops duplicates both before and after the shuffle. In streaming mode it would shuffle them all
    to the task that holds the key's state, so each Arrow batch is deduplicated first.
    """
    prefiltered = (
        feed.mapInArrow(_deduplicate_batches, feed.schema) if feed.isStreaming else feed
    )
    return prefiltered.dropDuplicates(["txn_id"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["txn_id"].to_numpy(), return_index=True)[1])


def get_or_create_ledger(ledger: DataFrame, path: str) -> CopyOnWriteTable:
    """Return the ledger table at ``path``, creating it from ``ledger`` if it does not exist."""
    table = CopyOnWriteTable(ledger.sparkSession, path, ["txn_id"], DATE_COLUMN)
    if not table.exists():
        table.create(with_partition_date(ledger).withColumn("origin", lit("history")))
    return table


def merge_feed(ledger: CopyOnWriteTable, feed: DataFrame) -> None:
    """Upsert the feed by ``txn_id``, preserving existing labels. ``origin`` records which sources contain the id."""
    incoming = materialize(deduplicate_feed(feed.select(*TRANSACTION_TYPES, "memo")))
    existing = ledger.read().select("txn_id", DATE_COLUMN, LABEL, "origin")
    matched = materialize(
        join_on_unique_key(existing, incoming.select("txn_id"), "txn_id", "left_semi")
    )
    origin = when(col("origin").isin("history", "both"), "both").otherwise("feed")
    changes = with_partition_date(
        incoming.join(matched.drop(DATE_COLUMN), "txn_id", "left").withColumn(
            "origin", origin
        )
    )
    ledger.upsert(changes, obsolete=matched)


def get_or_create_rollup(ledger: DataFrame, path: str) -> CopyOnWriteTable:
    """Return the per-merchant hourly rollup at ``path``, creating it from ``ledger`` if it does not exist."""
    table = CopyOnWriteTable(ledger.sparkSession, path, ROLLUP_KEYS, DATE_COLUMN)
    if not table.exists():
        table.create(
            with_partition_date(hourly_rollup(ledger, ["merchant_id"]), "hour_bucket")
        )
    return table


def refresh_rollup(
    rollup: CopyOnWriteTable, ledger: DataFrame, feed: DataFrame
) -> None:
    """Recompute the merchant-hour buckets that the feed's transactions move into or out of.

    ``ledger`` holds the transactions that the rollup was built from. Earlier feeds are stored in ``applied_feed`` under
    the rollup's path. That table is updated last, so retrying an interrupted run recomputes the same buckets.
    """
    ledger = ledger.select(*_ROLLUP_INPUT_COLUMNS, LABEL)
    applied_feed = CopyOnWriteTable(
        rollup.spark, f"{rollup.path}/applied_feed", ["txn_id"], DATE_COLUMN
    )
    if not applied_feed.exists():
        applied_feed.create(with_partition_date(ledger.limit(0)))

    deduplicated = materialize(deduplicate_feed(feed.select(*_ROLLUP_INPUT_COLUMNS)))
    previous_feeds = applied_feed.read().drop(DATE_COLUMN).withColumn("_fed", lit(True))
    existing = ledger.withColumn("_fed", lit(False)).unionByName(previous_feeds)
    matched = materialize(
        join_on_unique_key(
            existing, deduplicated.select("txn_id"), "txn_id", "left_semi"
        )
    )
    incoming = materialize(
        deduplicated.join(
            matched.where("NOT _fed").select("txn_id", LABEL), "txn_id", "left"
        )
    )
    versions = incoming.unionByName(matched.drop("_fed"))
    affected_hours = materialize(
        with_partition_date(versions)
        .select("merchant_id", truncate_to_hour("ts").alias("hour_bucket"), DATE_COLUMN)
        .distinct()
    )
    affected_dates = [
        row[0] for row in affected_hours.select(DATE_COLUMN).distinct().collect()
    ]

    def filter_to_affected_hours(transactions: DataFrame) -> DataFrame:
        candidates = transactions.where(is_on_days("ts", affected_dates)).withColumn(
            "hour_bucket", truncate_to_hour("ts")
        )
        return join_materialized(
            candidates, affected_hours.drop(DATE_COLUMN), ROLLUP_KEYS, "left_semi"
        ).select(*ledger.columns)

    ledger_only = filter_to_affected_hours(ledger).join(
        applied_feed.read(), "txn_id", "left_anti"
    )
    unchanged = ledger_only.unionByName(
        filter_to_affected_hours(applied_feed.read())
    ).join(matched, "txn_id", "left_anti")
    recomputed = hourly_rollup(unchanged.unionByName(incoming), ["merchant_id"])
    rollup.upsert(
        with_partition_date(recomputed, "hour_bucket"), obsolete=affected_hours
    )
    applied_feed.upsert(
        with_partition_date(incoming),
        obsolete=with_partition_date(matched.where("_fed")),
    )


def verdict() -> Column:
    """Return a review's verdict as a struct, or null if undecided. Its maximum is the latest review, then the highest id."""
    return when(is_labelled(), struct("reviewed_at", "review_id", LABEL))


def get_or_create_labels(
    ledger: DataFrame, feed: DataFrame, path: str
) -> CopyOnWriteTable:
    """Return the label table at ``path``, creating it or inserting rows to cover every ledger and feed transaction."""
    table = CopyOnWriteTable(ledger.sparkSession, path, ["txn_id"], DATE_COLUMN)
    null_verdict = lit(None).cast(
        f"struct<reviewed_at: timestamp_ntz, review_id: bigint, {LABEL}: int>"
    )
    transactions = (
        ledger.select("txn_id", "ts", LABEL)
        .unionByName(feed.select("txn_id", "ts"), allowMissingColumns=True)
        .groupBy("txn_id")
        .agg(
            F.max(LABEL).alias("old_label"),
            null_verdict.alias("verdict"),
            calendar_date(F.min("ts")).alias(DATE_COLUMN),
        )
    )
    if table.exists():
        table.upsert(transactions.join(table.read(), "txn_id", "left_anti"))
    else:
        table.create(transactions)
    return table


def apply_reviews(labels: CopyOnWriteTable, reviews: DataFrame) -> DataFrame:
    """Upsert each verdict that is newer than the stored one, and return the reviews with no matching transaction."""
    reviewed = materialize(
        join_on_unique_key(
            labels.read(), materialize(_latest_verdicts(reviews)), "txn_id", "inner"
        )
    )
    latest_verdict = greatest("verdict", "_latest")
    changed = reviewed.where(~latest_verdict.eqNullSafe(col("verdict")))
    labels.upsert(changed.withColumn("verdict", latest_verdict).drop("_latest"))
    return join_materialized(
        reviews, reviewed.select("txn_id"), ["txn_id"], "left_anti"
    )


def label_outcomes(labels: DataFrame) -> DataFrame:
    """Return each transaction's old and current label, and the ``outcome``: unreviewed, labelled, confirmed or flipped."""
    old = col("old_label")
    new = col(f"verdict.{LABEL}")
    outcome = (
        when(new.isNull(), "unreviewed")
        .when(old.isNull(), "labelled")
        .when(old == new, "confirmed")
    )
    return labels.select(
        "txn_id",
        old,
        coalesce(new, old).alias(LABEL),
        "verdict.review_id",
        outcome.otherwise("flipped").alias("outcome"),
    )


def current_transactions(
    ledger: DataFrame, feed: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each transaction's latest values and label, as ``merge_feed`` and ``apply_reviews`` would store them."""
    incoming = deduplicate_feed(feed.select(*TRANSACTION_TYPES))
    existing = ledger.select(
        "txn_id", LABEL, struct(*TRANSACTION_TYPES).alias("_booked")
    )
    merged = existing.join(
        incoming.select("txn_id", struct(*TRANSACTION_TYPES).alias("_fed")),
        "txn_id",
        "full",
    )
    latest = merged.withColumn("_now", coalesce("_fed", "_booked"))
    reviewed = latest.join(_latest_verdicts(reviews), "txn_id", "left")
    return reviewed.select("_now.*", coalesce(f"_latest.{LABEL}", LABEL).alias(LABEL))


def _latest_verdicts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("txn_id").agg(F.max(verdict()).alias("_latest"))
