"""Jobs that prepare training data from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgersift.functions.draws import DEFAULT_SEED
from ledgersift.functions.features import FEATURES, LABEL, is_anomalous
from ledgersift.operators import oversampling, sampling
from ledgersift.operators.neighbours import APPROXIMATE_REACH, nearest_neighbours
from ledgersift.operators.scaling import (
    Scaler,
    select_complete_rows,
    unusable_rows,
    select_trainable_rows,
)
from ledgersift.operators.upkeep import deduplicate_feed
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import read_live_transactions, read_labelled_transactions


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the seven model features with the label.

    Rows that cannot be used for training are written to ``unusable_rows``, and counted by reason in ``unusable_counts``.
    """
    results = ResultFolder(spark, output_dir)
    ledger = read_labelled_transactions(spark, data_dir)
    rejected = results.write("unusable_rows", unusable_rows(ledger))
    results.write(
        "unusable_counts", rejected.groupBy("reason").agg(count("*").alias("n_rows"))
    )
    return select_trainable_rows(ledger)


def seeded_shuffle(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each ledger row a position in a random permutation that is deterministic for a given seed."""
    return sampling.shuffle(
        read_labelled_transactions(spark, data_dir).select("txn_id"), seed
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the labelled ledger 80/20 into training and test sets with the same anomaly rate."""
    return sampling.stratified_split(
        read_labelled_transactions(spark, data_dir).select("txn_id", LABEL), seed
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights that balance the rare anomalies against normal transactions in training."""
    return sampling.class_weights(read_labelled_transactions(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training rows and the feed's new rows with a scaler fitted on the training rows only."""
    training = select_trainable_rows(read_labelled_transactions(spark, data_dir))
    feed = deduplicate_feed(
        select_complete_rows(read_live_transactions(spark, data_dir))
    )
    combined = training.select(
        lit("train").alias("source"), "txn_id", *FEATURES
    ).unionByName(feed.withColumn("source", lit("new")))
    return Scaler.fit(training).transform(combined)


def anomaly_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known anomaly's five exact nearest neighbours among the anomalies, to look up similar cases."""
    return nearest_neighbours(
        _standardise_features(read_labelled_transactions(spark, data_dir)).where(
            is_anomalous()
        )
    )


def approx_anomaly_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known anomaly's five approximate nearest neighbours among the anomalies, trading recall for less shuffle."""
    anomalies = _standardise_features(
        read_labelled_transactions(spark, data_dir)
    ).where(is_anomalous())
    return nearest_neighbours(anomalies, reach=APPROXIMATE_REACH)


def smote(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Balance the standardised training rows with synthetic anomalies, each traceable to its two source rows."""
    ledger = read_labelled_transactions(spark, data_dir)
    return oversampling.smote(
        _standardise_features(ledger),
        seed=seed,
        last_id=ledger.agg(F.max("txn_id")).first()[0],
    )


def _standardise_features(ledger: DataFrame) -> DataFrame:
    training = select_trainable_rows(ledger)
    return Scaler.fit(training).transform(training)
