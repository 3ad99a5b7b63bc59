"""Feature drift metrics that compare new data with the training distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from ledgersift.functions.features import FEATURES
from ledgersift.operators.ranking import score_points, sweep
from ledgersift.workspace import create_small_dataframe


def feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return both datasets' counts and means, the exact Kolmogorov-Smirnov distance and ``n_outside`` per feature.

    ``n_outside`` counts the new rows outside the training range. It and the KS distance are null if either dataset is
    empty. Both are computed in one threshold sweep that treats new rows as positives and training rows as negatives.
    """
    combined_df = train_df.select(*features, lit(0).alias("is_new")).union(
        new_df.select(*features, lit(1))
    )
    cast_df = combined_df.select(
        "is_new", *(col(name).cast("double") for name in features)
    )
    points = score_points(
        cast_df.unpivot("is_new", list(features), "feature", "value"),
        ["feature"],
        "value",
        "is_new",
    )

    n_train = F.sum("_alarms")
    n_new = F.sum("_hits")
    value = col("threshold")
    is_out_of_range = (col("fp") == 0) | (col("tn") + col("_alarms") == 0)
    metrics = {
        "n_train": n_train,
        "n_new": n_new,
        "train_mean": try_divide(F.sum(value * col("_alarms")), n_train),
        "new_mean": try_divide(F.sum(value * col("_hits")), n_new),
        "ks_distance": F.max(
            F.abs(try_divide("fn", "n_anomalies") - try_divide("tn", "n_normals"))
        ),
        "n_outside": when(
            (n_train > 0) & (n_new > 0),
            F.sum(when(is_out_of_range, col("_hits")).otherwise(0)),
        ),
    }
    drift_df = (
        sweep(points, ["feature"])
        .groupBy("feature")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    feature_names_df = create_small_dataframe(
        train_df.sparkSession, [[name] for name in features], "feature string"
    )
    return feature_names_df.join(drift_df, "feature", "left").fillna(
        {"n_train": 0, "n_new": 0}
    )
