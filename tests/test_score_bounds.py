import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgersift.operators.isolation import IsolationForest, IsolationSettings


def test_possible_extremes_prunes_rows_and_preserves_score_bounds(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(19).normal(size=(20_000, 2)), columns=["x", "y"]
    )
    df = spark.createDataFrame(pdf.reset_index(names="txn_id"))
    forest = IsolationForest.fit(df, ["x", "y"], IsolationSettings(trees=40))
    missing_values_df = df.withColumn(
        "x", expr("CASE txn_id WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE x END")
    )

    def compute_score_bounds(features_df):
        return (
            features_df.select(forest.score().alias("score"))
            .agg(F.min("score"), F.max("score"))
            .first()
        )

    for input_df in (df, missing_values_df, df.limit(0)):
        candidates = forest.possible_extremes(input_df)
        assert (
            compute_score_bounds(candidates) == compute_score_bounds(input_df)
            and candidates.count() < len(pdf) / 2
        )
