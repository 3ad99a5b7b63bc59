"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal rows.

A single scan samples rows for all trees, the trees are built in parallel, and scoring is a map over the rows. Model
size is bounded by the settings (a few megabytes at most by default), regardless of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from ledgersift.functions.draws import DEFAULT_SEED, SeededRandom
from ledgersift.functions.features import FEATURES
from ledgersift.operators.scores import CONTAMINATION
from ledgersift.operators.trees import TREE_SCHEMA, Tree, TreeModel
from ledgersift.workspace import repartition_and_group


@dataclass(frozen=True)
class IsolationSettings:
    """Hyperparameters: the number of trees, the sample size per tree, and the fraction of rows to flag."""

    trees: int = 200
    sample_size: int = 256
    contamination: float = CONTAMINATION


DEFAULT_ISOLATION = IsolationSettings()


def expected_path_length(n_rows: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


class IsolationForest(TreeModel):
    """Isolation forest model. Each leaf stores its path length, normalised by the expected path length."""

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: IsolationSettings = DEFAULT_ISOLATION,
        seed: int = DEFAULT_SEED,
        key: str = "txn_id",
    ) -> IsolationForest:
        """Fit each tree on its own sample, drawn without replacement from all rows. Labels are not used."""
        features, sample_size, n_rows = list(features), settings.sample_size, df.count()
        if not n_rows:
            raise ValueError(
                "An isolation forest needs at least one row with all its features"
            )

        def fit_tree(bucket: pa.Table) -> pa.Table:
            tree_no = bucket["tree_no"][0].as_py()
            rng = np.random.default_rng([seed, tree_no])
            sampled_rows = bucket.sort_by(key).take(
                rng.permutation(len(bucket))[:sample_size]
            )
            sample = np.column_stack(
                [sampled_rows[name].to_numpy() for name in features]
            ).astype(float)
            tree = _grow_tree(sample, rng)
            return pa.Table.from_pylist(
                [{"tree_no": tree_no, "features": features, **tree._asdict()}]
            )

        # Each sampling round splits the rows into random buckets of two to four times the sample size, one per tree.
        # A large table needs one round and discards most buckets; a small one repeats until every tree has a bucket.
        n_buckets = max(
            n_rows // (2 * max(sample_size, DEFAULT_ISOLATION.sample_size)), 1
        )
        sampling_round = explode(
            sequence(lit(0), lit((settings.trees - 1) // n_buckets))
        )
        bucketed_df = (
            df.select(key, *features, sampling_round.alias("_deal"))
            .withColumn(
                "tree_no",
                col("_deal") * n_buckets
                + SeededRandom(seed, key).below(col("_deal"), n_buckets),
            )
            .where(col("tree_no") < settings.trees)
        )
        return cls.from_frame(
            repartition_and_group(bucketed_df, "tree_no").applyInArrow(
                fit_tree, TREE_SCHEMA
            )
        )

    def score(self) -> Column:
        """Return the anomaly score in (0, 1]: close to 1 for outliers and 0.5 for an average path length."""
        return F.pow(2.0, -self.total() / len(self.trees))


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Build a tree from random splits on non-constant features, limited to the depth of a balanced tree."""
    max_depth = (len(sample) - 1).bit_length()
    expected_length = expected_path_length(len(sample))
    queue, nodes = [(sample, 0)], []
    while len(nodes) < len(queue):
        points, depth = queue[len(nodes)]
        low = points.min(axis=0, initial=np.inf)
        high = points.max(axis=0, initial=-np.inf)
        splittable_axes = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_axes):
            path_length = (
                (depth + expected_path_length(len(points))) / expected_length
                if expected_length
                else 1.0
            )
            nodes.append((0, 0.0, [len(nodes)] * 2, path_length))
            continue
        axis = splittable_axes[rng.integers(len(splittable_axes))]
        threshold = rng.uniform(low[axis], high[axis])
        nodes.append((axis, threshold, [len(queue), len(queue) + 1], 0.0))
        queue += [
            (points[points[:, axis] <= threshold], depth + 1),
            (points[points[:, axis] > threshold], depth + 1),
        ]
    return Tree(*(np.ravel(column) for column in zip(*nodes)))
