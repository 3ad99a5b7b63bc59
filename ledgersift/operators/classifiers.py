"""Supervised classifiers (random forest and gradient-boosted trees) trained with MLlib.

The trees are trained on binned features. Bin edges are computed here rather than by MLlib so that they account for
the minority class and do not depend on partitioning. MLlib then trains on every row. Models that are too large for
MLlib are trained with the same algorithm on row counts aggregated per cell (a combination of feature bins).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    lit,
    sequence,
    try_divide,
    when,
)

from ledgersift.functions.draws import DEFAULT_SEED
from ledgersift.functions.features import FEATURES, LABEL, is_anomalous
from ledgersift.operators.bagging import TreeParams, gini_importances, grow_forest
from ledgersift.operators.boosting import MAX_DEPTH, BoostingParams, boost
from ledgersift.operators.cells import child_places
from ledgersift.operators.quantiles import quantile_edges
from ledgersift.operators.ranking import ranking_quality_by_round
from ledgersift.operators.trees import Tree, TreeModel
from ledgersift.workspace import (
    make_unique_path,
    materialize,
    create_small_dataframe,
    repartition_across_cores,
)

DEFAULT_BINS = 256

# The model is shipped to every scoring task. At this limit it takes 400 MB.
MAX_MODEL_NODES = 10_000_000

# MLlib processes every (row, tree) pair at each depth. Its random forest also stores a sample count and a node ID per
# pair, which takes 1.2 GB at this limit. Larger models are trained on aggregated counts instead.
MAX_ROW_TREE_PAIRS = 150_000_000

_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 250_000

# Trees built since the last checkpoint are serialized with every task, so frequent checkpoints also speed up training.
_LEARNER_OPTIONS = {"labelCol": LABEL, "weightCol": "weight", "checkpointInterval": 4}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. By default, bootstrapped trees grow to MLlib's maximum depth.

    Requiring two distinct rows per child is roughly equivalent to requiring five bootstrap samples to split a node.
    """

    trees: int = 200
    max_depth: int = 30
    features_per_split: int = 2
    min_rows_per_child: int = 2
    bins: int = DEFAULT_BINS


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with log loss.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of features per split.
    """

    trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = DEFAULT_BINS


DEFAULT_FOREST = ForestSettings()
DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data, aggregated to a ``count`` per class and non-empty cell."""

    binning: Bucketizer
    cells: DataFrame
    normals: int
    anomalies: int

    @classmethod
    def of(
        cls, train_df: DataFrame, features: Sequence[str], n_bins: int
    ) -> BinnedRows:
        """Bin the features by per-class quantiles and count the rows in each cell.

        Each class contributes half of the bins, so the minority class gets the same resolution as the majority class.
        """
        edges = quantile_edges(train_df, features, [LABEL], n_bins // 2).collect()
        lower_edges = (
            {float(row.edge) for row in edges if row.column_name == name}
            for name in features
        )
        bucketizer = _build_bucketizer(
            features, [sorted(values)[1:] for values in lower_edges]
        )
        cells_df = materialize(
            bucketizer.transform(train_df)
            .groupBy(LABEL, *bucketizer.getOutputCols())
            .count()
        )

        has_null_feature = sum(
            col(name) for name in bucketizer.getOutputCols()
        ).isNull()
        class_counts = dict(
            cells_df.groupBy(when(~has_null_feature, col(LABEL))).sum("count").take(3)
        )
        if class_counts.keys() - {0, 1}:
            raise ValueError(
                "Training rows must be labelled 0 or 1 and must not have null features"
            )
        if len(class_counts) < 2:
            raise ValueError(
                f"Training needs both classes, but the rows per label are {class_counts}"
            )
        return cls(bucketizer, cells_df, class_counts[0], class_counts[1])

    def weighted(
        self, class_weights: tuple[float, float], core_fraction: float
    ) -> DataFrame:
        """Build the MLlib input, with one row per training row, weighted only by class.

        Exploding the counts gives a row order that depends only on the values, so MLlib's sampling is reproducible.
        """
        n_rows = self.normals + self.anomalies
        bin_cols = self.binning.getOutputCols()
        n_cores = math.ceil(
            self.cells.sparkSession.sparkContext.defaultParallelism * core_fraction
        )
        n_tasks = max(
            min(n_cores, math.ceil(n_rows / _FEWEST_ROWS_PER_TASK)),
            math.ceil(n_rows / _MOST_ROWS_PER_TASK),
        )
        exploded_df = (
            self.cells.withColumn("_copy", explode(sequence(lit(1), "count")))
            .repartition(n_tasks, LABEL, *bin_cols, "_copy")
            .sortWithinPartitions(LABEL, *bin_cols, "_copy")
            .withColumn(
                "weight",
                when(is_anomalous(), class_weights[1]).otherwise(class_weights[0]),
            )
        )
        # VectorAssembler would mark the Bucketizer's output as categorical, and the trees would ignore the bin order.
        return materialize(
            exploded_df.select(
                array_to_vector(array(*bin_cols)).alias("features"), LABEL, "weight"
            )
        )

    def trees_of(self, model: MLWritable, leaf_value: Column) -> list[Tree]:
        """Extract the trees from a model's saved MLlib format, converting bin thresholds to feature values."""
        _check_model_size(model.totalNumNodes)
        spark = self.cells.sparkSession
        model_path = make_unique_path(spark, "mllib-model")
        model.save(model_path)
        is_leaf = col("leftChild") < 0
        raw_nodes_df = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        nodes_df = raw_nodes_df.select(
            "treeID",
            "id",
            when(is_leaf, 0).otherwise(col("split.featureIndex")).alias("axis"),
            when(is_leaf, 0)
            .otherwise(floor(get("split.leftCategoriesOrThreshold", 0)) + 1)
            .alias("right_bin"),
            *(
                when(is_leaf, col("id")).otherwise(col(side)).alias(side)
                for side in ("leftChild", "rightChild")
            ),
            leaf_value.alias("value"),
        )
        thresholds = self._cuts_below(model.getMaxBins())
        return [
            Tree(
                axis=tree["axis"].to_numpy(np.int64),
                cut=thresholds[tree["axis"], tree["right_bin"]],
                children=tree[["leftChild", "rightChild"]].to_numpy(np.int64).ravel(),
                value=tree["value"].to_numpy(),
            )
            for _, tree in nodes_df.toArrow()
            .to_pandas()
            .sort_values("id")
            .groupby("treeID")
        ]

    def bagged(
        self, class_weights: tuple[float, float], settings: ForestSettings, seed: int
    ) -> tuple[tuple[Tree, ...], tuple[float, ...]]:
        """Train a random forest directly on the aggregated counts and return its trees and feature importances."""
        bin_cols = self.binning.getOutputCols()
        limits = (
            settings.max_depth,
            settings.features_per_split,
            settings.min_rows_per_child,
        )
        params = TreeParams(bin_cols, settings.bins, *limits, class_weights, seed)
        trees_rdd = grow_forest(params, self.cells, settings.trees).cache()
        try:
            _check_model_size(trees_rdd.values().map(len).sum())
            node_arrays = [nodes for _, nodes in sorted(trees_rdd.collect())]
        finally:
            trees_rdd.unpersist()
        return self._flattened(node_arrays, settings.bins), tuple(
            gini_importances(node_arrays, len(bin_cols)).tolist()
        )

    def boosted(
        self,
        class_weights: tuple[float, float],
        features_per_split: int,
        settings: BoostingSettings,
        seed: int,
    ) -> tuple[Tree, ...]:
        """Train gradient-boosted trees directly on the aggregated counts."""
        hyperparams = (
            settings.max_depth,
            features_per_split,
            settings.learning_rate,
            settings.row_share,
        )
        params = BoostingParams(
            self.binning.getOutputCols(),
            settings.bins,
            *hyperparams,
            class_weights,
            seed,
        )
        node_arrays = boost(params, self.cells, settings.trees)
        _check_model_size(sum(map(len, node_arrays)))
        return self._flattened(node_arrays, settings.bins)

    def _flattened(
        self, node_arrays: Sequence[np.ndarray], n_bins: int
    ) -> tuple[Tree, ...]:
        thresholds = self._cuts_below(n_bins)
        return tuple(
            Tree(
                axis=nodes["axis"].copy(),
                cut=thresholds[nodes["axis"], nodes["right_bin"]],
                children=child_places(nodes).ravel(),
                value=nodes["value"].copy(),
            )
            for nodes in node_arrays
        )

    def _cuts_below(self, n_bins: int) -> np.ndarray:
        """Return the split threshold for each feature and bin: the largest value below the bin's lower edge."""
        return np.nextafter(
            [np.resize(splits, n_bins + 1) for splits in self.binning.getSplitsArray()],
            -np.inf,
        )


@dataclass(frozen=True, eq=False)
class RandomForest(TreeModel):
    """Random forest whose leaves store their fraction of anomalies. ``importances`` follows the feature order."""

    importances: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: ForestSettings = DEFAULT_FOREST,
        seed: int = DEFAULT_SEED,
        core_fraction: float = 1.0,
    ) -> RandomForest:
        """Train a random forest with balanced class weights."""
        binned = BinnedRows.of(train_df, features, settings.bins)
        n_rows = binned.normals + binned.anomalies
        class_weights = (n_rows / (2 * binned.normals), n_rows / (2 * binned.anomalies))
        if n_rows * settings.trees > MAX_ROW_TREE_PAIRS:
            return cls(tuple(features), *binned.bagged(class_weights, settings, seed))
        model = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.bins,
            featureSubsetStrategy=str(settings.features_per_split),
            minInstancesPerNode=settings.min_rows_per_child,
            cacheNodeIds=True,
            seed=seed,
            **_LEARNER_OPTIONS,
        ).fit(binned.weighted(class_weights, core_fraction))
        normal = col("impurityStats")[0]
        anomalous = col("impurityStats")[1]
        trees = binned.trees_of(
            model, coalesce(try_divide(anomalous, normal + anomalous), lit(0.0))
        )
        return cls(
            tuple(features),
            tuple(trees),
            tuple(model.featureImportances.toArray().tolist()),
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> RandomForest:
        """Deserialize a forest and its feature importances from a DataFrame with one row per tree."""
        return replace(
            super().from_frame(df),
            importances=tuple(df.select("importances").first()[0]),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest to one row per tree, repeating the forest-level importances on every row."""
        return (
            super()
            .to_frame(spark)
            .withColumn("importances", lit(list(self.importances)))
        )

    def score(self) -> Column:
        """Return the predicted anomaly probability."""
        return self.total() / len(self.trees)

    def importance_ranking(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalized Gini importance, with its ascending rank in ``sort_no``."""
        ranked = sorted(zip(self.importances, self.features, strict=True))
        rows = [
            (feature, importance, rank)
            for rank, (importance, feature) in enumerate(ranked, 1)
        ]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, sort_no int"
        )


class BoostedTrees(TreeModel):
    """Gradient-boosted trees whose leaf values sum to half the log-odds of an anomaly."""

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: BoostingSettings = DEFAULT_BOOSTING,
        seed: int = DEFAULT_SEED,
        core_fraction: float = 1.0,
    ) -> BoostedTrees:
        """Train boosted trees, weighting anomalies by the ratio of normal to anomalous rows."""
        binned = BinnedRows.of(train_df, features, settings.bins)
        class_weights = (1.0, binned.normals / binned.anomalies)
        features_per_split = max(int(settings.feature_share * len(features)), 1)
        exceeds_mllib_limit = (
            binned.normals + binned.anomalies
        ) * settings.trees > MAX_ROW_TREE_PAIRS
        if exceeds_mllib_limit and 0 < settings.max_depth <= MAX_DEPTH:
            return cls(
                tuple(features),
                binned.boosted(class_weights, features_per_split, settings, seed),
            )
        model = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.bins,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(features_per_split),
            seed=seed,
            **_LEARNER_OPTIONS,
        ).fit(binned.weighted(class_weights, core_fraction))
        weighted_trees = zip(
            binned.trees_of(model, col("prediction")), model.treeWeights, strict=True
        )
        return cls(
            tuple(features),
            tuple(
                tree._replace(value=weight * tree.value)
                for tree, weight in weighted_trees
            ),
        )

    def score(self) -> Column:
        """Return the predicted anomaly probability."""
        return 1 / (1 + exp(-2 * self.total()))

    def learning_curve(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ranking metrics for each group of ``df`` after every boosting round (``round_no``).

        Rows on the same side of every split threshold are aggregated first, so they traverse the trees only once.
        """
        axes, splits = (
            np.concatenate([getattr(tree, name) for tree in self.trees])
            for name in ("axis", "cut")
        )
        thresholds = (
            splits[(axes == index) & np.isfinite(splits)]
            for index in range(len(self.features))
        )
        bucketizer = _build_bucketizer(
            self.features,
            [np.nextafter(np.unique(x), np.inf).tolist() for x in thresholds],
        )
        grouped = bucketizer.transform(df).groupBy(
            *keys, LABEL, *bucketizer.getOutputCols()
        )
        cells_df = grouped.agg(
            count("*").alias("count"),
            *(F.min(name).alias(name) for name in self.features),
        )
        eval_df = materialize(repartition_across_cores(cells_df, *self.features))
        return ranking_quality_by_round(
            eval_df, keys, self.running_totals(), weight=col("count")
        )


def _check_model_size(n_nodes: int) -> None:
    if n_nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"A model of {n_nodes} nodes is too large to apply; train on fewer rows"
        )


def _build_bucketizer(
    features: Sequence[str], inner_edges: Sequence[Sequence[float]]
) -> Bucketizer:
    """Build a ``Bucketizer``. It requires at least two bins, so a feature with no edges gets an arbitrary one."""
    return Bucketizer(
        splitsArray=[[-math.inf, *(edges or [0.0]), math.inf] for edges in inner_edges],
        inputCols=list(features),
        outputCols=[f"_bin_{name}" for name in features],
    )
