"""Train, save and apply an ensemble of a scaler, an isolation forest, a random forest and gradient-boosted trees."""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from ledgersift.functions.draws import DEFAULT_SEED
from ledgersift.functions.features import FEATURES, derived_features, is_complete
from ledgersift.functions.numeric import min_max_scale, number
from ledgersift.operators.classifiers import (
    DEFAULT_BOOSTING,
    DEFAULT_FOREST,
    BoostedTrees,
    BoostingSettings,
    ForestSettings,
    RandomForest,
)
from ledgersift.operators.isolation import (
    DEFAULT_ISOLATION,
    IsolationForest,
    IsolationSettings,
)
from ledgersift.operators.neighbours import NEIGHBOURS
from ledgersift.operators.oversampling import smote
from ledgersift.operators.sampling import TrainingSample
from ledgersift.operators.scaling import Scaler
from ledgersift.operators.scores import DEFAULT_BLEND, EnsembleBlend
from ledgersift.sources.files import CommitLog, HadoopPath
from ledgersift.sources.results import ResultFolder
from ledgersift.workspace import run_concurrently, create_small_dataframe

MODELS = ("isolation", "forest", "boosting")
SCORES = (*MODELS, "ensemble", "flag")

# Fraction of cores reserved for boosting's many short stages while the two forests train concurrently.
_BOOSTING_CORE_FRACTION = 0.375

_CALIBRATION_SCHEMA = """n_rows_available bigint, n_rows_used bigint, isolation_bounds array<double>,
    weights array<double>, outlier_threshold double, probability_threshold double, ensemble_threshold double"""


@dataclass(frozen=True)
class EnsembleSettings:
    """Training configuration for the ensemble.

    The random forest and boosted trees train on a seeded, stratified sample of at most ``max_training_rows`` labelled
    rows, taken before oversampling (None uses all rows). This limits training time and forest size. The limit does not
    apply to the scaler, the isolation forest or scoring.
    """

    isolation: IsolationSettings = DEFAULT_ISOLATION
    forest: ForestSettings = DEFAULT_FOREST
    boosting: BoostingSettings = DEFAULT_BOOSTING
    blend: EnsembleBlend = DEFAULT_BLEND
    smote_neighbours: int = NEIGHBOURS
    max_training_rows: int | None = 1_000_000
    seed: int = DEFAULT_SEED


DEFAULT_ENSEMBLE = EnsembleSettings()


@dataclass(frozen=True)
class Ensemble:
    """A fitted ensemble. A transaction's scores depend only on its own features, not on other rows in the batch."""

    scaler: Scaler
    isolation: IsolationForest
    isolation_bounds: tuple[float, float]
    forest: RandomForest
    boosting: BoostedTrees
    blend: EnsembleBlend
    n_rows_available: int
    n_rows_used: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: EnsembleSettings = DEFAULT_ENSEMBLE,
        holdout: DataFrame | None = None,
    ) -> Ensemble:
        """Train the three models concurrently on the output of ``select_trainable_rows``.

        ``train_df`` is read many times and should be materialized.

        The isolation forest is unsupervised, so it also trains on ``holdout`` if given. Its score is then scaled by the
        holdout's score range instead of the training set's. No other component uses the holdout.
        """
        scaler, seed = Scaler.fit(train_df), settings.seed
        scaled_df = scaler.transform(train_df)
        sample = TrainingSample.draw(scaled_df, settings.max_training_rows, seed)

        def fit_isolation() -> tuple[IsolationForest, tuple[float, float]]:
            input_df = (
                scaled_df
                if holdout is None
                else scaled_df.unionByName(scaler.transform(holdout))
            )
            forest = IsolationForest.fit(input_df, FEATURES, settings.isolation, seed)
            extremes_df = forest.possible_extremes(
                scaler.transform(train_df if holdout is None else holdout)
            )
            scores_df = extremes_df.select(forest.score().alias("score"))
            return forest, tuple(scores_df.agg(F.min("score"), F.max("score")).first())

        def fit_forest() -> RandomForest:
            balanced_df = smote(
                sample.rows,
                FEATURES,
                settings.smote_neighbours,
                seed,
                sizes=sample.used,
            )
            return RandomForest.fit(
                balanced_df,
                FEATURES,
                settings.forest,
                seed,
                1 - _BOOSTING_CORE_FRACTION,
            )

        def fit_gbt() -> BoostedTrees:
            return BoostedTrees.fit(
                sample.rows, FEATURES, settings.boosting, seed, _BOOSTING_CORE_FRACTION
            )

        gbt, forest, (isolation, bounds) = run_concurrently(
            train_df.sparkSession, fit_gbt, fit_forest, fit_isolation
        )
        return cls(
            scaler,
            isolation,
            bounds,
            forest,
            gbt,
            settings.blend,
            sum(sample.available),
            sum(sample.used),
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a ``save`` to ``path`` completed and all component tables still exist."""
        folder = ResultFolder(spark, path)
        return (
            all(map(folder.has, ("scaler", *MODELS, "calibration")))
            and not folder.read("calibration").isEmpty()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        """Load an ensemble written by ``save``."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"There is no completely saved ensemble at {path}")
        folder = ResultFolder(spark, path)
        (
            scaler,
            isolation,
            forest,
            gbt,
            (n_available, n_used, bounds, weights, *thresholds),
        ) = run_concurrently(
            spark,
            lambda: Scaler.from_frame(folder.read("scaler")),
            lambda: IsolationForest.from_frame(folder.read("isolation")),
            lambda: RandomForest.from_frame(folder.read("forest")),
            lambda: BoostedTrees.from_frame(folder.read("boosting")),
            lambda: folder.read("calibration").first(),
        )
        blend = EnsembleBlend(tuple(weights), *thresholds)
        return cls(
            scaler, isolation, tuple(bounds), forest, gbt, blend, n_available, n_used
        )

    def save(self, spark: SparkSession, path: str, **extra_tables: DataFrame) -> None:
        """Write each component and any ``extra_tables`` as tables under ``path``, overwriting any existing ensemble.

        The calibration table acts as a commit marker. It is truncated first and written last, so an interrupted save
        is never mistaken for a complete one.
        """
        folder = ResultFolder(spark, path)
        if folder.has("calibration"):
            folder.write(
                "calibration", create_small_dataframe(spark, [], _CALIBRATION_SCHEMA)
            )
        folder.write_all(
            **{
                name: getattr(self, name).to_frame(spark)
                for name in ("scaler", *MODELS)
            },
            **extra_tables,
        )
        calibration = (
            self.n_rows_available,
            self.n_rows_used,
            self.isolation_bounds,
            *astuple(self.blend),
        )
        folder.write(
            "calibration",
            create_small_dataframe(spark, [calibration], _CALIBRATION_SCHEMA),
        )

    def score_features(self, df: DataFrame) -> DataFrame:
        """Replace the unscaled features of complete rows with the three model scores, ``ensemble`` and ``flag``."""
        min_score, max_score = map(number, self.isolation_bounds)
        isolation_score = min_max_scale(
            least(greatest("isolation", min_score), max_score), min_score, max_score
        )
        scored_df = self.scaler.transform(df).withColumns(
            {model: getattr(self, model).score() for model in MODELS}
        )
        return self.blend.apply(
            scored_df.withColumn("isolation", isolation_score).drop(*FEATURES), MODELS
        )

    def score(self, transactions_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``txn_id``, ``passthrough_cols``, ``status`` and the scores for raw batch or streaming transactions.

        The status is 'scored', or 'incomplete' with null scores. Incomplete rows also pass through the models and have
        their scores set to null afterwards, so the input is read only once.
        """
        status = when(is_complete(), "scored").otherwise("incomplete")
        scored_df = self.score_features(
            transactions_df.withColumns({"status": status, **derived_features()})
        )
        masked_scores = (
            when(col("status") == "scored", col(name)).alias(name) for name in SCORES
        )
        return scored_df.select("txn_id", *passthrough_cols, "status", *masked_scores)


class ModelRegistry:
    """Registry of saved ensembles with one active version.

    Versions are never overwritten and activation is atomic, so operations can be interrupted safely.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._choices = CommitLog(HadoopPath(spark, path) / "_in_use")

    def add(self, ensemble: Ensemble) -> str:
        """Save an ensemble without activating it and return its generated name."""
        name = uuid.uuid4().hex
        ensemble.save(self._spark, f"{self._path}/{name}")
        return name

    def put_in_use(self, name: str) -> None:
        """Activate the named ensemble so that ``in_use`` returns it."""
        if not Ensemble.is_saved(self._spark, f"{self._path}/{name}"):
            raise FileNotFoundError(
                f"There is no completely saved ensemble {name} at {self._path}"
            )
        self._choices.commit(name)

    def in_use(self) -> Ensemble:
        """Load the most recently activated ensemble."""
        if (name := self._choices.latest()) is None:
            raise FileNotFoundError(f"No ensemble at {self._path} is in use")
        return Ensemble.load(self._spark, f"{self._path}/{name}")
