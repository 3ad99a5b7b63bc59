"""Filter documents by quality, using two base rules and boosted trees trained on text statistics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ledgersift.functions.draws import DEFAULT_SEED
from ledgersift.llm.boosting import TreeGrowthSettings, MonotoneBoostedTrees
from ledgersift.llm.ragged import RaggedArray
from ledgersift.llm.relations import sample_labels
from ledgersift.llm.text_statistics import (
    FEATURES,
    build_character_class_table,
    compute_text_counts,
    feature_matrix,
)
from ledgersift.llm.texts import annotate, annotation_column

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_SCHEMA = (
    "".join(f"{name} bigint, " for name in _COUNT_COLUMNS)
    + "base_failed boolean, kept boolean, quality_score double"
)


@dataclass(frozen=True)
class QualitySettings:
    """A text fails the base rules if it has fewer than ``min_words`` or more than ``max_repeat_percent`` in repeats.

    The trees are trained on at most ``max_training_rows`` labelled documents, sampled by a hash of the id. A text that
    passes the base rules is kept if it scores at least ``min_score``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = 0.5
    max_training_rows: int = 20_000
    growth: TreeGrowthSettings = TreeGrowthSettings()
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityFilter:
    """Combines the base rules with fitted trees. Without trees every text scores 1, so only the base rules apply."""

    trees: MonotoneBoostedTrees | None = None
    settings: QualitySettings = QualitySettings()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityFilter:
        """Train on ``docs`` whose ``quality`` in ``labels`` is 0 or 1. Trees are fitted only if both classes occur."""
        char_classes = build_character_class_table()

        def featurize(texts: RaggedArray) -> list:
            matrix = feature_matrix(compute_text_counts(texts, char_classes))
            return [
                RaggedArray.of_lengths(
                    matrix.ravel(), np.full(len(texts), len(FEATURES))
                ).to_binary()
            ]

        valid_labels = labels.select("doc_id", col("quality").cast("int")).where(
            "quality IN (0, 1)"
        )
        sample = broadcast(
            sample_labels(docs, valid_labels, settings.max_training_rows, settings.seed)
        )
        featurized = annotate(
            docs.select("doc_id", "text").join(sample, "doc_id"),
            featurize,
            "features binary",
        )
        deduplicated = featurized.groupBy("doc_id").agg(
            *(F.min(name).alias(name) for name in ("quality", "features"))
        )
        training_data = deduplicated.toArrow().sort_by("doc_id")

        targets = training_data["quality"].to_numpy()
        if len(np.unique(targets)) < 2:
            return cls(None, settings)
        features = RaggedArray.from_binary(
            training_data["features"], np.float64
        ).values.reshape(-1, len(FEATURES))
        return cls(
            MonotoneBoostedTrees.fit(
                features, targets, list(FEATURES.values()), settings.growth
            ),
            settings,
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add counts computed over the full ``text``, followed by ``base_failed``, ``kept`` and ``quality_score``.

        Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in any 8-word
        window that occurs more than once). All are 0 for a null or empty text, which fails the base rules. Rows are
        scored independently, so duplicate rows get identical results and empty input returns no rows.
        """
        return annotate(docs, self._verdicts(), _RESULT_SCHEMA)

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that ``judge`` marks as kept, unchanged."""
        return docs.where(
            annotation_column(docs, self._verdicts(), _RESULT_SCHEMA).kept
        )

    def _verdicts(self) -> Callable[[RaggedArray], list[np.ndarray]]:
        char_classes = build_character_class_table()
        trees = self.trees
        settings = self.settings

        def score_batch(texts: RaggedArray) -> list[np.ndarray]:
            counts = compute_text_counts(texts, char_classes)
            is_repetitive = (
                100 * counts["n_repeat_words"]
                > settings.max_repeat_percent * counts["n_words"]
            )
            failed = (counts["n_words"] < settings.min_words) | is_repetitive
            scores = (
                trees.probability(feature_matrix(counts))
                if trees
                else np.ones(len(texts))
            )
            return [
                *(counts[name] for name in _COUNT_COLUMNS),
                failed,
                ~failed & (scores >= settings.min_score),
                scores,
            ]

        return score_batch
