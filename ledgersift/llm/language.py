"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored slot by slot, one bit
per language, so a few probes return all languages that contain an n-gram. The prediction is the language with the most
hits over a text, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    greatest,
    least,
    lit,
    median,
    size,
    sort_array,
)

from ledgersift.functions.draws import DEFAULT_SEED, SeededRandom
from ledgersift.llm.ragged import RaggedArray
from ledgersift.llm.texts import (
    CharacterTable,
    annotate,
    annotation_column,
    code_points,
    splitmix64_mix,
    share,
    iter_text_chunks,
    sanitize_utf8,
)
from ledgersift.workspace import (
    run_concurrently,
    materialize,
    create_small_dataframe,
    repartition_across_cores,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"
_WINDOW_SIZE = 1 << 16
_HOLDOUT_FRACTION = 0.2
# Cap the worst holdout score, or a sample of duplicates would give a threshold that tolerates no unseen words.
_MAX_HOLDOUT_SCORE = 0.95
_WORD_SEPARATOR = ord(" ")
# Flag bit for combining marks in case-folded text. They are part of a word but do not count as letters.
_MARK = 1 << 21


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for training filters on at most ``max_documents`` labelled documents per language, sampled by id hash.

    A language's filter holds n-grams with a relative frequency of at least ``1 / capacity``, so at most ``capacity`` of
    them. That frequency must also be at least ``min_relative_use`` times the n-gram's highest frequency in any
    language, which filters out quotations and mislabelled documents.

    Languages with the same alphabet share many n-grams, so each threshold is calibrated on a 20% holdout, scored with
    filters trained on the rest. A text is accepted if its n-gram miss rate is at most ``max_relative_misses`` times the
    worst in the holdout, and it scores at least ``min_relative_score`` times the holdout median, which is robust to
    noise in the sample. ``min_score`` is the lower bound on thresholds and the fallback if there is no holdout.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    max_documents: int = 1000
    capacity: int = 1 << 17
    min_relative_use: float = 0.05
    slot_bits: int = 20
    probes: int = 3
    min_score: float = 0.3
    min_relative_score: float = 0.6
    max_relative_misses: float = 3.0
    seed: int = DEFAULT_SEED

    def slots(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the n-grams' slot indices for each multiply-shift hash function."""
        for multiplier in (
            splitmix64_mix(np.arange(1, self.probes + 1, dtype=np.uint64)) | 1
        ):
            yield (ngrams * multiplier >> 64 - self.slot_bits).view(np.int64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier that applies fitted Bloom filters to a DataFrame."""

    filters: BitSlicedFilters

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns. Rows with a null ``lang`` are ignored."""
        languages, sample = _sample_training_docs(docs, settings)
        sample = materialize(sample)
        filters, thresholds = run_concurrently(
            docs.sparkSession,
            lambda: _fit_filters(languages, sample, settings),
            lambda: _calibrate_thresholds(languages, sample, settings),
        )
        return cls(replace(filters, thresholds=thresholds))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``accepted`` columns, computed only from the full ``text``.

        The score is the fraction of the text's n-grams in the language's filter; ties go to the more common language.
        A text that is null or has no letters is ``und``, scores 0 and is not accepted. If no language was learned,
        every text is ``und`` and any text with a letter is accepted. Rows are processed independently, so duplicate
        rows get the same result and empty input returns no rows.
        """
        shared_filters = share(docs.sparkSession, self.filters)
        return annotate(
            docs, lambda texts: shared_filters.value.predict(texts), _PREDICTION_SCHEMA
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that ``identify`` accepts, leaving the columns unchanged."""
        shared_filters = share(docs.sparkSession, self.filters)
        return docs.where(
            annotation_column(
                docs,
                lambda texts: shared_filters.value.predict(texts),
                _PREDICTION_SCHEMA,
            )["accepted"]
        )


@dataclass(frozen=True, eq=False)
class BitSlicedFilters:
    """Bloom filters, most common language first. Bit ``i`` of ``slices[j, slot]`` belongs to language ``8j + i``."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    thresholds: np.ndarray
    settings: LanguageSettings
    fold: CharacterTable

    def predict(self, texts: RaggedArray) -> list:
        """Return each text's predicted language, its score, and whether it is accepted."""
        chars = _normalize_texts(texts, self.fold)
        has_letter = (
            chars.reduce((chars.values != _WORD_SEPARATOR) & (chars.values < _MARK)) > 0
        )
        if not self.languages:
            return [[UNDETERMINED] * len(chars), np.zeros(len(chars)), has_letter]
        orders = self.settings.orders
        hits = sum(
            self._popcounts(ngrams, text_ids, len(chars))
            for ngrams, text_ids in _hash_ngrams(chars, orders)
        )
        totals = sum(np.maximum(chars.lengths - order + 1, 0) for order in orders)

        fp_rates = self.false_positive_rates
        hit_rates = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, np.finfo(float).tiny
        )
        hit_rates = hit_rates.clip(0, 1) * has_letter[:, None]
        best_indices = hit_rates.argmax(axis=1)
        scores = hit_rates.max(axis=1)
        labels = np.array([*self.languages, UNDETERMINED], object)[
            np.where(has_letter, best_indices, -1)
        ]
        return [
            labels,
            scores,
            has_letter & (scores >= self.thresholds.take(best_indices)),
        ]

    def _popcounts(
        self, ngrams: np.ndarray, text_ids: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """For each text and language, count the n-grams whose mask has that language's bit set."""
        slots = list(self.settings.slots(ngrams))
        counts = []
        for plane_index, plane in enumerate(self.slices):
            width = min(8, len(self.languages) - 8 * plane_index)
            masks = functools.reduce(np.bitwise_and, map(plane.take, slots))
            histogram = np.bincount(
                text_ids << width | masks, minlength=n_texts + 1 << width
            ).reshape(n_texts + 1, -1)
            counts.append(
                histogram[:-1]
                @ (np.arange(1 << width)[:, None] >> np.arange(width) & 1)
            )
        return np.hstack(counts)


def _fit_filters(
    languages: tuple[str, ...], sample: DataFrame, settings: LanguageSettings
) -> BitSlicedFilters:
    """Fit Bloom filters on a sample, leaving the thresholds at zero."""
    slices = _build_bit_slices(
        _frequent_ngrams(sample, settings), len(languages), settings
    )
    fill_ratios = np.array(
        [
            np.mean(slices[lang_id // 8] >> lang_id % 8 & 1)
            for lang_id in range(len(languages))
        ]
    )
    return BitSlicedFilters(
        languages,
        slices,
        fill_ratios**settings.probes,
        np.zeros(len(languages)),
        settings,
        _build_case_fold_table(),
    )


def _calibrate_thresholds(
    languages: tuple[str, ...], sample: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    """Compute each language's acceptance threshold from its correctly classified holdout documents."""
    identifier = LanguageIdentifier(
        _fit_filters(languages, sample.where("NOT held_out"), settings)
    )
    correct_predictions = identifier.identify(sample.where("held_out")).where(
        "accepted AND lang_pred = lang"
    )
    median_bound = settings.min_relative_score * median("score")
    miss_rate_bound = 1 - settings.max_relative_misses * (
        1 - least(F.min("score"), lit(_MAX_HOLDOUT_SCORE))
    )
    thresholds = dict(
        correct_predictions.groupBy("lang")
        .agg(greatest(median_bound, miss_rate_bound))
        .collect()
    )
    return np.maximum(
        [thresholds.get(lang, 0.0) for lang in languages], settings.min_score
    )


def _build_case_fold_table() -> CharacterTable:
    def fold_case(character: str) -> int:
        if character.isalpha():
            return ord(character.lower()[0])
        return (
            ord(character) | _MARK
            if unicodedata.category(character).startswith("M")
            else _WORD_SEPARATOR
        )

    return CharacterTable(fold_case, np.uint32)


def _normalize_texts(texts: RaggedArray, fold_table: CharacterTable) -> RaggedArray:
    """Lowercase each text and leave a single separator before, between and after its words."""
    padded = code_points(
        RaggedArray.from_binary(
            pc.binary_join_element_wise(b" ", texts.to_binary(), b" ", b"")
        )
    )
    folded = fold_table(padded.values)
    keep_mask = folded != _WORD_SEPARATOR
    keep_mask[1:] |= folded[:-1] != _WORD_SEPARATOR
    keep_mask[padded.offsets[:-1]] = True
    return padded.with_values(folded).where(keep_mask)


def _hash_ngrams(
    chars: RaggedArray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and text indices per window. N-grams that cross a text boundary get index ``len(chars)``."""
    for start in range(0, len(chars.values), _WINDOW_SIZE):
        values = chars.values[start : start + _WINDOW_SIZE + max(orders) - 1]
        text_ids = RaggedArray(
            values, (chars.offsets - start).clip(0, len(values))
        ).owners
        hashes = np.zeros(len(values), np.uint64)
        for order in range(1, max(orders) + 1):
            end_chars = values[order - 1 :][:_WINDOW_SIZE]
            end_text_ids = text_ids[order - 1 :][:_WINDOW_SIZE]
            hashes = (hashes[: len(end_chars)] + end_chars) * 0x9E3779B97F4A7C15
            if order in orders:
                yield hashes, np.where(
                    text_ids[: len(end_chars)] == end_text_ids, end_text_ids, len(chars)
                )


def _sample_training_docs(
    docs: DataFrame, settings: LanguageSettings
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages, most common first, and a stratified sample of ``(number, lang, held_out, text)`` rows.

    Each language is downsampled to about twice its quota, then its lowest random draws are selected without reading text.
    """
    draw = (
        SeededRandom(settings.seed, "doc_id").uniform("language sample").alias("draw")
    )
    labelled = docs.select(col("lang").cast("string"), draw, "text").where(
        "lang IS NOT NULL"
    )
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    rates = [
        (lang, lang_id, (2 * settings.max_documents + 100) / counts[lang])
        for lang_id, lang in enumerate(counts)
    ]
    rates_df = broadcast(
        create_small_dataframe(
            docs.sparkSession, rates, "lang string, number int, rate double"
        )
    )
    downsampled = labelled.join(rates_df, "lang").where("draw < rate")
    lowest_draws = F.slice(sort_array(collect_list("draw")), 1, settings.max_documents)
    train_cutoff = element_at(
        lowest_draws, ceil(size(lowest_draws) * (1 - _HOLDOUT_FRACTION)).cast("int")
    )
    cutoffs = downsampled.groupBy("number").agg(
        array_max(lowest_draws).alias("cutoff"), train_cutoff.alias("last_taught")
    )
    sample = repartition_across_cores(
        downsampled.join(broadcast(cutoffs), "number").where("draw <= cutoff"), "draw"
    )
    held_out = (col("draw") > col("last_taught")).alias("held_out")
    return tuple(counts), sample.select(
        "number", "lang", held_out, sanitize_utf8().alias("text")
    )


def _frequent_ngrams(sample: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Return ``(number, ngram)`` rows for the n-grams that meet the frequency thresholds in each language."""
    fold_table = _build_case_fold_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_id in batch["number"].unique():
                for texts in iter_text_chunks(
                    [batch["text"].filter(pc.equal(batch["number"], lang_id))]
                ):
                    windows = _hash_ngrams(
                        _normalize_texts(texts, fold_table), settings.orders
                    )
                    valid_ngrams = np.concatenate(
                        [ngrams[text_ids < len(texts)] for ngrams, text_ids in windows]
                    )
                    ngrams, counts = np.unique(
                        valid_ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "number": pa.repeat(lang_id, len(ngrams)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = sample.mapInArrow(
        count_ngrams, "number int, ngram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("number", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = broadcast(counts.groupBy("number").agg(F.sum("n").alias("total")))
    frequency = col("n") / col("total")
    frequent = counts.join(totals, "number").where(frequency >= 1 / settings.capacity)
    normalized = frequent.withColumn(
        "relative_use", frequency / F.max(frequency).over(Window.partitionBy("ngram"))
    )
    return normalized.where(col("relative_use") >= settings.min_relative_use).select(
        "number", "ngram"
    )


def _build_bit_slices(
    ngrams: DataFrame, n_languages: int, settings: LanguageSettings
) -> np.ndarray:
    """Set the filter bits for all n-grams. Spark ORs them per 64-bit word, so only the filters reach the driver."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane_index, lang_bit = np.divmod(
                batch["number"].to_numpy().astype(np.int64), 8
            )
            for slots in settings.slots(batch["ngram"].to_numpy().view(np.uint64)):
                word_index, bit_index = np.divmod(
                    8 * ((plane_index << settings.slot_bits) + slots) + lang_bit, 64
                )
                yield pa.record_batch({"word": word_index, "bits": 1 << bit_index})

    bit_masks = ngrams.mapInArrow(compute_bit_masks, "word bigint, bits bigint")
    merged = bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    slices = np.zeros((math.ceil(n_languages / 8), 1 << settings.slot_bits), np.uint8)
    slices.reshape(-1).view("<i8")[merged["word"].to_numpy()] = merged[
        "bits"
    ].to_numpy()
    return slices
