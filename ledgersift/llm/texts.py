"""Shared helpers for applying vectorised functions to a text column and for splitting and hashing text."""

from __future__ import annotations

import functools
import pickle
import sys
from collections.abc import Callable, Iterable, Sequence
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import DTypeLike
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.llm.ragged import RaggedArray, dictionary_encode

# Texts are processed in chunks of about this many bytes to bound worker memory and make good use of the CPU cache.
CHUNK_BYTES = 1 << 19

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few chunks, unless the session already sets a batch size.

    Spark's default suits narrow rows. With text, each task would hold several off-heap copies of a 64 MB batch.
    The setting is read at execution time, so it is not restored afterwards.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(8 * CHUNK_BYTES))


def annotation_column(
    docs: DataFrame, compute: Callable[[RaggedArray], Sequence], ddl: str
) -> Column:
    """Build a struct column with schema ``ddl`` by applying ``compute`` to ``text`` in an Arrow UDF.

    ``compute`` takes the UTF-8 bytes of a chunk of texts and returns one array per field. Only ``text`` is sent to
    Python, where nulls are treated as empty strings. Texts are never split or truncated.
    """
    use_small_batches(docs.sparkSession)
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.record_batch(list(compute(texts)), schema=schema).to_struct_array()

    return annotate_batches(sanitize_utf8())


def annotate(
    docs: DataFrame, compute: Callable[[RaggedArray], Sequence], ddl: str
) -> DataFrame:
    """Add the fields of an ``annotation_column`` as top-level columns.

    The ``inline`` generator prevents the optimizer from duplicating the UDF in downstream filters.
    """
    return docs.drop(*arrow_schema(ddl).names).select(
        "*", inline(array(annotation_column(docs, compute, ddl)))
    )


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[RaggedArray]:
    """Yield the texts of successive Arrow batches in chunks of bounded size."""
    for batch in batches:
        yield from RaggedArray.from_binary(batch).chunks(CHUNK_BYTES)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch into tables of about ``target_bytes``, counting a string or binary ``column`` plus 32 bytes per row."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        ends = np.cumsum(RaggedArray.from_binary(batch[column]).lengths + 32)
        while len(ends) and ends[-1] >= remaining_bytes:
            stop = np.searchsorted(ends, remaining_bytes) + 1
            yield pa.Table.from_batches([*buffer, batch[:stop]])
            buffer = []
            remaining_bytes = target_bytes
            batch = batch[stop:]
            ends = ends[stop:] - ends[stop - 1]
        if len(ends):
            buffer.append(batch)
            remaining_bytes -= ends[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even on an executor that cannot import the object's class."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def code_points(texts: RaggedArray) -> RaggedArray:
    """Decode UTF-8 texts into Unicode code points."""
    continuations = np.flatnonzero(texts.values >> 6 == 2)
    points = np.frombuffer(str(texts.values.data, "utf-8").encode("utf-32-le"), "<u4")
    return RaggedArray(
        points, texts.offsets - np.searchsorted(continuations, texts.offsets)
    )


class CharacterTable:
    """Lazy lookup table from code points to positive numbers. ``char_fn`` is called once per distinct character."""

    def __init__(
        self, char_fn: Callable[[str], int], dtype: DTypeLike = np.uint8
    ) -> None:
        self._describe, self._dtype = char_fn, dtype

    def __call__(self, points: np.ndarray) -> np.ndarray:
        cached = self._known.take(points)
        if cached.all():
            return cached
        for point in np.unique(points[cached == 0]):
            self._known[point] = self._describe(chr(point))
        return self._known.take(points)

    @functools.cached_property
    def _known(self) -> np.ndarray:
        return np.zeros(sys.maxunicode + 1, self._dtype)


def is_whitespace(characters: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace that separates words: space, and tab through carriage return."""
    return (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))


def split_words(texts: RaggedArray) -> tuple[RaggedArray, pa.Array]:
    """Split on whitespace and dictionary-encode the words, returning each text's codes and the distinct words."""
    in_word = ~is_whitespace(texts.values)
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[texts.offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    byte_indices = np.flatnonzero(in_word)
    starts = np.flatnonzero(is_word_start.take(byte_indices))
    codes, words = dictionary_encode(
        RaggedArray(
            texts.values.take(byte_indices), np.append(starts, len(byte_indices))
        ).to_binary()
    )
    return (
        RaggedArray(codes, np.searchsorted(byte_indices.take(starts), texts.offsets)),
        words,
    )


def word_fingerprints(texts: RaggedArray) -> RaggedArray:
    """Return 64-bit hashes of each text's words after lowercasing ASCII letters."""
    is_uppercase = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    codes, words = split_words(
        texts.with_values(texts.values + 32 * is_uppercase.view(np.uint8))
    )
    return codes.with_values(fingerprints(words).take(codes.values))


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
