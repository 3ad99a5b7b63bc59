"""Small synthetic test corpora, including edge cases and deliberately corrupted rows."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersift.workspace import create_small_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "Ünïcödé ǅ İ ß 漢字かな 🙂👩\u200d👩\u200d👧 e\u0301 a\u00a0b\u2003c\u0085d \x00\x1c\ufeff",
    "it's they're I'LL 'tis ''s we've'd  'm\n's",
    "before<|endoftext|> <|endoftext|><|endoftext|>'s after <|endoftext",
    "|> trailing spaces   ",
    "a" * 30_000,
    "same line\nsame line\n\n \nsame line\r\nsame line",
)


def generate_text(seed: int, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate sentences from a fixed vocabulary built from ``alphabet``."""
    vocab_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(600)
    ]
    words = random.Random(seed).choices(vocabulary, k=n_words)
    return "".join(
        word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions. IDs start at 0 unless ``ids`` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts)
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with output or intermediate columns, and one whose name needs quoting."""
    extra_columns = dict.fromkeys(
        (
            *names,
            "count",
            "n",
            "bucket",
            "block",
            "place",
            "_salt",
            "_mark",
            "_word",
            "a.b `c",
        )
    )
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts sorted by ``key``, with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()
