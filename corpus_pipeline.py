"""Prepare raw documents for training: quality filtering, language filtering, near-deduplication and sequence packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. The first three filter rows and
leave all columns unchanged. The first stage drops null, empty and very short texts. Rows with nulls in other columns
are filtered on their text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.llm.jobs import read_corpus_table
from ledgersift.llm.language import LanguageIdentifier
from ledgersift.llm.near_duplicates import drop_near_duplicates
from ledgersift.llm.packing import pack_documents
from ledgersift.llm.quality import QualityFilter
from ledgersift.llm.token_counts import TokenCounter
from ledgersift.sources.results import ResultFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are rejected by a classifier trained on the ``labels`` table."""
    return QualityFilter.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text matches none of the languages learned from the corpus's ``lang`` labels."""
    return LanguageIdentifier.fit(docs).keep_accepted(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens per document and assign each document chunk a position in a training sequence."""
    return pack_documents(TokenCounter.fit(docs).count(docs.select("doc_id", "text")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to Parquet under the stage name and read back."""
    results = ResultFolder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = results.write(name, stage(spark, docs, sf_dir))
    return docs
