"""Jobs that run each corpus operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from ledgersift.llm import bpe, packing, top_k, warc
from ledgersift.llm.capture_index import build_capture_index
from ledgersift.llm.cross_entropy import cross_entropy_difference
from ledgersift.llm.language import LanguageIdentifier
from ledgersift.llm.licenses import scan_licenses
from ledgersift.llm.near_duplicates import DuplicateSettings, find_duplicate_classes
from ledgersift.llm.quality import QualityFilter
from ledgersift.llm.token_counts import TokenCounter
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import table_path
from ledgersift.workspace import repartition_if_underpartitioned


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(folder, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underpartitioned(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding 20% out of training so that accuracy can be measured."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    identifier = LanguageIdentifier.fit(
        read_corpus_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = identifier.identify(_read_texts(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares, with the matched sentence identifiers as evidence."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    token_limit: int = 1024,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag documents with more than ``token_limit`` tokens."""
    texts = _read_texts(spark, data_dir)
    counts = TokenCounter.fit(texts, tokenizer_path).count(texts)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > token_limit).alias("over_limit"),
    )


def document_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled high quality and not toxic as the target."""
    target = read_corpus_table(spark, data_dir, "labels").where(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return cross_entropy_difference(_read_texts(spark, data_dir), target)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all document tokens into training sequences of 512 to 8,192 tokens."""
    texts = _read_texts(spark, data_dir)
    return packing.pack_documents(TokenCounter.fit(texts, tokenizer_path).count(texts))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in a new directory, read them back and list their captures in index order."""
    archive_dir = archive_dir or ResultFolder(spark).path("archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    index = build_capture_index(warc.read_archives(spark, archive_dir))
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(
        *record_columns, "url_key", "captured_at", "capture_no", "index_position"
    )


def document_encodings(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_and_verify(_read_texts(spark, data_dir), tokenizer_path)
    digests = (
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and classify every document with the base rules and trees trained on the labels."""
    texts = _read_texts(spark, data_dir)
    return (
        QualityFilter.fit(texts, read_corpus_table(spark, data_dir, "labels"))
        .judge(texts)
        .drop("text")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """For each vector whose id is divisible by ``query_every``, find the top five inner products among all vectors."""
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.top_inner_products(
        vectors.where(col("vec_id") % query_every == 0), vectors
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_duplicate_classes(
        _read_texts(spark, data_dir), DuplicateSettings(shingle_words=shingle_words)
    )
