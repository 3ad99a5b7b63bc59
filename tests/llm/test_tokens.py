import hashlib
import json
import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rpad, unhex
from tokenizers import Tokenizer

from ledgersift.llm import bpe, jobs
from ledgersift.llm.pretokens import PieceCache, PreTokenizer, read_tokenizer
from ledgersift.llm.ragged import RaggedArray
from ledgersift.llm.texts import BATCH_BYTES_CONFIG_KEY, use_small_batches
from ledgersift.llm.token_counts import (
    TokenCountTable,
    TokenCounter,
    find_frequent_pieces,
)
from ledgersift.workspace import materialize, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import configured, get_physical_plan, query

TEXT_FRAGMENTS = [
    *"aZé漢 \n\t\u00a0\u3000'1٣!.=",
    "s",
    "re",
    "ll",
    "ve",
    "d",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 200_000),
    generate_text(2, 50),
    generate_text(2, 50),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(json.dumps(read_tokenizer()))


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(read_tokenizer())


def compute_expected_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_texts(codec, texts):
    return [
        row.tolist()
        for row in codec.encode(RaggedArray.from_binary(pa.array(texts, pa.string())))
    ]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(codec, library, texts):
    assert encode_texts(codec, texts) == compute_expected_token_ids(library, texts)


def test_concatenated_tokens_are_split_by_bpe_merge_rules(codec, library):
    sampled_ids = np.random.default_rng(0).integers(0, 50_256, (4000, 4)).tolist()
    texts = [library.decode(ids).replace(" ", "") for ids in sampled_ids]
    texts += [character * n for character in "a0=-. \n" for n in range(70)]
    assert encode_texts(codec, texts) == compute_expected_token_ids(library, texts)


def test_encode_decode_round_trips_edge_case_and_long_texts(spark, library):
    docs = with_conflicting_columns(documents(spark, TEXTS), "token_ids", "decoded")
    rows = collect_sorted_by_id(bpe.decode(bpe.encode(docs)))
    assert [row["token_ids"] for row in rows] == compute_expected_token_ids(
        library, TEXTS
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in TEXTS]
    assert sorted(rows[0]) == sorted(docs.columns) and rows[0]["count"] == "extra"


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(spark, library):
    truncated_ids = library.encode("🙂 漢").ids[:-1][1:]
    token_id_lists = [None, [], truncated_ids, [64, None, -1, 10**6, 65]]
    encoded_df = create_small_dataframe(
        spark, enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    assert [row["decoded"] for row in collect_sorted_by_id(bpe.decode(encoded_df))] == [
        "",
        "",
        library.decode(truncated_ids),
        "ab",
    ]


@pytest.mark.parametrize("table_size", [0, 20, 5000])
def test_token_counts_are_exact_for_any_lookup_table_size(spark, library, table_size):
    docs = materialize(
        with_conflicting_columns(
            documents(spark, TEXTS, [*range(len(TEXTS) - 2), None, None]), "n_tokens"
        )
    )
    counter = TokenCounter.fit(docs, table_size=table_size)
    counts_df = counter.count(docs)
    expected = [
        (len((text or "").encode()), len(ids))
        for text, ids in zip(TEXTS, compute_expected_token_ids(library, TEXTS))
    ]
    assert [
        (row["n_bytes"], row["n_tokens"]) for row in collect_sorted_by_id(counts_df)
    ] == expected
    assert (
        min(table_size, 20) <= np.count_nonzero(counter.frequent.lengths) <= table_size
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    docs = spark.range(1).select(unhex(lit("61ff62")).cast("string").alias("text"))
    assert TokenCounter.fit(docs).count(docs).select("n_tokens").first()[0] == len(
        library.encode("a\ufffdb").ids
    )


def test_tree_aggregation_finds_most_frequent_pieces(spark):
    texts = [" often" * 9 + " less" * 4 + f" {i}" for i in range(40)]
    frequent_pieces = find_frequent_pieces(
        documents(spark, texts).repartition(8),
        PreTokenizer(read_tokenizer()),
        2,
        fan_in=2,
    )
    assert frequent_pieces.to_pylist() == [b" often", b" less"]


def test_hash_table_handles_collisions_and_missing_keys():
    colliding_keys = np.arange(600, dtype=np.uint64) * 256
    lengths = (np.arange(300) % 255 + 1).astype(np.uint8)
    assert TokenCountTable.build(colliding_keys[:300], lengths).get(
        colliding_keys
    ).tolist() == [*lengths, *[0] * 300]


def test_cache_is_bounded_and_retains_hot_entries():
    cache, calls = PieceCache(10), Counter()
    for i in range(200):
        assert (
            cache.get_all(
                [b"hot", b"%d" % i], lambda piece: calls.update([piece]) or len(piece)
            )[0]
            == 3
        )
    assert calls[b"hot"] == 1 and len(cache) <= 22


def test_uses_small_arrow_batches_unless_overridden_by_session_config(spark):
    with configured(spark, {BATCH_BYTES_CONFIG_KEY: "9m"}):
        use_small_batches(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "9m"
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    use_small_batches(spark)
    texts_df = spark.range(0, 200, numPartitions=1).select(
        rpad(col("id").cast("string"), 100_000, "x").alias("text")
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert batch_sizes_df.agg(F.max("n")).first()[0] < 5_000_000


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        collect_sorted_by_id(bpe.decode(bpe.encode(docs)))
        == collect_sorted_by_id(bpe.encode_and_verify(docs))
        == []
    )
    assert collect_sorted_by_id(TokenCounter.fit(docs).count(docs)) == []


def test_jobs_match_reference_tokenizer(spark, small_dir, library):
    texts = query(small_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    counts, digests = (
        collect_sorted_by_id(job(spark, small_dir))
        for job in (jobs.document_token_counts, jobs.document_encodings)
    )
    for text, ids, count, digest in zip(
        texts, compute_expected_token_ids(library, texts), counts, digests, strict=True
    ):
        assert (count["n_tokens"], count["over_limit"], digest["n_tokens"]) == (
            len(ids),
            len(ids) > 1024,
            len(ids),
        )
        assert (
            digest["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert digest["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
