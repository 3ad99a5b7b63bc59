import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgersift.llm import jobs
from ledgersift.llm.cross_entropy import NgramModelSettings, cross_entropy_difference
from ledgersift.llm.ngram_counts import CountExchange, decode_varints, encode_varints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import auroc, query


def compute_expected_losses(texts, in_target, settings):
    """Compute each document's token count and leave-one-out target and background losses by brute force."""
    words = [split_lowercase_words(text) for text in texts]
    counts = Counter(
        word for doc, is_target in zip(words, in_target) if is_target for word in doc
    )
    vocabulary = {
        word for word, count in counts.items() if count >= settings.min_word_count
    }
    tokens = [
        [word if word in vocabulary else " unknown" for word in doc]
        + [" end"] * bool(doc)
        for doc in words
    ]
    padded = [[" start"] * settings.order + doc for doc in tokens]
    ngrams_by_doc = [
        [
            [tuple(doc[end - n : end + 1]) for n in range(settings.order)]
            for end in range(settings.order, len(doc))
        ]
        for doc in padded
    ]
    target_size = sum(
        len(doc) for doc, is_target in zip(ngrams_by_doc, in_target) if is_target
    )

    def compute_loss(held_out_idx, corpus_indices):
        scale = target_size / sum(len(ngrams_by_doc[i]) for i in corpus_indices)
        ngrams = [
            ngram
            for i in corpus_indices
            if i != held_out_idx
            for token_ngrams in ngrams_by_doc[i]
            for ngram in token_ngrams
        ]
        ngram_counts = Counter(ngrams)
        context_counts = Counter(ngram[:-1] for ngram in ngrams)
        token_losses = []
        for token_ngrams in ngrams_by_doc[held_out_idx]:
            prob = 1 / (len(vocabulary) + 2)
            prior = settings.prior_strength
            for ngram in token_ngrams:
                prob = (scale * ngram_counts[ngram] + prior * prob) / (
                    scale * context_counts[ngram[:-1]] + prior
                )
            token_losses.append(-math.log2(prob))
        return pytest.approx(np.mean(token_losses)) if token_losses else None

    all_indices = range(len(texts))
    return [
        (
            len(ngrams_by_doc[i]),
            compute_loss(i, np.flatnonzero(in_target)),
            compute_loss(i, all_indices),
        )
        for i in all_indices
    ]


@pytest.mark.parametrize(("order", "fan_in"), [(1, 100), (2, 100), (3, 100), (2, 2)])
def test_losses_match_brute_force_across_blocks_and_shards(
    spark, as_if_large, order, fan_in
):
    settings = NgramModelSettings(
        order=order, prior_strength=5, block_bytes=1500, shard_ngrams=100, fan_in=fan_in
    )
    texts = [
        *(generate_text(seed % 25, 60, "abc") for seed in range(30)),
        *EDGE_CASE_TEXTS,
        generate_text(1, 60, "abc"),
        generate_text(1, 60, "abc"),
    ]
    ids = [*range(len(texts) - 2), None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "in_target", "n_tokens"
    )
    rows = collect_sorted_by_id(
        cross_entropy_difference(
            docs, docs.where("doc_id % 2 = 0 OR doc_id IS NULL"), settings
        )
    )
    in_target = [doc_id is not None and doc_id % 2 == 0 for doc_id in ids]
    assert [row["in_target"] for row in rows] == in_target
    actual = [
        (row["n_tokens"], row["target_loss"], row["background_loss"]) for row in rows
    ]
    assert actual == compute_expected_losses(texts, in_target, settings)
    assert rows[0]["loss_difference"] == pytest.approx(
        rows[0]["target_loss"] - rows[0]["background_loss"]
    )


def test_target_vocabulary_size_is_not_capped(spark):
    words = [f"w{i}" for i in range(70_000)]
    settings = NgramModelSettings(block_bytes=100_000)
    texts = [
        " ".join(words),
        " ".join([*reversed(words), "once"]),
        " ".join([*words[::7], "once", "never"]),
        None,
    ]
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        cross_entropy_difference(docs, docs.where("doc_id < 2"), settings)
    )
    actual = [
        (row["n_tokens"], row["target_loss"], row["background_loss"]) for row in rows
    ]
    assert actual == compute_expected_losses(
        texts, [True, True, False, False], settings
    )


def test_target_document_count_is_not_capped(spark):
    docs = spark.range(510_000).selectExpr("id AS doc_id", "'word' AS text")
    n_target = 505_000
    scored_df = cross_entropy_difference(docs, docs.where(f"doc_id < {n_target}"))
    groups = (
        scored_df.groupBy("in_target", "target_loss")
        .count()
        .orderBy("in_target")
        .collect()
    )
    assert [(row["in_target"], row["count"]) for row in groups] == [
        (False, 5000),
        (True, n_target),
    ]
    prior = NgramModelSettings().prior_strength
    unigram_prob = (n_target + prior / 3) / (2 * n_target + prior)
    assert groups[0]["target_loss"] == pytest.approx(
        -math.log2((n_target + prior * unigram_prob) / (n_target + prior))
    )


def test_hot_ngram_is_aggregated_with_bounded_fan_in(spark):
    class FanInCheckingExchange(CountExchange):
        def _number(self, requests):
            assert len(requests) <= 3 * self.fan_in
            return super()._number(requests)

    exchange = FanInCheckingExchange(2, np.dtype(np.uint32), width=2, fan_in=6)
    n_blocks = 100
    uint32_max = 2**32 - 1
    ngrams = [
        np.array([7, 1000 + block, 100 + block % 4], np.uint64)
        for block in range(n_blocks)
    ]
    requests = [
        exchange.ask(
            block, block_ngrams, np.array([[1, uint32_max], [0, block], [2, 3]])
        )
        for block, block_ngrams in enumerate(ngrams)
    ]
    responses = exchange.answers(
        spark.createDataFrame(pa.Table.from_batches(requests).combine_chunks()),
        n_blocks,
    ).toArrow()
    for block, block_ngrams in enumerate(ngrams):
        totals = exchange.totals(
            block_ngrams, responses.filter(pc.field("block") == block)
        )
        assert totals.tolist() == [
            [n_blocks, n_blocks * uint32_max],
            [0, block],
            [50, 75],
        ]


@given(
    st.lists(
        st.integers(0, 2**63 - 1)
        | st.sampled_from([0, 127, 128, 16_383, 16_384, 2**56, 2**63 - 1])
    )
)
def test_varints_round_trip_with_minimal_length(counts):
    encoded = encode_varints(np.array(counts, np.int64))
    assert decode_varints(encoded.values).tolist() == counts
    assert encoded.lengths.tolist() == [
        max(math.ceil(count.bit_length() / 7), 1) for count in counts
    ]


def test_unlabelled_in_domain_documents_score_lowest_regardless_of_length(spark):
    texts = [
        generate_text(
            seed, 200_000 if seed > 57 else 300, "etaoin" if seed % 2 else "kzuywq"
        )
        for seed in range(60)
    ]
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 AND doc_id < 40"))
    )[40:]
    assert (
        max(row["loss_difference"] for row in rows[1::2])
        < 0
        < min(row["loss_difference"] for row in rows[::2])
    )
    assert rows[-1]["n_tokens"] == 200_001


def test_handles_empty_target_and_empty_corpus(spark):
    docs = documents(
        spark, [generate_text(0, 30), generate_text(0, 30), None], [1, 1, 2]
    )
    empty_df = documents(spark, [])
    assert [
        row["loss_difference"]
        for row in collect_sorted_by_id(cross_entropy_difference(docs, empty_df))
    ] == [0, 0, None]
    assert collect_sorted_by_id(cross_entropy_difference(empty_df, docs)) == []


def test_job_gives_low_quality_documents_higher_loss_difference(spark, medium_dir):
    scores = {
        row["doc_id"]: row["loss_difference"]
        for row in collect_sorted_by_id(jobs.document_cross_entropy(spark, medium_dir))
    }
    labels = query(
        medium_dir, "SELECT doc_id, 1 - quality AS is_junk FROM labels"
    ).to_pydict()
    assert len(scores) == len(query(medium_dir, "SELECT doc_id FROM documents"))
    assert (
        auroc(labels["is_junk"], [scores[doc_id] for doc_id in labels["doc_id"]]) > 0.65
    )
