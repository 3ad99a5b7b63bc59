import itertools
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgersift.llm import jobs, packing
from ledgersift.llm.packing import (
    PackingSettings,
    best_fit,
    pack_documents,
    build_training_sequences,
)
from ledgersift.workspace import create_small_dataframe
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_token_counts_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, n_tokens bigint")


def assert_valid_packing(pieces, tokens_per_doc, lengths):
    """Assert that pieces cover their documents and sequences contiguously, and return the padding fraction."""

    def check_offsets_and_sum_tokens(group_col, offset_col):
        groups = defaultdict(list)
        for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
            assert piece[offset_col] == sum(
                previous["n_tokens"] for previous in groups[piece[group_col]]
            )
            groups[piece[group_col]].append(piece)
        return {
            group_id: sum(piece["n_tokens"] for piece in group)
            for group_id, group in groups.items()
        }

    loads = check_offsets_and_sum_tokens("sequence_id", "sequence_offset")
    assert check_offsets_and_sum_tokens("doc_id", "token_start") == tokens_per_doc
    assert len(pieces) == sum(
        -(-total // max(lengths)) for total in tokens_per_doc.values()
    )
    padded_lengths = {
        sequence_id: min(length for length in lengths if length >= load)
        for sequence_id, load in loads.items()
    }
    for piece in pieces:
        assert piece["sequence_tokens"] == loads[piece["sequence_id"]]
        assert piece["sequence_length"] == padded_lengths[piece["sequence_id"]]
    return 1 - sum(loads.values()) / sum(padded_lengths.values())


def test_packs_every_token_once_with_little_padding(spark):
    sizes = [
        *np.random.default_rng(0).lognormal(6, 1.2, 2000).astype(int).tolist(),
        *[700] * 1000,
        8191,
        8192,
        10**6,
    ]
    counts_df = make_token_counts_df(spark, enumerate(sizes))
    settings = PackingSettings(pieces_per_shard=800)
    packed_df = pack_documents(
        with_conflicting_columns(counts_df, "shard", "total", "piece_no"), settings
    )
    assert (
        assert_valid_packing(
            collect_sorted_by_id(packed_df),
            {doc_id: size + 1 for doc_id, size in enumerate(sizes)},
            settings.lengths,
        )
        < 0.02
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_documents(counts_df.repartition(7), settings)
    )


@given(st.lists(st.integers(1, 20), max_size=40))
def test_single_length_packing_matches_best_fit_decreasing(sizes):
    loads, expected = [], []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + size <= 20
        ]
        expected.append(max(candidate_bins, key=loads.__getitem__, default=len(loads)))
        loads += [0] * (not candidate_bins)
        loads[expected[-1]] += size
    assert (
        best_fit(sorted(sizes, reverse=True), PackingSettings(lengths=(20,)))[
            0
        ].tolist()
        == expected
    )


def test_bins_use_cheapest_length_and_shrink_to_fit():
    def get_bin_lengths(sizes, **cost_params):
        return best_fit(sizes, PackingSettings(lengths=(10, 30), **cost_params))[
            3
        ].tolist()

    assert get_bin_lengths([10] * 3, overhead_tokens=0, attention_parity=10) == [
        10,
        10,
        10,
    ]
    assert get_bin_lengths([10] * 4, overhead_tokens=50) == [30, 10]
    assert get_bin_lengths([6] * 5, overhead_tokens=0, attention_parity=100) == [30]


def test_multi_length_packing_costs_less_than_single_length():
    sizes = sorted(
        np.random.default_rng(1)
        .lognormal(6.5, 1, 3000)
        .astype(int)
        .clip(1, 4096)
        .tolist(),
        reverse=True,
    )
    multi_length, *single_length = (
        PackingSettings(lengths)
        for lengths in ((512, 1024, 2048, 4096, 8192), (4096,), (8192,))
    )
    costs = [
        sum(map(settings.cost, best_fit(sizes, settings)[3]))
        for settings in (multi_length, *single_length)
    ]
    assert costs[0] < min(costs[1:])


def test_packs_null_empty_and_duplicate_rows(spark):
    pieces = collect_sorted_by_id(
        pack_documents(
            make_token_counts_df(
                spark, [(1, None), (2, 0), (3, -4), (4, 9), (4, 9), (None, 5)]
            )
        )
    )
    sizes = [(piece["doc_id"], piece["n_tokens"]) for piece in pieces]
    assert sizes == [(1, 1), (2, 1), (3, 1), (4, 10), (4, 10), (None, 6)]
    assert sorted(piece["sequence_offset"] for piece in pieces) == [
        0,
        *itertools.accumulate([10, 10, 6, 1, 1]),
    ]
    assert (
        pack_documents(
            make_token_counts_df(spark, [(1, 0)]), PackingSettings(separator_tokens=0)
        )
        .first()
        .n_tokens
        == 0
    )
    assert collect_sorted_by_id(pack_documents(make_token_counts_df(spark, []))) == []
    with pytest.raises(ValueError, match="positive"):
        PackingSettings(lengths=())


def test_duplicate_rows_do_not_skew_shards(spark, monkeypatch):
    def best_fit_with_size_check(sizes, settings):
        assert len(sizes) < 1.5 * settings.pieces_per_shard
        return best_fit(sizes, settings)

    monkeypatch.setattr(packing, "best_fit", best_fit_with_size_check)
    monkeypatch.setattr(packing, "_COPIES_AT_A_TIME", 64)
    rows = [*((doc_id, 50) for doc_id in range(1000)), *[(None, 70)] * 1000]
    pieces = collect_sorted_by_id(
        pack_documents(
            make_token_counts_df(spark, rows), PackingSettings(pieces_per_shard=200)
        )
    )
    assert [(piece["doc_id"], piece["n_tokens"] - 1) for piece in pieces] == rows
    assert len(
        {(piece["sequence_id"], piece["sequence_offset"]) for piece in pieces}
    ) == len(rows)


def test_documents_are_recoverable_from_training_sequences(spark):
    settings = PackingSettings(lengths=(8, 32), pieces_per_shard=40)
    separator_id = -1
    pad_id = -2
    rows = [(doc_id, list(range(doc_id, 3 * doc_id))) for doc_id in range(40)]
    rows += [
        rows[3],
        (None, [5, 6]),
        (None, [7, 8]),
        (50, None),
        (51, list(range(3000))),
    ]
    encoded_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, token_ids array<int>"),
        "tokens",
        "row_no",
    )
    actual = []
    for _, ids, spans in build_training_sequences(
        encoded_df, separator_id, pad_id, settings
    ).collect():
        offsets = list(
            itertools.accumulate((span.n_tokens for span in spans), initial=0)
        )
        assert [span.sequence_offset for span in spans] == offsets[:-1]
        assert len(ids) in settings.lengths and set(ids[offsets[-1] :]) <= {pad_id}
        actual += [
            (span.doc_id, span.token_start, ids[start:stop])
            for span, start, stop in zip(spans, offsets, offsets[1:])
        ]

    terminated_docs = [(doc_id, [*(ids or []), separator_id]) for doc_id, ids in rows]
    expected = [
        (doc_id, start, ids[start : start + 32])
        for doc_id, ids in terminated_docs
        for start in range(0, len(ids), 32)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        build_training_sequences(encoded_df.limit(0), separator_id, pad_id).collect()
        == []
    )


def test_job_packs_all_counted_tokens(spark, small_dir):
    tokens_per_doc = {
        row["doc_id"]: row["n_tokens"] + 1
        for row in collect_sorted_by_id(jobs.document_token_counts(spark, small_dir))
    }
    assert (
        assert_valid_packing(
            collect_sorted_by_id(jobs.packed_sequences(spark, small_dir)),
            tokens_per_doc,
            PackingSettings().lengths,
        )
        < 0.05
    )
