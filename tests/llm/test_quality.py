from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import jobs
from ledgersift.llm.boosting import TreeGrowthSettings, MonotoneBoostedTrees
from ledgersift.llm.quality import QualityFilter, QualitySettings
from ledgersift.llm.ragged import RaggedArray
from ledgersift.llm.relations import sample_labels
from ledgersift.llm.text_statistics import (
    build_character_class_table,
    compute_text_counts,
)
from ledgersift.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import query

TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a b a b ",
    "é",
    "\n",
    "\r\n",
    " ",
    "\t",
    "#",
    "<",
    "\u00a0",
    "a b\n",
]


def counted_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    }


def assert_base_rules(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        counts = counted_by_hand(text)
        assert {name: row[name] for name in counts} == counts
        assert row["base_failed"] == (
            counts["n_words"] < 20
            or 100 * counts["n_repeat_words"] > 30 * counts["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and row["quality_score"] >= 0.5)


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_text_counts_match_brute_force_in_any_batch(texts):
    counts = compute_text_counts(
        RaggedArray.from_binary(pa.array(texts, pa.string())),
        build_character_class_table(),
    )
    for i, expected in enumerate(map(counted_by_hand, texts)):
        assert {name: counts[name][i] for name in expected} == expected


def test_base_rules_at_thresholds_and_on_edge_case_texts(spark):
    def make_unique_words(n_words):
        return " ".join(f"w{i}" for i in range(n_words))

    passage = "one two three four five six seven eight nine"
    boundary_texts = [
        make_unique_words(19),
        make_unique_words(20),
        f"{passage} {make_unique_words(42)} {passage}",
        f"{passage} {make_unique_words(41)} {passage}",
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        generate_text(3, 200_000) + " " + generate_text(3, 100),
    ]
    rows = collect_sorted_by_id(
        QualityFilter().judge(
            with_conflicting_columns(documents(spark, texts), "kept", "N_WORDS")
        )
    )
    assert [row["kept"] for row in rows[:4]] == [False, True, True, False]
    assert_base_rules(rows, texts)


def test_job_counts_match_brute_force(spark, small_dir):
    texts = query(small_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    assert_base_rules(
        collect_sorted_by_id(jobs.document_quality(spark, small_dir)), texts
    )


def test_classifier_is_accurate_on_held_out_documents(spark, medium_dir):
    docs, labels = (
        jobs.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = QualityFilter.fit(docs, labels.where("doc_id % 3 != 0")).judge(docs)
    rows = collect_sorted_by_id(
        scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    )
    assert (
        np.mean(
            [
                row["kept"]
                for row in rows
                if row["quality"] == 1 and not row["base_failed"]
            ]
        )
        >= 0.95
    )
    assert np.mean([row["kept"] == row["quality"] for row in rows]) >= 0.9


def test_fitted_filter_drops_low_quality_rows_and_leaves_others_unchanged(spark):
    texts = [
        (
            generate_text(seed, 60).upper().replace(" ", "!! ")
            if seed % 2
            else generate_text(seed, 60)
        )
        for seed in range(60)
    ]
    docs = documents(spark, [*texts, texts[0], texts[2]], [*range(60), 0, None])
    docs = with_conflicting_columns(docs, "kept", "quality")
    edge_case_labels = [(0, 1), (40, None), (None, 0), (999, 0)]
    labels = make_labels_df(
        spark, [*((seed, 1 - seed % 2) for seed in range(30)), *edge_case_labels]
    )
    filtered_df = QualityFilter.fit(docs, labels).keep_good(docs)
    assert collect_sorted_by_id(filtered_df) == collect_sorted_by_id(
        docs.where("doc_id % 2 = 0 OR doc_id IS NULL")
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, None)]])
def test_falls_back_to_base_rules_when_a_class_is_missing(spark, labels):
    docs = documents(spark, [generate_text(0, 40), "short"])
    quality_filter = QualityFilter.fit(
        docs, make_labels_df(spark, labels), QualitySettings(max_training_rows=5)
    )
    assert [
        row["kept"] for row in collect_sorted_by_id(quality_filter.judge(docs))
    ] == [True, False]
    assert collect_sorted_by_id(quality_filter.judge(documents(spark, []))) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, ["text"] * 50)
    labels = make_labels_df(spark, [(doc_id, 1) for doc_id in range(200)])
    sample, repartitioned_sample = (
        collect_sorted_by_id(sample_labels(docs, labels.repartition(n), 20, 7))
        for n in (1, 5)
    )
    assert (
        sample == repartitioned_sample
        and len(sample) == 20
        and sample[-1]["doc_id"] < 50
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = np.sin(features * [9, 7, 9]).sum(axis=1) + features @ [1, -2, 0]
    labels = (signal + rng.normal(0, 0.3, len(features)) > 0).astype(int)
    model = MonotoneBoostedTrees.fit(
        features, labels, [+1, -1, 0], TreeGrowthSettings(trees=30)
    )

    def get_probability_deltas(feature_index):
        grid = np.repeat(features[:200, None], 60, axis=1)
        grid[:, :, feature_index] = np.linspace(-0.1, 1.1, 60)
        return np.diff(model.probability(grid.reshape(-1, 3)).reshape(200, 60))

    assert (
        get_probability_deltas(0).min() >= -1e-12
        and get_probability_deltas(0).max() > 0.01
    )
    assert (
        get_probability_deltas(1).max() <= 1e-12
        and get_probability_deltas(1).min() < -0.01
    )
    assert (
        get_probability_deltas(2).min() < -0.01
        and get_probability_deltas(2).max() > 0.01
    )
    assert np.mean((model.probability(features) >= 0.5) == labels) > 0.8
