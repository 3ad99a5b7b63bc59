import itertools
import random

import numpy as np
import pytest

from ledgersift.llm import jobs, jobs_sql
from ledgersift.llm.components import connected_components
from ledgersift.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    find_duplicate_classes,
)
from ledgersift.llm.ragged import RaggedArray
from ledgersift.llm.sketches import EMPTY_BIN, compute_sketches
from ledgersift.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, query


def compute_expected_classes(texts, shingle_size):
    def build_shingles(words):
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [build_shingles(split_lowercase_words(text)) for text in texts]
    roots = np.arange(len(texts))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            roots[roots == max(roots[i], roots[j])] = min(roots[i], roots[j])
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def collect_duplicate_classes(docs, settings):
    return [
        tuple(row.values())
        for row in collect_sorted_by_id(find_duplicate_classes(docs, settings))
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_edge_case_corpus():
    """Build variants of an absent original, texts sharing a passage, a long chain, and pairs around the Jaccard threshold."""
    rng = random.Random(0)
    original = make_numbered_words("f", 0, 120).split()
    variants = [
        " ".join(
            f"x{rng.random()}" if rng.random() < 0.025 else word for word in original
        )
        for _ in range(150)
    ]
    shared_passage_texts = [
        f"{make_numbered_words('p', 0, 100)} {make_numbered_words(f'own{seed}-', 0, 8 + seed % 40)}"
        for seed in range(120)
    ]
    chain = [
        make_numbered_words("c", start, start + 103) for start in range(0, 400, 10)
    ]
    threshold_pairs = [
        make_numbered_words(f"l{pair}-", 0, 3 + size)
        for pair in range(20)
        for size in (50, 40 - pair % 2)
    ]
    short_texts = [
        "One two",
        "one  TWO",
        "one two three",
        "É a",
        "é a",
        "a b c d",
        "a b c d " * 3,
        "b c d a b c d",
    ]
    texts = [
        *variants,
        *shared_passage_texts,
        *chain,
        *threshold_pairs,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 50)] * 150,
    ]
    texts += [
        generate_text(2, 60_000),
        generate_text(2, 55_000),
        generate_text(2, 40_000),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [DuplicateSettings(shingle_words=4, block_shingles=3000), DuplicateSettings()],
)
def test_duplicate_classes_match_brute_force(spark, as_if_large, settings):
    texts = make_edge_case_corpus()
    assert collect_duplicate_classes(
        documents(spark, texts), settings
    ) == compute_expected_classes(texts, settings.shingle_words)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.near_duplicate_classes(spark, medium_dir),
        query(medium_dir, jobs_sql.NEAR_DUPLICATE_CLASSES),
    )


def test_deduplication_preserves_full_rows_with_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    texts = [text_a, text_a, text_a + " more", text_a, text_b, text_b, text_b, None]
    ids = [1, 1, 2, None, 3, 4, 4, 5]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "shingles", "component_id", "__mark"
    )
    assert collect_sorted_by_id(drop_near_duplicates(docs)) == collect_sorted_by_id(
        docs.where("doc_id IS NULL OR doc_id IN (1, 3, 5)")
    )


def test_empty_input_returns_no_classes(spark):
    assert collect_duplicate_classes(documents(spark, []), DuplicateSettings()) == []


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_match_minhash_accuracy(size):
    hashes = (
        np.random.default_rng(size)
        .integers(0, 2**63, (300, size * 4 // 3))
        .astype(np.uint64)
    )
    overlapping_sets = (
        RaggedArray.of_lengths(subset.ravel(), [size] * 300)
        for subset in (hashes[:, :size], hashes[:, -size:])
    )
    left_sketches, right_sketches = (
        compute_sketches(sets, 64, 1) for sets in overlapping_sets
    )
    similarity = (left_sketches == right_sketches).mean(axis=1)
    assert (left_sketches != EMPTY_BIN).all()
    assert similarity.mean() == pytest.approx(
        0.5, abs=0.015
    ) and similarity.std() <= 1.1 * np.sqrt(0.25 / 64)


def test_sketch_is_independent_of_other_sets_in_batch():
    sets = RaggedArray.of_lengths(np.arange(506, dtype=np.uint64), [1, 0, 500, 5])
    unbatched = [
        compute_sketches(sets.take(np.array([row])), 32, 1)[0].tolist()
        for row in range(4)
    ]
    assert (
        compute_sketches(sets, 32, 1).tolist() == unbatched
        and EMPTY_BIN not in unbatched[0]
        and set(unbatched[1]) == {EMPTY_BIN}
    )


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 900)),
        (1000, 1000),
    ]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 900), 100)
