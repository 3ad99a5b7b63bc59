import math

import numpy as np
import pytest

from ledgersift.llm import jobs, jobs_sql, top_k
from ledgersift.llm.top_k import SearchSettings, quantize, top_inner_products
from ledgersift.workspace import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, query


def search(spark, rows, settings=SearchSettings()):
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    vectors_df = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings_df, "vector")),
        "score",
        "row_index",
    )
    return sorted(
        map(
            tuple,
            top_inner_products(
                vectors_df.where("vec_id % 10 = 0"), vectors_df, settings
            ).collect(),
        )
    )


def brute_force_top_k(rows, k=5):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query_vector in dict(
        row for row in valid_rows if row[0] % 10 == 0
    ).items():
        scores = [
            (sum(x * y for x, y in zip(query_vector, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return sorted(results)


def test_handles_ties_edge_case_vectors_and_multiple_blocks(spark, as_if_large):
    vectors = np.random.default_rng(0).normal(0, 0.3, (300, 6)).tolist()
    rows = [
        (vec_id, vectors[7] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(vectors, -20)
    ]
    rows += [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (321, [math.inf]),
        (330, []),
        (340, [0.0] * 6),
    ]
    rows += [
        (350, [2.0, -2.0]),
        (350, [2.0, -2.0]),
        (351, [1.0] * 9),
        (None, [9.0] * 6),
    ]
    assert search(
        spark, rows, SearchSettings(block_queries=20, bin_bits=7)
    ) == brute_force_top_k(rows)


@pytest.mark.parametrize(("tile_cells", "k"), [(7, 5), (64, 1), (200, 12)])
def test_ranking_is_exact_with_small_tiles_and_many_ties(
    spark, monkeypatch, tile_cells, k
):
    monkeypatch.setattr(top_k, "_TILE_CELLS", tile_cells)
    rows = list(
        enumerate(
            np.random.default_rng(2).integers(-2, 3, (240, 3)).astype(float).tolist()
        )
    )
    rows += [(240, [9.0, 9.0, 9.0])] * 20
    assert search(spark, rows, SearchSettings(k=k, bin_bits=13)) == brute_force_top_k(
        rows, k
    )


@pytest.mark.parametrize("scale", [300, 4e6, 1e8])
def test_scores_are_exact_for_large_components(spark, scale):
    rows = list(
        enumerate((np.random.default_rng(1).uniform(-1, 1, (25, 3)) * scale).tolist())
    )
    assert search(spark, rows, SearchSettings(k=20, bin_bits=16)) == brute_force_top_k(
        rows, k=20
    )


@pytest.mark.parametrize("extreme", [127, 128, -129, 32_768])
def test_scores_are_exact_for_components_at_dtype_boundaries(spark, extreme):
    rows = [(0, [1 / 256, -1 / 256]), (1, [extreme / 256, 0.0]), (2, [0.0, -128 / 256])]
    assert search(spark, rows, SearchSettings(bin_bits=16)) == brute_force_top_k(rows)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [-0.5])]]
)
def test_fewer_candidates_than_k(spark, rows):
    assert search(spark, rows) == brute_force_top_k(rows)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.nearest_embeddings(spark, medium_dir),
        query(medium_dir, jobs_sql.NEAREST_EMBEDDINGS),
    )
