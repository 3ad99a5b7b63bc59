import pytest

import corpus_pipeline
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import table_path
from ledgersift.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, rows, labels):
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    ).selectExpr("*", "string(NULL) AS source")
    docs = with_conflicting_columns(
        docs, "kept", "accepted", "score", "n_tokens", "quality", "component_id"
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        table_path(data_dir, "labels")
    )
    return docs


def test_each_stage_filters_expected_documents(spark, tmp_path):
    clean = [
        (
            seed,
            generate_text(seed, 30_000 if seed == 0 else 100),
            None if seed == 1 else "xx",
        )
        for seed in range(30)
    ]
    low_quality = [
        (100 + seed, generate_text(100 + seed, 100).replace(" ", "### "), "xx")
        for seed in range(20)
    ]
    edge_cases = [(200 + i, text, "xx") for i, text in enumerate(EDGE_CASE_TEXTS)]
    unknown_language = [(300, generate_text(0, 100, "абвгдежзиклм"), None)]
    duplicates = [(400, clean[2][1], "xx"), (401, clean[3][1] + " the end", "xx")]
    labels = [
        *((seed, 1) for seed in range(15)),
        *((100 + seed, 0) for seed in range(10)),
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        [*clean, clean[5], *low_quality, *edge_cases, *unknown_language, *duplicates],
        labels,
    )

    pieces = collect_sorted_by_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    expected_filters = (
        "doc_id < 100 OR doc_id >= 300",
        "doc_id < 100 OR doc_id >= 400",
        "doc_id < 100",
    )
    for (stage, _), condition in zip(corpus_pipeline.STAGES, expected_filters):
        assert collect_sorted_by_id(
            ResultFolder(spark, tmp_path / "out").read(stage)
        ) == collect_sorted_by_id(docs.where(condition))
    assert [piece["doc_id"] for piece in pieces if piece["piece_no"] == 0] == sorted(
        [*range(30), 5]
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "", None)]])
def test_all_stages_handle_empty_and_null_input(spark, tmp_path, rows):
    docs = write_corpus(spark, tmp_path, rows, [])
    row_counts = [
        len(collect_sorted_by_id(stage(spark, docs, str(tmp_path))))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 0, len(rows), len(rows)]
