import zlib

import numpy as np
import pytest

from ledgersift.llm import jobs
from ledgersift.llm.language import LanguageIdentifier, LanguageSettings
from ledgersift.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import query

ALPHABETS = {"first": "etaoinshr", "second": "kzuyéwqjx", "third": "абвгдежзи"}


def labelled(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_small_dataframe(
        spark, rows_with_ids, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(8)
    ]
    mislabelled = (generate_text(99, 20, ALPHABETS["third"]), "first")
    edge_cases = [(None, "first"), ("", "first"), (generate_text(1, 900, "ωψχφ"), None)]
    docs = labelled(spark, [*rows, mislabelled, *edge_cases])
    return LanguageIdentifier.fit(with_conflicting_columns(docs, "draw", "number"))


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    expected_langs = query(medium_dir, "SELECT lang FROM documents ORDER BY doc_id")[
        "lang"
    ].to_pylist()
    rows = collect_sorted_by_id(jobs.document_languages(spark, medium_dir))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in rows
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == lang
                for row, lang in zip(rows, expected_langs, strict=True)
                if row["held_out"]
            ]
        )
        >= 0.95
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_handles_edge_case_texts_and_empty_input(spark, identifier):
    rows = collect_sorted_by_id(
        identifier.identify(
            with_conflicting_columns(
                documents(spark, EDGE_CASE_TEXTS), "score", "lang", "lang_pred"
            )
        )
    )
    for text, row in zip(EDGE_CASE_TEXTS, rows, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in ALPHABETS and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["accepted"]) == (
                "und",
                0,
                False,
            )
    assert collect_sorted_by_id(identifier.identify(documents(spark, []))) == []


def test_scores_full_text_and_breaks_ties_by_language_frequency(spark, identifier):
    mixed_text = (
        generate_text(5, 60_000, ALPHABETS["first"])
        + " "
        + generate_text(6, 120_000, ALPHABETS["third"]).upper()
    )
    rows = collect_sorted_by_id(
        identifier.identify(documents(spark, [mixed_text, "ω"], [1, None]))
    )
    assert [row["lang_pred"] for row in rows] == ["third", "first"]


def test_filter_drops_only_texts_without_known_language(spark, identifier):
    texts = [
        *(generate_text(50, 30, alphabet) for alphabet in ALPHABETS.values()),
        generate_text(1, 30, "ωψχφ"),
        "12 34",
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts * 2, [*range(6)] * 2), "accepted", "score"
    )
    assert collect_sorted_by_id(identifier.keep_accepted(docs)) == collect_sorted_by_id(
        docs.where("doc_id < 3")
    )


def test_filter_drops_unknown_language_with_known_alphabet(spark, identifier):
    known_alphabet = ALPHABETS["first"]
    reversed_alphabet = ALPHABETS["first"][::-1]
    docs = documents(
        spark,
        [
            generate_text(seed, 200, alphabet)
            for alphabet in (known_alphabet, reversed_alphabet)
            for seed in range(50, 60)
        ],
    )
    assert all(
        row["score"] > LanguageSettings().min_score
        for row in collect_sorted_by_id(identifier.identify(docs))
    )
    assert [
        row["doc_id"] for row in collect_sorted_by_id(identifier.keep_accepted(docs))
    ] == [*range(10)]


def test_scores_equal_fraction_of_known_ngrams(spark):
    def extract_ngrams(text):
        padded = f" {' '.join(text.replace('.', ' ').split())} "
        return [
            padded[start : start + n]
            for n in (2, 3, 4)
            for start in range(len(padded) - n + 1)
        ]

    train_text = generate_text(0, 80)
    texts = [
        generate_text(99, 30_000),
        *(generate_text(seed, 1 + seed % 9) for seed in range(1, 40)),
    ]
    rows = collect_sorted_by_id(
        LanguageIdentifier.fit(labelled(spark, [(train_text, "only")])).identify(
            documents(spark, texts)
        )
    )
    expected = [
        np.isin(extract_ngrams(text), extract_ngrams(train_text)).mean()
        for text in texts
    ]
    assert [row["score"] for row in rows] == pytest.approx(expected, abs=1e-6)


def test_scores_are_corrected_for_bloom_filter_false_positives(spark):
    rows = [
        (generate_text(0, 3000, "etaoinshrdlu"), "crowded"),
        (generate_text(0, 300, "ωψ"), "sparse"),
    ]
    model = LanguageIdentifier.fit(
        labelled(spark, rows), LanguageSettings(slot_bits=12, probes=1)
    )
    assert model.filters.false_positive_rates[0] > 0.5
    mixed_text = (
        generate_text(1, 300, "ωψ") + " " + generate_text(2, 900, "абвгдежзиклмнопр")
    )
    row = model.identify(documents(spark, [mixed_text])).first()
    assert row.lang_pred == "sparse" and row.score == pytest.approx(0.25, abs=0.05)


def test_fits_languages_across_multiple_slices_with_capped_sample(spark):
    alphabets = [
        "".join(chr(0x4E00 + 10 * i + offset) for offset in range(6)) for i in range(22)
    ]
    rows = [
        (generate_text(0, 300, alphabet), f"lang{i // 2}")
        for i, alphabet in enumerate(alphabets)
    ]
    model = LanguageIdentifier.fit(
        labelled(spark, rows), LanguageSettings(max_documents=1)
    )
    accepted = [
        row
        for row in collect_sorted_by_id(model.identify(labelled(spark, rows)))
        if row["accepted"]
    ]
    assert [(row["lang_pred"], row["lang"]) for row in accepted] == [
        (f"lang{n}", f"lang{n}") for n in range(11)
    ]


@pytest.mark.parametrize("rows", [[], [("some words", None)]])
def test_accepts_any_text_with_letters_when_fitted_without_labels(spark, rows):
    predictions = collect_sorted_by_id(
        LanguageIdentifier.fit(labelled(spark, rows)).identify(
            documents(spark, ["words", "123"])
        )
    )
    assert [(row["lang_pred"], row["accepted"]) for row in predictions] == [
        ("und", True),
        ("und", False),
    ]
