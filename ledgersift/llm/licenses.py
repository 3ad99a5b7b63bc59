"""Detect licenses by sentence matching (German, Manabe and Inoue, 2010), in pure Spark SQL and without a shuffle.

Each text is split into sentences, which are normalized and mapped to the identifiers of known license sentences.
Ordered rules then match sequences of identifiers. This distinguishes licenses that differ by one clause and avoids
treating a mere mention of a license name as a grant.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    rlike,
    sort_array,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from ledgersift.llm.license_rules import (
    CATEGORIES,
    CUE_SUBSTRINGS,
    DETAIL_REPLACEMENTS,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
)

OUTPUT_COLUMNS = (
    "license",
    "license_category",
    "licenses",
    "sentence_ids",
    "n_unknown_sentences",
)

# Split on terminal punctuation followed by whitespace (except after an abbreviation) and on lines without words. A
# single line break is not a sentence boundary, because notices are hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\binc\.)(?<!\bltd\.)(?<!\bcorp\.)[\"')]*(?=\s|$)|\n[^\p{L}\p{N}\n]*+\n"

# An SPDX tag extends to the end of its line or to the next tag. A value that starts with three plain words, with no
# leading license name and no operator, is prose rather than a license expression and counts as an unknown sentence.
_PROSE = (
    r"[ \t]*+(?!(?:mit|isc|bsd|apache|zlib|bsl|cc|[al]?gpl|gfdl|mpl|epl|unlicense)\b)"
    r"(?:(?!(?:and|or|with)\b)[a-z]++(?!\S)[ \t]*+){3}"
)
_SPDX_TAG = (
    rf"(spdx-license-identifier:(?!{_PROSE})(?:(?!spdx-license-identifier:)[^\n])*+)"
)

_NORMALIZATION_RULES = (
    (_SPDX_TAG, "$1 endoftag "),
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?<=[0-9])\+", " or later "),
    (r"(?:\b|(?<=gpl))v\.?\s*(?=[0-9])", " version "),
    (r"\.(?:(?<![0-9]\.)|(?![0-9]))", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)
_UNKNOWN = "unknown=;"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan the full ``text`` of each document and add license detection columns.

    ``licenses`` holds the distinct SPDX identifiers in order of appearance, and ``license`` the most restrictive, with
    ties going to the first. ``sentence_ids`` lists the matched sentences. ``n_unknown_sentences`` counts unrecognized
    legal sentences. ``license_category`` is one of ``CATEGORIES``; ``unknown`` for legal text that cannot be
    categorized; or ``none`` without legal text (e.g. null or empty text), with a null ``license`` and empty arrays.
    Rows are processed independently, so duplicate rows get the same result and empty input returns no rows.
    """
    text = lower(coalesce(col("text").cast("string"), lit("")))
    # Transforming a single-element array binds each step's input to a lambda variable, so it is evaluated only once.
    steps = (_identifier_sequence, _resolve_licenses, _build_license_report)
    return docs.drop(*OUTPUT_COLUMNS).select(
        "*", inline(functools.reduce(transform, steps, array(text)))
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return functools.reduce(
        lambda acc, replacement: regexp_replace(acc, *replacement), replacements, text
    )


def _has_cue(text: Column) -> Column:
    return functools.reduce(
        lambda acc, cue: acc | text.contains(cue), CUE_SUBSTRINGS, lit(False)
    )


def _identifier_sequence(text: Column) -> Column:
    """Concatenate the ``name=detail;`` identifiers of all known and unknown legal sentences in a lowercased text."""
    sentences = F.filter(split(text, _SENTENCE_END), _has_cue)
    normalized = transform(
        sentences, lambda sentence: trim(_replace_all(sentence, _NORMALIZATION_RULES))
    )
    return when(
        _has_cue(text), array_join(transform(normalized, _extract_identifiers), "")
    ).otherwise("")


def _extract_identifiers(sentence: Column) -> Column:
    """Extract identifiers. Several can match, since unpunctuated headings and clauses merge into the next sentence."""

    def match_pattern(name: str, pattern: str) -> Column:
        has_detail = re.compile(pattern).groups > 0
        bounded_regex = lit(rf"\b(?:{pattern})\b")
        details = (
            regexp_extract_all(sentence, bounded_regex, 1)
            if has_detail
            else array(lit(""))
        )
        formatted = concat(
            lit(f"{name}="),
            array_join(transform(details, lambda d: upper(d)), f";{name}="),
        )
        position = regexp_instr(sentence, bounded_regex)
        return when(
            rlike(sentence, bounded_regex),
            struct(position.alias("place"), formatted.alias("written")),
        )

    matches = sort_array(
        array_compact(
            array(
                *(
                    match_pattern(name, pattern)
                    for name, pattern in SENTENCE_PATTERNS.items()
                )
            )
        )
    )
    fallback = when(sentence.rlike(LEGAL_WORDS), _UNKNOWN).otherwise("")
    return aggregate(
        matches,
        lit(""),
        lambda acc, match: concat(acc, match["written"], lit(";")),
        lambda sequence: when(sequence == "", fallback).otherwise(sequence),
    )


def _resolve_licenses(sequence: Column) -> Column:
    rewrites = ((rf"\b(?:{pattern})", f"<{spdx_id}>") for pattern, spdx_id in RULES)
    rewritten = _replace_all(_replace_all(sequence, DETAIL_REPLACEMENTS), rewrites)
    licenses = array_distinct(regexp_extract_all(rewritten, lit("<([^>]+)>"), 1))
    return struct(
        sequence.alias("sequence"),
        when(sequence == "", array()).otherwise(licenses).alias("licenses"),
    )


def _build_license_report(found: Column) -> Column:
    def rank_license(spdx_id: Column, position: Column) -> Column:
        """Rank a license by restrictiveness. Uncategorized licenses rank first, since their terms are unknown."""
        ranks = [
            when(spdx_id.rlike(pattern), rank)
            for rank, (_, pattern) in enumerate(CATEGORIES, 1)
        ]
        return struct(
            coalesce(*ranks, lit(0)).alias("rank"),
            position.alias("place"),
            spdx_id.alias("name"),
        )

    strictest = array_min(transform(found["licenses"], rank_license))
    category = get(
        lit(["unknown", *(name for name, _ in CATEGORIES)]),
        coalesce(strictest["rank"], lit(0)),
    )
    columns = (
        strictest["name"],
        when(found["sequence"] == "", "none").otherwise(category),
        found["licenses"],
        regexp_extract_all(found["sequence"], lit("([a-z_]+)="), 1),
        regexp_count(found["sequence"], lit(_UNKNOWN)),
    )
    return struct(
        *(column.alias(name) for name, column in zip(OUTPUT_COLUMNS, columns))
    )
