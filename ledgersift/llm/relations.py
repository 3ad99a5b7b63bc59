"""Skew-tolerant joins and sampling that minimise the amount of text shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
)

from ledgersift.functions.draws import SeededRandom

_NUM_SALTS = 64

# Bitmap pre-filter sizing: bits allocated per id, and the maximum size in 64-bit words.
_BITS_PER_ID = 32
_MAX_BITMAP_WORDS = 1 << 20


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would send an entire group to one task. Instead, groups are aggregated map-side, rows are salted
    with a hash of ``salt_by``, and the aggregates are replicated only to the salts that occur. Adaptive query execution
    can split the resulting join further.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    groups = salted.groupBy(key).agg(
        expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: getbit("_salts", salt) == 1
    )
    replicated = (groups if having is None else groups.where(having)).withColumn(
        "_salt", explode(salts)
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_salts")


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join wide rows with a materialized table, pre-filtering so that few non-matching rows are shuffled."""
    flagged, flag_col = _mark_possible_matches(df, lookup_df, keys[0])
    return (
        flagged.where(col(flag_col))
        .drop(flag_col)
        .join(lookup_df.select(*keys), list(keys), "left_semi")
    )


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join wide rows with a materialized table, pre-filtering so that few non-matching rows are shuffled."""
    flagged, flag_col = _mark_possible_matches(df, lookup_df, keys[0])
    false_positives = flagged.where(col(flag_col)).join(
        lookup_df.select(*keys), list(keys), "left_anti"
    )
    return flagged.where(~col(flag_col)).unionByName(false_positives).drop(flag_col)


def with_membership(
    df: DataFrame, lookup_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean column for whether ``key`` is in a materialized table, shuffling few non-matching rows."""
    flagged, flag_col = _mark_possible_matches(df, lookup_df, key)
    may_match = col(flag_col) & col(key).isNotNull()
    members = lookup_df.select(key, lit(True).alias(output_col)).distinct()
    joined = (
        flagged.where(may_match).join(members, key, "left").fillna({output_col: False})
    )
    return (
        flagged.where(~may_match)
        .withColumn(output_col, lit(False))
        .unionByName(joined)
        .drop(flag_col)
    )


def _mark_possible_matches(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, str]:
    """Flag possible matches using a size-capped bitmap of lookup key hashes. A saturated bitmap flags every row."""
    n_words = min(lookup_df.count() * _BITS_PER_ID // 64 + 1, _MAX_BITMAP_WORDS)
    word_expr = f"pmod(shiftright(xxhash64(string({key})), 6), {n_words})"
    bit_expr = f"int(xxhash64(string({key})) & 63)"
    prefix = "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))
    word_col = f"{prefix}word"
    flag_col = f"{prefix}mark"
    bitmap = lookup_df.groupBy(expr(word_expr).alias(word_col)).agg(
        expr(f"bit_or(shiftleft(1L, {bit_expr}))").alias(flag_col)
    )
    joined = df.join(broadcast(bitmap), expr(word_expr) == col(word_col), "left").drop(
        word_col
    )
    return (
        joined.withColumn(
            flag_col, expr(f"getbit(coalesce({flag_col}, 0L), {bit_expr}) = 1")
        ),
        flag_col,
    )


def sample_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample the ``labels`` whose ``doc_id`` is in ``docs``, capped at ``max_rows`` so the result can be broadcast.

    Rows are selected by a hash of the id, so the sample does not depend on partitioning.
    """
    matched = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return matched.orderBy(
        SeededRandom(seed, "doc_id").bits("labelled sample"), *labels.columns
    ).limit(max_rows)
