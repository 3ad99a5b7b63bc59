"""Near-duplicate detection: connected components of documents linked by the Jaccard similarity of their shingles.

Documents whose sketches match in a band share an LSH bucket. The result is equivalent to verifying every pair in every
bucket against the full shingle sets, without enumerating those pairs:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Verify each document against a leader, the most central document of its largest bucket. This resolves most of each
   near-duplicate cluster, and a bucket whose members now form a single group needs no further work.
3. In the remaining buckets, a document's overlap is bounded by the number of its shingles that occur in other groups.
   This bound prunes, with no false negatives, documents that only quote a common passage or are too dissimilar.
4. Partition the remaining candidates into bounded-size blocks, and compare two blocks only if they share a bucket.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgersift.functions.draws import DEFAULT_SEED
from ledgersift.llm.components import connected_components
from ledgersift.llm.ragged import RaggedArray, dictionary_encode
from ledgersift.llm.relations import with_group_aggregates, semi_join, anti_join
from ledgersift.llm.sketches import band_buckets, shingle_sets, compute_sketches
from ledgersift.llm.texts import annotate
from ledgersift.workspace import materialize, get_target_partition_count

# Overhead added to each document's shingle count when sizing blocks, to cap the number of very short documents.
_DOCUMENT_WEIGHT = 100


@dataclass(frozen=True)
class DuplicateSettings:
    """Documents are linked if their ``shingle_words``-word shingles have Jaccard similarity of ``min_percent`` or more.

    A pair with similarity ``s`` shares no bucket with probability about ``(1 - s ** band_size) ** bands``: by default
    3 in a million at 0.8, and 7 in a billion at 0.85. ``block_shingles`` limits task memory and does not affect the
    result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_size: int = 5
    block_shingles: int = 250_000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and shingles and bands must not be empty"
            )

    def largest_partner(
        self, size: Column | np.ndarray, overlap: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return the maximum size of a set that matches a set of ``size`` when they share ``overlap`` shingles."""
        return overlap * (100 + self.min_percent) / self.min_percent - size


def find_duplicate_classes(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per row. A component's smallest id labels it and is kept.

    Words are split on ASCII whitespace, with A to Z lowercased; a text shorter than one shingle forms a single shingle.
    Rows with a null id, null text or no words are never linked and always kept. Each id must map to a single text;
    duplicate rows get identical results. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, settings))
    members = _bucket_members(sketches)
    sets = materialize(
        _compute_shingles(
            semi_join(texts, members, ["doc_id"]).dropDuplicates(["doc_id"]), settings
        )
    )

    groups = _group_by_leader(members, sets, settings)
    roots = connected_components(
        _find_cross_group_links(
            _find_link_candidates(groups, sets, settings), sets, settings
        )
    )
    components = groups.join(roots, col("group_id") == col("node"), "left").select(
        "doc_id", coalesce("root", "group_id").alias("root")
    )
    with_roots = sketches.drop("buckets").join(components, "doc_id", "left")
    labelled = with_group_aggregates(
        with_roots, "set_key", "doc_id", first=F.min(coalesce("root", "doc_id"))
    )
    component = when(_is_linkable(), col("first")).otherwise(col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_duplicate_classes`` marks as kept, unchanged."""
    duplicate_ids = materialize(
        find_duplicate_classes(docs, settings).where("NOT kept").select("doc_id")
    )
    return anti_join(docs, duplicate_ids, ["doc_id"])


def _is_linkable() -> Column:
    return expr("n_shingles > 0 AND doc_id IS NOT NULL")


def _has_multiple_groups() -> Column:
    return F.min("group_id") < F.max("group_id")


def _compute_sketches(texts: DataFrame, settings: DuplicateSettings) -> DataFrame:
    def sketch_batch(batch: RaggedArray) -> list:
        sets = shingle_sets(batch, settings.shingle_words)
        buckets = band_buckets(
            compute_sketches(sets, settings.bands * settings.band_size, settings.seed),
            settings.bands,
        )
        bucket_lists = RaggedArray.of_lengths(
            buckets.ravel(), np.full(len(sets), settings.bands)
        ).to_lists()
        return [
            sets.lengths,
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            bucket_lists,
        ]

    return annotate(
        texts, sketch_batch, "n_shingles bigint, set_key binary, buckets array<bigint>"
    ).drop("text")


def _compute_shingles(texts: DataFrame, settings: DuplicateSettings) -> DataFrame:
    def shingle_batch(batch: RaggedArray) -> list:
        sets = shingle_sets(batch, settings.shingle_words)
        return [sets.with_values(sets.values.view(np.int64)).to_lists()]

    return annotate(texts, shingle_batch, "shingles array<bigint>").drop("text")


def _explode_buckets(docs: DataFrame) -> DataFrame:
    return docs.withColumn("bucket", explode("buckets")).drop("buckets")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the shared buckets, the largest of them and their total size for the smallest id of each shingle set."""
    distinct_sets = (
        sketches.where(_is_linkable())
        .groupBy("set_key", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    exploded = _explode_buckets(distinct_sets.drop("set_key"))
    shared_buckets = with_group_aggregates(
        exploded, "bucket", "doc_id", col("size") > 1, size=count("*")
    )
    return materialize(
        shared_buckets.groupBy("doc_id").agg(
            collect_list("bucket").alias("buckets"),
            F.max(struct("size", "bucket"))["bucket"].alias("anchor"),
            F.sum("size").alias("centrality"),
        )
    )


def _group_by_leader(
    members: DataFrame, sets: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Assign documents linked to the same leader a common ``group_id``, the smallest of their ids.

    The ``camp`` struct holds the leader a document was verified against and whether it matched (``follows``).
    """
    most_central = F.max(struct("centrality", "doc_id"))["doc_id"]
    exploded = members.withColumn("bucket", explode("buckets"))
    with_leader = with_group_aggregates(
        exploded, "bucket", "doc_id", leader=most_central
    ).where("bucket = anchor")
    # Join each document's own shingles first so that row size reflects the work and AQE splits skewed leader keys.
    pairs = with_leader.join(sets, "doc_id").join(
        sets.toDF("leader", "leader_shingles"), "leader"
    )

    size = F.size("shingles").cast("long")
    overlap = F.size(array_intersect("shingles", "leader_shingles"))
    is_linked = F.size("leader_shingles") <= settings.largest_partner(
        size, overlap.cast("long")
    )
    leader_match = struct("leader", is_linked.alias("follows"))
    verified = materialize(
        pairs.select(
            "doc_id", "buckets", size.alias("n_shingles"), leader_match.alias("camp")
        )
    )
    grouped = verified.withColumn("head", expr("if(camp.follows, camp.leader, doc_id)"))
    return materialize(
        with_group_aggregates(grouped, "head", "doc_id", group_id=F.min("doc_id")).drop(
            "head"
        )
    )


def _candidate_buckets(docs: DataFrame) -> DataFrame:
    """Return one row per document and bucket where the size bound ``reach`` still allows a cross-group link."""
    memberships = with_group_aggregates(
        _explode_buckets(docs),
        "bucket",
        "doc_id",
        col("is_mixed"),
        is_mixed=_has_multiple_groups(),
        smallest=F.min("n_shingles"),
        farthest=F.max("reach"),
    )
    return memberships.where("smallest <= reach AND n_shingles <= farthest")


def _find_link_candidates(
    groups: DataFrame, sets: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return documents that may still link to another group. ``reach`` is the maximum size of a matching set."""
    size = col("n_shingles")
    candidates = materialize(
        _candidate_buckets(
            groups.withColumn("reach", settings.largest_partner(size, size))
        )
        .groupBy("doc_id", "group_id", "camp", "n_shingles")
        .agg(collect_list("bucket").alias("buckets"))
    )
    shingles = candidates.join(sets, "doc_id").select(
        "doc_id", "group_id", explode("shingles").alias("shingle")
    )
    shared = with_group_aggregates(
        shingles, "shingle", "doc_id", col("is_mixed"), is_mixed=_has_multiple_groups()
    )
    with_counts = candidates.join(shared.groupBy("doc_id").count(), "doc_id")
    pruned = with_counts.withColumn(
        "reach", settings.largest_partner(size, col("count"))
    ).where("reach >= count")
    return materialize(
        _candidate_buckets(pruned)
        .groupBy("doc_id", "group_id", "camp", "n_shingles", "reach")
        .agg(collect_list("bucket").alias("buckets"))
    )


def _find_cross_group_links(
    candidates: DataFrame, sets: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return enough edges to connect all groups that are linked by a pair of candidates sharing a bucket.

    Documents with the same ``camp`` are hashed into as few blocks as possible, starting at their leader's block. This
    keeps a small cluster in one block, and co-locates the few non-matching documents of a large cluster so that its
    members are not replicated to every block.
    """
    weight = F.sum(col("n_shingles") + _DOCUMENT_WEIGHT)
    total = candidates.agg(weight).first()[0] or 0
    n_blocks = max(
        math.ceil(total / settings.block_shingles),
        get_target_partition_count(candidates.sparkSession),
    )
    with_parts = with_group_aggregates(
        candidates, "camp", "doc_id", n_parts=ceil(weight / settings.block_shingles)
    )
    salt = pmod(xxhash64("doc_id"), col("n_parts")) * when(
        col("camp.follows"), 1
    ).otherwise(-1)
    block = pmod(xxhash64("camp.leader") % n_blocks + salt, lit(n_blocks))
    with_block = materialize(with_parts.withColumn("block", block))

    memberships = _explode_buckets(with_block)
    replicated = (
        memberships.join(_generate_block_pairs(memberships), ["bucket", "block"])
        .groupBy("doc_id", "group_id", "reach", "block", "other_block")
        .agg(collect_set("bucket").alias("buckets"))
        .withColumns(
            {
                "low": least("block", "other_block"),
                "high": greatest("block", "other_block"),
            }
        )
    )

    def verify(block_pair: pa.Table) -> pa.Table:
        return _verify_block_pair(block_pair, settings)

    return (
        replicated.join(sets, "doc_id")
        .groupBy("low", "high")
        .applyInArrow(verify, "group_id bigint, root bigint")
    )


def _generate_block_pairs(memberships: DataFrame) -> DataFrame:
    """Return symmetric ``(bucket, block, other_block)`` pairs, unless both blocks hold only the bucket's main group."""
    only_group = when(F.min("group_id") == F.max("group_id"), F.min("group_id"))
    block_stats = memberships.groupBy("bucket", "block").agg(
        only_group.alias("only_group"), count("*").alias("size")
    )
    main_group = F.max(
        when(col("only_group").isNotNull(), struct("size", "only_group"))
    )
    is_main = (
        col("only_group") == main_group.over(Window.partitionBy("bucket"))["only_group"]
    )
    non_main_blocks = (
        block_stats.withColumn("is_main", is_main)
        .where("is_main IS NOT TRUE")
        .select("bucket", "block")
    )
    pairs = non_main_blocks.join(
        block_stats.select("bucket", col("block").alias("other_block")), "bucket"
    )
    symmetric_expr = (
        "stack(2, block, other_block, other_block, block) AS (block, other_block)"
    )
    return pairs.selectExpr("bucket", symmetric_expr).distinct()


def _verify_block_pair(docs: pa.Table, settings: DuplicateSettings) -> pa.Table:
    """Verify document pairs that share a bucket and are not yet connected, across two blocks or within one."""
    sets = RaggedArray.from_lists(docs["shingles"])
    buckets = docs["buckets"].to_pylist()
    indices, dictionary = dictionary_encode(sets.values)
    sets, sizes, in_current_set = (
        sets.with_values(indices),
        sets.lengths,
        np.zeros(len(dictionary), bool),
    )
    groups = docs["group_id"].to_numpy()
    max_sizes = docs["reach"].to_numpy()
    roots = groups.copy()
    seen_rows = defaultdict(list)

    for row, (block, other_block) in enumerate(
        zip(docs["block"].to_pylist(), docs["other_block"].to_pylist())
    ):
        peers = np.fromiter(
            set().union(*(seen_rows[other_block, bucket] for bucket in buckets[row])),
            np.int64,
        )
        for bucket in buckets[row]:
            seen_rows[block, bucket].append(row)
        peers = peers[
            (roots[peers] != roots[row])
            & (sizes[peers] <= max_sizes[row])
            & (sizes[row] <= max_sizes[peers])
        ]
        if len(peers):
            peer_sets, in_current_set[sets[row]] = sets.take(peers), True
            overlap, in_current_set[sets[row]] = (
                peer_sets.reduce(in_current_set.take(peer_sets.values)),
                False,
            )
            linked_roots = roots[
                [
                    row,
                    *peers[
                        sizes[peers] <= settings.largest_partner(sizes[row], overlap)
                    ],
                ]
            ]
            roots[np.isin(roots, linked_roots)] = linked_roots.min()

    links = np.unique(np.stack([groups, roots])[:, groups != roots], axis=1)
    return pa.table({"group_id": links[0], "root": links[1]})
