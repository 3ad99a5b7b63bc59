"""Index of web archive captures, globally ordered by URL key and capture time with an external merge sort.

Each task that reads archives sorts its captures into a run. The runs are range-partitioned, and one task merges the
slices in each range with a loser tree. Range boundaries may fall within one URL's captures, so a heavily captured URL
does not cause partition skew.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    spark_partition_id,
    split,
    struct,
    trim,
    when,
)

from ledgersift.llm.ragged import dictionary_encode
from ledgersift.workspace import (
    materialize,
    create_small_dataframe,
    get_target_partition_count,
)

CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ("url_key", "time_key", "id_key", "archive", "offset")
_ENTRY_COLUMNS = (
    "page_id",
    "url",
    "captured_at",
    "record_type",
    "refers_to",
    "payload_digest",
    "payload_bytes",
)
_LOCATION_COLUMNS = ("archive", "offset", "length")

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style key that sorts a domain's hosts together: ``org,example,blog)/path?a=1&b=2``.

    Lowercases the URL, sorts its query parameters and strips the scheme, user info, ``www``, default port, trailing
    slash and fragment. URLs without a host are only lowercased, and null maps to an empty string.
    """
    text = lower(trim(coalesce(url, lit(""))))
    pattern = r"(?s)^([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)(:[0-9]*)?([^?#]*)\??([^#]*)"
    scheme, host, port, path, query = (
        regexp_extract(text, pattern, group) for group in range(1, 6)
    )
    host_labels = reverse(split(regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\."))
    is_default_port = concat(scheme, port).isin("http:80", "https:443") | (port == ":")
    query_params = array_join(array_sort(array_remove(split(query, "&"), "")), "&")
    key = concat(
        array_join(host_labels, ","),
        when(is_default_port, "").otherwise(port),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query_params == "", "").otherwise(concat(lit("?"), query_params)),
    )
    return when(host == "", text).otherwise(key)


def build_capture_index(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index the output of ``read_archives`` in ``url_key`` and ``captured_at`` order, dropping payloads.

    Adds ``url_key``, ``index_position`` (0-based, global) and ``capture_no`` (1-based, per URL key). Ties are broken by
    page id, then archive and offset, with nulls first. Duplicate rows get distinct positions, empty input produces
    empty output, and extra columns are dropped.
    """
    spark = captures.sparkSession
    keyed = captures.select(
        *_ENTRY_COLUMNS,
        *_LOCATION_COLUMNS,
        url_key(col("url")).alias("url_key"),
        coalesce(col("captured_at").cast("string"), lit("")).alias("time_key"),
        coalesce("page_id", lit(-(2**63))).alias("id_key"),
    ).fillna({"archive": "", "offset": 0})
    run_cols = {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    runs = materialize(keyed.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_cols))

    n_ranges = max(
        math.ceil(runs.count() / captures_per_range), get_target_partition_count(spark)
    )
    slices = runs.repartitionByRange(n_ranges, *_SORT_COLUMNS).sortWithinPartitions(
        "place"
    )
    schema = slices.select(
        *_ENTRY_COLUMNS,
        *_LOCATION_COLUMNS,
        "url_key",
        "place",
        col("place").alias("visit"),
    ).schema
    merged = materialize(
        slices.mapInArrow(_merge_range, schema).withColumn(
            "range", spark_partition_id()
        )
    )

    offsets = create_small_dataframe(
        spark,
        _compute_range_offsets(merged),
        "range int, first_key string, start bigint, earlier bigint",
    )
    capture_offset = when(col("url_key") == col("first_key"), col("earlier")).otherwise(
        0
    )
    return merged.join(broadcast(offsets), "range").select(
        (col("start") + col("place")).alias("index_position"),
        "url_key",
        (capture_offset + col("visit")).alias("capture_no"),
        *_ENTRY_COLUMNS,
        *_LOCATION_COLUMNS,
    )


def merge_sorted_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a stable k-way merge of sorted runs with a loser tree, using one comparison per item per level.

    Node ``i`` has children ``2i`` and ``2i + 1``, the runs are the leaves, and each internal node stores the loser of
    its comparison. The winning run's next item is therefore only compared with the losers on its path to the root.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run_id: int) -> tuple:
        """Return the run's next entry as a tuple that sorts by item, with exhausted runs last."""
        return next(
            ((False, item, run_id) for item in iterators[run_id]), (True, run_id)
        )

    n_runs = len(iterators)
    winners = [None] * n_runs + [next_entry(run_id) for run_id in range(n_runs)]
    losers = [None] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if iterators else (True,)
    while not winner[0]:
        _, item, run_id = winner
        yield item
        winner = next_entry(run_id)
        node = (n_runs + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range partition's contiguous sorted slices, then number its rows overall and per URL key."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    keys = list(
        zip(
            *(table[name].to_numpy().tolist() for name in _SORT_COLUMNS),
            itertools.count(),
        )
    )
    boundaries = [0, *np.flatnonzero(np.diff(table["run"].to_numpy())) + 1, len(table)]
    order = [
        key[-1]
        for key in merge_sorted_runs(
            [keys[start:stop] for start, stop in itertools.pairwise(boundaries)]
        )
    ]

    merged = table.select([*_ENTRY_COLUMNS, *_LOCATION_COLUMNS, "url_key"]).take(order)
    positions = np.arange(len(table))
    url_ids, _ = dictionary_encode(merged["url_key"].combine_chunks())
    capture_numbers = positions - np.searchsorted(url_ids, url_ids) + 1
    yield from merged.append_column("place", [positions]).append_column(
        "visit", [capture_numbers]
    ).to_batches()


def _compute_range_offsets(merged: DataFrame) -> Iterator[tuple[int, str, int, int]]:
    """Yield each range's id, first URL key, global row offset and number of preceding rows with that key."""
    last_capture = F.max(struct("url_key", "visit"))
    summaries = (
        merged.groupBy("range")
        .agg(F.min("url_key"), count("*"), last_capture)
        .collect()
    )
    start, prev_key, prev_count = 0, None, 0
    for range_id, first_key, n_rows, (last_key, last_count) in sorted(summaries):
        capture_offset = prev_count if first_key == prev_key else 0
        yield range_id, first_key, start, capture_offset
        start = start + n_rows
        prev_key = last_key
        prev_count = last_count + capture_offset * (last_key == first_key)
