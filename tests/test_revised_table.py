"""Tests for MergeOnReadTable, whose upserts write only the changed rows."""

import pytest

from ledgersift.sources.files import CommitLog
from ledgersift.sources.stored import MergeOnReadTable
from ledgersift.workspace import create_small_dataframe

INITIAL_ROWS = {None: 0, **dict.fromkeys(range(200), 0)}


def totals(spark, totals_by_merchant):
    return create_small_dataframe(
        spark, totals_by_merchant.items(), "merchant_id bigint, total bigint"
    )


def read_as_dict(table):
    rows = table.read().select("merchant_id", "total").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.fixture
def table(spark, tmp_path):
    totals_table = MergeOnReadTable(
        spark, str(tmp_path / "totals"), ["merchant_id"], max_revisions=3
    )
    totals_table.create(totals(spark, INITIAL_ROWS))
    return totals_table


def test_upsert_writes_only_changed_rows_until_compaction(spark, table):
    expected, written_counts = dict(INITIAL_ROWS), []
    for changes in ({None: 1, 5: 1}, {5: 2, 500: 2}, {6: 3}, {6: 3}, {None: None}):
        (revision,) = table.upsert(totals(spark, changes))
        written_counts.append(
            spark.read.parquet(f"{table.path}/*/revision={revision}").count()
        )
        expected |= changes
        assert read_as_dict(table) == expected
    assert written_counts == [2, 2, len(expected), 1, 1]
    assert table.unused_folders() == []


def test_empty_and_uncommitted_upserts_do_not_affect_reads(spark, table, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    table.upsert(totals(spark, {}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", fail_commit)
        table.upsert(totals(spark, {1: 9}))
    reopened_table = MergeOnReadTable(spark, table.path, table.keys)
    reopened_table.upsert(totals(spark, {2: 7}))
    assert read_as_dict(reopened_table) == INITIAL_ROWS | {2: 7}
