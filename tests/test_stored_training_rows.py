"""Tests that input spread over many files is materialized once as Parquet and training scans only that copy."""

import pytest

from ledgersift.functions.features import LABEL
from ledgersift.operators.ensemble import Ensemble
from ledgersift.operators.scaling import select_trainable_rows
from ledgersift.plans import training
from ledgersift.sources.tables import read_labelled_transactions, table_path
from tests.support import SMALL_ENSEMBLE_SETTINGS, assert_same_rows, get_physical_plan


class TrainingStarted(Exception):
    pass


@pytest.fixture(scope="module")
def wide_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("wide"))
    read_labelled_transactions(spark, awkward_dir).repartition(130).write.parquet(
        table_path(data_dir, "txn_history")
    )
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        training.ensemble_training_run,
        training.score_new_transactions,
    ],
)
def test_training_scan_prunes_unused_columns(
    spark, wide_dir, tmp_path, monkeypatch, job
):
    def intercept_fit(train_df, _, holdout=None):
        raise TrainingStarted(
            train_df if holdout is None else train_df.union(holdout).drop("split")
        )

    monkeypatch.setattr(Ensemble, "fit", intercept_fit)
    with pytest.raises(TrainingStarted) as exc_info:
        job(spark, wide_dir, str(tmp_path), SMALL_ENSEMBLE_SETTINGS)
    (df,) = exc_info.value.args
    plan = get_physical_plan(df.select(LABEL))
    assert "FileScan parquet" in plan and "log_amount" not in plan
    assert not any("txn_history" in path for path in df.inputFiles())
    assert_same_rows(
        df, select_trainable_rows(read_labelled_transactions(spark, wide_dir))
    )


def test_gradient_boosting_is_independent_of_input_file_layout(
    spark, awkward_dir, wide_dir
):
    few_files_df, many_files_df = (
        training.gradient_boosting(spark, data_dir, settings=SMALL_ENSEMBLE_SETTINGS)
        for data_dir in (awkward_dir, wide_dir)
    )
    assert "FileScan parquet" in get_physical_plan(many_files_df)
    assert_same_rows(many_files_df, few_files_df)
