import datetime
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from ledgersift.operators.drift import feature_drift
from ledgersift.operators.ensemble import Ensemble, ModelRegistry
from ledgersift.operators.scaling import select_trainable_rows
from ledgersift.sources.results import ResultFolder
from ledgersift.sources.tables import read_labelled_transactions
from ledgersift.workspace import create_small_dataframe
from tests.support import SMALL_ENSEMBLE_SETTINGS, average_precision, query, to_pandas


@pytest.fixture(scope="module")
def ensemble(spark, awkward_dir):
    return Ensemble.fit(
        select_trainable_rows(read_labelled_transactions(spark, awkward_dir)),
        SMALL_ENSEMBLE_SETTINGS,
    )


@pytest.fixture
def pretrained(ensemble, monkeypatch):
    """Patch Ensemble.fit to return the module-scoped ensemble so jobs skip retraining."""
    monkeypatch.setattr(Ensemble, "fit", lambda *_: ensemble)


def test_partially_saved_ensemble_cannot_be_activated(spark, ensemble, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="in use"):
        registry.in_use()
    registry.put_in_use(registry.add(ensemble))
    ResultFolder(spark, tmp_path / "stopped").write(
        "scaler", ensemble.scaler.to_frame(spark)
    )
    with pytest.raises(FileNotFoundError, match="no completely saved"):
        registry.put_in_use("stopped")
    assert registry.in_use().forest.importances == ensemble.forest.importances


def test_feature_drift_matches_known_values(spark):
    train_df, new_df = (
        create_small_dataframe(spark, zip(values), "x int")
        for values in ([1, 2, 2, 3], [0, 2, 3, 3, 9])
    )
    assert feature_drift(train_df, new_df, ["x"]).first()[1:] == pytest.approx(
        (4, 5, 2, 3.4, 3 / 4 - 2 / 5, 2)
    )
    assert feature_drift(train_df, new_df.limit(0), ["x"]).first() == (
        "x",
        4,
        0,
        2,
        None,
        None,
        None,
    )
