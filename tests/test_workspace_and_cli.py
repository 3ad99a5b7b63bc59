from types import SimpleNamespace

import pytest

from ledgersift import cli
from ledgersift.sources.results import ResultFolder
from ledgersift.workspace import (
    CHECKPOINT_SETTING,
    run_concurrently,
    make_unique_path,
    get_shared_dir,
)


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get(CHECKPOINT_SETTING)
        in make_unique_path(spark, "a")
        != make_unique_path(spark, "a")
    )
    assert spark.conf.get(CHECKPOINT_SETTING) in ResultFolder(spark).root
    assert (
        get_shared_dir(
            make_stub_session("yarn", {CHECKPOINT_SETTING: "/shared/scratch"})
        )
        == "/shared/scratch"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert get_shared_dir(make_stub_session("local[2]", {}))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_shared_dir(make_stub_session(master, {}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__.splitlines()[0] in help_text
        for name, job in cli.discover_jobs().items()
    )


@pytest.mark.parametrize(
    ("job", "saved_as", "n_rows"),
    [("class_weights", "class_weights", 2), ("screening_baseline", "baseline", 1)],
)
def test_run_job_writes_result_to_output_dir(
    spark, small_dir, tmp_path, job, saved_as, n_rows
):
    cli.run_job(spark, cli.discover_jobs()[job], small_dir, str(tmp_path))
    assert ResultFolder(spark, tmp_path).read(saved_as).count() == n_rows


def test_cli_threshold_override_changes_alert_count(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def count_alerts(*cli_args):
        cli.main(["screen_new_transactions", small_dir, str(tmp_path), *cli_args])
        return (
            ResultFolder(spark, tmp_path)
            .read("screened_batch")
            .where("pred_zscore = 1")
            .count()
        )

    assert (
        count_alerts("--set", "zscore_threshold=1")
        > count_alerts()
        > count_alerts("--set", "settings.zscore_threshold=99")
        == 0
    )
