"""Tests for settings files and for CLI commands other than the full pipeline run."""

import pytest

from lapsewatch import cli
from lapsewatch.plans import names
from lapsewatch.plans.ledger import get_clean_table
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.tables import table_path
from lapsewatch.streaming import ledger, requests
from tests.helpers import collect_sorted_rows


@pytest.fixture
def run(workspace):
    return lambda *args: cli.main([*map(str, args), "--workspace", workspace.root])


def test_retrain_phase_1_stops_before_model_training(run, workspace, small_dir):
    assert run("retrain", "--phase", 2) == cli.EXIT_MISSING_INPUT
    assert (
        run("retrain", "--phase", 1, "--ledger", table_path(small_dir, "invoice_lines"))
        == 0
    )
    assert workspace.has(names.LABELS) and not workspace.has(names.scores(names.STACK))
    assert run("retrain", "--phase", 2) == 0
    thresholds = collect_sorted_rows(
        workspace.read(names.STACK_METRICS).select("window_name", "threshold")
    )
    assert [row[0] for row in thresholds] == ["test", "val"]
    assert thresholds[0][1] == thresholds[1][1]


def test_locate_prints_path_of_latest_table_version(spark, run, workspace, capsys):
    for _ in range(2):
        workspace.write("t", spark.range(1))
    assert run("locate", "t") == 0
    assert capsys.readouterr().out.split() == [workspace.path("t", 1)]


def test_drift_sets_exit_status(spark, run, workspace):
    workspace.write("old", spark.range(100))
    workspace.write("new", spark.range(50, 150))
    assert run("drift", workspace.path("old", 0), workspace.path("old", 0)) == 0
    assert run("drift", workspace.path("old", 0), workspace.path("new", 0)) == 1
    assert workspace.read(names.DRIFT_REPORT).first().ks_statistic == pytest.approx(0.5)
    assert (
        run("drift", workspace.path("old", 0), workspace.path("absent"))
        == cli.EXIT_FAILURE
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'non_product_codes = ["FEE"]\ntiers.high_from = 0.9\nstack.forest.numTrees = 5'
    )
    settings = Settings.from_toml(str(path))
    assert (settings.non_product_codes, settings.tiers.high_from) == (("FEE",), 0.9)
    assert settings.stack.forest == {**DEFAULTS.stack.forest, "numTrees": 5}
    assert settings.tiers.medium_from == DEFAULTS.tiers.medium_from

    path.write_text("horizon = 30")
    with pytest.raises(AttributeError, match="horizon"):
        Settings.from_toml(str(path))
