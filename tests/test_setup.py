"""Tests for settings, periods, the shared directory and the CLI."""

from threading import Barrier
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.helpers import at, collect_sorted_rows
from zonecast import Period, Settings, cli
from zonecast.operators.registry import CHAMPION
from zonecast.session import get_shared_dir, run_concurrently
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.workspace import Workspace


def test_periods_include_their_last_day():
    assert Period.days("2025-01-21", "2025-01-25").end == at("2025-01-26")
    assert Period.month("2024-12").first_and_last() == [
        "2024-12-01 00:00:00",
        "2024-12-31 23:45:00",
    ]
    assert Period.month("2024-02").end == at("2024-03-01")


def test_settings_file_overrides_only_specified_keys():
    settings = Settings.from_toml(
        "[calendar]\ntest = [2025-01-27, 2025-01-30]\n[features]\nlags = [1, 96]"
    )
    assert settings.calendar.test == Period.days("2025-01-27", "2025-01-30")
    assert (settings.features.lags, settings.features.rolling) == (
        (1, 96),
        Settings().features.rolling,
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[gate]\nmin_gain = 3", "unknown settings for GatePolicy: min_gain"),
        ("[features]\nlags = [0]", "at least 1"),
        ("[calendar]\nvalidation = [2025-01-20, 2025-01-25]", "must end before"),
        ("[calendar]\ntest = [2025-01-30, 2025-01-27]", "must start before it ends"),
    ],
)
def test_rejects_settings_that_are_invalid_or_cause_leakage(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_toml(text)


def test_workspaces_default_to_unique_paths_under_shared_dir(spark):
    first, second = Workspace(spark), Workspace(spark)
    assert first.root.startswith(get_shared_dir(spark)) and first.root != second.root


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_independent_steps_run_concurrently_and_propagate_exceptions(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cli_passes_options_and_writes_result(spark, sample_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[features]\nlags = [3]\nrolling = []")
    options = [
        "--output",
        str(tmp_path),
        "--settings",
        str(settings_path),
        "--keep-burn-in",
        "--show",
        "1",
    ]
    assert cli.main(["feature_table", sample_dir, *options]) == 0
    output_table = pq.read_table(tmp_path / "feature_table")
    assert (
        output_table.column_names[-1] == "lag_3"
        and output_table["lag_3"].null_count > 0
    )
    assert "lag_3" in capsys.readouterr().out


def test_cli_reports_missing_input_on_stderr(spark, sample_dir, tmp_path, capsys):
    assert (
        cli.main(["forecast_next_interval", sample_dir, "--output", str(tmp_path)]) == 1
    )
    assert "names no champion" in capsys.readouterr().err


def test_cli_outputs_series_for_requested_zone(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            ["top_zone_series", awkward_dir, "--zone", "99", "--output", str(tmp_path)]
        )
        == 0
    )
    assert collect_sorted_rows(Workspace(spark, tmp_path).read("top_zone_series")) == [
        (99, at("2025-02-17 10:00"), 4.5, None)
    ]


def test_cli_rolls_back_only_to_registered_version(spark, tmp_path):
    registry = ModelRegistry(Workspace(spark, tmp_path))
    for version in ("old", "new"):
        registry.register(
            version, None, Period.month("2025-01"), {}, CHAMPION, "trained"
        )
    assert cli.main(["promote", str(tmp_path), "unknown"]) == 1
    assert cli.main(["promote", str(tmp_path), "old", "--reason", "rolled back"]) == 0
    lineage = collect_sorted_rows(
        registry.workspace.read("lineage"), "model_version", "status", "reason"
    )
    assert lineage == [
        ("new", "archived", "trained"),
        ("old", "champion", "rolled back"),
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
