"""Test the command-line interface."""

import re
from pathlib import Path

import pandas as pd
import pytest

from reqsift import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"clean_requests", "stream_score_requests"} <= cli.discover_jobs().keys()
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_parameters_are_exposed_as_cli_options(small_data, tmp_path, capsys):
    options = ["--threshold", "7", "--sweep-only", "--output-dir", str(tmp_path)]
    cli.main(["evaluate_score_engine", small_data, *options])
    assert "accuracy" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "metrics.parquet").threshold.tolist() == [7]
    assert not (tmp_path / "predictions.parquet").exists()


def test_results_with_array_columns_can_be_saved_as_csv(small_data, tmp_path):
    save_options = ["--save-to", str(tmp_path / "alerts"), "--format", "csv"]
    cli.main(["signature_alerts_v1", small_data, *save_options])
    alerts = pd.concat(map(pd.read_csv, tmp_path.glob("alerts/*.csv"))).alerts
    assert {"[]", '["SQL Injection"]'} <= set(alerts)


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["clean_requests", str(tmp_path)])
    assert "'raw_requests' is missing" in capsys.readouterr().err
