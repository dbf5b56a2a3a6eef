"""Tests for running corpus jobs from the command line."""

import pandas as pd
import pytest

from reqsift import cli
from reqsift.llm import jobs


def test_accepts_domain_weights_option(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--domain-weights", "en=3", "de=1", "--budget", "0.4"]
    options += ["--save-to", str(tmp_path / "out")]
    cli.main(["plan_mixture", small_data, *options], cli.get_module_jobs(jobs))
    plan = pd.read_parquet(tmp_path / "out")
    sampled_fractions = (plan.rate * plan.tokens).groupby(
        plan.domain
    ).sum() / plan.tokens.sum()
    assert sampled_fractions.to_dict() == pytest.approx(
        {"en": 0.3, "de": 0.1, "es": 0, "fr": 0}, abs=0.01
    )
