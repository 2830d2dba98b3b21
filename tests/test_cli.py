"""Tests for the command-line interface."""

from dataclasses import replace
from functools import wraps

import pytest

from creditloom import cli
from creditloom.model.settings import FULL
from tests.support import get_sample_data_dir


@pytest.mark.parametrize("job", [None, *cli.JOBS])
def test_help_prints_usage(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"] if job else ["--help"])
    assert "usage: creditloom" in capsys.readouterr().out


def test_result_is_saved_or_shown(spark, tmp_path, capsys):
    cli.main(
        [
            "last_k_payments",
            get_sample_data_dir("sf0.001"),
            "--k",
            "2",
            "--save",
            str(tmp_path / "latest"),
        ]
    )
    assert {
        row.recency for row in spark.read.parquet(str(tmp_path / "latest")).collect()
    } == {1, 2}
    cli.main(["pos_recent_late", get_sample_data_dir("sf0.001"), "--show", "1"])
    assert "late_payment_sum" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, monkeypatch):
    captured_options = {}

    @wraps(cli.JOBS["default_risk_run"])
    def capture_options(session, **options):
        captured_options.update(options)
        return session.range(0)

    monkeypatch.setitem(cli.JOBS, "default_risk_run", capture_options)
    options = "--output-dir out --patience 7 --stratify --no-write-files --folds 5"
    cli.main(["default_risk_run", "in", *options.split()])
    assert captured_options == {
        "data_dir": "in",
        "output_dir": "out",
        "settings": replace(FULL, patience=7),
        "folds": 5,
        "suffix": "_finalmodel",
        "debug": False,
        "stratify": True,
        "write_files": False,
    }
