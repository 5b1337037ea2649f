"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from tests.tables import rows_of
from traitmill import cli
from traitmill.jobs import JOBS
from traitmill.sources.store import Store


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("name", JOBS)
def test_every_job_parameter_has_a_cli_option(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    for parameter in list(inspect.signature(JOBS[name]).parameters)[1:]:
        assert f"--{parameter.replace('_', '-')}" in help_text


def test_date_options_are_passed_to_job(spark, run, tables, out):
    events = [{"account_id": 1, "occurred_at": f"2024-03-0{day}"} for day in (1, 2, 3)]
    source = tables(activity_log=events)
    dir_options = f"--data-dir {source} --out-dir {out}"
    run(f"profile_daily_refresh {dir_options} --last-day 2024-03-02 --loads 1")
    totals_df = Store(spark, out).read("activity_totals")
    assert rows_of(totals_df, "events", "last_load") == [(2, date(2024, 3, 2))]


def test_publishes_result_when_job_does_not_write_it(spark, run, tables, out, capsys):
    run(
        f"rfm_scores --data-dir {tables(purchases=[{'account_id': 7}])} --out-dir {out} --show 5"
    )
    assert rows_of(Store(spark, out).read("rfm_scores"), "account_id") == [(7,)]
    assert "r_score" in capsys.readouterr().out
