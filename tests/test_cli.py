from __future__ import annotations

import pytest

from feedlens import cli
from feedlens.operators.experiments import Arms
from feedlens.periods import Period
from tests.support import to_datetime, day, collect_sorted_tuples, view, write_inputs


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return write_inputs(tmp_path / "inputs", feed_actions=[view(1, "2022-03-04 10:00")])


def test_options_are_parsed_by_type():
    argv = (
        "linearized_likes --data x --period ..2023-10-04 --pairs 0:3,1:2 --digits none"
    )
    args = cli.build_parser().parse_args(argv.split())
    assert args.period == Period(last=day("2023-10-04"))
    assert (args.pairs, args.digits) == ([Arms(0, 3), Arms(1, 2)], None)


def test_run_time_defaults_to_now_and_period_is_required(monkeypatch, capsys):
    monkeypatch.setattr(cli, "utc_now", lambda: to_datetime("2031-05-06 07:08"))
    parse_args = cli.build_parser().parse_args
    assert parse_args(["daily_cube_load", "--data", "x"]).run_date == day("2031-05-06")
    assert parse_args(["anomaly_alert_run", "--data", "x"]).now == to_datetime(
        "2031-05-06 07:08"
    )
    with pytest.raises(SystemExit):
        parse_args(["ab_test_report", "--data", "x"])
    assert "required: --period" in capsys.readouterr().err


def test_help_lists_every_entry_point():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.ENTRY_POINTS)


def test_job_runs_for_explicit_run_date(spark, data_dir, output):
    path_args = ["--data", data_dir, "--output", output, "--save", f"{output}/result"]
    cli.main(["feed_daily_report", "--run-date", "2022-03-05", *path_args])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/result"), "section", "dau"
    ) == [
        ("headline", 1),
        ("trend", 1),
    ]


def test_sql_command_prints_result(data_dir, capsys):
    cli.main(["sql", "--data", data_dir, "SELECT upper(action) FROM feed_actions"])
    assert "VIEW" in capsys.readouterr().out
