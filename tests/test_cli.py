"""Tests for the CLI and SQL views."""

from datetime import datetime

import pytest

from tests.support import NOW, add_rows, make_message, to_epoch_millis, make_payload
from tidegate import cli, views
from tidegate.schemas import MAIN_TOPIC


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def topic_dir(tmp_path):
    add_rows(
        tmp_path,
        MAIN_TOPIC,
        [
            make_message(0, make_payload()),
            make_message(1, make_payload(device_type="car")),
        ],
    )
    return tmp_path


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for job in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert "--save-to" in capsys.readouterr().out
    assert "nightly-maintenance" in parser.format_help()


def test_options_are_typed_and_use_job_defaults():
    command_line = (
        "nightly-maintenance --data-dir in --retention-days 3 --now 2025-03-11T02:00"
    )
    options = cli.build_parser().parse_args(command_line.split())
    assert (options.retention_days, options.target_bytes) == (3, 256 * 2**20)
    assert options.now == datetime(2025, 3, 11, 2)
    service_options = cli.build_parser().parse_args(
        "run-job --topic in --output out".split()
    )
    assert (service_options.commit_interval_seconds, service_options.once) == (
        60,
        False,
    )


def test_missing_input_exits_with_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("gate-summary")


def test_save_to_writes_full_result(spark, run, topic_dir, output):
    run("gate-outcomes", "--data-dir", topic_dir, "--save-to", output)
    saved_rows = spark.read.parquet(output).collect()
    assert {row.gate for row in saved_rows} == {"all", "check_device_type"}


def test_run_sql_can_query_validated_messages(run, topic_dir, capsys):
    statement = "SELECT reason FROM judged_messages WHERE NOT passed"
    run("run-sql", "--data-dir", topic_dir, "--statement", statement)
    assert "'car' not in allowed set" in capsys.readouterr().out


def test_creates_views_for_all_available_tables(spark, topic_dir, odd_dir):
    assert views.create_views(spark, str(topic_dir)) == [MAIN_TOPIC, "judged_messages"]
    view_names = views.create_views(spark, odd_dir)
    assert len(view_names) == 16
    assert not any(spark.table(name).isEmpty() for name in view_names[-4:])


def test_quality_gates_are_callable_from_sql(spark):
    views.create_gate_function(spark)
    now_ms = to_epoch_millis(NOW)
    reasons_df = spark.sql(
        f"""SELECT gate_reason('ada', 'play', 'tv', {now_ms}, duration, {now_ms})
        FROM VALUES (5), (-5) AS events(duration)"""
    )
    assert [row[0] for row in reasons_df.collect()] == [
        "ok",
        "check_schema:duration_ms must be >= 0, got -5",
    ]
