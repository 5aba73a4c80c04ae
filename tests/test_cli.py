"""End-to-end CLI tests that run on real CSV files and check exit codes."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from linepulse.cli import main
from linepulse.jobs import JOBS
from linepulse.plans.ingest.daily_run import STAGES
from linepulse.plans.ingest.handover import export_sources
from linepulse.sources.tables import read_sources
from tests.datasets import make_valid_files, write_delivery, write_rows

PROJECT_ROOT = Path(__file__).parent.parent
UNKNOWN_CHURNER = {"churn_label": ["msisdn,dt", "404,2025-05-31"]}


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command against this test's warehouse and returns its exit code."""
    return lambda *args: main(
        [*map(str, args), "--warehouse", str(tmp_path / "our warehouse")]
    )


def test_run_defaults_to_latest_delivery_and_fails_on_failed_checks(
    command, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    write_delivery(landing_dir / "2025-07-01", make_valid_files(2) | UNKNOWN_CHURNER)
    write_delivery(landing_dir / "2025-07-02", make_valid_files(3))
    assert command("run", "--landing", landing_dir, "--run-date", "2025-07-01") == 1
    assert command("run", "--landing", landing_dir) == 0
    assert command("show", "marts.mart_cx_kpi_rollup") == 0
    assert "Mast 3, roof" in capsys.readouterr().out
    assert (
        command(
            "sql", "SELECT sum(total_subs) * 1000 AS subs FROM marts.mart_cx_kpi_rollup"
        )
        == 0
    )
    assert "3000" in capsys.readouterr().out


def test_stages_run_separately_with_custom_namespace(spark, command, tmp_path, caplog):
    landing_dir = write_delivery(
        tmp_path / "landing", make_valid_files() | UNKNOWN_CHURNER
    )
    options = "--landing", landing_dir, "--namespace", "marts=reporting"
    assert [command("run", *options, "--stage", stage) for stage in STAGES] == [
        0,
        0,
        0,
        1,
    ]
    assert "churn_msisdn_exists_in_subscribers: 1" in caplog.text
    assert spark.table("reporting.mart_cx_kpi_rollup").count() == 3


def test_loads_flat_directory_and_validates_with_rules_file(command, tmp_path):
    extracts_dir = tmp_path / "daily extracts"
    rules_path = tmp_path / "rules.json"
    extracts_dir.mkdir()
    for source, lines in make_valid_files().items():
        (extracts_dir / f"{source}.csv").write_bytes(
            "\r\n".join(lines).encode("utf-8-sig")
        )
    assert command("resume", "--landing", extracts_dir) == 0

    child = {"child_table": "staging.stg_churn"}
    parent = {"parent_table": "staging.stg_subscribers"}
    checks = [
        {
            "type": "not_null",
            "table": "marts.mart_cx_kpi_rollup",
            "column": "total_subs",
        },
        {"type": "relationships", "child_column": "msisdn", "parent_column": "msisdn"}
        | child
        | parent,
    ]
    rules_path.write_text(json.dumps({"checks": checks}))
    assert command("check", "--rules", rules_path) == 0
    postpaid_check = {
        "type": "accepted_values",
        "table": "raw.subscribers",
        "column": "line_type",
        "values": ["PT"],
    }
    rules_path.write_text(json.dumps({"checks": [*checks, postpaid_check]}))
    assert command("check", "--rules", rules_path) == 1


def test_sources_round_trip_after_repeated_export(
    spark, settings, command, awkward_dir, tmp_path
):
    sources = read_sources(spark, awkward_dir)
    for _ in range(2):
        export_sources(sources, str(tmp_path / "exports"))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert command("run", "--landing", tmp_path / "exports", "--stage", "load") == 0
    for name, source_df in sources.items():
        expected = Counter(
            tuple(None if value == "" else value for value in row)
            for row in source_df.collect()
        )
        assert Counter(map(tuple, spark.table(f"raw.{name}").collect())) == expected


@pytest.mark.parametrize("name", ["run", "resume", "publish"])
def test_unknown_source_file_is_rejected_and_fails_run(
    spark, command, tmp_path, caplog, name
):
    landing_dir = write_delivery(tmp_path / "landing", make_valid_files())
    Path(landing_dir, "complaints_part2.csv").write_text(
        "\n".join(make_valid_files()["complaints"])
    )
    assert command(name, "--landing", landing_dir) == 1
    assert "complaints_part2.csv belongs to no source" in caplog.text
    if name != "publish":
        assert [row.reason for row in spark.table("raw.rejected_lines").collect()] == [
            "source"
        ] * 3


def test_resume_overwrites_rejected_lines_from_previous_run(spark, command, tmp_path):
    for name in ("run", "resume"):
        # Append a deliberately malformed line to each file.
        files = {source: [*lines, name] for source, lines in make_valid_files().items()}
        assert command(name, "--landing", write_delivery(tmp_path / name, files)) == 0
        assert [
            row.line_text for row in spark.table("raw.rejected_lines").collect()
        ] == [name] * 6


def test_infer_loads_unregistered_files_and_directories(spark, command, tmp_path):
    landing_dir = write_delivery(
        tmp_path / "new extracts", {"handsets": ["imei,note", '1,"two', 'lines"']}
    )
    Path(landing_dir, "tariffs.csv").write_text("code,fee\nS,9.5\n")
    assert command("infer", "--landing", landing_dir) == 0
    assert (
        spark.table("raw.handsets").first(),
        spark.table("raw.tariffs").first(),
    ) == ((1, "two\nlines"), ("S", 9.5))


@pytest.mark.parametrize(
    "name",
    [
        "model_key_tests",
        "declared_data_checks",
        "rule_driven_checks",
        "csv_to_mart_run",
    ],
)
def test_job_with_failed_checks_writes_output_and_exits_nonzero(
    spark, command, awkward_dir, tmp_path, name
):
    assert (
        command("job", name, "--tables", awkward_dir, "--output", tmp_path / "result")
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() >= 7


def test_example_rules_pass_on_valid_delivery(command, tmp_path):
    pytest.importorskip("yaml")
    assert (
        command(
            "resume",
            "--landing",
            write_delivery(tmp_path / "landing", make_valid_files()),
        )
        == 0
    )
    assert command("check", "--rules", PROJECT_ROOT / "examples" / "checks.yml") == 0


def test_publish_rejects_delivery_with_failed_check(command, tmp_path, capsys):
    assert (
        command(
            "publish",
            "--landing",
            write_delivery(tmp_path / "bad", make_valid_files() | UNKNOWN_CHURNER),
        )
        == 1
    )
    command("show")
    assert "mart_cx_kpi_rollup" not in capsys.readouterr().out


def test_follow_and_ingest_exit_when_caught_up_and_register_tables(
    command, tmp_path, capsys
):
    ticket = {"msisdn": 4711, "sr_classification": "Technical"}
    write_rows(tmp_path / "inbox" / "complaints" / "1.parquet", "complaints", [ticket])
    write_delivery(tmp_path / "landing" / "2025-07-01", make_valid_files())
    assert (
        command("follow", "technical_complainants", "--inbox", tmp_path / "inbox") == 0
    )
    assert command("ingest", "--landing", tmp_path / "landing") == 0
    command("sql", "SELECT msisdn FROM marts.technical_complainants")
    command("show", "raw.device_location_deliveries")
    stdout = capsys.readouterr().out
    assert "4711" in stdout and "Mast 3, roof" in stdout


def test_job_applies_settings_and_writes_full_result(
    spark, command, sample_dir, tmp_path
):
    output_dir = tmp_path / "result"
    settings = "--set", "top=2", "--set", "end_date=2025-06-01"
    assert (
        command(
            "job",
            "worst_sites_per_segment",
            "--tables",
            sample_dir,
            *settings,
            "--output",
            output_dir,
        )
        == 0
    )
    assert spark.read.parquet(str(output_dir)).count() == 8


@pytest.mark.parametrize("setting", ["colour=red", "top=many"])
def test_invalid_setting_exits_with_usage_error(command, setting):
    with pytest.raises(SystemExit) as exc_info:
        command(
            "job", "worst_sites_per_segment", "--tables", "unused", "--set", setting
        )
    assert exc_info.value.code == 2


def test_every_job_is_listed_with_description(capsys):
    assert main(["jobs"]) == 0
    entries = [
        line.partition(": ")
        for line in capsys.readouterr().out.splitlines()
        if not line.startswith(" ")
    ]
    assert [name for name, _, description in entries if description] == list(JOBS)


def test_every_job_is_documented():
    jobs_doc = (PROJECT_ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in jobs_doc] == []
