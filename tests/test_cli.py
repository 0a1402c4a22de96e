"""Tests for running jobs from the command line."""

import json
from datetime import date
from itertools import chain
from pathlib import Path

import pytest

from tests.helpers import to_multiset, rows
from tillworks import cli
from tillworks.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def parse_command(command):
    return vars(cli.build_parser().parse_args(command.split()))


def test_every_job_has_help_and_readme_entry(capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    parser = cli.build_parser()
    for job in chain(*JOBS.values()):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
        assert f"`{job.__name__}`" in readme


def test_options_are_parsed_to_parameter_types():
    backfill_args = parse_command(
        "backfill_month --source-dir a --schema-dir b --month 2024-03-01"
    )
    assert backfill_args["month"] == date(2024, 3, 1)
    load_args = parse_command(
        "retail_warehouse_load --source-dir a --retail-id 7 --no-relabel"
    )
    assert (load_args["retail_id"], load_args["relabel"]) == (7, False)
    assert "environment" not in load_args
    stream_args = parse_command(
        'topic_stream_source --source-dir a --starting-offsets {"0":5}'
    )
    assert stream_args["starting_offsets"] == {"0": 5}


def test_reads_options_from_file(tmp_path):
    (tmp_path / "prod").write_text("--source-dir=a\n--environment=prod\n")
    assert parse_command(f"all_tenants_load @{tmp_path}/prod")["environment"] == "prod"


def test_missing_required_argument_exits_with_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        parse_command("item_master")
    assert "--source-dir" in capsys.readouterr().err


def test_constraint_check_applies_custom_rules_and_writes_output(
    spark, odd_dir, tmp_path, target
):
    rules = [
        {
            "kind": "unique",
            "name": "one_row",
            "table": "retailers",
            "columns": ["retail_id"],
        },
        {
            "kind": "check",
            "name": "named",
            "table": "retailers",
            "condition": "schema_name != ''",
        },
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    options = [
        "--source-dir",
        odd_dir,
        "--rules",
        f"{tmp_path}/rules.json",
        "--output",
        target,
    ]
    cli.main(["constraint_check", *options])
    assert rows(spark.read.parquet(target)) == to_multiset(
        ("one_row", 9, 4), ("named", 9, 1)
    )
