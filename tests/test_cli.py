"""CLI tests, run in-process against the shared test SparkSession."""

from __future__ import annotations

import json

import pytest

from labelmill.cli import build_parser, main
from labelmill.plans.catalog import TABLE_JOBS
from tests.comparing import bag
from tests.inputs import HEADER, write_text


@pytest.fixture
def call(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, capsys.readouterr().out

    return run_cli


@pytest.fixture
def labels(tmp_path):
    content = f"{HEADER}\nk,l,1\n,l,1\nj,l,0\n"
    return write_text(tmp_path / "landing" / "feed" / "labels.csv", content)


@pytest.mark.parametrize(
    "command",
    ["clean-csv", "ingest", "ingest-audited", "ingest-gated", "ingest-typed", "flow"],
)
def test_ingest_commands_print_json_report(call, labels, out, command):
    exit_code, stdout = call(command, labels, "--root", out)
    assert (exit_code, json.loads(stdout)["statistics"]["transformed_count"]) == (0, 2)

    exit_code, stdout = call(command, labels, "--root", out, "--key", "Absent")
    assert exit_code == 1 and "Absent" in json.loads(stdout)["error"]


def test_preview(call, labels):
    assert [row["ImageID"] for row in json.loads(call("preview", labels)[1])] == [
        "k",
        "j",
    ]


def test_latest_validate_and_report_commands(call, labels, out):
    assert call("latest", "--root", out) == (1, "")
    assert call("report", "--root", out)[0] == 0
    call("clean-csv", labels, f"{out}/mine", "--root", out)
    assert call("latest", "--root", out) == (0, f"{out}/latest\n")

    call("ingest-typed", labels, f"{out}/typed", "--root", out)
    assert "ordered_columns" in call("setup-suite", "--root", out)[1]
    exit_code, stdout = call("validate", f"{out}/typed", "--root", out)
    assert exit_code == 1 and '"observed": "bigint"' in stdout
    assert f"{out}/typed" in call("report", "--root", out)[1]


def test_table_jobs_read_landed_files(spark, call, labels, tmp_path, out):
    assert call("land", tmp_path / "landing", f"{out}/tables")[0] == 0
    call(
        "table",
        "file_previews",
        f"{out}/tables",
        "--preview-rows",
        1,
        "--save",
        f"{out}/saved",
    )
    assert bag(spark.read.parquet(f"{out}/saved"), "cell_text") == {
        ("k",): 1,
        ("l",): 1,
        ("1",): 1,
    }


def test_stream_command(spark, call, tmp_path, out):
    write_text(
        tmp_path / "label_csv" / "a.csv",
        "row_id,image_id,label_name,confidence\n1,k,l,1\n",
    )
    assert call("stream", "clean_labels", tmp_path, out)[0] == 0
    assert spark.read.parquet(f"{out}/clean_labels/rows").count() == 1


def test_every_table_job_has_help(capsys):
    parser = build_parser()
    for args in ([], ["table"], *(["table", name] for name in TABLE_JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--rows-per-file" in capsys.readouterr().out
