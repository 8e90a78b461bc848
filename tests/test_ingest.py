"""Tests for the single-input CSV ingest jobs. All labels and malformed files are synthetic."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from labelmill.errors import MissingColumnError, QualityGateError
from labelmill.operators import rules
from labelmill.plans import ingest
from labelmill.plans.ingest.csv_to_parquet import audit_output
from labelmill.plans.ingest.typed import reconcile_count
from labelmill.plans.validation import SuiteStore, ValidationReport
from labelmill.sources import copying, files
from labelmill.sources.run_folders import RunFolders
from tests.comparing import bag
from tests.inputs import HEADER, csv_records, list_part_files, make_df, key, write_text

REPORTING_JOBS = [
    ingest.clean_csv,
    ingest.ingest_and_audit,
    ingest.ingest_and_gate,
    ingest.ingest_inferring_types,
]
MISSING_KEY_LINES = (25, 33, 49)
LINES = [
    f"{'' if n in MISSING_KEY_LINES else key(n * 7919)},/m/t{n % 38},1"
    for n in range(50)
]
EXPECTED_COUNTS = {"initial_count": 50, "transformed_count": 47, "filtered_count": 3}


@pytest.fixture
def settings(out):
    return ingest.IngestSettings(root=out)


@pytest.fixture
def labels(tmp_path):
    return write_text(tmp_path / "labels.csv", "\n".join([HEADER, *LINES]))


@pytest.fixture
def keyless(tmp_path):
    return write_text(tmp_path / "keyless.csv", f"{HEADER}\n,/m/a,1\n")


def test_clean_csv_end_to_end(spark, labels, settings):
    report = json.loads(
        ingest.clean_csv(spark, labels, None, settings, crlf=True).to_json()
    )

    valid_lines = [line for line in LINES if not line.startswith(",")]
    (part_file,) = list_part_files(report["output_path"])
    assert part_file.suffix == ".csv"
    assert part_file.read_bytes().decode() == "\r\n".join([HEADER, *valid_lines, ""])
    assert list(report) == [
        "success",
        "timestamp",
        "statistics",
        "sample_rows",
        "output_path",
    ]
    assert report["statistics"] == EXPECTED_COUNTS
    assert report["sample_rows"] == [
        dict(zip(HEADER.split(","), line.split(","))) for line in valid_lines[:5]
    ]
    assert re.search(r"/csv_\d{8}_\d{6}$", report["output_path"])
    assert datetime.fromisoformat(report["timestamp"])


def test_each_job_applies_its_own_key_policy(spark, tmp_path, settings):
    keys = ["k1", "", '""', "   ", "\t", "\xa0", "NA", "null", " k2 ", "k3", "k1"]
    path = write_text(
        tmp_path / "keys.csv", "\n".join([HEADER, *(f"{k},l,1" for k in keys)])
    )
    reports = [job(spark, path, None, settings) for job in REPORTING_JOBS]
    assert [report.statistics["transformed_count"] for report in reports] == [
        6,
        9,
        9,
        7,
    ]


def test_new_run_updates_latest_and_retains_previous_runs(
    spark, labels, keyless, settings
):
    run_folders = RunFolders(spark, settings.root)
    assert run_folders.describe_outputs("csv").collect() == []
    ingest.clean_csv(spark, labels, None, settings)
    empty_run = ingest.clean_csv(spark, keyless, None, settings)

    assert empty_run.sample_rows == []
    assert run_folders.read_latest().columns == HEADER.split(",")
    outputs = bag(
        run_folders.describe_outputs("csv"), "run_no", "stored_count", "is_latest"
    )
    assert outputs == {(1, 47, False): 1, (2, 0, True): 1}


def test_custom_output_path_is_published_as_latest(spark, labels, settings, tmp_path):
    ingest.clean_csv(spark, labels, str(tmp_path / "new parent" / "chosen"), settings)
    assert RunFolders(spark, settings.root).read_latest().count() == 47


def test_failed_write_leaves_latest_unchanged(spark, labels, settings):
    def fail_on_later_row(df):
        return df.filter(F.assert_true(F.col("LabelName") != "/m/t37").isNull())

    successful_run = ingest.clean_csv(spark, labels, None, settings)
    failing_settings = replace(settings, transforms=[fail_on_later_row], preview_rows=0)
    assert not ingest.clean_csv(spark, labels, None, failing_settings)
    assert not ingest.clean_csv(
        spark, labels, successful_run.output_path, failing_settings
    )

    run_folders = RunFolders(spark, settings.root)
    assert len(run_folders.stamps("csv")) == 1
    assert run_folders.read_latest().count() == 47


@pytest.mark.parametrize("job", REPORTING_JOBS)
@pytest.mark.parametrize(
    ("content", "named_in_error"),
    [(None, "input.csv"), ("", "ImageID"), ("imageid,LabelName\nk,l\n", "ImageID")],
)
def test_invalid_input_returns_failure_report_and_writes_no_output(
    spark, tmp_path, settings, job, content, named_in_error
):
    path = tmp_path / "input.csv"
    if content is not None:
        write_text(path, content)
    report = job(spark, str(path), None, settings)

    assert not report and named_in_error in report.error
    assert set(report.as_dict()) == {"success", "timestamp", "error"}
    assert not Path(settings.root).exists()


@pytest.mark.parametrize("job", REPORTING_JOBS)
def test_input_cannot_be_overwritten(spark, labels, settings, job):
    assert "overlaps" in job(spark, labels, str(Path(labels).parent), settings).error
    assert Path(labels).exists()


def test_task_error_is_reported_without_stack_trace(spark, tmp_path, settings):
    write_text(tmp_path / "in" / "a.csv", "ImageID,LabelName\nk,l\n")
    write_text(tmp_path / "in" / "b.csv", "LabelName,ImageID\nl,k\n")
    error = ingest.ingest_and_audit(spark, str(tmp_path / "in"), None, settings).error
    assert "b.csv" in error and "header" in error and len(error) < 2000


def test_custom_key_column_and_transforms(spark, tmp_path, settings):
    def fill_missing_codes(df):
        return df.select("id", F.coalesce("`the.code`", "fallback").alias("the.code"))

    path = write_text(
        tmp_path / "wide.csv", "id,the.code,fallback\n007,,x\n008, ,y\n,NA,\n"
    )
    custom_settings = replace(settings, key="the.code", transforms=[fill_missing_codes])
    assert ingest.preview_csv(spark, path, custom_settings) == [
        {"id": "007", "the.code": "x"},
        {"id": "", "the.code": "NA"},
    ]
    assert (
        ingest.clean_csv(spark, path, None, custom_settings).statistics[
            "filtered_count"
        ]
        == 1
    )


def test_ingest_to_parquet_is_idempotent_and_propagates_errors(
    spark, labels, settings, caplog
):
    caplog.set_level("INFO", "labelmill")
    paths = {
        ingest.ingest_to_parquet(spark, labels, None, settings).output_path
        for _ in range(2)
    }
    assert [spark.read.parquet(path).count() for path in paths] == [47]
    assert "50 rows read, 47 kept, 3 dropped" in caplog.text

    with pytest.raises(FileNotFoundError, match="data/labels.csv"):
        ingest.ingest_to_parquet(spark, settings=settings)
    with pytest.raises(MissingColumnError):
        ingest.ingest_to_parquet(spark, labels, None, replace(settings, key="Other"))


def test_audit_counts_stored_rows(spark, labels, settings):
    report = ingest.ingest_and_audit(spark, labels, None, settings)
    assert report.statistics == EXPECTED_COUNTS | {
        "stored_count": 47,
        "null_key_count": 0,
    }
    assert bag(
        RunFolders(spark, settings.root).describe_outputs("parquet"), "stored_count"
    ) == {(47,): 1}


def test_null_keys_and_count_mismatch_in_output_only_log_warnings(spark, out, caplog):
    make_df(spark, [("",), (None,)], "ImageID string").write.parquet(out)
    assert audit_output(spark, out, "ImageID") == {
        "stored_count": 2,
        "null_key_count": 1,
    }
    assert reconcile_count(spark.read.parquet(out), expected=3) == 2
    assert [record.levelname for record in caplog.records] == ["WARNING", "WARNING"]


def test_typed_ingest(spark, tmp_path, settings):
    lines = [
        "ImageID,whole,gap_in_dropped,decimal,flag,day,lot,spare",
        "0012,+1,1,.5,TRUE,2025-03-03,001,",
        "NA,2,,1e3,false,2025-03-04,002,",
        "0013,-03,3,1e999,,null,001d,n/a",
    ]
    path = write_text(tmp_path / "typed.csv", "\n".join(lines))
    report = ingest.ingest_inferring_types(spark, path, None, settings, num_files=1)

    output_df = spark.read.parquet(report.output_path)
    expected_types = "string bigint double double boolean string string double"
    assert [data_type for _, data_type in output_df.dtypes] == expected_types.split()
    expected = [
        ("0012", 1, 1.0, 0.5, True, "2025-03-03", "001", None),
        ("0013", -3, 3.0, float("inf"), None, None, "001d", None),
    ]
    assert (
        sorted(bag(output_df))
        == [tuple(row.values()) for row in report.sample_rows]
        == expected
    )
    assert list(report.statistics.values()) == [3, 2, 1, 2]
    assert len(list_part_files(report.output_path)) == 1
    assert json.loads(report.to_json())["sample_rows"][1]["decimal"] == "inf"


def test_quality_gate_fails_run_but_retains_output_and_results(
    spark, labels, keyless, settings
):
    assert ingest.ingest_and_gate(spark, labels, None, settings)
    failed_run = ingest.ingest_and_gate(spark, keyless, None, settings)

    assert not failed_run and "row_count" in failed_run.error
    assert spark.read.parquet(failed_run.output_path).count() == 0
    summary_df = ValidationReport(spark, settings.root).summary()
    assert bag(summary_df, "rules_checked", "rules_failed", "success") == {
        (6, 0, True): 1,
        (6, 1, False): 1,
    }


def test_quality_gate_uses_saved_suite(spark, labels, settings):
    SuiteStore(spark, settings.root).save("small", [rules.row_count(max_value=10)])
    assert not ingest.ingest_and_gate(spark, labels, None, settings, suite="small")


def test_flow_restart_is_idempotent(spark, labels, settings):
    def make_flow():
        return ingest.GatedFlow(spark, labels, None, settings, run_name="nightly")

    first_run = make_flow().ingest()
    part_files = list_part_files(first_run.output_path)
    reports = [make_flow().run() for _ in range(2)]

    assert [(r.success, r.statistics, r.output_path) for r in reports] == [
        (True, EXPECTED_COUNTS, first_run.output_path)
    ] * 2
    assert list_part_files(first_run.output_path) == part_files
    assert ValidationReport(spark, settings.root).results().count() == 6


def test_flow_resumes_when_interrupted_between_write_and_metadata_update(
    spark, labels, settings
):
    interrupted = ingest.GatedFlow(spark, labels, None, settings)
    ingest.ingest_to_parquet(spark, labels, interrupted.output_path, settings)
    resumed = ingest.GatedFlow(
        spark, labels, None, settings, run_name=interrupted.run_name
    ).run()
    assert spark.read.parquet(resumed.output_path).count() == 47
    assert RunFolders(spark, settings.root).stamps("parquet") == [interrupted.run_name]


def test_flow_stores_results_before_raising_quality_gate_error(
    spark, keyless, settings
):
    with pytest.raises(QualityGateError, match="failed 1 of 6 rules"):
        ingest.GatedFlow(spark, keyless, None, settings).run()
    failed_rules_df = (
        ValidationReport(spark, settings.root).results().filter("NOT success")
    )
    assert bag(failed_rules_df, "rule_type", "observed") == {("row_count", "0"): 1}


@pytest.mark.parametrize("tasks_reach_the_files", [True, False])
def test_latest_is_plain_csv_and_unchanged_after_failed_publish(
    spark, monkeypatch, labels, keyless, settings, tmp_path, tasks_reach_the_files
):
    def fail_on_publish(spark, source, target, original_move=files.move):
        if target.endswith("out/latest") and files.STAGING_FOLDER in source:
            raise OSError("simulated outage")
        original_move(spark, source, target)

    monkeypatch.setattr(copying, "_is_reachable", lambda uri: tasks_reach_the_files)
    reused_path = str(tmp_path / "re used")
    assert ingest.clean_csv(spark, labels, reused_path, settings)
    monkeypatch.setattr(files, "move", fail_on_publish)
    assert "outage" in ingest.clean_csv(spark, keyless, reused_path, settings).error
    for path in (f"{settings.root}/latest", reused_path):
        assert spark.read.csv(path, header=True).count() == 47


def test_failed_quality_gate_leaves_custom_output_unchanged(
    spark, labels, keyless, settings, tmp_path
):
    custom_path = str(tmp_path / "chosen")
    assert (
        ingest.GatedFlow(spark, labels, custom_path, settings).run().output_path
        == custom_path
    )
    failed_run = ingest.ingest_and_gate(spark, keyless, custom_path, settings)
    with pytest.raises(QualityGateError):
        ingest.GatedFlow(spark, keyless, custom_path, settings).run()
    assert [
        spark.read.parquet(path).count()
        for path in (custom_path, failed_run.output_path)
    ] == [47, 0]


@pytest.mark.parametrize("job", [ingest.clean_csv, ingest.ingest_inferring_types])
def test_preview_reflects_transforms_applied_to_full_dataset(
    spark, tmp_path, settings, job
):
    for name in "ab":
        write_text(
            tmp_path / "in" / f"{name}.csv", f"{HEADER}\n" + "k,l,x\n" * 300 + "j,l,x\n"
        )
    transforms = [
        lambda df: df.toDF("ImageID", "b", "c"),
        lambda df: df.withColumn("c", F.count("*").over(Window.partitionBy("ImageID"))),
        lambda df: df.distinct(),
    ]
    report = job(
        spark, str(tmp_path / "in"), None, replace(settings, transforms=transforms)
    )
    preview_rows = sorted((row["ImageID"], int(row["c"])) for row in report.sample_rows)
    assert preview_rows == [("j", 2), ("k", 600)]


def test_preserves_source_order_with_custom_file_count(spark, tmp_path, settings):
    for name, lines in (("a", LINES[:5]), ("b", LINES[5:40]), ("c", LINES[40:])):
        write_text(tmp_path / "in" / f"{name}.csv", "\r".join([HEADER, *lines]))
    report = ingest.clean_csv(spark, str(tmp_path / "in"), None, settings, num_files=4)

    published = [
        csv_records(path)[1:] for path in list_part_files(f"{settings.root}/latest")
    ]
    assert (len(published), report.statistics) == (4, EXPECTED_COUNTS)
    assert sum(published, []) == [
        line.split(",") for line in LINES if not line.startswith(",")
    ]
