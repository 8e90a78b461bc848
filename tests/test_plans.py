"""Tests that jobs avoid unnecessary scans and shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from labelmill.plans import cleaning, ingest, quality, raw_files
from labelmill.plans.loading.upsert import tag_history
from labelmill.plans.runs.housekeeping import pack_into_files
from labelmill.sources.tables import load_table
from tests.comparing import bag, physical_plan
from tests.inputs import HEADER, make_df, key, write_text


def bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (ingest.clean_csv, 1),
        (ingest.ingest_to_parquet, 1),
        (ingest.ingest_inferring_types, 2),
    ],
)
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_ingest_counts_and_previews_without_extra_scans(
    spark, tmp_path, out, job, scans, end
):
    content = HEADER + end + f"{key(1)},/m/{'a' * 200},1{end}" * 50_000
    path = write_text(tmp_path / "labels.csv", content)
    bytes_before = bytes_read(spark)
    assert job(spark, path, None, ingest.IngestSettings(root=out))
    assert scans <= (bytes_read(spark) - bytes_before) / len(content) < scans + 0.5


def test_key_filter_is_pushed_down(spark, small_tables):
    plan = physical_plan(cleaning.drop_null_key(spark, small_tables))
    assert "PushedFilters: [IsNotNull(image_id), Not(EqualTo(image_id,))]" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [cleaning.key_policy_statistics, quality.drop_rate_alerts]
)
def test_column_pruning_and_partial_count_precede_shuffle(
    spark, small_tables, as_if_large, job
):
    plan_lines = physical_plan(job(spark, small_tables)).splitlines()
    (scan_idx,) = (
        n for n, line in enumerate(plan_lines) if re.search("FileScan.*image_id", line)
    )
    assert plan_lines[scan_idx].endswith(
        "ReadSchema: struct<delivery_id:bigint,image_id:string>"
    )
    before_first_shuffle = "".join(plan_lines[:scan_idx]).rpartition("Exchange")[2]
    assert "partial_count" in before_first_shuffle


def test_preview_reads_only_the_start_of_a_multi_line_input(spark, tmp_path):
    content = f"{HEADER}\r\n" + f'{key(1)},"two\r\n{"lines" * 40}",1\r\n' * 50_000
    path = write_text(tmp_path / "labels.csv", content)
    bytes_before = bytes_read(spark)
    assert len(ingest.preview_csv(spark, path)) == 5
    assert bytes_read(spark) - bytes_before < 0.05 * len(content)


@pytest.mark.parametrize(
    "job", [raw_files.file_run_statistics, raw_files.infer_file_column_types]
)
def test_raw_records_are_counted_before_any_shuffle(
    spark, small_tables, as_if_large, job
):
    plan_above_scan = re.split(
        "FileScan.*raw_text", physical_plan(job(spark, small_tables))
    )[0]
    after_first_shuffle, _, before_first_shuffle = plan_above_scan.rpartition(
        "Exchange"
    )
    assert (
        "partial_count" in before_first_shuffle
        and "raw_text" not in after_first_shuffle
    )


def test_tag_history_pushes_down_filters_and_joins_once(
    spark, small_tables, as_if_large
):
    history_df = load_table(spark, small_tables, "deliveries").select("delivery_id")
    plan = physical_plan(
        tag_history(load_table(spark, small_tables, "label_rows"), history_df)
    )
    assert plan.count("SortMergeJoin") == 1
    scans = re.findall("FileScan.*image_id.*", plan)
    assert scans and all("PushedFilters: [IsNotNull" in scan for scan in scans)


def test_compaction_shuffles_once_into_balanced_partitions(spark):
    run_days_df = make_df(
        spark, [(0, "first"), (1, "second")], "run_id bigint, run_day string"
    )
    packed_df = pack_into_files(
        spark.range(600).selectExpr("id % 3 AS run_id"), run_days_df, 50
    )
    assert len(re.findall(r"\bExchange ", physical_plan(packed_df))) == 1
    assert bag(packed_df.select(F.spark_partition_id())) == {
        (task,): 50 for task in range(12)
    }
