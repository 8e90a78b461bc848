"""Tests for validation rules, rule suites, and the jobs that apply or infer them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelmill.errors import UnknownSuiteError
from labelmill.operators import rules
from labelmill.plans import validation
from tests.comparing import bag, physical_plan
from tests.inputs import TEXT_SCHEMA, march_datetime, make_df, write_tables


@pytest.fixture
def labels(spark):
    rows = [("k", "l", "1"), ("", None, "1")]
    return make_df(spark, rows, "ImageID string, LabelName string, Confidence string")


@pytest.mark.parametrize(
    ("change", "failing"),
    [
        (lambda df: df, []),
        (
            lambda df: df.select("LabelName", "ImageID", "Confidence"),
            ["ordered_columns "],
        ),
        (lambda df: df.withColumn("Origin", F.lit("x")), ["ordered_columns "]),
        (lambda df: df.replace("", None), ["not_null ImageID"]),
        (lambda df: df.limit(0), ["row_count "]),
        (lambda df: df.withColumn("Confidence", F.lit(1)), ["column_type Confidence"]),
        (
            lambda df: df.withColumnRenamed("ImageID", "imageid"),
            ["ordered_columns ", "not_null ImageID", "column_type ImageID"],
        ),
    ],
)
def test_each_defect_fails_expected_default_rules(labels, change, failing):
    results = rules.validate(change(labels)).collect()
    assert len(results) == 6
    assert [
        f"{r.rule_type} {r.column_name}" for r in results if not r.success
    ] == failing


def test_bounds_are_inclusive_and_warnings_do_not_block(labels):
    suite = [
        rules.row_count(2, 2),
        rules.row_count(),
        rules.row_count(max_value=1),
        rules.not_null("LabelName", severity="warn"),
        rules.Rule("misspelled", severity=None),
    ]
    results = [
        (r.observed, r.success, r.blocking)
        for r in rules.validate(labels, suite).collect()
    ]
    assert results == [
        ("2", True, False),
        ("2", True, False),
        ("2", False, True),
        ("1", False, False),
        (None, False, True),
    ]


def test_columns_that_differ_only_in_case_are_checked_separately(spark):
    df = spark.range(1).select(
        F.lit(None).cast("int").alias("a.b"), F.lit(1).alias("A.B")
    )
    results_df = rules.validate(df, [rules.not_null("a.b"), rules.not_null("A.B")])
    assert [result.success for result in results_df.collect()] == [False, True]


def test_suite_runs_in_single_scan_with_column_pruning(spark, labels, out):
    labels.write.parquet(out)
    plan = physical_plan(rules.validate(spark.read.parquet(out)))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<ImageID:string>" in plan


def test_suite_store_upserts_rules(spark, out):
    store = validation.SuiteStore(spark, out)
    assert store.load(rules.DEFAULT_SUITE_NAME) == []
    store.save(
        rules.DEFAULT_SUITE_NAME, [rules.row_count(5, 9), rules.not_null("LabelName")]
    )
    store.save("other", [rules.row_count(7)])
    store.set_up_default()
    stored_files = store.read().inputFiles()
    store.set_up_default()

    reopened_store = validation.SuiteStore(spark, out)
    loaded_rules = reopened_store.load(rules.DEFAULT_SUITE_NAME)
    assert len(loaded_rules) == 7 and all(
        rule in loaded_rules for rule in rules.DEFAULT_SUITE
    )
    assert reopened_store.load("other") == [rules.row_count(7)]
    assert reopened_store.read().inputFiles() == stored_files


def test_validate_dataset_reports_failures_without_raising(spark, labels, out):
    labels.replace("", None).write.parquet(f"{out}/dataset")
    outcome = validation.validate_dataset(spark, f"{out}/dataset", root=out)
    validation.validate_dataset(spark, f"{out}/dataset", root=out)

    assert not outcome and [result["rule_type"] for result in outcome.failed] == [
        "not_null"
    ]
    assert validation.ValidationReport(spark, out).summary().count() == 2
    with pytest.raises(UnknownSuiteError):
        validation.validate_dataset(spark, f"{out}/dataset", "unheard of", root=out)
    with pytest.raises(FileNotFoundError):
        validation.validate_dataset(spark, f"{out}/absent", root=out)


def test_history_replaces_revalidated_runs_and_keeps_the_others(spark, tmp_path, out):
    run_log = [
        (run_id, 1, march_datetime(3), 0, None, None, TEXT_SCHEMA) for run_id in (1, 2)
    ]
    validation.validation_history_report(
        spark, write_tables(tmp_path / "a", run_log=run_log), out
    )
    corrected_tables = write_tables(
        tmp_path / "b", run_log=run_log[1:], stored_rows=[(2, "k")]
    )
    report_df = validation.validation_history_report(spark, corrected_tables, out)
    row_count_df = report_df.filter("rule_type = 'row_count'")
    assert bag(row_count_df, "runs_checked", "runs_failed", "last_failed_run") == {
        (2, 1, 1): 1
    }


def test_audit_and_reconciliation_log_warnings(spark, tmp_path, caplog):
    run = (
        1,
        1,
        march_datetime(3),
        0,
        None,
        None,
        None,
        '{"statistics": {"transformed_count": 5}}',
    )
    tables = write_tables(tmp_path, run_log=[run], stored_rows=[(1, None), (9, "k")])
    validation.audit_stored_runs(spark, tables)
    validation.reconcile_stored_counts(spark, tables)
    assert [message.split(";")[0] for message in caplog.messages] == [
        "1 runs stored null keys",
        "1 runs left rows but aren't logged",
        "1 runs stored fewer rows than they kept",
    ]


def test_learned_bounds_exclude_outliers_and_are_saved(spark, tmp_path, out):
    row_counts = [0, 1, *[5] * 30, *[6] * 6, 30, 40]
    deliveries = [
        (i, "known", march_datetime(5), False) for i in range(len(row_counts))
    ]
    deliveries += [
        (50, "known", march_datetime(20), False),
        (51, "new", march_datetime(21), None),
    ]
    delivery_ids = [
        i for i, num_rows in enumerate(row_counts) for _ in range(num_rows)
    ] + [50] * 6
    rows = [
        (row_id, delivery_id, "k") for row_id, delivery_id in enumerate(delivery_ids)
    ]
    tables = write_tables(tmp_path / "tables", deliveries=deliveries, label_rows=rows)

    results_df = validation.learn_row_count_bounds(spark, tables, out)
    assert bag(results_df) == {
        (50, "known", 6, 5, 6, True): 1,
        (51, "new", 0, 1, None, False): 1,
    }
    assert validation.SuiteStore(spark, out).load("known") == [rules.row_count(5, 6)]


def test_suggested_suite_reflects_typical_runs_not_anomalies(spark, tmp_path):
    schemas = [TEXT_SCHEMA] * 7 + [TEXT_SCHEMA[1:]]
    run_log = [
        (n, 1, march_datetime(3, n), 0, None, "old", schema)
        for n, schema in enumerate(schemas)
    ]
    run_log.append((99, 1, march_datetime(9), 1, None, "ignored", [("junk", "bigint")]))
    rows = [
        (n, "k" if n < 7 else None, "l", None) for n in range(8) for _ in range(20 + n)
    ]
    existing_rules = [
        (1, "old", "column_type", "ImageID", (None, None, None, "str"), "error"),
        (2, "old", "row_count", None, (None, 1, None, None), "error"),
    ]
    tables = write_tables(
        tmp_path, run_log=run_log, stored_rows=rows, suite_rules=existing_rules
    )

    suggested_rules = validation.suggest_rule_suites(spark, tables).collect()
    rules_by_key = {
        (rule.rule_type, rule.column_name): rule for rule in suggested_rules
    }
    assert set(rules_by_key) == {
        ("ordered_columns", ""),
        ("row_count", ""),
        *(("column_type", name) for name, _ in TEXT_SCHEMA),
        ("not_null", "ImageID"),
        ("not_null", "LabelName"),
    }
    assert (
        rules_by_key["ordered_columns", ""].column_list
        == "ImageID,LabelName,Confidence"
    )
    count_rule = rules_by_key["row_count", ""]
    assert (count_rule.min_value, count_rule.max_value, count_rule.change) == (
        15,
        34,
        "changed",
    )
    assert rules_by_key["column_type", "ImageID"].change == "same"
    not_null_rule = rules_by_key["not_null", "ImageID"]
    assert (
        not_null_rule.runs_passed,
        not_null_rule.severity,
        not_null_rule.change,
    ) == (7, "error", "new")
